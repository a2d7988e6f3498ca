"""Multiple-testing correction over a table of tests (one row per test)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.schema import SIGNIFICANCE_LEVEL


def bh_adjust(tests: DataFrame, key_cols: Sequence[str], p_col: str = "p", q_col: str = "q") -> DataFrame:
    """Benjamini-Hochberg adjusted p-values over the non-NULL ``p_col``.

    q_i = min(1, min_{j >= i} p_j * m / j) over the m non-NULL p sorted ascending.
    A NULL p keeps a NULL q and does not count towards m; tied p share a q.
    The windows run over the tests table, which has one row per test.
    """
    p = F.col(p_col)
    keys = list(key_cols)
    ascending = Window.orderBy(p.asc_nulls_last(), *[F.col(k).asc() for k in keys])
    descending = Window.orderBy(p.desc_nulls_first(), *[F.col(k).desc() for k in keys]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    everything = Window.partitionBy()
    ranked = tests.withColumns(
        {"_rank": F.row_number().over(ascending), "_m": F.count(p).over(everything)}
    )
    scaled = ranked.withColumn("_raw", F.when(p.isNotNull(), p * F.col("_m") / F.col("_rank")))
    adjusted = scaled.withColumn("_q", F.min("_raw").over(descending))
    return adjusted.withColumn(q_col, F.when(p.isNotNull(), F.least(F.col("_q"), F.lit(1.0)))).drop(
        "_rank", "_m", "_raw", "_q"
    )


def significance_flag(q, level: float = SIGNIFICANCE_LEVEL):
    """True when q < level strictly; false when q is larger, equal or NULL."""
    return F.coalesce(q < F.lit(level), F.lit(False))
