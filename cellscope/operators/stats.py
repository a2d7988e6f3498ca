"""Responder versus non-responder statistics over arms of cohort values.

Everything is built over arbitrary grouping columns, so one job tests the five
populations, every (project, population) pair or every (time point, population)
pair. Each group's values are first collapsed to one row per distinct value with
its count in each arm; the distributed running totals of those counts give the
pooled ranks (Mann-Whitney U), the tie term and the exact order statistics
(medians, quartiles) without holding a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.functions.exact_mwu import exact_p_udf
from cellscope.functions.special import erfc
from cellscope.operators.multitest import bh_adjust, significance_flag
from cellscope.operators.ranking import running_counts
from cellscope.schema import POPULATIONS, RESPONSE_ARMS
from cellscope.session import held, saved

YES, NO = RESPONSE_ARMS
ARMS = ((YES, "1"), (NO, "2"))
BOX_QUANTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
EXACT_LIMIT = 8

# Whole numbers whose products and sums stay exact.
WHOLE = "decimal(18,0)"


def counted_values(arms: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(group..., value, c1, c2): every value with a one for its arm, yes or no."""
    count = lambda arm: (F.col("arm") == arm).cast("long")
    return arms.select(*group_cols, F.col("percentage").alias("value"), count(YES).alias("c1"), count(NO).alias("c2"))


def value_ranks(arms: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """One row per (group, distinct value) with per-arm counts and running counts.

    Columns: group..., value, c1, c2 (counts in the yes / no arm), cum_c1, cum_c2 (inclusive
    running counts) and cum_c1_total, cum_c2_total (the arm sizes n1, n2).
    """
    return running_counts(counted_values(arms, group_cols), group_cols, "value", ["c1", "c2"])


def group_summary(ranks: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Everything the tests and arm summaries need, per group, in one aggregation pass.

    n1, n2, twice the responder rank sum (an exact long), the tie term, the arm
    sums and the values at the order-statistic positions of each quartile. The
    result has one row per group and is materialised, so later steps plan over a
    small leaf instead of the whole ranking lineage.
    """
    group = list(group_cols)
    t = F.col("c1") + F.col("c2")
    twice_rank = F.lit(2) * (F.col("cum_c1") + F.col("cum_c2")) - t + F.lit(1)
    aggs = [
        # A long would overflow from a few billion values on.
        F.sum(F.col("c1").cast(WHOLE) * twice_rank.cast(WHOLE)).alias("_twice_r1"),
        F.sum(F.pow(t.cast("double"), 3) - t.cast("double")).alias("tie_sum"),
    ]
    for _, arm in ARMS:
        n = F.col(f"cum_c{arm}_total")
        aggs += [F.first(n).alias(f"n{arm}"), F.sum(F.col("value") * F.col(f"c{arm}")).alias(f"sum_{arm}")]
        for name, prob in BOX_QUANTILES:
            pos = F.lit(prob) * (n - F.lit(1)).cast("double")
            aggs += [
                _order_stat(arm, F.floor(pos)).alias(f"{name}_lo_{arm}"),
                _order_stat(arm, F.ceil(pos)).alias(f"{name}_hi_{arm}"),
            ]
    summary = ranks.groupBy(*group).agg(*aggs)
    n1 = F.col("n1")
    least = n1.cast(WHOLE) * (n1 + F.lit(1)).cast(WHOLE)
    summary = summary.withColumn("u", (F.col("_twice_r1") - least).cast("double") / F.lit(2.0))
    return held(summary)


def mann_whitney_u(ranks: DataFrame, group_cols: Sequence[str], summary: DataFrame | None = None) -> DataFrame:
    """Per group: n1, n2, the responder U (average ranks for ties) and T = sum(t^3 - t)."""
    summary = summary if summary is not None else group_summary(ranks, group_cols)
    return summary.select(*group_cols, "n1", "n2", "u", "tie_sum")


_exact_p = exact_p_udf()


def asymptotic_p(u: Column, n1: Column, n2: Column, tie_sum: Column) -> Column:
    """Normal approximation with tie and continuity corrections, two-sided, capped at 1."""
    n1d, n2d = n1.cast("double"), n2.cast("double")
    n = n1d + n2d
    variance = n1d * n2d / F.lit(12.0) * ((n + F.lit(1.0)) - tie_sum / (n * (n - F.lit(1.0))))
    sigma = F.sqrt(variance)
    z = (F.abs(u - n1d * n2d / F.lit(2.0)) - F.lit(0.5)) / sigma
    tail = erfc(F.when(sigma > 0, z / F.lit(2.0**0.5)))
    return F.when(u.isNull(), None).when(~(sigma > 0), F.lit(1.0)).otherwise(F.least(F.lit(1.0), tail))


def mann_whitney_tests(
    ranks: DataFrame, group_cols: Sequence[str], summary: DataFrame | None = None
) -> DataFrame:
    """Per group with both arms non-empty: n1, n2, u, tie_sum, method, p_asymptotic, p_exact, p."""
    u_table = mann_whitney_u(ranks, group_cols, summary).where((F.col("n1") > 0) & (F.col("n2") > 0))
    exact = (F.least("n1", "n2") <= EXACT_LIMIT) & (F.col("tie_sum") == 0)
    with_method = u_table.withColumn("method", F.when(exact, "exact").otherwise("asymptotic"))
    masked = F.col("method") == "exact"
    return with_method.withColumns(
        {
            "p_asymptotic": asymptotic_p(F.col("u"), F.col("n1"), F.col("n2"), F.col("tie_sum")),
            # The UDF sees NULL for asymptotic groups, so it does no work for them.
            "p_exact": _exact_p(
                F.when(masked, F.col("u")), F.when(masked, F.col("n1")), F.when(masked, F.col("n2"))
            ),
        }
    ).withColumn("p", F.when(masked, F.col("p_exact")).otherwise(F.col("p_asymptotic")))


def _order_stat(arm: str, position: Column) -> Column:
    """The value at 0-based ``position`` of the arm, read off the running counts."""
    count, cum = F.col(f"c{arm}"), F.col(f"cum_c{arm}")
    covers = (count > 0) & (cum - count <= position) & (position < cum)
    return F.max(F.when(covers, F.col("value")))


def _lerp(low: Column, high: Column, frac: Column) -> Column:
    """Linear interpolation as NumPy computes it (exact at both ends)."""
    diff = high - low
    return F.when(frac >= 0.5, high - diff * (F.lit(1.0) - frac)).otherwise(low + diff * frac)


def arm_quantiles(ranks: DataFrame, group_cols: Sequence[str], summary: DataFrame | None = None) -> DataFrame:
    """Per (group, arm) with n > 0: n, mean_pct, median_pct (mean of the middle pair), q1, median, q3."""
    group = list(group_cols)
    wide = summary if summary is not None else group_summary(ranks, group)
    per_arm = []
    for label, arm in ARMS:
        n = F.col(f"n{arm}")
        cols = [*group, F.lit(label).alias("arm"), n.alias("n"), (F.col(f"sum_{arm}") / n).alias("mean_pct")]
        cols.append(
            ((F.col(f"median_lo_{arm}") + F.col(f"median_hi_{arm}")) / F.lit(2.0)).alias("median_pct")
        )
        for name, prob in BOX_QUANTILES:
            pos = F.lit(prob) * (n - F.lit(1)).cast("double")
            frac = pos - F.floor(pos)
            cols.append(_lerp(F.col(f"{name}_lo_{arm}"), F.col(f"{name}_hi_{arm}"), frac).alias(name))
        per_arm.append(wide.where(n > 0).select(*cols))
    return per_arm[0].unionByName(per_arm[1])


def arm_summary(ranks: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return arm_quantiles(ranks, group_cols).select(*group_cols, "arm", "n", "mean_pct", "median_pct")


def box_whiskers(values: DataFrame, quartiles: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Whiskers from quartiles: extreme values inside q1 - 1.5 IQR and q3 + 1.5 IQR.

    The high whisker is never below q3 and the low one never above q1. ``values`` has the
    columns of ``counted_values``. Each test's fences are one row, sent to where the values
    lie, so that only the extremes found there are shuffled.
    """
    group = list(group_cols)
    reach = F.lit(1.5) * (F.col("q3") - F.col("q1"))
    fences, extremes, found = [], [], []
    for label, arm in ARMS:
        own, value = F.col("arm") == label, F.col("value")
        fences.append(F.max(F.when(own, F.col("q1") - reach)).alias(f"_least_{arm}"))
        fences.append(F.max(F.when(own, F.col("q3") + reach)).alias(f"_most_{arm}"))
        there = F.col(f"c{arm}") > 0
        extremes.append(F.min(F.when(there & (value >= F.col(f"_least_{arm}")), value)).alias(f"_low_{arm}"))
        extremes.append(F.max(F.when(there & (value <= F.col(f"_most_{arm}")), value)).alias(f"_high_{arm}"))
        found.append(F.when(own, F.struct(F.col(f"_low_{arm}").alias("low"), F.col(f"_high_{arm}").alias("high"))))
    per_test = held(quartiles.groupBy(*group).agg(*fences))
    whiskers = values.join(per_test, group).groupBy(*group).agg(*extremes)
    return quartiles.join(whiskers, group).withColumn("_found", F.coalesce(*found)).select(
        *group,
        "arm",
        "n",
        F.least("_found.low", "q1").alias("whisker_low"),
        "q1",
        "median",
        "q3",
        F.greatest("_found.high", "q3").alias("whisker_high"),
    )


def boxplot_stats(arms: DataFrame, group_cols: Sequence[str] = ("population",)) -> DataFrame:
    ranks = value_ranks(arms, group_cols)
    return box_whiskers(ranks, arm_quantiles(ranks, group_cols), group_cols)


def approx_arm_quantiles(
    arms: DataFrame, group_cols: Sequence[str] = ("population",), accuracy: int = 10000
) -> DataFrame:
    """Quartiles and medians from percentile sketches: rank error below n / accuracy."""
    group = list(group_cols)
    return arms.groupBy(*group, "arm").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("percentage", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select(
        *group,
        "arm",
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def approx_boxplot_stats(arms: DataFrame, group_cols: Sequence[str] = ("population",)) -> DataFrame:
    """Sketch quartiles, exact whiskers inside the fences they give, exact n."""
    arms = saved(arms.select(*group_cols, "arm", "percentage"))
    return box_whiskers(counted_values(arms, group_cols), approx_arm_quantiles(arms, group_cols), group_cols)


RESPONSE_STATS_COLUMNS = (
    "population",
    "responders_mean_pct",
    "non_responders_mean_pct",
    "responders_median_pct",
    "non_responders_median_pct",
    "mannwhitney_u",
    "p_value",
    "n_responders",
    "n_non_responders",
    "p_adjusted_bh",
    "significant_0_05",
)


def comparison_parts(
    arms: DataFrame, split_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per (split..., population): the responder arm summary, the non-responder one and the tests."""
    split = list(split_cols)
    group = [*split, "population"]
    ranks = value_ranks(arms, group)
    totals = group_summary(ranks, group)
    summary = arm_quantiles(ranks, group, totals)
    tests = mann_whitney_tests(ranks, group, totals)
    yes = summary.where(F.col("arm") == YES).select(
        *group,
        F.col("mean_pct").alias("responders_mean_pct"),
        F.col("median_pct").alias("responders_median_pct"),
        F.col("n").alias("_n_yes"),
    )
    no = summary.where(F.col("arm") == NO).select(
        *group,
        F.col("mean_pct").alias("non_responders_mean_pct"),
        F.col("median_pct").alias("non_responders_median_pct"),
        F.col("n").alias("_n_no"),
    )
    return yes, no, tests


def assemble_comparison(
    keys: DataFrame, yes: DataFrame, no: DataFrame, tests: DataFrame, split_cols: Sequence[str]
) -> DataFrame:
    """Join per-test pieces onto the full key list, then correct and flag."""
    group = [*split_cols, "population"]
    joined = (
        keys.join(yes, group, "left")
        .join(no, group, "left")
        .join(tests.select(*group, F.col("u").alias("mannwhitney_u"), F.col("p").alias("p_value")), group, "left")
    )
    filled = joined.withColumns(
        {
            "n_responders": F.coalesce(F.col("_n_yes"), F.lit(0)).cast("long"),
            "n_non_responders": F.coalesce(F.col("_n_no"), F.lit(0)).cast("long"),
        }
    )
    corrected = bh_adjust(filled, group, p_col="p_value", q_col="p_adjusted_bh")
    return corrected.withColumn("significant_0_05", significance_flag(F.col("p_adjusted_bh"))).select(
        *split_cols, *RESPONSE_STATS_COLUMNS
    )


def population_keys(splits: DataFrame | None, populations: Sequence[str] = POPULATIONS) -> DataFrame:
    """Every split value crossed with the population list, by exploding a literal array."""
    pops = F.explode(F.array(*[F.lit(p) for p in populations])).alias("population")
    return splits.select("*", pops)


def response_comparison(
    cohort_rows: DataFrame,
    split_cols: Sequence[str] = (),
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Responder comparison per population, optionally split by ``split_cols``.

    ``cohort_rows`` are response-cohort rows (population, response, percentage and the
    split columns). Every split value present gets one row per population, even when
    an arm is empty there (then U, p and q are NULL and the flag is false); without a
    split the output always has one row per population. Benjamini-Hochberg runs once
    over all rows.
    """
    from cellscope.operators.cohorts import response_arms

    split = list(split_cols)
    arms = response_arms(cohort_rows, populations, extra_cols=split)
    yes, no, tests = comparison_parts(arms, split)
    if split:
        splits = cohort_rows.select(*split).distinct()
    else:
        splits = cohort_rows.sparkSession.range(1).select()
    keys = population_keys(splits, populations)
    order = F.array_position(F.array(*[F.lit(p) for p in populations]), F.col("population"))
    out = assemble_comparison(keys, yes, no, tests, split)
    return out.orderBy(*split, order)
