"""Repairing stored tables, and samples whose counts look copied."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.schema import POPULATIONS
from cellscope.sources.tables import TrialTables


def _without_repeats(rows: DataFrame, key: Sequence[str], id_col: str) -> DataFrame:
    """Mark all but the smallest id of the unmarked rows that share a key."""
    kept = rows.where("reason IS NULL").groupBy(*key).agg(F.min(id_col).alias("_kept"))
    repeated = F.col("reason").isNull() & (F.col(id_col) != F.col("_kept"))
    return (
        rows.join(kept, list(key), "left")
        .withColumn("kept_id", F.when(repeated, F.col("_kept")))
        .withColumn("reason", F.when(repeated, "repeated").otherwise(F.col("reason")))
        .drop("_kept")
    )


def _with_parent(rows: DataFrame, parents: DataFrame, id_col: str) -> DataFrame:
    """Mark rows without a parent; ``parent`` is the one that stays in its place."""
    place = parents.where("reason IS NULL OR reason = 'repeated'").select(
        id_col, F.coalesce("kept_id", id_col).alias("parent")
    )
    joined = rows.join(place, id_col, "left")
    return joined.withColumn("reason", F.when(F.col("parent").isNull(), "orphan"))


def marked_for_repair(tables: TrialTables) -> TrialTables:
    """The stored rows with the reason why they must go (NULL if they stay) and the id kept instead.

    Rows without their parent go first, then counts of unknown populations, then repeats of a
    key. Children of a repeated project or patient have the kept one as ``parent``.
    """
    no_reason = F.lit(None).cast("string")
    projects = _without_repeats(tables.projects.withColumn("reason", no_reason), ["project_code"], "project_id")
    patients = _without_repeats(
        _with_parent(tables.patients, projects, "project_id"), ["parent", "subject_code"], "patient_id"
    )
    samples = _with_parent(tables.samples, patients, "patient_id").withColumn("kept_id", F.lit(None).cast("string"))
    counts = _with_parent(tables.counts, samples, "sample_id")
    unknown = F.col("reason").isNull() & ~F.coalesce(F.col("population").isin(*POPULATIONS), F.lit(False))
    counts = counts.withColumn("reason", F.when(unknown, "unknown_population").otherwise(F.col("reason")))
    return TrialTables(projects, patients, samples, _without_repeats(counts, ["sample_id", "population"], "cell_count_id"))


class Repair(NamedTuple):
    tables: TrialTables
    removed: TrialTables  # all values of the removed rows, with reason and kept_id


def repaired(tables: TrialTables, marked: TrialTables) -> Repair:
    """Split marked rows into the repaired tables and what was removed."""
    links = (None, "project_id", "patient_id", None)
    kept = []
    for before, rows, link in zip(tables, marked, links):
        stays = rows.where("reason IS NULL")
        kept.append((stays.withColumn(link, F.col("parent")) if link else stays).select(*before.columns))
    removed = [
        rows.where("reason IS NOT NULL").select(*before.columns, "reason", "kept_id") for before, rows in zip(tables, marked)
    ]
    return Repair(TrialTables(*kept), TrialTables(*removed))


def copied_counts(tables: TrialTables) -> DataFrame:
    """Pairs of samples with the same positive count in at least four of the five populations.

    Two such samples share the counts of all populations but one, so they meet on those four.
    Pairs that agree in all five would meet five times and are taken once.
    """
    largest = [F.max(F.when(F.col("population") == p, F.col("count"))).alias(p) for p in POPULATIONS]
    counts = tables.counts.groupBy("sample_id").agg(*largest)
    samples = tables.samples.select("sample_id", "patient_id").join(counts, "sample_id")
    positive = {p: F.when(F.col(p) > 0, F.col(p)) for p in POPULATIONS}
    views = F.array(
        *[
            F.struct(
                F.lit(p).alias("other"), F.array(*[positive[q] for q in POPULATIONS if q != p]).alias("four"), positive[p].alias("fifth")
            )
            for p in POPULATIONS
        ]
    )
    met = samples.select("sample_id", "patient_id", F.explode(views).alias("_v")).select("sample_id", "patient_id", "_v.*")
    met = met.where(~F.exists("four", F.isnull))
    a, b = met.alias("a"), met.alias("b")
    all_five = F.coalesce(F.col("a.fifth") == F.col("b.fifth"), F.lit(False))
    pairs = a.join(
        b,
        (F.col("a.other") == F.col("b.other"))
        & (F.col("a.four") == F.col("b.four"))
        & (F.col("a.sample_id") < F.col("b.sample_id"))
        & (~all_five | (F.col("a.other") == POPULATIONS[0])),
    )
    return pairs.select(
        F.col("a.sample_id").alias("sample_a"),
        F.col("b.sample_id").alias("sample_b"),
        F.when(all_five, 5).otherwise(4).cast("long").alias("n_equal"),
        F.when(~all_five, F.col("a.other")).alias("other_population"),
        F.col("a.patient_id").eqNullSafe(F.col("b.patient_id")).alias("same_patient"),
    )
