"""Validate sheet lines, set the failing ones aside with a reason, load the rest."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.operators.ingest import FILE_ORDER, LINE_KEY, BuiltTables, build_tables, required_columns
from cellscope.operators.ranking import number_placed
from cellscope.functions.numbers import non_numeric, truncated_long
from cellscope.schema import INPUT_COLUMNS, NUMERIC_FIELDS, REQUIRED_VALUES
from cellscope.session import saved, tasks_for

# Why a line is set aside, in the order in which the rules are tried.
REASONS = ("missing_column", "missing_value", "non_numeric", "conflicting_sample")


class QuarantineResult(NamedTuple):
    quarantine: DataFrame  # file_id, line_no, reason
    accepted: DataFrame  # accepted typed lines
    tables: BuiltTables
    first: DataFrame  # the first accepted line of each sample


def own_faults(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every typed line with the first rule that it breaks by itself or through its file's header."""
    incomplete_files = required_columns(files).select("file_id").distinct().withColumn("_no_col", F.lit(True))
    # At most one row per file: without the hint its size is guessed, and all lines may be shuffled for it.
    flagged = lines.join(F.broadcast(incomplete_files), "file_id", "left")
    missing_value = F.lit(False)
    for c in REQUIRED_VALUES:
        missing_value = missing_value | F.col(c).isNull()
    first_three = (
        F.when(F.col("_no_col"), F.lit("missing_column"))
        .when(missing_value, F.lit("missing_value"))
        .when(F.col("bad"), F.lit("non_numeric"))
    )
    return flagged.withColumn("reason", first_three).drop("_no_col")


def with_conflicts(staged: DataFrame) -> DataFrame:
    """``own_faults`` with a reason also for passing lines that contradict each other on a sample."""
    staged = saved(staged)
    passing = staged.where(F.col("reason").isNull())
    # Few samples are repeated. Their names are found first, so that only their lines are compared.
    names = saved(passing.groupBy("sample").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("sample"))
    # Two or more distinct versions of a sample exist exactly when min and max differ.
    version = F.struct(*[F.col(c) for c in INPUT_COLUMNS])
    conflicts = saved(
        passing.join(names, "sample", "left_semi")
        .groupBy("sample")
        .agg((F.min(version) != F.max(version)).alias("_conflict"))
        .where("_conflict")
    )
    return (
        staged.join(conflicts, "sample", "left")
        .withColumn("reason", F.coalesce("reason", F.when(F.col("_conflict"), F.lit("conflicting_sample"))))
        .drop("_conflict")
    )


def line_reasons(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every typed line with the first rule it breaks (NULL when it passes).

    Rules in order: its file lacks a required column; a required value is NULL;
    a numeric field is not a number; its sample appears on another passing line
    with different typed values (then all such lines go). Repeats with identical
    values pass.
    """
    return with_conflicts(own_faults(lines, files))


def _settled_samples(passing: DataFrame, files: DataFrame, slices: int) -> DataFrame:
    """The first passing line of each sample, and all lines of samples whose lines contradict each other.

    The lines are shuffled once, into slices sorted by sample, and all lines of a sample are
    compared there. Each slice holds its contradicting lines last, so ``_at`` (as in
    ``number_placed``) numbers the others without gaps.
    """
    uploads = F.broadcast(files.select("file_id", "uploaded_at"))
    lines = passing.select(*LINE_KEY, *INPUT_COLUMNS).repartitionByRange(slices, "sample").join(uploads, "file_id", "left")
    in_order = Window.partitionBy("sample").orderBy(*FILE_ORDER)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    version = F.struct(*INPUT_COLUMNS)
    # Two or more distinct versions of a sample exist exactly when min and max differ.
    conflict = F.min(version).over(whole) != F.max(version).over(whole)
    compared = lines.select(
        *LINE_KEY, *INPUT_COLUMNS, conflict.alias("_conflict"), F.row_number().over(in_order).alias("_nth")
    )
    kept = compared.where("_conflict OR _nth = 1").drop("_nth").sortWithinPartitions("_conflict", "sample")
    return saved(kept.withColumn("_at", F.monotonically_increasing_id()))


def quarantine_load(lines: DataFrame, files: DataFrame) -> QuarantineResult:
    """Split lines into quarantined (with reason) and accepted; build tables from accepted.

    A line may be there several times; it counts once. The lines are read more than once.
    """
    staged = own_faults(lines, files)
    passing = staged.where(F.col("reason").isNull()).drop("reason")
    settled = _settled_samples(passing, files, tasks_for(lines))
    conflicting = settled.where("_conflict")
    quarantine = (
        staged.where(F.col("reason").isNotNull())
        .select(*LINE_KEY, "reason")
        .unionByName(conflicting.select(*LINE_KEY, F.lit("conflicting_sample").alias("reason")))
        .dropDuplicates(list(LINE_KEY))
    )
    accepted = passing.join(conflicting.select("sample").distinct(), "sample", "left_anti").dropDuplicates(list(LINE_KEY))
    # Accepted repeats of a sample are identical, so its first line feeds all four tables.
    first = number_placed(settled.where("NOT _conflict").drop("_conflict"), "_at", "_place").drop("_at")
    tables = build_tables(first, files, one_line_each=True, place="_place")
    return QuarantineResult(quarantine, accepted, tables, first.drop("_place"))


def accepted_samples(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The first line in file order of every sample that ``quarantine_load`` loads."""
    lines = saved(lines)
    passing = own_faults(lines, files).where(F.col("reason").isNull())
    return _settled_samples(passing, files, tasks_for(lines)).where("NOT _conflict").drop("_conflict", "_at")


def full_refresh_violations(lines: DataFrame, files: DataFrame, scanned: DataFrame) -> DataFrame:
    """Every rule a full load checks, as (rule, column_name, n) rows with n > 0."""
    missing_column = (
        required_columns(files)
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("missing_column").alias("rule"), "column_name", "n")
    )
    # NULL and non-numeric counts for every column in a single pass over the lines.
    typed_and_raw = scanned.select(
        *[F.col(c) for c in REQUIRED_VALUES if c not in NUMERIC_FIELDS],
        *[truncated_long(F.col(c)).alias(c) for c in NUMERIC_FIELDS],
        *[F.coalesce(non_numeric(F.col(c)), F.lit(False)).alias(f"_bad_{c}") for c in NUMERIC_FIELDS],
    )
    totals = typed_and_raw.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"not_null|{c}") for c in REQUIRED_VALUES],
        *[F.count_if(F.col(f"_bad_{c}")).alias(f"non_numeric|{c}") for c in NUMERIC_FIELDS],
    )
    stacked = totals.unpivot([], totals.columns, "_rule_column", "n")
    per_column = stacked.select(
        F.split_part(F.col("_rule_column"), F.lit("|"), F.lit(1)).alias("rule"),
        F.split_part(F.col("_rule_column"), F.lit("|"), F.lit(2)).alias("column_name"),
        "n",
    )
    duplicate = (
        lines.where(F.col("sample").isNotNull())
        .groupBy("sample")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .where(F.col("_lines") > 1)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("duplicate_sample").alias("rule"), F.lit("sample").alias("column_name"), "n")
    )
    out = missing_column.unionByName(per_column).unionByName(duplicate)
    return out.select("rule", "column_name", F.col("n").cast("long").alias("n")).where(F.col("n") > 0)
