"""What is wrong with uploaded sheets: cells to correct, and how quality develops per site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.operators.ingest import coerce_types, required_columns
from cellscope.operators.quarantine import REASONS, line_reasons
from cellscope.schema import INPUT_COLUMNS, NUMERIC_FIELDS, REQUIRED_VALUES
from cellscope.session import saved

FAULT_COLUMNS = ("site", "file_id", "line_no", "column_name", "issue", "raw_value")


def _differs(name: str) -> Column:
    """Whether a group's values of a column differ, NULL being a value."""
    some_missing = (F.count(name) > 0) & (F.count(name) < F.count(F.lit(1)))
    return some_missing | F.coalesce(F.min(name) != F.max(name), F.lit(False))


def _fault(name: str) -> Column:
    """The column's name, issue and text on a rejected line; the issue is NULL if it is in order."""
    raw = F.col(f"_raw.{name}") if name in NUMERIC_FIELDS else F.col(name)
    issue = F.when(raw.isNotNull() & F.col(name).isNull(), "non_numeric")
    if name in REQUIRED_VALUES:
        issue = issue.when(raw.isNull(), "missing_value")
    issue = issue.when(F.array_contains("_differing", name), "conflicting_value")
    return F.struct(F.lit(name).alias("column_name"), issue.alias("issue"), raw.alias("raw_value"))


def faults_to_correct(scanned: DataFrame, files: DataFrame) -> DataFrame:
    """One row per header or cell that keeps lines from being loaded.

    ``scanned`` holds the sheets' text. A column that a file lacks is reported once, at the
    file's first line, in place of all its lines. Every other rejected line gives one row
    per faulty cell: text in a number's place, a missing value, or a value in which the
    lines of one sample differ.
    """
    sites = files.select("file_id", "site")
    headers = required_columns(files).select(
        "file_id",
        F.lit(1).cast("long").alias("line_no"),
        "column_name",
        F.lit("missing_column").alias("issue"),
        F.lit(None).cast("string").alias("raw_value"),
    )
    lines = coerce_types(scanned.withColumn("_raw", F.struct(*NUMERIC_FIELDS)), extra_cols=["_raw"])
    rejected = saved(line_reasons(lines, files).where("reason != 'missing_column'"))
    differing = (
        rejected.where("reason = 'conflicting_sample'")
        .groupBy(F.col("sample").alias("_sample"))
        .agg(F.array_compact(F.array(*[F.when(_differs(c), F.lit(c)) for c in INPUT_COLUMNS])).alias("_differing"))
    )
    conflicting = (F.col("reason") == "conflicting_sample") & (F.col("sample") == F.col("_sample"))
    cells = (
        rejected.join(differing, conflicting, "left")
        .select("file_id", "line_no", F.inline(F.array(*[_fault(c) for c in INPUT_COLUMNS])))
        .where(F.col("issue").isNotNull())
    )
    return headers.unionByName(cells).join(sites, "file_id").select(*FAULT_COLUMNS)


def sample_quality_trend(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per site and month of upload (UTC), the share of lines rejected for each reason."""
    per_file = line_reasons(lines, files).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"), *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds("uploaded_at") / 86400).cast("int"))
    months = files.select("file_id", "site", F.substring(day.cast("string"), 1, 7).alias("upload_month"))
    totals = per_file.join(months, "file_id").groupBy("site", "upload_month").agg(
        *[F.sum(c).alias(c) for c in ("n_lines", *REASONS)]
    )
    shares = totals.unpivot(["site", "upload_month", "n_lines"], list(REASONS), "reason", "n_quarantined")
    return shares.select(
        "site", "upload_month", "reason", "n_lines", "n_quarantined", (F.col("n_quarantined") / F.col("n_lines")).alias("share")
    )
