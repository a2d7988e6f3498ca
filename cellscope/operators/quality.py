"""Integrity checks and input profiling, each returning the violations as rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.labels import fold_lower, strip
from cellscope.operators.ingest import FILE_ORDER, required_columns, with_file_order
from cellscope.schema import INPUT_COLUMNS, POPULATIONS, REQUIRED_VALUES
from cellscope.sources.tables import TrialTables

LABEL_PROFILE_FIELDS = ("condition", "sex", "treatment", "response", "sample_type")


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def null_counts(lines: DataFrame, columns: Sequence[str] = REQUIRED_VALUES) -> DataFrame:
    """Per column: the number of lines whose typed value is NULL (one aggregation pass)."""
    agg = lines.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.unpivot([], list(columns), "column_name", "n_null")
    return stacked.select("column_name", F.col("n_null").cast("long").alias("n_null"))


def check_not_null(lines: DataFrame, columns: Sequence[str] = REQUIRED_VALUES) -> DataFrame:
    return null_counts(lines, columns).where(F.col("n_null") > 0)


# (table, key columns) for every primary and unique key of the stored tables.
UNIQUE_KEYS = (
    ("trial_projects", "projects", ("project_id",)),
    ("trial_projects", "projects", ("project_code",)),
    ("trial_patients", "patients", ("patient_id",)),
    ("trial_patients", "patients", ("project_id", "subject_code")),
    ("trial_samples", "samples", ("sample_id",)),
    ("trial_counts", "counts", ("cell_count_id",)),
    ("trial_counts", "counts", ("sample_id", "population")),
)


def duplicate_keys(frame: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """Key values occurring on two or more rows, with their row count."""
    return (
        frame.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit("+".join(key)).alias("key_name"),
            F.concat_ws("|", *[F.col(c).cast("string") for c in key]).alias("key_value"),
            "n",
        )
    )


def check_unique(tables: TrialTables) -> DataFrame:
    frames = tables._asdict()
    return _union_all([duplicate_keys(frames[attr], name, key) for name, attr, key in UNIQUE_KEYS])


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, table_name: str, row_key: str) -> DataFrame:
    """Child rows whose link value has no parent row (an anti join)."""
    parents = parent.select(F.col(parent_key).alias(child_key)).distinct()
    return child.join(parents, child_key, "left_anti").select(
        F.lit(table_name).alias("table_name"),
        F.col(row_key).cast("string").alias("row_key"),
        F.col(child_key).cast("string").alias("missing_value"),
    )


def check_foreign_keys(tables: TrialTables) -> DataFrame:
    return _union_all(
        [
            orphans(tables.patients, tables.projects, "project_id", "project_id", "trial_patients", "patient_id"),
            orphans(tables.samples, tables.patients, "patient_id", "patient_id", "trial_samples", "sample_id"),
            orphans(tables.counts, tables.samples, "sample_id", "sample_id", "trial_counts", "cell_count_id"),
        ]
    )


def check_domain(counts: DataFrame, allowed: Sequence[str] = POPULATIONS) -> DataFrame:
    """Count rows whose population is not one of the known names (case-sensitive)."""
    return counts.where(~F.col("population").isin(*allowed) | F.col("population").isNull()).select(
        "cell_count_id", "sample_id", "population"
    )


def sample_conflicts(lines: DataFrame) -> DataFrame:
    """Samples on two or more lines: line count, distinct typed versions, and whether they agree."""
    keyed = lines.where(F.col("sample").isNotNull())
    version = F.struct(*[F.col(c) for c in INPUT_COLUMNS])
    return (
        keyed.groupBy("sample")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct(version).alias("n_versions"))
        .where(F.col("n_lines") >= 2)
        .withColumn("identical", F.col("n_versions") == 1)
    )


def patient_conflicts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Patients whose lines disagree on age or sex (NULL is a value), with the kept first value.

    Lines with equal values are merged where they are read, so few rows are left to shuffle and
    sort. Lines delivered twice change nothing and may stay.
    """
    keyed = with_file_order(lines.where(F.col("project").isNotNull() & F.col("subject").isNotNull()), files)
    order = F.struct(*[F.col(c) for c in FILE_ORDER])
    versions = keyed.groupBy("project", "subject", "age", "sex").agg(F.min(order).alias("_seen"))
    agg = versions.groupBy("project", "subject").agg(
        F.size(F.collect_set(F.struct("age"))).cast("long").alias("n_ages"),
        F.size(F.collect_set(F.struct("sex"))).cast("long").alias("n_sexes"),
        F.min_by(F.struct("age", "sex"), "_seen").alias("_kept"),
    )
    return agg.where((F.col("n_ages") > 1) | (F.col("n_sexes") > 1)).select(
        "project", "subject", "n_ages", "n_sexes", F.col("_kept.age").alias("kept_age"), F.col("_kept.sex").alias("kept_sex")
    )


def label_profile(scanned: DataFrame, fields: Sequence[str] = LABEL_PROFILE_FIELDS) -> DataFrame:
    """Per (label column, raw spelling): line count and the trimmed, lower-cased form."""
    stacked = scanned.unpivot([], list(fields), "column_name", "raw_value")
    counted = stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n"))
    return counted.select("column_name", "raw_value", fold_lower(strip(F.col("raw_value"))).alias("folded"), "n")


def file_validation(files: DataFrame, rows: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per uploaded file: line count, missing header columns, bad lines, re-upload, loadable."""
    n_lines = rows.groupBy("file_id").agg(F.count_distinct("line_no").alias("n_lines"))
    missing = required_columns(files).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_missing_columns"))
    bad = (
        quarantine.where(F.col("reason").isin("missing_value", "non_numeric"))
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("n_bad_lines"))
    )
    # A re-upload is a file whose name was uploaded earlier (ties: smaller file_id first).
    first_upload = files.groupBy("file_name").agg(
        F.min(F.struct("uploaded_at", "file_id")).alias("_first")
    )
    flagged = files.join(first_upload, "file_name", "left").withColumn(
        "reupload", F.col("_first.file_id") != F.col("file_id")
    )
    out = (
        flagged.join(n_lines, "file_id", "left")
        .join(missing, "file_id", "left")
        .join(bad, "file_id", "left")
    )
    return out.select(
        "file_id",
        "file_name",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("n_missing_columns", F.lit(0)).cast("long").alias("n_missing_columns"),
        F.coalesce("n_bad_lines", F.lit(0)).cast("long").alias("n_bad_lines"),
        "reupload",
        (F.coalesce("n_missing_columns", F.lit(0)) == 0).alias("loadable"),
    )
