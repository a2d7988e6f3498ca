"""Merge accepted sheet samples into the stored tables, and report stored-versus-sheet drift."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators.ingest import FILE_ORDER, with_file_order
from cellscope.operators.quarantine import accepted_samples, line_reasons
from cellscope.operators.ingest import dedupe_first
from cellscope.operators.ranking import number_rows
from cellscope.schema import LABEL_FIELDS, POPULATIONS
from cellscope.session import saved
from cellscope.sources.store import write_version
from cellscope.sources.tables import TrialTables

WIDE_COLUMNS = (
    "sample_id",
    "project_code",
    "subject_code",
    *LABEL_FIELDS,
    "time_from_treatment_start",
    *POPULATIONS,
)

COMPARED_FIELDS = WIDE_COLUMNS[1:]


def stored_wide(tables: TrialTables) -> DataFrame:
    """One row per stored sample: codes via its patient and project (NULL when missing),
    labels and time as stored, each count the sum of its exact-name rows (NULL if none)."""
    counts = tables.counts.groupBy("sample_id").agg(
        *[F.sum(F.when(F.col("population") == p, F.col("count"))).cast("long").alias(p) for p in POPULATIONS]
    )
    patients = tables.patients.select("patient_id", "project_id", "subject_code")
    projects = tables.projects.select("project_id", "project_code")
    dim = tables.samples.join(patients, "patient_id", "left").join(projects, "project_id", "left")
    return dim.join(counts, "sample_id", "left").select(*WIDE_COLUMNS)


def accepted_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    return line_reasons(lines, files).where(F.col("reason").isNull()).drop("reason")


def sheet_wide(first_lines: DataFrame) -> DataFrame:
    return first_lines.select(
        F.col("sample").alias("sample_id"),
        F.col("project").alias("project_code"),
        F.col("subject").alias("subject_code"),
        *LABEL_FIELDS,
        "time_from_treatment_start",
        *POPULATIONS,
    )


def merged_wide(sheet: DataFrame, stored: DataFrame) -> DataFrame:
    """Sheet values replace stored ones by sample id; stored-only samples are kept."""
    kept = stored.join(sheet.select("sample_id"), "sample_id", "left_anti").withColumn("source", F.lit("stored"))
    return sheet.withColumn("source", F.lit("sheet")).unionByName(kept).select(
        "sample_id", "source", *WIDE_COLUMNS[1:]
    )


class MergedTables(NamedTuple):
    projects: DataFrame
    patients: DataFrame
    samples: DataFrame
    counts: DataFrame


def _after(max_id: Column, ordinal: str) -> Column:
    """New ids continue after the largest stored id (a scalar subquery, not a join)."""
    return F.coalesce(max_id, F.lit(0)) + F.col(ordinal)


def merge_tables(tables: TrialTables, accepted: DataFrame, files: DataFrame) -> MergedTables:
    """New versions of the four tables with the accepted samples merged in.

    Existing ids are kept; new projects, patients and count rows get ids after the
    largest stored one, numbered in key order, so rerunning with the same input
    yields the same tables.
    """
    return _merge_samples(tables, dedupe_first(accepted, files), files)


def _merge_samples(tables: TrialTables, first: DataFrame, files: DataFrame) -> MergedTables:
    """``merge_tables`` from the first accepted line of each sample; its repeats are identical."""
    sheet = sheet_wide(first)

    new_codes = (
        sheet.select(F.col("project_code")).where(F.col("project_code").isNotNull()).distinct()
        .join(tables.projects.select("project_code"), "project_code", "left_anti")
    )
    max_project = tables.projects.select(F.max("project_id")).scalar()
    added_projects = number_rows(new_codes, ["project_code"], "_ord").select(
        _after(max_project, "_ord").alias("project_id"), "project_code"
    )
    projects = tables.projects.unionByName(added_projects)

    keyed = with_file_order(first, files)
    first_seen = keyed.groupBy("project", "subject").agg(
        F.min_by(F.struct("age", "sex"), F.struct(*[F.col(c) for c in FILE_ORDER])).alias("_first")
    )
    pairs = first_seen.join(
        projects.select(F.col("project_code").alias("project"), "project_id"), "project", "inner"
    )
    new_pairs = pairs.join(
        tables.patients.select("project_id", F.col("subject_code").alias("subject")),
        ["project_id", "subject"],
        "left_anti",
    )
    max_patient = tables.patients.select(F.max("patient_id")).scalar()
    added_patients = number_rows(new_pairs, ["project", "subject"], "_ord").select(
        _after(max_patient, "_ord").alias("patient_id"),
        "project_id",
        F.col("subject").alias("subject_code"),
        F.col("_first.age").alias("age"),
        F.col("_first.sex").alias("sex"),
    )
    patients = tables.patients.unionByName(added_patients)

    # A stored (project, subject) pair may repeat; its samples go to the smallest patient id.
    link = patients.join(projects, "project_id").groupBy("project_code", "subject_code").agg(
        F.min("patient_id").alias("patient_id")
    )
    sheet_samples = sheet.join(link, ["project_code", "subject_code"], "left").select(
        "sample_id", "patient_id", *LABEL_FIELDS, "time_from_treatment_start"
    )
    kept_samples = tables.samples.join(sheet.select("sample_id"), "sample_id", "left_anti")
    samples = kept_samples.unionByName(sheet_samples)

    sheet_counts = sheet.unpivot(["sample_id"], list(POPULATIONS), "population", "count")
    stored_ids = tables.counts.groupBy("sample_id", "population").agg(F.min("cell_count_id").alias("cell_count_id"))
    reused = sheet_counts.join(stored_ids, ["sample_id", "population"], "left")
    max_count = tables.counts.select(F.max("cell_count_id")).scalar()
    fresh = number_rows(
        reused.where(F.col("cell_count_id").isNull()).drop("cell_count_id"), ["sample_id", "population"], "_ord"
    ).select(_after(max_count, "_ord").alias("cell_count_id"), "sample_id", "population", "count")
    kept_counts = tables.counts.join(sheet.select("sample_id"), "sample_id", "left_anti")
    counts = (
        kept_counts.unionByName(reused.where(F.col("cell_count_id").isNotNull()).select(*kept_counts.columns))
        .unionByName(fresh)
    )
    return MergedTables(projects, patients, samples, counts)


def incremental_upsert(
    spark: SparkSession, tables: TrialTables, lines: DataFrame, files: DataFrame, store_root: str | None = None
) -> DataFrame:
    """The merged wide view; with ``store_root`` the merged tables are committed there too."""
    # Worked out once for the view and all four tables.
    first = saved(accepted_samples(lines, files))
    if store_root is not None:
        merged = _merge_samples(tables, first, files)
        write_version(
            spark,
            store_root,
            {"projects": merged.projects, "patients": merged.patients, "samples": merged.samples, "cell_counts": merged.counts},
        )
    return merged_wide(sheet_wide(first), stored_wide(tables))


def stored_vs_sheet_drift(tables: TrialTables, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every (sample, field) whose stored value differs from the accepted sheet value."""
    sheet = sheet_wide(accepted_samples(lines, files))
    stored = stored_wide(tables)
    both = stored.alias("st").join(sheet.alias("sh"), "sample_id", "inner")
    pairs = F.array(
        *[
            F.struct(
                F.lit(f).alias("field_name"),
                F.col(f"st.{f}").cast("string").alias("stored_value"),
                F.col(f"sh.{f}").cast("string").alias("sheet_value"),
            )
            for f in COMPARED_FIELDS
        ]
    )
    stacked = both.select("sample_id", F.explode(pairs).alias("_p")).select("sample_id", "_p.*")
    return stacked.where(~F.col("stored_value").eqNullSafe(F.col("sheet_value")))
