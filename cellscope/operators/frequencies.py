"""The long analysis frame and per-sample relative frequencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.sources.tables import TrialTables

SAMPLE_ATTRIBUTES = (
    "project",
    "subject",
    "age",
    "sex",
    "sample",
    "condition",
    "treatment",
    "response",
    "sample_type",
    "time_from_treatment_start",
)

ANALYSIS_COLUMNS = ("cell_count_id", *SAMPLE_ATTRIBUTES, "population", "count")

RELATIVE_FREQUENCY_COLUMNS = (*ANALYSIS_COLUMNS, "total_count", "percentage")

SUMMARY_COLUMNS = ("cell_count_id", "sample", "total_count", "population", "count", "percentage")


def sample_dimension(tables: TrialTables, predicate: Column | None = None) -> DataFrame:
    """One row per sample that has a patient and a project, with all their attributes.

    ``predicate`` (over the columns of SAMPLE_ATTRIBUTES) is applied here, before
    any count row is touched, so cohort filters reach the sample scan.
    """
    projects = tables.projects.select("project_id", F.col("project_code").alias("project"))
    patients = tables.patients.select(
        "patient_id", "project_id", F.col("subject_code").alias("subject"), "age", "sex"
    )
    samples = tables.samples.select(
        F.col("sample_id").alias("sample"),
        "patient_id",
        "condition",
        "treatment",
        "response",
        "sample_type",
        "time_from_treatment_start",
    )
    dim = samples.join(patients, "patient_id", "inner").join(projects, "project_id", "inner")
    dim = dim.select(*SAMPLE_ATTRIBUTES)
    if predicate is not None:
        dim = dim.where(predicate)
    return dim


def analysis_frame(tables: TrialTables, predicate: Column | None = None) -> DataFrame:
    """Inner join of counts, samples, patients and projects: one row per kept count row."""
    counts = tables.counts.select(
        "cell_count_id", F.col("sample_id").alias("sample"), "population", "count"
    )
    dim = sample_dimension(tables, predicate)
    return counts.join(dim, "sample", "inner").select(*ANALYSIS_COLUMNS)


def sample_totals(frame: DataFrame) -> DataFrame:
    """Sum of all counts of each sample, whatever the population name."""
    return frame.groupBy("sample").agg(F.sum("count").cast("long").alias("total_count"))


def attach_totals(frame: DataFrame) -> DataFrame:
    """Every frame row with its sample's total count.

    A sum over a window partitioned by sample. The count rows reach this step
    hash-partitioned by sample from their join with the sample dimension, so the
    window adds no shuffle and the counts are read once; an aggregate joined back
    would scan and shuffle the counts and the dimension chain a second time. A
    sample's rows are bounded by its populations times its repeated lines.
    """
    by_sample = Window.partitionBy("sample")
    return frame.withColumn("total_count", F.sum("count").over(by_sample).cast("long"))


def with_percentage(frame_with_totals: DataFrame) -> DataFrame:
    """percentage = count / total_count * 100, in that order; NULL when the total is 0."""
    return frame_with_totals.withColumn(
        "percentage", F.try_divide(F.col("count"), F.col("total_count")) * F.lit(100.0)
    )


def relative_frequency(tables: TrialTables, predicate: Column | None = None) -> DataFrame:
    """The full summary table: analysis rows with total_count and percentage."""
    frame = analysis_frame(tables, predicate)
    return with_percentage(attach_totals(frame)).select(*RELATIVE_FREQUENCY_COLUMNS)


def summary_table(relative: DataFrame) -> DataFrame:
    """The five-column summary (plus the row key); publishing order is sample, population."""
    return relative.select(*SUMMARY_COLUMNS)


def attach_totals_table(tables: TrialTables) -> DataFrame:
    """Analysis-frame rows reduced to their key, sample, population, count and total."""
    frame = analysis_frame(tables)
    return attach_totals(frame).select(
        "cell_count_id", "sample", "population", "count", "total_count"
    )
