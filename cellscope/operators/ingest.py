"""From uploaded sheet lines to the four normalised tables.

The sheets arrive as one raw text row per data line (``sheet_rows``) plus one row
per file (``sheet_files``). A line delivered twice is the same (file_id, line_no)
and counts once; a re-uploaded file is a new file_id and counts again.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.labels import null_if_missing
from cellscope.functions.numbers import integer_part
from cellscope.operators.ranking import dense_ids, number_rows
from cellscope.schema import INPUT_COLUMNS, NUMERIC_FIELDS, POPULATIONS
from cellscope.session import saved
from cellscope.sources.tables import TrialTables

LINE_KEY = ("file_id", "line_no")
FILE_ORDER = ("uploaded_at", "file_id", "line_no")


def csv_scan(rows: DataFrame) -> DataFrame:
    """One raw text row per distinct line, missing-value tokens turned into NULL.

    Fields are taken by name; an absent column is already NULL. Extra columns
    such as ``notes`` are not carried. Copies are rare, so the lines are shuffled
    once by their key and numbered there; an aggregation would carry every field
    through its buffers for little reduction.
    """
    copies = Window.partitionBy(*LINE_KEY).orderBy(*LINE_KEY)
    distinct = rows.select(*LINE_KEY, *INPUT_COLUMNS, F.row_number().over(copies).alias("_copy")).where("_copy = 1")
    return scan_as_delivered(distinct)


def scan_as_delivered(rows: DataFrame) -> DataFrame:
    """``csv_scan`` that leaves lines delivered twice as they are, for readers that see to them."""
    return rows.select(*LINE_KEY, *[null_if_missing(F.col(c)).alias(c) for c in INPUT_COLUMNS])


def header_columns(header: Column) -> Column:
    """A file's column names: its header split on commas, untrimmed."""
    return F.split(header, ",", -1)


def required_columns(files: DataFrame, required: Sequence[str] = INPUT_COLUMNS) -> DataFrame:
    """One row per (file_id, required column its header lacks), compared exactly."""
    wanted = F.array(*[F.lit(c) for c in required])
    missing = F.array_except(wanted, header_columns(F.col("header")))
    return files.select("file_id", F.explode(missing).alias("column_name"))


def coerce_types(scanned: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Type each scanned line: labels stay text, numbers become long by truncation.

    ``bad`` is true when any numeric field held text that is not a number; such a
    field becomes NULL. ``extra_cols`` are carried along.
    """
    # One expression over all numeric fields keeps the generated code small enough to be compiled.
    numbers = F.transform(F.array(*NUMERIC_FIELDS), integer_part)
    typed = [
        F.get("_numbers", F.lit(NUMERIC_FIELDS.index(c))).try_cast("long").alias(c) if c in NUMERIC_FIELDS else F.col(c)
        for c in INPUT_COLUMNS
    ]
    bad = F.exists("_numbers", lambda text: text.isNotNull() & (text == ""))
    return scanned.withColumn("_numbers", numbers).select(*LINE_KEY, *typed, bad.alias("bad"), *extra_cols)


def with_file_order(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Attach the upload time of each line's file, the first key of file order."""
    return lines.join(files.select("file_id", "uploaded_at"), "file_id", "left")


def _file_order_struct() -> Column:
    return F.struct(*[F.col(c) for c in FILE_ORDER])


def dedupe_first(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The whole first line in file order for each non-NULL sample.

    A keyed min_by aggregate: partial aggregation collapses a repeated sample on
    the map side, so a hot sample never gathers all its lines in one task.
    """
    fields = [c for c in ("file_id", "line_no", *INPUT_COLUMNS) if c != "sample"]
    ordered = with_file_order(lines.where(F.col("sample").isNotNull()), files)
    first = ordered.groupBy("sample").agg(
        F.min_by(F.struct(*fields), _file_order_struct()).alias("_first")
    )
    return first.select("sample", *[F.col(f"_first.{c}").alias(c) for c in fields])


class BuiltTables(NamedTuple):
    projects: DataFrame
    patients: DataFrame
    samples: DataFrame
    counts: DataFrame

    def as_trial_tables(self) -> TrialTables:
        return TrialTables(self.projects, self.patients, self.samples, self.counts)


def load_projects(lines: DataFrame) -> DataFrame:
    """Distinct non-NULL project codes (exact text) numbered from 1 in binary order."""
    codes = lines.where(F.col("project").isNotNull()).select(F.col("project").alias("project_code"))
    return dense_ids(codes, ["project_code"], "project_id").select("project_id", "project_code")


def _patient_keys(lines: DataFrame, files: DataFrame, projects: DataFrame) -> DataFrame:
    """Patients with their codes: (project, subject) numbered in key order, first-seen age and sex."""
    keyed = with_file_order(
        lines.where(F.col("project").isNotNull() & F.col("subject").isNotNull()), files
    )
    first = keyed.groupBy("project", "subject").agg(
        F.min_by(F.struct("age", "sex"), _file_order_struct()).alias("_first")
    )
    numbered = number_rows(first, ["project", "subject"], "patient_id")
    return numbered.join(
        projects.select(F.col("project_code").alias("project"), "project_id"), "project", "left"
    ).select("patient_id", "project_id", "project", "subject", "_first.age", "_first.sex")


def load_patients(lines: DataFrame, files: DataFrame, projects: DataFrame | None = None) -> DataFrame:
    projects = projects if projects is not None else load_projects(lines)
    keys = _patient_keys(lines, files, projects)
    return keys.select("patient_id", "project_id", F.col("subject").alias("subject_code"), "age", "sex")


def _samples_from(first_lines: DataFrame, patient_keys: DataFrame) -> DataFrame:
    link = patient_keys.select("project", "subject", "patient_id")
    return first_lines.join(link, ["project", "subject"], "left").select(
        F.col("sample").alias("sample_id"),
        "patient_id",
        "condition",
        "treatment",
        "response",
        "sample_type",
        "time_from_treatment_start",
    )


def load_samples(lines: DataFrame, files: DataFrame, patient_keys: DataFrame | None = None) -> DataFrame:
    """One row per sample from its first line in file order, linked to its patient."""
    if patient_keys is None:
        patient_keys = _patient_keys(lines, files, load_projects(lines))
    return _samples_from(dedupe_first(lines, files), patient_keys)


def unpivot_counts(lines: DataFrame, populations: Sequence[str] = POPULATIONS) -> DataFrame:
    """Five count columns to (sample_id, population, count) rows; NULL counts are kept."""
    return lines.unpivot(
        ["sample", *LINE_KEY, *[c for c in ("uploaded_at",) if c in lines.columns]],
        list(populations),
        "population",
        "count",
    ).withColumnRenamed("sample", "sample_id")


def load_cell_counts(
    lines: DataFrame, files: DataFrame, numbered: bool = True, one_line_each: bool = False, place: str | None = None
) -> DataFrame:
    """Long count rows of every line with a sample, numbered by sample, population, file order.

    With ``numbered=False`` cell_count_id is left NULL, for consumers that only read
    the counts (the numbering is a full distributed sort of every line). ``one_line_each``
    says that no sample is on two lines. ``place`` names a column that numbers such lines by
    sample, if there is one.
    """
    keyed = lines.where(F.col("sample").isNotNull())
    if not numbered:
        long = unpivot_counts(keyed)
        return long.select(F.lit(None).cast("long").alias("cell_count_id"), "sample_id", "population", "count")
    # Each line gives one row per population, so numbering the lines settles the ids of all rows.
    if place is not None:
        lines = keyed.withColumn("_line", F.col(place))
    elif one_line_each:
        lines = number_rows(keyed.select("sample", *POPULATIONS), ["sample"], "_line")
    else:
        narrow = with_file_order(keyed, files).select("sample", *FILE_ORDER, *POPULATIONS)
        lines = number_rows(narrow, ["sample", *FILE_ORDER], "_line")
    if not one_line_each:
        repeated = lines.groupBy("sample").agg(F.min("_line").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
        lines = lines.join(saved(repeated), "sample", "left")
    else:
        lines = lines.withColumns({"_first": F.col("_line"), "_n": F.lit(1)})
    first, n = F.coalesce("_first", "_line"), F.coalesce("_n", F.lit(1))
    before = (first - 1) * len(POPULATIONS) + F.col("_line") - first + 1
    rows = [
        F.struct((before + n * place).cast("long").alias("cell_count_id"), F.lit(p).alias("population"), F.col(p).alias("count"))
        for place, p in enumerate(sorted(POPULATIONS))
    ]
    return lines.select(F.col("sample").alias("sample_id"), F.explode(F.array(*rows)).alias("_row")).select(
        "_row.cell_count_id", "sample_id", "_row.population", "_row.count"
    )


def build_tables(
    lines: DataFrame,
    files: DataFrame,
    number_counts: bool = True,
    one_line_each: bool = False,
    place: str | None = None,
) -> BuiltTables:
    """All four tables from typed lines; ``one_line_each`` and ``place`` are those of ``load_cell_counts``."""
    projects = load_projects(lines)
    keys = saved(_patient_keys(lines, files, projects))
    patients = keys.select("patient_id", "project_id", F.col("subject").alias("subject_code"), "age", "sex")
    samples = _samples_from(lines if one_line_each else dedupe_first(lines, files), keys)
    counts = load_cell_counts(lines, files, number_counts, one_line_each, place)
    return BuiltTables(projects, patients, samples, counts)


def key_lookup(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each line's project_id and patient_id in the tables built from the same lines."""
    projects = load_projects(lines)
    keys = _patient_keys(lines, files, projects)
    with_project = lines.join(
        projects.select(F.col("project_code").alias("project"), "project_id"), "project", "left"
    )
    with_patient = with_project.join(
        keys.select("project", "subject", "patient_id"), ["project", "subject"], "left"
    )
    return with_patient.select("file_id", "line_no", "project_id", "patient_id")
