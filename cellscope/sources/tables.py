"""Reading the stored trial tables and the uploaded sheet tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.schema import (
    COUNTS_SCHEMA,
    PATIENTS_SCHEMA,
    PROJECTS_SCHEMA,
    SAMPLES_SCHEMA,
    SHEET_FILES_SCHEMA,
    SHEET_ROWS_SCHEMA,
)


class TrialTables(NamedTuple):
    """The normalised hierarchy: projects -> patients -> samples -> counts."""

    projects: DataFrame
    patients: DataFrame
    samples: DataFrame
    counts: DataFrame


class SheetTables(NamedTuple):
    """Uploaded sheets: one row per file and one row per data line."""

    files: DataFrame
    rows: DataFrame


STORED_TABLE_NAMES = ("projects", "patients", "samples", "counts")
_STORED_SCHEMAS = {
    "projects": PROJECTS_SCHEMA,
    "patients": PATIENTS_SCHEMA,
    "samples": SAMPLES_SCHEMA,
    "counts": COUNTS_SCHEMA,
}


def _path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _read_checked(spark: SparkSession, path: str, schema) -> DataFrame:
    stored = spark.read.parquet(path)
    missing = set(schema.fieldNames()) - set(stored.columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return stored.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_trial_tables(spark: SparkSession, data_dir: str, prefix: str = "trial_") -> TrialTables:
    """Read the four stored tables ``{prefix}{projects,patients,samples,counts}``.

    Each table is given its fixed schema; a column that a file lacks is an error.
    """
    frames = {
        name: _read_checked(spark, _path(data_dir, prefix + name), _STORED_SCHEMAS[name])
        for name in STORED_TABLE_NAMES
    }
    return TrialTables(**frames)


def read_built_tables(spark: SparkSession, tables_dir: str) -> TrialTables:
    """Read the four tables written by a load job (``projects``, ..., ``cell_counts``)."""
    names = {"projects": "projects", "patients": "patients", "samples": "samples", "counts": "cell_counts"}
    frames = {
        key: spark.read.schema(_STORED_SCHEMAS[key]).parquet(f"{tables_dir.rstrip('/')}/{name}")
        for key, name in names.items()
    }
    return TrialTables(**frames)


def read_sheets(spark: SparkSession, data_dir: str, prefix: str = "sheet_") -> SheetTables:
    """Read ``{prefix}files`` and ``{prefix}rows`` with their fixed schemas."""
    files = spark.read.schema(SHEET_FILES_SCHEMA).parquet(_path(data_dir, prefix + "files"))
    rows = spark.read.schema(SHEET_ROWS_SCHEMA).parquet(_path(data_dir, prefix + "rows"))
    return SheetTables(files=files, rows=rows)


def table_row_counts(tables: TrialTables, names: tuple[str, ...] | None = None) -> DataFrame:
    """One row per stored table: its name and row count, in a single job."""
    labels = names or ("trial_projects", "trial_patients", "trial_samples", "trial_counts")
    parts = [
        frame.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(label).alias("table_name"), "n_rows"
        )
        for label, frame in zip(labels, tables)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
