"""Handing the accepted samples over as plain CSV files, apart for each project."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators.ingest import LINE_KEY, coerce_types, csv_scan
from cellscope.operators.quarantine import accepted_samples
from cellscope.schema import INPUT_COLUMNS
from cellscope.session import saved
from cellscope.sources.results import write_csv_version
from cellscope.sources.tables import SheetTables

FIELDS = (*INPUT_COLUMNS, "notes")


def csv_field(text: Column) -> Column:
    """Text as one CSV field: NULL is empty, empty text quoted, quotes inside are doubled."""
    doubled = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when((text == "") | text.rlike('[,"\r\n]'), doubled).otherwise(text)


def project_handover(spark: SparkSession, sheets: SheetTables, root: str) -> DataFrame:
    """Write each loaded sample with its notes; returns its project and its text in the file.

    Notes come from the sample's first accepted line. The newest committed version under
    ``root`` replaces earlier handovers; its ``samples`` folder has one folder per project.
    """
    first = accepted_samples(coerce_types(csv_scan(sheets.rows)), sheets.files)
    notes = sheets.rows.select(*LINE_KEY, "notes").dropDuplicates(list(LINE_KEY))
    samples = saved(first.join(notes, list(LINE_KEY)).select(*FIELDS))
    # Sorted slices: few files per project, and a large project is written by many tasks.
    filed = samples.withColumn("_project", F.col("project")).repartitionByRange("project", "sample")
    write_csv_version(spark, root, {"samples": filed}, partition_by={"samples": ["_project"]})
    fields = [csv_field(F.col(c).cast("string")) for c in FIELDS]
    return samples.select("project", "sample", F.concat_ws(",", *fields).alias("record"))
