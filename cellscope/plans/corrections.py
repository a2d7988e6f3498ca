"""Write each site the list of what it has to correct in its sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators.ingest import csv_scan
from cellscope.operators.sheet_faults import FAULT_COLUMNS, faults_to_correct
from cellscope.sources.results import read_csv_result, write_csv_version
from cellscope.sources.tables import SheetTables

def write_correction_lists(spark: SparkSession, sheets: SheetTables, root: str) -> DataFrame:
    """One headed CSV folder per site (``for_site=...``) in a new version; returns all lists read back."""
    faults = faults_to_correct(csv_scan(sheets.rows), sheets.files)
    # Few files per site; a site with very many faults is still written by several tasks.
    lists = faults.withColumn("for_site", F.col("site")).hint("rebalance", "for_site")
    folder = write_csv_version(spark, root, {"corrections": lists}, {"corrections": ["for_site"]})
    return read_csv_result(spark, f"{folder}/corrections", faults.schema).select(*FAULT_COLUMNS)
