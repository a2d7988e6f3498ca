"""The repair job: stored tables in, repaired tables and the removed rows out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators.repair import marked_for_repair, repaired
from cellscope.session import durable
from cellscope.sources.store import write_version
from cellscope.sources.tables import TrialTables

FOLDERS = ("projects", "patients", "samples", "cell_counts")


def repair_stored_tables(
    spark: SparkSession, tables: TrialTables, root: str, names: tuple[str, ...] = FOLDERS
) -> DataFrame:
    """Commit the repaired tables and ``removed_<table>`` as one new version under ``root``.

    The tables given are only read. Returns one row per removed row: its table, its id, why
    it had to go and, for repeats, the id that stays.
    """
    marked = TrialTables(*map(durable, marked_for_repair(tables)))
    repair = repaired(tables, marked)
    removed = dict(zip((f"removed_{f}" for f in FOLDERS), repair.removed))
    folder = write_version(spark, root, {**dict(zip(FOLDERS, repair.tables)), **removed})
    listed = [
        spark.read.schema(rows.schema)
        .parquet(f"{folder}/{path}")
        .select(
            F.lit(name).alias("table_name"),
            F.col(rows.columns[0]).cast("string").alias("row_id"),
            "reason",
            F.col("kept_id").cast("string").alias("kept_id"),
        )
        for name, (path, rows) in zip(names, removed.items())
    ]
    return reduce(DataFrame.unionByName, listed)
