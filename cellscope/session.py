"""Session-level helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, as configured on the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return None


def _ensure_checkpoint_dir(spark: SparkSession) -> bool:
    if spark.sparkContext.getCheckpointDir():
        return True
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return True
    return False


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once so that every later use sees the same rows.

    With a checkpoint folder configured the rows are written there (reliable,
    survives executor loss and cuts the lineage). Without one the rows are
    persisted memory-and-disk; a lost block is recomputed deterministically.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if _ensure_checkpoint_dir(df.sparkSession):
        # Persisting first lets the checkpoint write reuse the computed rows
        # instead of evaluating the plan a second time.
        saved = kept.checkpoint(eager=True)
        kept.unpersist()
        return saved
    kept.count()
    return kept


# Summaries of up to so many rows are held by the driver.
HELD_ROWS = 100_000


def held(df: DataFrame) -> DataFrame:
    """The rows of a summary, computed once.

    A small one comes back as a local table, whose size Spark knows when it plans a join;
    a larger one is kept as ``durable`` keeps it.
    """
    rows = df.limit(HELD_ROWS + 1).toArrow()
    if rows.num_rows > HELD_ROWS:
        return durable(df)
    return df.sparkSession.createDataFrame(rows, df.schema)


# A task that sorts whole lines gets about so many.
LINES_PER_TASK = 250_000


def tasks_for(lines: DataFrame) -> int:
    """How many tasks share ``lines``, so that what each holds in memory doesn't grow with their number.

    Never fewer than the session's shuffle partitions. The lines are counted, so they should lie in files.
    """
    return max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-lines.count() // LINES_PER_TASK))


def fresh_output_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A new, unused folder for one run's outputs.

    Under ``base`` when given, else under the shared checkpoint folder, else under
    the session's warehouse folder.
    """
    root = base or shared_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/cellscope-{job}-{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """The rows of ``df``, written once to a new shared folder and read back from there."""
    folder = fresh_output_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept as compressed columns in the shared folder.

    They take a fraction of the room of ``durable`` rows, which suits whole tables. Without
    a shared folder they are kept as ``durable`` keeps them.
    """
    return durable(df) if shared_dir(df.sparkSession) is None else written(df, "rows")
