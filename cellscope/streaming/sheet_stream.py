"""Ingest sheet lines as they arrive, keeping the quarantine and the four tables current.

The stream reads new ``sheet_rows`` files from a landing folder. A micro-batch types its
own lines and appends them to a line log; it reads nothing of what came before and shuffles
nothing. A line delivered twice, or a batch replayed after a restart, adds copies that readers
count once, so nothing is lost or counted twice.

``commit`` derives the quarantine, the four tables, the per-sample percentages and the
responder statistics from the log and commits them as one new version. Dense ids and
conflicts between lines of a sample depend on all lines, so they are settled there: once
when a run over the arrived files ends, and every ``commit_seconds`` while a stream runs on.
The last version equals the batch load over the same lines.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellscope.functions.labels import fold_lower
from cellscope.operators.cohorts import response_predicate
from cellscope.operators.ingest import LINE_KEY, coerce_types, scan_as_delivered
from cellscope.operators.quarantine import quarantine_load
from cellscope.operators.stats import response_comparison
from cellscope.schema import INPUT_COLUMNS, POPULATIONS, SHEET_FILES_SCHEMA, SHEET_ROWS_SCHEMA
from cellscope.sources.store import latest_version, write_version

STREAM_STATS_COLUMNS = (
    "population",
    "mannwhitney_u",
    "p_value",
    "n_responders",
    "n_non_responders",
    "p_adjusted_bh",
    "significant_0_05",
)


def accepted_percentages(first_lines: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """(sample, population) rows of accepted samples: count, total of the five, percentage."""
    total = sum((F.col(p) for p in POPULATIONS[1:]), F.col(POPULATIONS[0]))
    long = first_lines.withColumn("total_count", total.cast("long")).unpivot(
        ["sample", "total_count", *extra_cols], list(POPULATIONS), "population", "count"
    )
    return long.select(
        "sample",
        "population",
        "count",
        "total_count",
        (F.try_divide(F.col("count"), F.col("total_count")) * F.lit(100.0)).alias("percentage"),
        *extra_cols,
    )


def accepted_cohort(first_lines: DataFrame) -> DataFrame:
    """Response-cohort rows of accepted samples, straight from their lines: each holds all its counts."""
    rows = accepted_percentages(first_lines.where(response_predicate()), ["response"])
    return rows.withColumns({"response": fold_lower("response"), "cell_count_id": F.lit(None).cast("long")})


@dataclass
class SheetStream:
    """A restartable ingest stream.

    ``landing`` is the folder (or glob) where sheet_rows Parquet files arrive,
    ``files_path`` the sheet_files table, ``store_root`` the shared folder holding
    the line log and the committed versions, ``checkpoint`` the stream's own
    checkpoint folder.
    """

    spark: SparkSession
    landing: str
    files_path: str
    store_root: str
    checkpoint: str
    max_files_per_trigger: int = 1000
    commit_seconds: float = 600.0
    _committed_at: float = field(default_factory=time.monotonic, init=False)

    @property
    def lines_path(self) -> str:
        return f"{self.store_root.rstrip('/')}/lines"

    @property
    def versions_root(self) -> str:
        return f"{self.store_root.rstrip('/')}/versions"

    def append_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Type the batch's lines and add them to the log."""
        coerce_types(scan_as_delivered(batch)).write.mode("append").option("compression", "zstd").parquet(self.lines_path)

    def lines(self) -> DataFrame:
        """Every typed line that has arrived, once."""
        return self.spark.read.parquet(self.lines_path).dropDuplicates(list(LINE_KEY))

    def commit(self) -> str:
        """Derive all tables from the lines that have arrived; returns the new version's folder."""
        files = self.spark.read.schema(SHEET_FILES_SCHEMA).parquet(self.files_path)
        result = quarantine_load(self.spark.read.parquet(self.lines_path), files)
        stats = response_comparison(accepted_cohort(result.first)).select(*STREAM_STATS_COLUMNS)
        return write_version(
            self.spark,
            self.versions_root,
            {
                "quarantine": result.quarantine,
                "projects": result.tables.projects,
                "patients": result.tables.patients,
                "samples": result.tables.samples,
                "cell_counts": result.tables.counts,
                "relative_frequency": accepted_percentages(result.first),
                "response_stats": stats,
            },
        )

    def start(self, available_now: bool = True) -> StreamingQuery:
        """Start appending: what has arrived so far, or on and on with a commit now and then.

        A stream that runs on commits only when files arrive. Lines that came within
        ``commit_seconds`` of the last commit are in the log, but reach the tables only with
        a later file; call ``commit`` once the stream has stopped to have them there at once.
        """
        source = (
            self.spark.readStream.schema(SHEET_ROWS_SCHEMA)
            .option("maxFilesPerTrigger", self.max_files_per_trigger)
            .parquet(self.landing)
            .select(*LINE_KEY, "received_at", *INPUT_COLUMNS, "notes")
        )
        if available_now:
            writer = source.writeStream.foreachBatch(self.append_batch).trigger(availableNow=True)
        else:
            writer = source.writeStream.foreachBatch(self._append_and_commit).trigger(processingTime="30 seconds")
        return writer.option("checkpointLocation", self.checkpoint).start()

    def _append_and_commit(self, batch: DataFrame, batch_id: int) -> None:
        self.append_batch(batch, batch_id)
        if time.monotonic() - self._committed_at >= self.commit_seconds:
            self.commit()
            self._committed_at = time.monotonic()

    def run_available(self) -> str | None:
        """Process everything that has arrived, then commit; returns the newest version folder.

        None when no line has ever arrived.
        """
        self.start(available_now=True).awaitTermination()
        try:
            self.lines()
        except AnalysisException as missing:
            if missing.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return self.commit()

    def read(self, name: str) -> DataFrame:
        version = latest_version(self.spark, self.versions_root)
        if version is None:
            raise FileNotFoundError("the stream has not committed any version yet")
        return self.spark.read.parquet(f"{version}/{name}")
