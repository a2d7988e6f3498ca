"""The viewing job: previews, chart series, response rates and headline numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators.reporting import mean_comparison, overview_metrics, response_rate, table_preview
from cellscope.sources.results import result_scan


def results_view(spark: SparkSession, results_root: str) -> dict[str, DataFrame]:
    """Every view the results page shows, computed from the newest published results."""
    summary = result_scan(spark, results_root, "summary_table")
    stats = result_scan(spark, results_root, "response_stats")
    subsets = result_scan(spark, results_root, "baseline_subset_pbmc").withColumn("cohort", F.lit("pbmc")).unionByName(
        result_scan(spark, results_root, "baseline_subset_wb").withColumn("cohort", F.lit("wb"))
    )
    return {
        "preview": table_preview(summary, stats, subsets),
        "chart": mean_comparison(stats),
        "rates": response_rate(stats),
        "overview": overview_metrics(summary, stats),
    }


def _long(view: str, frame: DataFrame, key: str) -> DataFrame:
    fields = [c for c in frame.columns if c != key]
    as_text = frame.select(
        F.col(key).cast("string").alias("item"), *[F.col(c).cast("string").alias(c) for c in fields]
    )
    return as_text.unpivot(["item"], fields, "field", "value").select(
        F.lit(view).alias("view"), "item", "field", "value"
    )


def results_view_table(spark: SparkSession, results_root: str) -> DataFrame:
    """All views as one long table: (view, item, field, value), values as text."""
    views = results_view(spark, results_root)
    preview = views["preview"].select(
        F.lit("preview").alias("view"),
        F.concat_ws(":", "table_name", F.col("row").cast("string")).alias("item"),
        F.lit("row_key").alias("field"),
        "row_key",
    ).withColumnRenamed("row_key", "value")
    overview = views["overview"].withColumn("_k", F.lit("all"))
    return (
        preview.unionByName(_long("chart", views["chart"], "population"))
        .unionByName(_long("rates", views["rates"], "population"))
        .unionByName(_long("overview", overview, "_k"))
    )
