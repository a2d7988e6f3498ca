"""The stored trial tables laid out for analysis: bucketed by sample, labels folded once.

Most analyses join every count with its sample and then keep one cohort. Done on the
normalised tables, that shuffles all counts by sample and folds the case of every label
each time. ``save_cohort_tables`` does both once, when a load has been accepted. It writes
two catalog tables in the same number of buckets by sample id:

- ``<name>_samples``: one row per sample with its patient, its project and the attributes as
  stored, and beside the labels their folded forms (``condition_key`` and so on);
- ``<name>_counts``: the count rows.

Counts meet their samples, and samples their totals, bucket by bucket without a shuffle.
Samples of the conditions that cohorts ask for lie in folders of their own, so a cohort
opens only those files, and its other rules reach the Parquet reader as plain comparisons.

The tables hold what ``analysis_frame`` would return: samples without a patient or project
are left out. Counts of such samples are kept, but join nothing. Saving under a name that
exists is an error; a later load takes a new name.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.labels import fold_lower, fold_upper
from cellscope.operators.frequencies import (
    ANALYSIS_COLUMNS,
    RELATIVE_FREQUENCY_COLUMNS,
    attach_totals,
    sample_dimension,
    with_percentage,
)
from cellscope.schema import RESPONSE_ARMS, RESPONSE_COHORT
from cellscope.sources.tables import TrialTables

# Count rows that a bucket should hold at most, about.
BUCKET_ROWS = 5_000_000
# The folder of samples whose condition no cohort asks for.
OTHER = "other"

FOLDED = {"condition": fold_lower, "treatment": fold_lower, "response": fold_lower, "sex": fold_lower, "sample_type": fold_upper}


class CohortTables(NamedTuple):
    samples: DataFrame
    counts: DataFrame


def read_cohort_tables(spark: SparkSession, name: str) -> CohortTables:
    return CohortTables(spark.table(f"{name}_samples"), spark.table(f"{name}_counts"))


def save_cohort_tables(
    spark: SparkSession,
    tables: TrialTables,
    name: str,
    conditions: Sequence[str] = (RESPONSE_COHORT["condition"],),
    buckets: int | None = None,
) -> CohortTables:
    """Write the stored tables as ``<name>_samples`` and ``<name>_counts``; returns them as read back."""
    if buckets is None:
        buckets = max(-(-tables.counts.count() // BUCKET_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    samples = sample_dimension(tables)
    samples = samples.withColumns({f"{c}_key": fold(F.col(c)) for c, fold in FOLDED.items()})
    asked_for = F.when(F.col("condition_key").isin(*conditions), F.col("condition_key"))
    samples = samples.withColumn("cohort_condition", F.coalesce(asked_for, F.lit(OTHER)))
    counts = tables.counts.select("cell_count_id", F.col("sample_id").alias("sample"), "population", "count")

    # One task per bucket, so that a bucket is one file in each folder.
    bucketed = lambda rows: rows.repartition(buckets, "sample").write.format("parquet").bucketBy(buckets, "sample").sortBy("sample")
    bucketed(counts).saveAsTable(f"{name}_counts")
    bucketed(samples).partitionBy("cohort_condition").saveAsTable(f"{name}_samples")
    return read_cohort_tables(spark, name)


def cohort_frequencies(stored: CohortTables, predicate: Column | None = None) -> DataFrame:
    """The full summary table of the samples that match ``predicate``, without shuffling a count.

    ``predicate`` may use every column of the samples table. The folded labels follow the
    columns of ``relative_frequency``.
    """
    samples = stored.samples if predicate is None else stored.samples.where(predicate)
    keys = [f"{c}_key" for c in FOLDED]
    frame = stored.counts.join(samples, "sample").select(*ANALYSIS_COLUMNS, *keys)
    return with_percentage(attach_totals(frame)).select(*RELATIVE_FREQUENCY_COLUMNS, *keys)


def response_rule(
    condition: str = RESPONSE_COHORT["condition"],
    treatment: str = RESPONSE_COHORT["treatment"],
    sample_type: str = RESPONSE_COHORT["sample_type"],
    own_folder: bool = True,
) -> Column:
    """The response cohort as comparisons that the files themselves can answer.

    ``own_folder`` says whether the tables were saved with this condition among ``conditions``.
    """
    return (
        (F.col("cohort_condition") == (condition if own_folder else OTHER))
        & (F.col("condition_key") == condition)
        & (F.col("treatment_key") == treatment)
        & (F.col("sample_type_key") == sample_type)
        & F.col("response_key").isin(*RESPONSE_ARMS)
    )


def stored_response_rows(stored: CohortTables) -> DataFrame:
    """Relative-frequency rows of the response cohort, the response folded."""
    rows = cohort_frequencies(stored, response_rule())
    return rows.withColumn("response", F.col("response_key")).select(*RELATIVE_FREQUENCY_COLUMNS)
