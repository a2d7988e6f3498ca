"""A responder-status classifier on a sample's five population percentages (Spark ML)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.schema import POPULATIONS

HOLDOUT_BUCKETS = 5  # one bucket of five is held out for evaluation


def sample_features(cohort_rows: DataFrame, populations: Sequence[str] = POPULATIONS) -> DataFrame:
    """One row per cohort sample: response and its percentage of each population.

    A population the sample lacks, or a sample whose total is 0, contributes 0.0.
    """
    wide = cohort_rows.groupBy("project", "subject", "sample", "response").agg(
        *[F.max(F.when(F.col("population") == p, F.col("percentage"))).alias(p) for p in populations]
    )
    return wide.select(
        "project", "subject", "sample", "response", *[F.coalesce(F.col(p), F.lit(0.0)).alias(p) for p in populations]
    )


def holdout_split(*patient_cols: str):
    """'test' for a stable hash bucket of patients, 'train' for the rest.

    All visits of a patient fall on one side, so that the test says something about new patients.
    """
    bucket = F.pmod(F.xxhash64(*(patient_cols or ("project", "subject"))), F.lit(HOLDOUT_BUCKETS))
    return F.when(bucket == 0, F.lit("test")).otherwise(F.lit("train"))


def response_signature_model(
    cohort_rows: DataFrame, populations: Sequence[str] = POPULATIONS, reg_param: float = 0.01
) -> DataFrame:
    """Fit a logistic regression on the training samples and score every sample.

    Output: sample, response, split, probability (of responding), predicted.
    """
    features = sample_features(cohort_rows, populations).withColumns(
        {"split": holdout_split(), "label": (F.col("response") == "yes").cast("double")}
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(populations), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="label", regParam=reg_param, maxIter=100),
        ]
    )
    model = pipeline.fit(features.where(F.col("split") == "train"))
    scored = model.transform(features)
    return scored.select(
        "sample",
        "response",
        "split",
        vector_to_array(F.col("probability"))[1].alias("probability"),
        F.when(F.col("prediction") == 1.0, F.lit("yes")).otherwise(F.lit("no")).alias("predicted"),
    )


def holdout_accuracy(scored: DataFrame) -> DataFrame:
    """Share of held-out samples whose predicted status equals the observed one."""
    test = scored.where(F.col("split") == "test")
    return test.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("predicted") == F.col("response")).cast("double")).alias("accuracy"),
    )
