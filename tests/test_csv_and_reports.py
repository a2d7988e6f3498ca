"""CSV files from upload to comparison, the rebuild on dirty lines, and report tables worked out by hand."""

import os

from pyspark.sql import functions as F

from cellscope.operators import cohorts, stats
from cellscope.operators.ingest import coerce_types, csv_scan
from tests.fixtures import  hand_tables


def test_approximate_figures_equal_exact_ones_on_few_rows(spark):
    tables = hand_tables(spark)
    arms = cohorts.response_arms(cohorts.response_cohort_rows(tables)).cache()
    medians = {(r.population, r.arm): (r.n, r.median) for r in stats.approx_arm_quantiles(arms).collect()}
    for (population, arm), (n, median) in medians.items():
        values = sorted(r.percentage for r in arms.where((F.col("population") == population) & (F.col("arm") == arm)).collect())
        assert (n, median) == (len(values), values[(len(values) - 1) // 2])
    counts = {(r.project, r.cohort): r.n_subjects for r in cohorts.approx_subject_counts(tables).collect()}
    assert counts == {("p1", "pbmc"): 3, ("p2", "pbmc"): 2, ("p2", "wb"): 1}
