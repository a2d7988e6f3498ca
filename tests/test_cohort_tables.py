"""Tables bucketed by sample give the same results as the normalised ones, without shuffling counts."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from cellscope.operators import cohorts, frequencies, stats
from cellscope.plans.cohort_tables import (
    cohort_frequencies, read_cohort_tables, response_rule, save_cohort_tables, stored_response_rows,
)
from cellscope.sources.tables import read_trial_tables
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def both(spark, request):
    tables = read_trial_tables(spark, f"{data_root()}/{request.param}")
    return tables, save_cohort_tables(spark, tables, f"trial_{uuid.uuid4().hex}", buckets=5)


@pytest.fixture()
def no_broadcast(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.maxMetadataStringLength": "5000"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_frequencies_equal_those_of_the_stored_tables(both):
    tables, stored = both
    want = frequencies.relative_frequency(tables)
    got = cohort_frequencies(stored).select(*want.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()


def test_counts_are_not_shuffled(both, no_broadcast):
    rows = plan(cohort_frequencies(both[1]))
    assert "SortMergeJoin" in rows and "Window" in rows
    assert "Exchange" not in rows


def test_a_cohort_opens_its_own_files(both, no_broadcast):
    rows = plan(stored_response_rows(both[1]))
    assert "Exchange" not in rows
    assert re.search(r"PartitionFilters: \[[^\]]*\(cohort_condition#\d+ = melanoma\)", rows)
    for label in ("EqualTo(condition_key,melanoma)", "EqualTo(treatment_key,miraclib)", "EqualTo(sample_type_key,PBMC)"):
        assert label in rows


def test_comparison_equals_that_of_the_stored_tables(both):
    tables, stored = both
    want = stats.response_comparison(cohorts.response_cohort_rows(tables)).collect()
    got = stats.response_comparison(stored_response_rows(stored)).collect()
    for a, b in zip(got, want, strict=True):
        assert a.asDict() == pytest.approx(b.asDict())


def test_conditions_without_a_folder_of_their_own_are_found(spark, both):
    tables, _ = both
    name = f"trial_{uuid.uuid4().hex}"
    save_cohort_tables(spark, tables, name, conditions=["carcinoma"], buckets=2)
    stored = read_cohort_tables(spark, name)
    found = stored.samples.where(response_rule(own_folder=False))
    want = frequencies.sample_dimension(tables, cohorts.response_predicate())
    assert found.count() == want.count() > 0
    folders = {r[0] for r in stored.samples.where(F.col("condition_key") == "carcinoma").select("cohort_condition").collect()}
    assert folders == {"carcinoma"}
