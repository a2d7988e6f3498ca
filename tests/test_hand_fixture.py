"""The whole analysis on a hand-made nine-sample sheet with known answers."""

import pytest
from pyspark.sql import functions as F
from cellscope.operators import cohorts as co
from cellscope.operators import frequencies as fq
from cellscope.operators import stats as st
from tests.fixtures import hand_tables


@pytest.fixture(scope="module")
def tables(spark):
    return hand_tables(spark)


def test_table_sizes(tables):
    assert tables.projects.count() == 2
    assert tables.patients.count() == 8
    assert tables.samples.count() == 9
    assert tables.counts.count() == 45


def test_all_zero_sample_has_null_percentages(tables):
    rows = fq.relative_frequency(tables).where(F.col("sample") == "s09").collect()
    assert len(rows) == 5
    assert all(r["total_count"] == 0 and r["percentage"] is None for r in rows)


def test_percentages_sum_to_100(tables):
    sums = (
        fq.relative_frequency(tables)
        .where(F.col("total_count") > 0)
        .groupBy("sample")
        .agg(F.sum("percentage").alias("s"))
        .collect()
    )
    assert all(abs(r["s"] - 100.0) < 1e-9 for r in sums)


def test_avg_b_cell(tables):
    assert co.avg_b_cell(tables).first()["avg_b_cell"] == pytest.approx(190.0)


EXPECTED = {
    # population: (mean yes, mean no, median yes, median no, U, p, q)
    "b_cell": (11, 21, 11, 21, 0.0, 0.1, 0.25),
    "cd8_t_cell": (19, 20, 19, 21, 3.0, 0.7, 1.0),
    "cd4_t_cell": (41, 31, 41, 31, 9.0, 0.1, 0.25),
    "nk_cell": (10, 10, 10, 10, 4.5, 1.0, 1.0),
    "monocyte": (19, 18, 19, 19, 4.5, 1.0, 1.0),
}


def test_response_stats(tables):
    rows = st.response_comparison(co.response_cohort_rows(tables)).collect()
    assert [r["population"] for r in rows] == list(EXPECTED)
    for r in rows:
        my, mn, medy, medn, u, p, q = EXPECTED[r["population"]]
        assert r["n_responders"] == 3 and r["n_non_responders"] == 3
        assert r["responders_mean_pct"] == pytest.approx(my, abs=0.5)
        assert r["non_responders_mean_pct"] == pytest.approx(mn, abs=0.5)
        assert r["responders_median_pct"] == pytest.approx(medy, abs=0.5)
        assert r["non_responders_median_pct"] == pytest.approx(medn, abs=0.5)
        assert r["mannwhitney_u"] == pytest.approx(u)
        assert r["p_value"] == pytest.approx(p, abs=1e-9)
        assert r["p_adjusted_bh"] == pytest.approx(q, abs=1e-9)
        assert r["significant_0_05"] is False
