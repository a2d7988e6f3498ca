"""Mann-Whitney, exact distribution, Benjamini-Hochberg and box statistics on known vectors."""

import itertools
import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellscope.functions.exact_mwu import exact_two_sided_p, subsets_up_to
from cellscope.operators.multitest import bh_adjust, significance_flag
from cellscope.operators.stats import boxplot_stats, mann_whitney_tests, value_ranks

VECTORS = [
    # responders, non-responders, U, method, p
    ([1, 2, 3], [4, 5, 6], 0.0, "exact", 0.1),
    ([19, 22, 16, 29, 24], [20, 11, 17, 12], 17.0, "exact", 0.1111111111),
    ([1, 4], [2, 3], 2.0, "exact", 1.0),
    (list(range(1, 9)), list(range(9, 18)), 0.0, "exact", 8.227067051e-05),
    (list(range(1, 10)), list(range(10, 19)), 0.0, "asymptotic", 4.122948021e-04),
    ([1, 2, 2, 3], [2, 3, 4, 5], 2.5, "asymptotic", 0.1366582477),
    ([5, 5, 5], [5, 5], 3.0, "asymptotic", 1.0),
]


def arms_frame(spark, groups):
    rows = []
    for gid, (yes, no) in enumerate(groups):
        rows += [(f"g{gid}", "yes", float(v)) for v in yes]
        rows += [(f"g{gid}", "no", float(v)) for v in no]
    return spark.createDataFrame(rows, "population string, arm string, percentage double")


def test_mann_whitney_vectors(spark):
    arms = arms_frame(spark, [(y, n) for y, n, *_ in VECTORS])
    tests = {r["population"]: r for r in mann_whitney_tests(value_ranks(arms, ["population"]), ["population"]).collect()}
    for gid, (_, _, u, method, p) in enumerate(VECTORS):
        row = tests[f"g{gid}"]
        assert row["u"] == pytest.approx(u)
        assert row["method"] == method
        assert row["p"] == pytest.approx(p, rel=1e-8)


def test_u_symmetry(spark):
    rng = np.random.default_rng(7)
    yes, no = rng.integers(0, 20, 40).tolist(), rng.integers(0, 20, 30).tolist()
    forward = arms_frame(spark, [(yes, no)])
    backward = arms_frame(spark, [(no, yes)])
    u1 = mann_whitney_tests(value_ranks(forward, ["population"]), ["population"]).first()["u"]
    u2 = mann_whitney_tests(value_ranks(backward, ["population"]), ["population"]).first()["u"]
    assert u1 + u2 == pytest.approx(len(yes) * len(no))


def brute_counts(m, big):
    counts = {}
    for chosen in itertools.combinations(range(m + big), m):
        u = sum(r for r in chosen) - m * (m - 1) // 2
        counts[u] = counts.get(u, 0) + 1
    return counts


@pytest.mark.parametrize("m,big", [(1, 1), (2, 3), (3, 3), (3, 5), (4, 6), (7, 8)])
def test_exact_counts_match_enumeration(m, big):
    brute = brute_counts(m, big)
    for k in range(m * big + 1):
        assert subsets_up_to(m, big, k) == sum(brute.get(j, 0) for j in range(k + 1))


def test_exact_p_needs_little_memory_for_a_huge_arm():
    n = 100_000_000
    tracemalloc.start()
    middle = exact_two_sided_p(8 * n / 2 - 1, 8, n)
    # U is close to n times the sum of 8 uniform numbers.
    low = exact_two_sided_p(float(n), 8, n)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert middle == pytest.approx(1, abs=1e-6)
    assert low == pytest.approx(2 / math.factorial(8), rel=1e-5)
    assert most < 10_000_000


def test_exact_p_large_other_arm():
    p = exact_two_sided_p(0.0, 2, 5000)
    assert p == pytest.approx(2 / math.comb(5002, 2))


def test_bh_example(spark):
    tests = spark.createDataFrame(
        [("a", 0.01), ("b", 0.04), ("c", None), ("d", 0.03), ("e", 0.5)], "population string, p double"
    )
    out = bh_adjust(tests, ["population"]).withColumn("flag", significance_flag(F.col("q")))
    got = {r["population"]: (r["q"], r["flag"]) for r in out.collect()}
    assert got["a"][0] == pytest.approx(0.04)
    assert got["b"][0] == pytest.approx(0.0533333333)
    assert got["c"] == (None, False)
    assert got["d"][0] == pytest.approx(0.0533333333)
    assert got["e"][0] == pytest.approx(0.5)
    assert [k for k, (_, flag) in got.items() if flag] == ["a"]


@pytest.mark.parametrize(
    "values,expected",
    [
        (list(range(1, 10)) + [100], (1, 3.25, 5.5, 7.75, 9)),
        ([0, 0, 0, 100], (0, 0, 0, 25, 25)),
    ],
)
def test_box_vectors(spark, values, expected):
    arms = arms_frame(spark, [(values, [])])
    row = boxplot_stats(arms).where(F.col("arm") == "yes").first()
    got = (row["whisker_low"], row["q1"], row["median"], row["q3"], row["whisker_high"])
    assert got == pytest.approx(expected)


def test_box_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.gamma(2.0, 3.0, 301), 1)
    arms = arms_frame(spark, [(values.tolist(), [])])
    row = boxplot_stats(arms).where(F.col("arm") == "yes").first()
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    iqr = q3 - q1
    high = max(values[values <= q3 + 1.5 * iqr].max(), q3)
    low = min(values[values >= q1 - 1.5 * iqr].min(), q1)
    assert (row["q1"], row["median"], row["q3"]) == pytest.approx((q1, med, q3))
    assert (row["whisker_low"], row["whisker_high"]) == pytest.approx((low, high))
