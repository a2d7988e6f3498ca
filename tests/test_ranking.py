"""Distributed numbering and running totals against a direct computation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellscope.operators.ranking import dense_ids, number_rows, running_counts, running_totals


def test_running_totals_with_hot_group(spark):
    rng = np.random.default_rng(11)
    # One group holds most rows, so it spans several slices.
    groups = np.where(rng.random(3000) < 0.7, "hot", rng.choice(["a", "b", "c"], 3000))
    frame = pd.DataFrame({"g": groups, "v": rng.permutation(3000).astype(float), "w": rng.integers(0, 5, 3000)})
    df = spark.createDataFrame(frame)
    out = running_totals(df, ["g"], ["v"], {"cum": "w"}, num_slices=7, with_group_totals=True).toPandas()
    expected = frame.sort_values(["g", "v"]).assign(cum=lambda d: d.groupby("g")["w"].cumsum())
    merged = out.merge(expected, on=["g", "v"], suffixes=("", "_x"))
    assert len(merged) == len(frame)
    assert (merged["cum"] == merged["cum_x"]).all()
    totals = frame.groupby("g")["w"].sum()
    assert (merged["cum_total"] == merged["g"].map(totals)).all()


def test_number_rows_is_dense_and_ordered(spark):
    keys = [f"k{i:05d}" for i in np.random.default_rng(5).permutation(2000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = number_rows(df, ["k"], "n", num_slices=5).orderBy("n").collect()
    assert [r["n"] for r in rows] == list(range(1, 2001))
    assert [r["k"] for r in rows] == sorted(keys)


def test_dense_ids_law(spark):
    values = ["b", "a", "c", "a", "b", "é", "B", " a"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    ids = {r["s"]: r["id"] for r in dense_ids(df, ["s"], "id").collect()}
    distinct = sorted(set(values), key=lambda s: s.encode("utf-8"))
    assert ids == {v: i + 1 for i, v in enumerate(distinct)}


def test_result_does_not_depend_on_slices(spark):
    df = spark.range(500).select((F.col("id") % 37).alias("g"), F.col("id").cast("double").alias("v"), F.lit(1).alias("w"))
    a = running_totals(df, ["g"], ["v"], {"c": "w"}, num_slices=3).orderBy("g", "v").collect()
    b = running_totals(df, ["g"], ["v"], {"c": "w"}, num_slices=11).orderBy("g", "v").collect()
    assert a == b


@pytest.mark.parametrize("batch_rows", [10_000, 3])
def test_running_counts_shuffle_once(spark, batch_rows):
    """A hot value, a hot group and groups with NULL keys, in batches that cut through ties."""
    draw = np.random.default_rng(2)
    rows = [
        (str(draw.choice(["a", "b", "c"], p=[0.8, 0.1, 0.1])), [None, 1][i % 2], float(draw.choice([0, 0, *range(40)])), i % 2, 1)
        for i in range(1500)
    ]
    df = spark.createDataFrame(rows, "g string, h int, v double, c1 int, c2 int").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        out = running_counts(df, ["g", "h"], "v", ["c1", "c2"], num_slices=6)
        got = {(r.g, r.h, r.v): tuple(r)[3:] for r in out.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {}
    for g, h, v, *_ in rows:
        own = [r for r in rows if r[:2] == (g, h)]
        sums = lambda chosen: [sum(r[3] for r in chosen), sum(r[4] for r in chosen)]
        want[g, h, v] = tuple(sums([r for r in own if r[2] == v]) + sums([r for r in own if r[2] <= v]) + sums(own))
    assert got == want
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
