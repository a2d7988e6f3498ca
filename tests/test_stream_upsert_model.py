"""Streaming ingest with restart, incremental merge reruns, and the response model."""

import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellscope.operators import ingest as ig
from cellscope.operators.cohorts import response_cohort_rows
from cellscope.operators.frequencies import relative_frequency
from cellscope.operators.model import holdout_accuracy, response_signature_model
from cellscope.operators.quarantine import quarantine_load
from cellscope.operators.stats import response_comparison
from cellscope.plans.upsert import merge_tables, accepted_lines, incremental_upsert
from cellscope.schema import SHEET_ROWS_SCHEMA
from cellscope.sources.tables import TrialTables
from cellscope.streaming.sheet_stream import SheetStream
from tests.conftest import data_root


def _rows_of(spark, folder):
    return spark.read.schema(SHEET_ROWS_SCHEMA).parquet(f"{folder}/sheet_rows.parquet")


def test_stream_restart_matches_batch(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    rows = _rows_of(spark, folder)
    landing = f"{scratch}/landing"
    # Deliver the lines in three arrival-ordered drops; the last repeats a few lines.
    ordered = rows.withColumn("_part", F.ntile(3).over(Window.orderBy("received_at", "file_id", "line_no")))
    for part in (1, 2):
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{landing}/drop={part}")
    stream = SheetStream(spark, f"{landing}/*", f"{folder}/sheet_files.parquet", f"{scratch}/store", f"{scratch}/ck")
    stream.run_available()
    # Restart the same query with one more drop that also re-delivers earlier lines.
    third = ordered.where(F.col("_part") == 3).drop("_part").unionByName(rows.limit(20))
    third.coalesce(1).write.parquet(f"{landing}/drop=3")
    restarted = SheetStream(spark, f"{landing}/*", f"{folder}/sheet_files.parquet", f"{scratch}/store", f"{scratch}/ck")
    restarted.run_available()
    lines = ig.coerce_types(ig.csv_scan(rows))
    files = spark.read.parquet(f"{folder}/sheet_files.parquet")
    batch = quarantine_load(lines, files)
    got = sorted(tuple(r) for r in restarted.read("quarantine").collect())
    want = sorted(tuple(r) for r in batch.quarantine.collect())
    assert got == want
    assert restarted.lines().count() == rows.dropDuplicates(["file_id", "line_no"]).count()
    for name, table in zip(("projects", "patients", "samples", "cell_counts"), batch.tables):
        assert sorted(map(repr, restarted.read(name).collect())) == sorted(map(repr, table.collect()))
    loaded = batch.tables.as_trial_tables()
    shares = {(r.sample, r.population): r.percentage for r in relative_frequency(loaded).collect()}
    assert {(r.sample, r.population): r.percentage for r in restarted.read("relative_frequency").collect()} == shares
    columns = ["population", "mannwhitney_u", "n_responders", "n_non_responders", "significant_0_05"]
    compared = response_comparison(response_cohort_rows(loaded)).select(*columns).collect()
    assert sorted(restarted.read("response_stats").select(*columns).collect()) == sorted(compared)


def test_a_batch_only_adds_its_own_lines(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    stream = SheetStream(spark, "", f"{folder}/sheet_files.parquet", f"{scratch}/store", f"{scratch}/ck")
    first, second = (_rows_of(spark, folder).where(f"file_id % 2 = {i}") for i in (0, 1))
    stream.append_batch(first, 0)
    before = set(os.listdir(stream.lines_path))
    stream.append_batch(second, 1)
    stream.append_batch(second, 1)  # a replay after a restart
    added = [f"{stream.lines_path}/{f}" for f in set(os.listdir(stream.lines_path)) - before if f.endswith(".parquet")]
    assert spark.read.parquet(*added).where("file_id % 2 = 0").isEmpty()
    assert stream.lines().count() == _rows_of(spark, folder).dropDuplicates(["file_id", "line_no"]).count()


def test_upsert_rerun_changes_nothing(spark):
    folder = os.path.join(data_root(), "sf0.001")
    prefix = f"{folder}/trial_"
    stored = TrialTables(*[spark.read.parquet(prefix + n + ".parquet") for n in ("projects", "patients", "samples", "counts")])
    rows = _rows_of(spark, folder)
    files = spark.read.parquet(f"{folder}/sheet_files.parquet")
    lines = ig.coerce_types(ig.csv_scan(rows))
    accepted = accepted_lines(lines, files)
    once = merge_tables(stored, accepted, files)
    once = TrialTables(*[t.cache() for t in once])
    twice = merge_tables(once, accepted, files)
    for a, b in zip(once, twice):
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    wide = incremental_upsert(spark, stored, lines, files)
    n_stored = stored.samples.select("sample_id").distinct()
    n_sheet = ig.dedupe_first(accepted, files).select(F.col("sample").alias("sample_id"))
    assert wide.count() == n_stored.unionByName(n_sheet).distinct().count()
    assert wide.select("sample_id").distinct().count() == wide.count()


def test_model_learns_planted_signal(spark):
    # Made-up cohort: responders carry a higher cd4_t_cell share.
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):
        response = "yes" if i % 2 == 0 else "no"
        shares = rng.dirichlet([10, 25, 30, 15, 20]) * 100
        if response == "yes":
            shares[2] += 8
        for pop, value in zip(["b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte"], shares):
            rows.append(("p1", f"u{i:04d}", f"smp{i:04d}", response, pop, float(value)))
    columns = "project string, subject string, sample string, response string, population string, percentage double"
    cohort = spark.createDataFrame(rows, columns)
    scored = response_signature_model(cohort)
    assert scored.count() == 600
    result = holdout_accuracy(scored).first()
    assert result["n_test"] > 50
    assert result["accuracy"] > 0.75
