"""Loads keep whole tables small and shuffle whole lines as seldom as they can."""

import os

from pyspark.sql import functions as F

from cellscope.catalog import patient_conflicts
from cellscope.operators.ingest import coerce_types, csv_scan, load_cell_counts, scan_as_delivered
from cellscope.operators.quality import patient_conflicts as conflicts_of
from cellscope.operators.quarantine import quarantine_load
from cellscope.operators.ranking import number_rows
from cellscope.schema import POPULATIONS
from cellscope.session import saved, shared_dir, tasks_for
from cellscope.sources.tables import read_sheets
from tests.conftest import data_root


def _bytes_under(folder):
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)


def _sheets(spark):
    sheets = read_sheets(spark, f"{data_root()}/sf0.001")
    return coerce_types(csv_scan(sheets.rows)), sheets.files


def test_saved_rows_are_compressed(spark):
    rows = spark.range(50_000).select("id", F.lit("melanoma, miraclib, PBMC").alias("label"))
    before = _bytes_under(shared_dir(spark))
    kept = saved(rows)
    assert _bytes_under(shared_dir(spark)) - before < 50_000 * 24
    assert kept.count() == 50_000 and kept.columns == rows.columns


def test_loaded_samples_come_from_one_line_each(spark):
    result = quarantine_load(*_sheets(spark))
    first = {r["sample"]: (r["file_id"], r["line_no"]) for r in result.first.collect()}
    assert len(first) == result.first.count() == result.tables.samples.count()
    assert result.accepted.select("sample").distinct().count() == len(first)
    assert result.tables.counts.count() == len(POPULATIONS) * len(first)


def test_counts_of_repeated_samples_are_numbered_by_population_then_line(spark):
    # Made up for the test: sample b is on two lines.
    lines = spark.createDataFrame(
        [(1, 2, "b", 1), (1, 3, "a", 2), (2, 2, "b", 3)], "file_id long, line_no long, sample string, n long"
    ).select("file_id", "line_no", "sample", *[F.col("n").alias(p) for p in POPULATIONS])
    files = spark.sql("SELECT id AS file_id, timestamp'2025-01-01' AS uploaded_at FROM range(1, 3)")
    rows = load_cell_counts(lines, files).orderBy("cell_count_id").collect()
    names = sorted(POPULATIONS)
    expected = [("a", p, 2) for p in names] + [("b", p, n) for p in names for n in (1, 3)]
    assert [tuple(r) for r in rows] == [(i, *row) for i, row in enumerate(expected, 1)]


def _exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_lines_delivered_twice_count_once_in_a_load(spark):
    sheets = read_sheets(spark, f"{data_root()}/sf0.001")
    delivered = saved(coerce_types(scan_as_delivered(sheets.rows.unionByName(sheets.rows))))
    once, twice = quarantine_load(*_sheets(spark)), quarantine_load(delivered, sheets.files)
    for a, b in zip([once.quarantine, once.first, *once.tables], [twice.quarantine, twice.first, *twice.tables]):
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert once.accepted.count() == twice.accepted.count()


def test_numbering_sorted_rows_moves_none_of_them(spark):
    assert _exchanges(number_rows(spark.range(5000), ["id"], "n")) == 0


def test_tasks_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr("cellscope.session.LINES_PER_TASK", 100)
    assert tasks_for(spark.range(5001)) == 51
    assert tasks_for(spark.range(5)) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_patients_are_compared_without_sorting_lines_by_their_key(spark):
    sheets = read_sheets(spark, f"{data_root()}/sf0.001")
    plan = patient_conflicts(spark, f"{data_root()}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Expand" not in plan
    found = patient_conflicts(spark, f"{data_root()}/sf0.001").collect()
    assert sorted(map(str, found)) == sorted(map(str, conflicts_of(coerce_types(csv_scan(sheets.rows)), sheets.files).collect()))
