"""Load, publish and read-back jobs writing to fresh folders."""

import json
import os

import pytest
from pyspark.sql import functions as F
from cellscope import catalog
from cellscope.operators.ingest import coerce_types, csv_scan
from cellscope.plans.upsert import accepted_lines, merge_tables
from tests.fixtures import hand_sheets, hand_tables


def test_upsert_keeps_samples_unique_with_a_repeated_patient(spark):
    sheets, stored = hand_sheets(spark), hand_tables(spark)
    again = stored.patients.withColumn("patient_id", F.col("patient_id") + 1000)
    merged = merge_tables(
        stored._replace(patients=stored.patients.union(again)),
        accepted_lines(coerce_types(csv_scan(sheets.rows)), sheets.files),
        sheets.files,
    )
    assert merged.samples.count() == merged.samples.select("sample_id").distinct().count() == 9


def test_registered_json_records_hold_only_the_result(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    records = [json.loads(r["record"]) for r in catalog.json_records(spark, data).orderBy("row").collect()]
    columns = catalog.response_stats(spark, data).columns
    assert [list(r) for r in records] == [["row", *columns]] * 5
    assert [r["row"] for r in records] == [1, 2, 3, 4, 5]
