"""Uploads that come later: the sample log, re-sent files, the audit trail and handovers."""

import csv
import glob
import io
import itertools
import os

import pytest
from pyspark.sql import functions as F

from cellscope import catalog
from cellscope.operators.ingest import coerce_types, csv_scan
from cellscope.operators.quarantine import line_reasons, quarantine_load
from cellscope.operators.resent import reupload_effect
from cellscope.plans.handover import FIELDS, project_handover
from cellscope.schema import INPUT_COLUMNS
from cellscope.session import durable
from cellscope.sources.tables import SheetTables, read_sheets
from tests.conftest import data_root

VALUES = [c for c in INPUT_COLUMNS if c != "sample"]


@pytest.fixture(scope="module")
def first(spark):
    return SheetTables(*map(durable, read_sheets(spark, f"{data_root()}/sf0.001")))


@pytest.fixture(scope="module")
def resent(spark):
    return SheetTables(*map(durable, read_sheets(spark, f"{data_root()}/sf0.001", "resent_")))


def _sorted(rows):
    return sorted(map(repr, rows.collect()))


def test_effect_of_sending_files_again(first, resent):
    files = {r.file_id: r for r in first.files.unionByName(resent.files).collect()}
    newest = {}
    for f in sorted(files.values(), key=lambda f: (f.uploaded_at, f.file_id)):
        newest[f.file_name] = f.file_id
    before = line_reasons(coerce_types(csv_scan(first.rows)), first.files).where("reason IS NOT NULL").collect()
    current = F.col("file_id").isin(*newest.values())
    rows = first.rows.unionByName(resent.rows).where(current)
    after = {
        (r.file_id, r.line_no): r.reason
        for r in line_reasons(coerce_types(csv_scan(rows)), first.files.unionByName(resent.files).where(current)).collect()
    }
    want = []
    for r in before:
        file = files[r.file_id]
        new = newest[file.file_name]
        if new != r.file_id:
            reason = after.get((new, r.line_no))
            outcome = "withdrawn" if (new, r.line_no) not in after else "rejected" if reason else "mended"
            want.append((file.site, r.file_id, r.line_no, r.reason, new, outcome, reason))
    got = [tuple(r) for r in reupload_effect(first, resent).collect()]
    assert want and sorted(map(repr, got)) == sorted(map(repr, want))


def test_handed_over_files_hold_the_records_and_read_back(spark, scratch, first):
    notes = F.when(F.col("line_no") % 5 == 0, 'made up, "quoted"').when(F.col("line_no") % 5 == 1, "").otherwise(F.col("notes"))
    sheets = SheetTables(first.files, first.rows.withColumn("notes", notes))
    records = {r["sample"]: r for r in project_handover(spark, sheets, scratch).collect()}
    texts, seen = [], 0
    for path in glob.glob(f"{scratch}/v*/samples/_project=*/*.csv"):
        text = open(path, newline="", encoding="utf-8").read()
        header, rest = text.split("\n", 1)
        assert header == ",".join(FIELDS)
        texts.append(rest)
        for row in csv.DictReader(io.StringIO(text, newline="")):
            assert os.path.basename(os.path.dirname(path)) == f"_project={row['project']}" == f"_project={records[row['sample']].project}"
            seen += 1
    assert seen == len(records) > 0
    # Records may hold line breaks, so both sides are compared line by line.
    written = "".join(texts).removesuffix("\n").split("\n")
    assert sorted(written) == sorted("\n".join(r.record for r in records.values()).split("\n"))


def test_jobs_over_a_folder_run(spark):
    folder = f"{data_root()}/sf0.001"
    assert catalog.load_later_uploads(spark, folder).columns == ["sample", "change"]
    assert catalog.site_reupload_effect(spark, folder).count() > 0
