"""Scanning, typing, deduplication and quarantine on messy made-up sheets."""

from pyspark.sql import functions as F

from cellscope.operators import ingest as ig
from cellscope.operators import quality as ql
from cellscope.operators.quarantine import line_reasons, quarantine_load
from cellscope.schema import INPUT_COLUMNS
from tests.fixtures import HEADER, sheet_tables


def line(**overrides):
    base = dict(
        project="p1", subject="u1", condition="melanoma", age="60", sex="M", treatment="miraclib",
        response="yes", sample="s1", sample_type="PBMC", time_from_treatment_start="0",
        b_cell="1", cd8_t_cell="2", cd4_t_cell="3", nk_cell="4", monocyte="5",
    )
    base.update(overrides)
    return base


REORDERED = ",".join(reversed(INPUT_COLUMNS)) + ",notes"
NO_SEX = ",".join(c for c in INPUT_COLUMNS if c != "sex").replace("age", " age")


def messy(spark):
    files = [(1, "a/p1/f1.csv", HEADER, 0), (2, "a/p1/f2.csv", REORDERED, 1), (3, "a/p1/f3.csv", NO_SEX, 2),
             (4, "a/p1/f1.csv", HEADER, 5)]
    lines = [
        (1, 2, 0, line(sample="s1")),
        (1, 2, 3, line(sample="s1")),  # delivered twice
        (1, 3, 0, line(sample="s2", age="61.0", b_cell="7.9", cd8_t_cell=" -3 ")),
        (1, 4, 0, line(sample="s3", b_cell="n.d.", age="NA", sex="None", response="nan")),
        (1, 5, 0, line(sample="s4", project=None)),
        (2, 2, 1, line(sample="s5", treatment="none", response=" yes", notes="free text")),
        (2, 3, 1, line(sample="s6", time_from_treatment_start="day 7")),
        (2, 4, 1, line(sample="s7", b_cell="10")),
        (2, 5, 1, line(sample="s7", b_cell="11")),  # conflicting repeat
        (3, 2, 2, line(sample="s8", sex=None)),
        (3, 3, 2, line(sample="s9")),
        (1, 6, 0, line(sample="s10", subject="u9", age="about 60")),
        (4, 2, 5, line(sample="s1")),  # re-upload of file 1, identical
    ]
    return sheet_tables(spark, files, lines)


def test_scan_dedupes_copies_and_nulls_tokens(spark):
    scanned = ig.csv_scan(messy(spark).rows)
    assert scanned.count() == 12
    s3 = scanned.where(F.col("sample") == "s3").first()
    assert s3["age"] is None and s3["sex"] is None and s3["response"] is None and s3["b_cell"] == "n.d."
    s5 = scanned.where(F.col("sample") == "s5").first()
    assert s5["treatment"] == "none" and s5["response"] == " yes"


def test_coerce_truncates_and_flags(spark):
    typed = {r["sample"]: r for r in ig.coerce_types(ig.csv_scan(messy(spark).rows)).collect()}
    assert typed["s2"]["age"] == 61 and typed["s2"]["b_cell"] == 7 and typed["s2"]["cd8_t_cell"] == -3
    assert typed["s2"]["bad"] is False
    assert typed["s3"]["b_cell"] is None and typed["s3"]["bad"] is True
    assert typed["s6"]["time_from_treatment_start"] is None and typed["s6"]["bad"] is True


def test_required_columns_compare_exactly(spark):
    missing = {(r["file_id"], r["column_name"]) for r in ig.required_columns(messy(spark).files).collect()}
    assert missing == {(3, "sex"), (3, "age")}


def test_quarantine_reasons(spark):
    sheets = messy(spark)
    lines = ig.coerce_types(ig.csv_scan(sheets.rows))
    reasons = {(r["file_id"], r["line_no"]): r["reason"] for r in line_reasons(lines, sheets.files).collect()}
    assert reasons[(3, 2)] == "missing_column"
    assert reasons[(1, 5)] == "missing_value"
    # A count or time that is not a number is NULL once typed, so it is a missing value.
    assert reasons[(1, 4)] == "missing_value"
    assert reasons[(2, 3)] == "missing_value"
    assert reasons[(1, 6)] == "non_numeric"
    assert reasons[(2, 4)] == reasons[(2, 5)] == "conflicting_sample"
    assert reasons[(1, 2)] is None and reasons[(4, 2)] is None  # identical repeat passes
    result = quarantine_load(lines, sheets.files)
    counts = result.tables.counts
    assert counts.where(F.col("sample_id") == "s1").count() == 5  # taken once
    built = result.tables.as_trial_tables()
    assert ql.check_unique(built).count() == 0
    assert ql.check_foreign_keys(built).count() == 0
    assert ql.check_domain(built.counts).count() == 0


def test_dedupe_first_keeps_file_order(spark):
    sheets = messy(spark)
    lines = ig.coerce_types(ig.csv_scan(sheets.rows))
    first = {r["sample"]: (r["file_id"], r["line_no"]) for r in ig.dedupe_first(lines, sheets.files).collect()}
    assert first["s1"] == (1, 2) and first["s7"] == (2, 4)


def test_sample_and_patient_conflicts(spark):
    sheets = messy(spark)
    lines = ig.coerce_types(ig.csv_scan(sheets.rows))
    conflicts = {r["sample"]: (r["n_lines"], r["n_versions"], r["identical"]) for r in ql.sample_conflicts(lines).collect()}
    assert conflicts == {"s1": (2, 1, True), "s7": (2, 2, False)}
    patients = ql.patient_conflicts(lines, sheets.files).collect()
    assert len(patients) == 1
    row = patients[0]
    assert (row["project"], row["subject"], row["kept_age"], row["kept_sex"]) == ("p1", "u1", 60, "M")


def test_cell_count_ids_follow_sample_population_file_order(spark):
    sheets = messy(spark)
    lines = ig.coerce_types(ig.csv_scan(sheets.rows))
    rows = ig.load_cell_counts(lines, sheets.files).orderBy("cell_count_id").collect()
    assert [r["cell_count_id"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["sample_id"], r["population"]) for r in rows]
    assert keys == sorted(keys)
