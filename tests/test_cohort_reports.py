"""Cohort attrition, treatments, changes over time, and faults in sheets, worked out by hand."""

import pytest
from pyspark.sql import functions as F

from cellscope.operators import cohorts, followup, stats
from cellscope.operators.ingest import build_tables, coerce_types, csv_scan
from cellscope.operators.sheet_faults import sample_quality_trend
from cellscope.plans.corrections import write_correction_lists
from cellscope.sources.tables import TrialTables
from tests.fixtures import HEADER, csv_lines, hand_tables, sheet_tables

# Made-up lines: stray white space in three labels, one all-zero sample, one untreated patient.
STRAY = """\
p1,u1,melanoma,60,M,miraclib,yes,s01,PBMC,0,10,20,30,20,20
p1,u1,melanoma ,60,M,miraclib,yes,s02,PBMC,7,10,20,30,20,20
p1,u2,melanoma,55,M,miraclib\t,no,s03,PBMC,0,10,20,30,20,20
p1,u3,melanoma,55,M,none,no,s04,PBMC,0,10,20,30,20,20
p1,u4,melanoma,55,M,Miraclib,unknown,s05,PBMC,0,10,20,30,20,20
p2,u1,MELANOMA,55,M,miraclib,No,s06,pbmc,0,0,0,0,0,0
p2,u2,melanoma,55,M,miraclib,no,s07, PBMC,0,10,20,30,20,20"""


def _tables(spark, text):
    lines = [(1, i + 2, 0, fields) for i, fields in enumerate(csv_lines(text))]
    sheets = sheet_tables(spark, [(1, "s/p/f.csv", HEADER, 0)], lines)
    return build_tables(coerce_types(csv_scan(sheets.rows)), sheets.files).as_trial_tables()


def test_attrition_counts_each_rule(spark):
    tables = _tables(spark, STRAY)
    assert [tuple(r) for r in cohorts.cohort_attrition(tables).orderBy("step_no").collect()] == [
        (1, "all", 7, 6, 0, 0),
        (2, "condition", 6, 6, 1, 1),
        (3, "treatment", 4, 4, 2, 1),
        (4, "sample_type", 3, 3, 1, 1),
        (5, "response", 2, 2, 1, 0),
        (6, "percentage", 1, 1, 1, 0),
    ]
    nothing = tables._replace(samples=tables.samples.limit(0))
    assert [tuple(r)[2:] for r in cohorts.cohort_attrition(nothing).collect()] == [(0, 0, 0, 0)] * 6


def test_treatments_are_compared_apart(spark):
    tables = hand_tables(spark)
    rows = stats.response_comparison(cohorts.treatment_cohort_rows(tables), ["treatment"]).collect()
    sizes = {(r.treatment, r.n_responders, r.n_non_responders) for r in rows}
    assert len(rows) == 10 and sizes == {("miraclib", 3, 3), ("phauximab", 1, 0)}
    alone = {r.population: r.p_value for r in stats.response_comparison(cohorts.response_cohort_rows(tables)).collect()}
    assert {r.population: r.p_value for r in rows if r.treatment == "miraclib"} == alone


# Made-up visits: u1 has two baselines, u3 has none, u4 changes arm after its baseline.
VISITS = """\
p1,u1,melanoma,60,M,miraclib,yes,s01,PBMC,0,10,20,30,20,20
p1,u1,melanoma,60,M,miraclib,yes,s02,PBMC,0,20,10,30,20,20
p1,u1,melanoma,60,M,miraclib,yes,s03,PBMC,7,25,5,30,20,20
p1,u2,melanoma,60,M,miraclib,no,s04,PBMC,0,10,20,30,20,20
p1,u2,melanoma,60,M,miraclib,no,s05,PBMC,7,8,22,30,20,20
p1,u3,melanoma,60,M,miraclib,no,s06,PBMC,7,90,2,3,2,3
p2,u4,melanoma,60,M,miraclib,no,s07,PBMC,0,10,20,30,20,20
p2,u4,melanoma,60,M,miraclib,yes,s08,PBMC,14,11,19,30,20,20"""


def test_changes_are_taken_from_the_patients_own_baseline(spark):
    rows = followup.response_change_from_baseline(cohorts.response_cohort_rows(_tables(spark, VISITS))).collect()
    found = {(r.time_from_treatment_start, r.population): r for r in rows}
    assert len(rows) == 10
    week = found[7, "b_cell"]
    assert (week.responders_mean_change, week.non_responders_mean_change) == (10.0, -2.0)
    assert (week.n_responders, week.n_non_responders, week.mannwhitney_u, week.p_value) == (1, 1, 1.0, 1.0)
    later = found[14, "b_cell"]
    assert (later.responders_median_change, later.n_responders, later.n_non_responders) == (1.0, 1, 0)
    assert later.p_value is None and later.non_responders_mean_change is None and later.significant_0_05 is False


def _faulty_sheets(spark):
    """Made-up uploads with one fault of each kind, one line delivered twice."""
    good = csv_lines("p1,u1,melanoma,60,M,miraclib,yes,s01,PBMC,0,1,2,3,4,5")[0]
    no_sex = HEADER.replace(",sex,", ", sex,")
    lines = [
        (1, 2, 0, good),
        (1, 3, 0, good | {"sample": "s02", "b_cell": "n.d.", "monocyte": "NA"}),
        (1, 3, 1, good | {"sample": "s02", "b_cell": "n.d.", "monocyte": "NA"}),
        (1, 4, 0, good | {"sample": "s03", "age": 'about "60",\n maybe'}),
        (1, 5, 0, good | {"sample": "s04"}),
        (2, 2, 31, good | {"sample": "s04", "b_cell": " 7 ", "response": ""}),
        (2, 3, 31, good),
        (3, 2, 31, good | {"sex": None}),
    ]
    files = [(1, "a/p/1.csv", HEADER, 0), (2, "b /p/2.csv", HEADER, 31), (3, "b /p/3.csv", no_sex, 31)]
    return sheet_tables(spark, files, lines)


def test_sites_get_the_cells_to_correct(spark, scratch):
    found = write_correction_lists(spark, _faulty_sheets(spark), scratch).orderBy("file_id", "line_no", "column_name")
    assert [tuple(r) for r in found.collect()] == [
        ("a", 1, 3, "b_cell", "non_numeric", "n.d."),
        ("a", 1, 3, "monocyte", "missing_value", None),
        ("a", 1, 4, "age", "non_numeric", 'about "60",\n maybe'),
        ("a", 1, 5, "b_cell", "conflicting_value", "1"),
        ("a", 1, 5, "response", "conflicting_value", "yes"),
        ("b ", 2, 2, "b_cell", "conflicting_value", " 7 "),
        ("b ", 2, 2, "response", "conflicting_value", None),
        ("b ", 3, 1, "sex", "missing_column", None),
    ]


def test_rejected_shares_per_site_and_month(spark):
    sheets = _faulty_sheets(spark)
    rows = sample_quality_trend(coerce_types(csv_scan(sheets.rows)), sheets.files).collect()
    found = {(r.site, r.upload_month, r.reason): (r.n_lines, r.n_quarantined) for r in rows}
    assert found == {
        ("a", "2025-01", "missing_column"): (4, 0), ("a", "2025-01", "missing_value"): (4, 1),
        ("a", "2025-01", "non_numeric"): (4, 1), ("a", "2025-01", "conflicting_sample"): (4, 1),
        ("b ", "2025-02", "missing_column"): (3, 1), ("b ", "2025-02", "missing_value"): (3, 0),
        ("b ", "2025-02", "non_numeric"): (3, 0), ("b ", "2025-02", "conflicting_sample"): (3, 1),
    }
    assert all(r.share == pytest.approx(r.n_quarantined / r.n_lines) for r in rows)


def test_subject_counts_are_exact_where_small_and_close_elsewhere(spark):
    """Made-up cohorts: one project has 30 subjects, one 3,000, each with two samples."""
    sizes = {1: 30, 2: 3000}
    subjects = [(project * 10_000 + i, project) for project, n in sizes.items() for i in range(n)]
    patients = spark.createDataFrame(
        [(i, project, f"s{i}", 50, "F") for i, project in subjects],
        "patient_id long, project_id long, subject_code string, age long, sex string",
    )
    samples = spark.createDataFrame(
        [(f"{i}-{n}", i, "melanoma", "miraclib", "yes", "PBMC", 0) for i, _ in subjects for n in range(2)],
        "sample_id string, patient_id long, condition string, treatment string, response string, sample_type string, "
        "time_from_treatment_start long",
    )
    counts = samples.selectExpr("1L cell_count_id", "sample_id", "'b_cell' population", "1L count")
    projects = spark.createDataFrame([(1, "p1"), (2, "p2")], "project_id long, project_code string")
    got = {r.project: r.n_subjects for r in cohorts.approx_subject_counts(TrialTables(projects, patients, samples, counts)).collect()}
    assert got["p1"] == 30
    assert abs(got["p2"] - 3000) < 150
