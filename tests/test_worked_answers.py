"""Cohort and statistics tables of the hand-made sheet, worked out by hand."""

import csv
import glob
import io

import pytest
from pyspark.sql import functions as F

from cellscope.operators import cohorts, frequencies, ingest, quality, quarantine, stats
from cellscope.plans.upsert import incremental_upsert, stored_vs_sheet_drift
from cellscope.plans.view import results_view_table
from tests.fixtures import HAND_SHEET, HEADER, csv_lines, hand_tables, sheet_tables


@pytest.fixture(scope="module")
def tables(spark):
    return hand_tables(spark)


@pytest.fixture(scope="module")
def arms(tables):
    return cohorts.response_arms(cohorts.response_cohort_rows(tables)).cache()


@pytest.fixture(scope="module")
def comparison(tables):
    return stats.response_comparison(cohorts.response_cohort_rows(tables)).cache()


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_sample_totals(tables):
    totals = {r.sample: r.total_count for r in frequencies.sample_totals(frequencies.analysis_frame(tables)).collect()}
    assert totals == {"s07": 1000, "s08": 500, "s09": 0} | {f"s0{i}": 1000 for i in range(1, 7)}


def test_labels_fold_case_only(spark):
    frame = spark.createDataFrame([("MÉLANOME ", "Miraclib\t", "Yes", "Male", "pbmc ")], "condition string, treatment string, response string, sex string, sample_type string")
    assert rows(cohorts.fold_labels(frame)) == [("mélanome ", "miraclib\t", "yes", "male", "PBMC ")]


def test_male_responders_of_any_treatment(tables):
    found = cohorts.male_responder_cohort(tables).drop("cell_count_id")
    assert rows(found) == [("s01", "miraclib", 100), ("s03", "Miraclib", 120), ("s07", "phauximab", 350)]


def test_arm_summary_and_box(arms):
    ranks = stats.value_ranks(arms, ["population"])
    summary = {(r.population, r.arm): (r.n, r.mean_pct, r.median_pct) for r in stats.arm_summary(ranks, ["population"]).collect()}
    assert summary["b_cell", "yes"] == pytest.approx((3, 11.0, 11.0))
    assert summary["monocyte", "no"] == pytest.approx((3, 18.0, 19.0))
    for boxes in (stats.boxplot_stats(arms), stats.approx_boxplot_stats(arms)):
        box = {(r.population, r.arm): tuple(r)[2:] for r in boxes.collect()}
        assert len(box) == 10
        assert box["nk_cell", "yes"] == pytest.approx((3, 10, 10, 10, 10, 10))
    exact = {(r.population, r.arm): tuple(r)[2:] for r in stats.boxplot_stats(arms).collect()}
    # Monocytes of non-responders are 14, 19 and 21 per cent: quartiles 16.5 and 20.
    assert exact["monocyte", "no"] == pytest.approx((3, 14, 16.5, 19, 20, 21))


def test_approximate_box_keeps_outliers_outside(spark):
    values = [*range(1, 100), 1000]
    arms = spark.createDataFrame([("p", "yes", float(v)) for v in values], "population string, arm string, percentage double")
    assert rows(stats.approx_boxplot_stats(arms)) == [("p", "yes", 100, 1.0, 25.0, 50.0, 75.0, 99.0)]


def test_tests_of_the_hand_sheet(arms):
    found = stats.mann_whitney_tests(stats.value_ranks(arms, ["population"]), ["population"])
    got = {r.population: (r.u, r.method, r.p) for r in found.collect()}
    assert got["b_cell"] == (0.0, "exact", pytest.approx(0.1))
    assert got["cd4_t_cell"] == (9.0, "exact", pytest.approx(0.1))
    # All values are equal, so there is nothing to tell apart.
    assert got["nk_cell"] == (4.5, "asymptotic", 1.0)


def test_file_validation(spark):
    lines = csv_lines(HAND_SHEET)
    short = HEADER.replace(",sex", "")
    files = [(1, "s/p/a.csv", HEADER, 0), (2, "s/p/a.csv", HEADER, 3), (3, "s/p/b.csv", short, 0), (4, "s/p/c.csv", HEADER, 1)]
    bad = [(1, 2, lines[0]), (1, 2, lines[0]), (1, 3, lines[1] | {"b_cell": ""}), (2, 2, lines[0]), (3, 2, lines[2]), (1, 4, lines[3] | {"age": "old"})]
    sheets = sheet_tables(spark, files, [(f, n, 0, fields) for f, n, fields in bad])
    typed = ingest.coerce_types(ingest.csv_scan(sheets.rows))
    reasons = quarantine.line_reasons(typed, sheets.files).where(F.col("reason").isNotNull())
    assert rows(quality.file_validation(sheets.files, sheets.rows, reasons)) == [
        (1, "s/p/a.csv", 3, 0, 2, False, True),
        (2, "s/p/a.csv", 1, 0, 0, True, True),
        (3, "s/p/b.csv", 1, 1, 0, False, False),
        (4, "s/p/c.csv", 0, 0, 0, False, True),
    ]


def test_drift_lists_only_changed_fields(spark, tables, scratch):
    lines = csv_lines(HAND_SHEET)
    lines[0] = lines[0] | {"b_cell": "101", "response": "no"}
    lines[3] = lines[3] | {"sample": "new"}
    sheets = sheet_tables(spark, [(1, "s/p/f.csv", HEADER, 0)], [(1, i + 2, 0, f) for i, f in enumerate(lines)])
    typed = ingest.coerce_types(ingest.csv_scan(sheets.rows))
    drift = stored_vs_sheet_drift(tables, typed, sheets.files)
    assert rows(drift) == [("s01", "b_cell", "100", "101"), ("s01", "response", "yes", "no")]
    merged = {r.sample_id: (r.source, r.b_cell) for r in incremental_upsert(spark, tables, typed, sheets.files, scratch).collect()}
    assert merged["s01"] == ("sheet", 101) and merged["new"] == ("sheet", 200) and merged["s04"] == ("stored", 200)
    assert len(merged) == 10


def test_comparison_within_projects_and_over_time(spark):
    """Each part is compared as if it were alone; the correction covers all of them."""
    made_up = []
    for part in range(2):
        for i in range(6):
            made_up.append((f"p{part}", 7 * part, "b_cell", ["yes", "no"][i % 2], float(i * (part + 1) % 7), i))
    schema = "project string, time_from_treatment_start long, population string, response string, percentage double, cell_count_id long"
    frame = spark.createDataFrame(made_up, schema)
    for split in ("project", "time_from_treatment_start"):
        got = stats.response_comparison(frame, [split], ["b_cell"]).collect()
        alone = [
            stats.response_comparison(frame.where(F.col(split) == row[split]), (), ["b_cell"]).first() for row in got
        ]
        assert [(r.mannwhitney_u, r.p_value, r.responders_median_pct) for r in got] == [
            (r.mannwhitney_u, r.p_value, r.responders_median_pct) for r in alone
        ]
        low, high = sorted(r.p_value for r in got)
        assert sorted(r.p_adjusted_bh for r in got) == pytest.approx([min(2 * low, high), high])
