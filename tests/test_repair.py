"""Repairing stored tables and finding copied counts, on made-up rows."""

from cellscope.operators.quality import check_domain, check_foreign_keys, check_unique
from cellscope.operators.repair import copied_counts
from cellscope.plans.repair import repair_stored_tables
from cellscope.schema import COUNTS_SCHEMA, PATIENTS_SCHEMA, POPULATIONS, PROJECTS_SCHEMA, SAMPLES_SCHEMA
from cellscope.sources.store import latest_version
from cellscope.sources.tables import TrialTables, read_built_tables


def _sample(name, patient):
    return (name, patient, "melanoma", "miraclib", "yes", "PBMC", 0)


def test_repaired_tables_pass_every_check(spark, scratch):
    tables = TrialTables(
        spark.createDataFrame([(1, "p1"), (2, "p2"), (10, "p1")], PROJECTS_SCHEMA),
        spark.createDataFrame(
            [(1, 10, "u1", None, "F"), (2, 1, "u1", 50, "F"), (3, 2, "u1", 50, "F"), (4, 7, "u4", 50, "F")], PATIENTS_SCHEMA
        ),
        spark.createDataFrame([_sample("a", 1), _sample("b", 2), _sample("c", 4), _sample("d", 9)], SAMPLES_SCHEMA),
        spark.createDataFrame(
            [(9, "a", "b_cell", 1), (10, "a", "b_cell", 2), (11, "b", "B_cell", 3), (12, "b", "b_cell", 3),
             (13, "c", "b_cell", 4), (14, "x", "other", 5)],
            COUNTS_SCHEMA,
        ),
    )
    removed = {tuple(r) for r in repair_stored_tables(spark, tables, scratch).collect()}
    assert removed == {
        ("projects", "10", "repeated", "1"),
        ("patients", "2", "repeated", "1"),
        ("patients", "4", "orphan", None),
        ("samples", "c", "orphan", None),
        ("samples", "d", "orphan", None),
        ("cell_counts", "10", "repeated", "9"),
        ("cell_counts", "11", "unknown_population", None),
        ("cell_counts", "13", "orphan", None),
        ("cell_counts", "14", "orphan", None),
    }
    fixed = read_built_tables(spark, latest_version(spark, scratch))
    assert {tuple(r) for r in fixed.patients.collect()} == {(1, 1, "u1", None, "F"), (3, 2, "u1", 50, "F")}
    assert {(r.sample_id, r.patient_id) for r in fixed.samples.collect()} == {("a", 1), ("b", 1)}
    assert check_unique(fixed).isEmpty() and check_foreign_keys(fixed).isEmpty() and check_domain(fixed.counts).isEmpty()
    assert repair_stored_tables(spark, fixed, scratch).isEmpty()


def test_copied_counts_need_four_equal_positive_ones(spark):
    counts = {
        "a": [1, 2, 3, 4, 5], "b": [1, 2, 3, 4, 5], "c": [1, 2, 3, 4, 9], "d": [1, 2, 3, 7, 9],
        "e": [0, 0, 0, 0, 0], "f": [0, 0, 0, 0, 0], "g": [1, 2, 3, None, 5],
    }
    rows = [(i, s, p, n) for s, ns in counts.items() for i, (p, n) in enumerate(zip(POPULATIONS, ns)) if n is not None]
    tables = TrialTables(
        None,
        None,
        spark.createDataFrame([_sample(s, 1 if s in "ab" else 2) for s in [*counts, "h"]], SAMPLES_SCHEMA),
        spark.createDataFrame(rows + rows[:3], COUNTS_SCHEMA),
    )
    found = sorted(tuple(r) for r in copied_counts(tables).collect())
    assert found == [
        ("a", "b", 5, None, True),
        ("a", "c", 4, "monocyte", False),
        ("a", "g", 4, "nk_cell", False),
        ("b", "c", 4, "monocyte", False),
        ("b", "g", 4, "nk_cell", False),
        ("c", "d", 4, "nk_cell", True),
    ]
