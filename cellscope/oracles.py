"""DuckDB SQL stating what each query returns, read from the .sql files beside the operators.

Each file is named for what it computes; the tables are the data folder's
Parquet files registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent

# Query name -> SQL file (relative to the package).
ORACLE_FILES: dict[str, str] = {
    "analysis_frame": "operators/sql/analysis_frame.sql",
    "attach_totals": "operators/sql/attach_totals.sql",
    "baseline_cohort": "operators/sql/baseline_cohort.sql",
    "check_domain": "operators/sql/check_domain.sql",
    "check_foreign_keys": "operators/sql/check_foreign_keys.sql",
    "check_not_null": "operators/sql/check_not_null.sql",
    "check_unique": "operators/sql/check_unique.sql",
    "cohort_size_by_group": "operators/sql/cohort_size_by_group.sql",
    "copied_counts": "operators/sql/copied_counts.sql",
    "csv_scan": "operators/sql/csv_scan.sql",
    "repair_stored_tables": "operators/sql/repair_stored_tables.sql",
    "required_columns": "operators/sql/required_columns.sql",
    "response_arms": "operators/sql/response_arms.sql",
    "response_cohort": "operators/sql/response_cohort.sql",
    "samples_by_project": "operators/sql/samples_by_project.sql",
    "surrogate_keys": "operators/sql/surrogate_keys.sql",
    "table_scan": "operators/sql/table_scan.sql",
}


MEASUREMENT = (_HERE / "operators/sql/measurement.sql").read_text(encoding="utf-8")


def load(relative: str) -> str:
    """A statement, with ``{measurement}`` standing for the joined count rows."""
    text = (_HERE / relative).read_text(encoding="utf-8")
    return text.replace("{measurement}", f"(\n{MEASUREMENT}) AS measurement")


ORACLE_SQL: dict[str, str] = {name: load(path) for name, path in ORACLE_FILES.items()}
