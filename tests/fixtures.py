"""Small inputs built by the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cellscope.operators.ingest import build_tables, coerce_types, csv_scan
from cellscope.schema import INPUT_COLUMNS, SHEET_FILES_SCHEMA, SHEET_ROWS_SCHEMA
from cellscope.sources.tables import SheetTables, TrialTables

HEADER = ",".join(INPUT_COLUMNS)

# Made-up trial sheet: mixed case, missing values, one subject code in two
# projects, a repeat visit, an all-zero sample and both p-value methods.
HAND_SHEET = """\
p1,u1,melanoma,60,M,miraclib,yes,s01,PBMC,0,100,200,400,100,200
p1,u1,melanoma,60,M,miraclib,yes,s02,PBMC,7,110,190,410,100,190
p1,u2,Melanoma,55,male,Miraclib,Yes,s03,pbmc,0,120,180,420,100,180
p1,u3,melanoma,,F,miraclib,no,s04,PBMC,0,200,210,300,100,190
p2,u1,melanoma,70,F,miraclib,no,s05,PBMC,0,210,170,310,100,210
p2,u4,melanoma,48,,miraclib,no,s06,PBMC,0,220,220,320,100,140
p2,u5,melanoma,66,M,phauximab,yes,s07,PBMC,0,350,150,300,100,100
p2,u6,melanoma,51,M,miraclib,,s08,WB,0,100,100,100,100,100
p2,u7,healthy,40,F,none,,s09,PBMC,0,0,0,0,0,0"""

BASE_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def sheet_tables(
    spark: SparkSession,
    files: list[tuple[int, str, str, int]],
    lines: list[tuple[int, int, int, dict[str, str | None]]],
) -> SheetTables:
    """files: (file_id, file_name, header, day); lines: (file_id, line_no, day, fields by name)."""
    file_rows = [
        (fid, name, name.split("/")[0], BASE_TIME + dt.timedelta(days=day), header)
        for fid, name, header, day in files
    ]
    row_rows = [
        (fid, no, BASE_TIME + dt.timedelta(days=day), *[fields.get(c) for c in INPUT_COLUMNS], fields.get("notes"))
        for fid, no, day, fields in lines
    ]
    return SheetTables(
        files=spark.createDataFrame(file_rows, SHEET_FILES_SCHEMA),
        rows=spark.createDataFrame(row_rows, SHEET_ROWS_SCHEMA),
    )


def csv_lines(text: str, header: str = HEADER) -> list[dict[str, str]]:
    names = header.split(",")
    return [dict(zip(names, line.split(","))) for line in text.splitlines() if line]


def hand_sheets(spark: SparkSession) -> SheetTables:
    lines = csv_lines(HAND_SHEET)
    return sheet_tables(
        spark,
        [(1, "site-a/p/counts_001.csv", HEADER, 0)],
        [(1, i + 2, 0, fields) for i, fields in enumerate(lines)],
    )


def hand_tables(spark: SparkSession) -> TrialTables:
    sheets = hand_sheets(spark)
    built = build_tables(coerce_types(csv_scan(sheets.rows)), sheets.files)
    return built.as_trial_tables()


def collect_dict(df: DataFrame, key: str, value: str) -> dict:
    return {row[key]: row[value] for row in df.collect()}
