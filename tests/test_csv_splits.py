"""One quoted CSV file read by many tasks."""

import csv
import os
import random

import pytest

from cellscope.schema import INPUT_COLUMNS
from cellscope.sources.csv_files import csv_records, read_csv_sheets


@pytest.fixture()
def tiny_parts(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_any_text_survives_wherever_the_file_is_split(spark, scratch, tiny_parts):
    # Made-up notes of quotes, commas and line breaks, some longer than a part of the file.
    rng = random.Random(5)
    names = [*INPUT_COLUMNS, "notes"]
    notes = ["".join(rng.choices('ab ",\n', k=rng.choice([1, 3, 8, 8, 400]))) for _ in range(150)]
    os.makedirs(f"{scratch}/in/site/p")
    for name, end in (("unix", "\n"), ("windows", "\r\n")):
        with open(f"{scratch}/in/site/p/{name}.csv", "w", newline="") as f:
            out = csv.writer(f, lineterminator=end)
            out.writerow(names)
            out.writerows([[*map(str, range(15)), note] for note in notes])
    rows = read_csv_sheets(spark, f"{scratch}/in").rows.orderBy("file_id", "line_no").collect()
    assert [(r.file_id, r.line_no) for r in rows] == [(i, n) for i in (1, 2) for n in range(2, 152)]
    assert [r.notes for r in rows] == notes * 2
    assert {r.monocyte for r in rows} == {"14"}


def test_records_are_put_together_from_their_lines(spark, scratch, tiny_parts):
    # A quote inside an unquoted field is text; blank lines count only inside quotes.
    records = ['a,b', '5" tube,x', '"one\n\ntwo",y', 'z,"say ""no""\n"', '"",""', 'p,"q"r,s"', 'last']
    with open(f"{scratch}/one.csv", "w") as f:
        f.write("\n\n".join(records * 20))
    found = csv_records(spark, scratch, {"pathGlobFilter": "*.csv"}).orderBy("line_no").collect()
    assert [r.text for r in found] == records * 20
    assert [r.line_no for r in found] == list(range(1, len(found) + 1))


def test_an_empty_folder_of_lines_has_no_records(spark, scratch):
    open(f"{scratch}/empty.csv", "w").close()
    assert csv_records(spark, scratch, {"pathGlobFilter": "*.csv"}).count() == 0


def test_each_record_is_parsed_once_whatever_its_files_are_named(spark, scratch):
    # Made-up lines: the second file has its columns the other way round and lacks the last one.
    names = [*INPUT_COLUMNS, "notes"]
    os.makedirs(f"{scratch}/in/file_id=7")
    for path, header in (("file_id=12.csv", names), ("file_id=7/part.csv", names[-2::-1])):
        with open(f"{scratch}/in/{path}", "w") as f:
            f.write(",".join(header) + "\n" + ",".join(f"{n} here" for n in header) + "\n")
    uploads = spark.sql("SELECT id AS file_id, timestamp'2025-01-01' AS uploaded_at FROM VALUES (7L), (12L) AS t(id)")
    rows = read_csv_sheets(spark, f"{scratch}/in", uploads).rows
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
    found = {r.file_id: [r[n] for n in names] for r in rows.collect()}
    values = [f"{n} here" for n in names]
    assert found == {7: [*values[:-1], None], 12: values}
