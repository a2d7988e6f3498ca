"""Reading uploaded CSV files as they are: headed, with columns in any order.

Every line is bound to the columns that its own file's header names, so files with
different orders, missing or extra columns can be read together. Quoted fields may hold
commas, doubled quotes and line breaks.

Large files are read by several tasks. A task can't see whether its part of a file starts
inside a quoted field, so it works out both cases. Once all parts are read, the parts before
it tell which case holds, and lines of one record are put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.operators.ranking import dense_ids
from cellscope.schema import INPUT_COLUMNS, SHEET_FILES_SCHEMA, SHEET_ROWS_SCHEMA
from cellscope.session import held, written
from cellscope.sources.tables import SheetTables

PATH = "_metadata.file_path"

# A line whose last field is quoted and not closed. A quote counts only at the start of a field.
OPEN_QUOTE = (
    r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+|),)*+'  # whole fields
    r'"[^"]*+(?:""[^"]*+)*+\z'
)


def _with_open_quotes(pieces: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Whether a quote is open after each piece of text, for both cases of how the first one starts.

    ``outside`` and ``inside`` say of every piece alone whether it leaves a quote open if it
    starts outside or inside a quoted field; they come back for all pieces so far. Where both
    agree, the piece settles the matter, and later ones can only turn that answer round.
    """
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flips = F.sum((F.col("outside") & ~F.col("inside")).cast("long")).over(so_far) % 2 == 1
    settled = F.when(F.col("outside") == F.col("inside"), F.col("outside") != F.col("_flips"))
    return (
        pieces.withColumn("_flips", flips)
        .withColumn("_settled", F.last(settled, ignorenulls=True).over(so_far))
        .withColumn("outside", F.coalesce("_settled", F.lit(False)) != F.col("_flips"))
        .withColumn("inside", F.coalesce("_settled", F.lit(True)) != F.col("_flips"))
        .drop("_flips", "_settled")
    )


def csv_records(spark: SparkSession, folder: str, options: dict[str, str]) -> DataFrame:
    """The records of all files: path, modified, line_no (from 1, blank lines left out) and text.

    Lines end with a line feed, or a carriage return and a line feed. A quote that is never
    closed makes one record of the rest of its file.
    """
    quoted = F.contains("value", F.lit('"'))
    lines = (
        spark.read.options(**options, lineSep="\n")
        .text(folder)
        .select(
            F.col(PATH).alias("path"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("at"),
            "value",
        )
        .withColumn("outside", F.when(quoted, F.rlike("value", F.lit(OPEN_QUOTE))).otherwise(False))
        # Being inside a quoted field is the same as having just read a quote.
        .withColumn("inside", F.when(quoted, F.rlike(F.concat(F.lit('"'), "value"), F.lit(OPEN_QUOTE))).otherwise(True))
    )
    in_part = Window.partitionBy("path", "part").orderBy("at")
    blank = F.col("value").isin("", "\r")
    lines = _with_open_quotes(lines, ["path", "part"], "at")
    for case, opened in (("outside", False), ("inside", True)):
        lines = lines.withColumn(f"goes_on_{case}", F.lag(case, 1, opened).over(in_part))
        lines = lines.withColumn(f"n_{case}", F.count_if(~F.col(f"goes_on_{case}") & ~blank).over(in_part))
    lines = written(lines, "csv-lines")

    # One row per part of a file: does it start inside a quoted field, and after how many records?
    cases = ("outside", "inside")
    parts = lines.groupBy("path", "part").agg(
        *[F.max_by(c, "at").alias(c) for c in cases], *[F.max(f"n_{c}").alias(f"n_{c}") for c in cases]
    )
    in_file = Window.partitionBy("path").orderBy("part")
    parts = (
        _with_open_quotes(parts, ["path"], "part")
        .withColumn("starts_inside", F.lag("outside", 1, False).over(in_file))
        .withColumn("n", F.when(F.col("starts_inside"), F.col("n_inside")).otherwise(F.col("n_outside")))
        .withColumn("n_before", F.sum("n").over(in_file) - F.col("n"))
        .select("path", "part", "starts_inside", "n_before")
    )

    def settled(outside: str, inside: str) -> Column:
        return F.when(F.col("starts_inside"), F.col(inside)).otherwise(F.col(outside))

    placed = lines.join(F.broadcast(held(parts)), ["path", "part"]).select(
        "path",
        "modified",
        (F.col("n_before") + settled("n_outside", "n_inside")).alias("line_no"),
        F.struct("part", "at", "value").alias("line"),
        settled("goes_on_outside", "goes_on_inside").alias("goes_on"),
        settled("outside", "inside").alias("open"),
    )
    whole = placed.where(~F.col("goes_on") & ~F.col("open") & ~F.col("line.value").isin("", "\r"))
    broken = placed.where(F.col("goes_on") | F.col("open")).groupBy("path", "modified", "line_no")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("line")), lambda line: line["value"]), "\n")
    records = whole.select("path", "modified", "line_no", F.col("line.value").alias("text")).unionByName(
        broken.agg(joined.alias("text"))
    )
    return records.withColumn("text", F.regexp_replace("text", r"\r\z", ""))


def _cell(name: str) -> Column:
    """A column's text: NULL if the file lacks the column, empty if the cell is."""
    place = F.col(f"places.{name}")
    return F.when(place > 0, F.coalesce(F.get("cells", place - 1), F.lit(""))).alias(name)


def read_csv_sheets(
    spark: SparkSession, folder: str, uploads: DataFrame | None = None, pattern: str = "*.csv"
) -> SheetTables:
    """All CSV files under ``folder`` as sheet files and sheet rows.

    Files lie in ``.../site/project/name.csv``, are numbered in the order of their paths and
    count as uploaded when they were last modified. With ``uploads`` (file_id, uploaded_at)
    they are named ``file_id=<id>.csv``, or lie in folders named ``file_id=<id>``, and take both
    from there. A line's number counts the records of its file, the header being 1; blank lines
    are left out.
    """
    records = csv_records(spark, folder, {"recursiveFileLookup": "true", "pathGlobFilter": pattern})
    records = written(records, "csv-records")
    headers = records.where("line_no = 1")
    width = headers.agg(F.max(F.size(F.split("text", ",", -1)))).first()[0] or 1
    fields = [f"c{i}" for i in range(width)]
    parsed = F.from_csv("text", ", ".join(f"{c} string" for c in fields), {"multiLine": "true", "escape": '"'})

    def with_cells(of: DataFrame, name: str) -> DataFrame:
        # Taken out of a struct one by one, each field would have its record parsed anew.
        cells = of.select("*", F.inline(F.array(parsed)))
        return cells.withColumn(name, F.array(*fields)).drop(*fields, "text")

    files = with_cells(headers, "names").drop("line_no")
    if uploads is None:
        files = files.join(dense_ids(files, ["path"], "file_id"), "path").withColumn("uploaded_at", F.col("modified"))
    else:
        file_id = F.regexp_extract("path", r"/file_id=([0-9]+)[/.]", 1).cast("long")
        files = files.withColumn("file_id", file_id).join(uploads.select("file_id", "uploaded_at"), "file_id")
    files = written(files, "csv-files")
    # Each file's header says once where its cells lie.
    wanted = [*INPUT_COLUMNS, "notes"]
    places = F.struct(*[F.array_position("names", c).cast("int").alias(c) for c in wanted]).alias("places")
    rows = (
        with_cells(records.where("line_no > 1"), "cells")
        .join(F.broadcast(files.select("path", "file_id", places)), "path")
        .select("file_id", "line_no", F.col("modified").alias("received_at"), *map(_cell, wanted))
    )
    name = F.substring_index("path", "/", -3)
    files = files.select(
        "file_id",
        name.alias("file_name"),
        F.substring_index(name, "/", 1).alias("site"),
        "uploaded_at",
        F.concat_ws(",", "names").alias("header"),
    )
    return SheetTables(files.select(*SHEET_FILES_SCHEMA.names), rows.select(*SHEET_ROWS_SCHEMA.names))
