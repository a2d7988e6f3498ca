"""What it helped that sites sent their sheets again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.operators.ingest import coerce_types, csv_scan
from cellscope.operators.quarantine import line_reasons
from cellscope.session import saved
from cellscope.sources.tables import SheetTables


def reupload_effect(first: SheetTables, resent: SheetTables) -> DataFrame:
    """Each rejected line of a replaced file, and what became of it in the newest upload.

    Of all uploads with the same file name the newest counts; it replaces the others. A line
    is ``mended`` if the newest upload has a loadable line of its number, ``rejected`` if that
    line is set aside too (``new_reason`` says why), and ``withdrawn`` if there is none.
    """
    files = first.files.unionByName(resent.files)
    newest = files.groupBy("file_name").agg(
        F.max_by("file_id", F.struct("uploaded_at", "file_id")).alias("new_file_id")
    )
    newest = saved(newest)
    replaced = first.files.join(newest, "file_name").where("file_id != new_file_id").select("file_id", "site", "new_file_id")
    before = line_reasons(coerce_types(csv_scan(first.rows)), first.files).where("reason IS NOT NULL")

    current = newest.select(F.col("new_file_id").alias("file_id"))
    rows = first.rows.unionByName(resent.rows).join(current, "file_id", "left_semi")
    after = line_reasons(coerce_types(csv_scan(rows)), files.join(current, "file_id", "left_semi")).select(
        F.col("file_id").alias("new_file_id"), "line_no", F.col("reason").alias("new_reason"), F.lit(True).alias("sent")
    )
    outcome = F.when(F.col("sent").isNull(), "withdrawn").when(F.col("new_reason").isNull(), "mended").otherwise("rejected")
    return (
        before.join(replaced, "file_id")
        .join(after, ["new_file_id", "line_no"], "left")
        .select("site", "file_id", "line_no", "reason", "new_file_id", outcome.alias("outcome"), "new_reason")
    )
