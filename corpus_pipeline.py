"""From raw documents to packed training sequences.

STAGES names five jobs that run in turn, each over everything its predecessor kept. All
but the last return the columns of ``documents``:

1. quality: documents that the quality model rejects go.
2. lines: lines that many documents of a source repeat go from the texts.
3. near_duplicates: one document of every group of near-copies stays.
4. private_data: personal data in texts is replaced by its kind.
5. packing: the texts become pieces of training windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import line_dedup, packing, pii, quality_model, simhash
from cellscope.llm.queries import table, tokenizer_file
from cellscope.session import fresh_output_dir


def _measured(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` anew after texts have changed."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score at least 0.5; the model learns from the labels that aren't held out."""
    labels = table(spark, sf_dir, "labels").where(~quality_model.held_out(F.col("doc_id")))
    model = quality_model.fit_on(docs, labels)
    return quality_model.score(docs, model, score_col="_score").where("_score >= 0.5").drop("_score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without their source's boilerplate lines.

    Copies are thinned out only in the next stage, so they count as one text here. Otherwise
    a much copied document would lose all its lines.
    """
    return _measured(line_dedup.drop_boilerplate(docs, "source", near_copies_once=True).drop("n_dropped_lines"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies."""
    return simhash.one_of_each_group(docs)


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with placeholders in place of personal data."""
    return _measured(pii.redact(docs))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training windows with their token ids."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("private_data", redact_private_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    folder = fresh_output_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
