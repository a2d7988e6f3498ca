"""The corpus jobs by name, each over the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import (
    byte_bpe,
    license_scan,
    line_dedup,
    packing,
    pii,
    quality_model,
    repetition,
    simhash,
    suffix_dedup,
    vector_codes,
    vector_search,
    window_plan,
)
from cellscope.session import written


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder with public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web pages as text without the lines that most pages of their host repeat."""
    pages = table(spark, data_dir, "pages").select(
        "page_id", line_dedup.host_of(F.col("url")).alias("host"), line_dedup.page_text(F.col("html")).alias("text")
    )
    # The texts are read three times; taking them out of the markup is the costly part.
    return line_dedup.drop_boilerplate(written(pages, "page-texts"), "host")


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = pii.find_private_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = ("email", "ip", "card", "phone")
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[pii.count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(pii.spans_text(base), 256).alias("base_sha256"),
        pii.spans_text(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, against all others."""
    return vector_search.top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as byte-level BPE ids and back, with digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(table(spark, data_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, symbols and repetition of every document, and whether it is kept."""
    return repetition.apply_quality_rules(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *repetition.MEASURES[:5], "base_failed", "kept", "longest_repeat"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(table(spark, data_dir, "documents")).select(
        "doc_id", simhash.fingerprint_hex().alias("fingerprint"), "component_id"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences whose notices stand in a document."""
    return license_scan.find_licenses(table(spark, data_dir, "documents"), license_scan.template_table(spark))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the long strings that occur elsewhere too, as digests."""
    cut = suffix_dedup.remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score by a model of the labels that aren't held out."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~quality_model.held_out(F.col("doc_id")))
    scored = quality_model.score(documents, quality_model.fit_on(documents, labels))
    return scored.select(
        "doc_id",
        quality_model.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training windows."""
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", packing.ids_checksum().alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as 16 codebook indexes, with its error and that of all vectors of its label."""
    coded, codebooks = vector_codes.compress(table(spark, data_dir, "embeddings"))
    coded = written(coded.select("vec_id", "label", vector_codes.code_hex().alias("code"), "error"), "coded-vectors")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256")
    )


def fewest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of as few training windows as the plan needs."""
    pieces = window_plan.pack_fewest(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.drop("ids")
