"""Corpus jobs over whole tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.llm.bytepairs import decode_texts, encode_texts
from newslake.llm.exact_search import exact_top_k
from newslake.llm.filter_audit import audit_filters
from newslake.llm.graph_search import nearest_neighbours
from newslake.llm.infilling import fill_in_middle, original_text
from newslake.llm.licenses import scan_licenses
from newslake.llm.main_text import extract_main_text
from newslake.llm.mixing import mix_sources
from newslake.llm.near_duplicates import near_duplicates
from newslake.llm.packing import pack_documents
from newslake.llm.quality import fit_quality, score_quality
from newslake.llm.sharding import shard_documents
from newslake.llm.toxicity import fit_toxicity, score_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, linked from 85% shared shingles on."""
    return near_duplicates(_table(spark, data_dir, "documents"), percent=85)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors by cosine for every fiftieth vector, found over pruned graphs."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def vector_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products for every twentieth vector, exactly."""
    return exact_top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2,048, with a checksum of each piece."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), _vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight 3, 1, 2 takes."""
    return mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    placed = shard_documents(_table(spark, data_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return scan_licenses(_table(spark, data_dir, "documents")).drop("findings")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, by view and combined."""
    docs = _table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality(docs, _table(spark, data_dir, "labels")))
    return scored.select("doc_id", "quality.*").withColumn("kept", F.col("combined") >= 0.5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each toxicity category for every document, and the verdict."""
    docs = _table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, _table(spark, data_dir, "labels")))
    return scored.select("doc_id", "toxicity.*").withColumn("rejected", F.col("toxic") >= 0.5)


def filled_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for infilling, with checksums of the result and of the text rebuilt from it."""
    return fill_in_middle(_table(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(), 256).alias("restored_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five corpus filters remove in each order of applying them, per source."""
    return audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    encoded = encode_texts(_table(spark, data_dir, "documents"), _vocabulary()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids")
    return decode_texts(encoded, _vocabulary()).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
