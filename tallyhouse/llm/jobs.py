"""Ready-to-run corpus jobs: each takes a Spark session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    divergence, infill, line_index, mixing, near_copies, neighbours, pieces, quality, secrets, sharding, suffix_tree,
    token_files, warc,
)
from tallyhouse.plans.workspace import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(file: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to its text."""
    return pieces.encoded_documents(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in an order that mixes their sources by the square roots of their sizes."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a suffix tree and under word frequencies."""
    return suffix_tree.score_documents(_table(spark, folder, "documents"))


def token_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as Huffman-coded token files; returns what reading them gives."""
    docs = _table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    path = run_folder(spark, "token-files")
    token_files.write_token_files(docs, path, _tokenizer("word_bpe_49k.json"), end_id=1)
    found = token_files.read_token_files(spark, path)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 even shards that keep equal texts together."""
    return sharding.shard_documents(_table(spark, folder, "documents"), shards=24)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans."""
    return secrets.span_digest(_table(spark, folder, "documents"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy component of every document, and which one of each stays."""
    return near_copies.near_copies(_table(spark, folder, "documents")).drop("text_key")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every embedding whose id is divisible by 50."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it passes line-first cleaning."""
    return quality.line_quality(_table(spark, folder, "documents")).drop("clean_text")


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives; returns their ordered capture index.

    The table has no capture times: page n counts as captured n seconds into 2024.
    """
    path = run_folder(spark, "archives")
    seconds = F.lit(1704067200) + F.coalesce("page_id", F.lit(0))
    at = F.date_format(F.timestamp_seconds(seconds), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    warc.write_archives(_table(spark, folder, "pages"), path, at)
    return warc.capture_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabularies of the sources of each language are apart, and the terms that set each apart."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Indexes the lines of all documents in two deliveries; returns what each keeps of its lines."""
    docs = _table(spark, folder, "documents")
    index = line_index.LineIndex(spark, run_folder(spark, "line-index"))
    second = F.xxhash64("doc_id") < 0
    index.add(docs.filter(~second))
    index.add(docs.filter(second))
    cleaned = index.clean(docs.select("doc_id", "text"))
    return cleaned.select("doc_id", "clean.n_lines", "clean.n_dropped", F.sha2("clean.text", 256).alias("kept_sha256"))


def infill_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-middle text, with digests of it and of what it restores to."""
    return infill.infill_digest(_table(spark, folder, "documents"))
