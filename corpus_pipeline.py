"""Prepares a text corpus for training: clean, de-duplicate, mask, mix, encode.

Each stage takes (spark, docs, sf_dir) and returns what it keeps; ``run`` stores
the result of each as Parquet in the shared folder before the next one reads it.

Documents without text are not kept by the first stage. A null source is a source of its own, an
empty table stays empty, and extra columns are passed on under their names; the
slot and the piece ids get free names beside them. Repeated rows go with the near copies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.near_copies import NearCopyRules, drop_near_copies
from tallyhouse.llm.pieces import encode_pieces
from tallyhouse.llm.quality import clean_documents
from tallyhouse.llm.secrets import mask_secrets
from tallyhouse.llm.tables import stored

MIX_SLOT = "mix_slot"


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops failing lines, and the documents that fail."""
    return clean_documents(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies (similarity 0.8 or more)."""
    return drop_near_copies(docs, rules=NearCopyRules(percent=80, least_matches=16))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets in the texts."""
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the documents in an order that mixes their sources by weight."""
    return mix_sources(docs, slot_col=MIX_SLOT).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the SentencePiece ids of each text and its slot in the mix, and sorts by slot.

    Stored rows are read back in any order, so the slots, which are always the
    same for the same rows, are worked out again and kept as a column.
    """
    mixed = mix_sources(docs, slot_col=MIX_SLOT)
    return encode_pieces(mixed, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", clean),
    ("near_copies", one_of_each),
    ("secrets", mask),
    ("mixing", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
