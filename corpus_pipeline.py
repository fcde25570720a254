"""Prepare a text corpus for training: from stored documents to token ids.

Each stage takes what the stage before it kept. All but the last return the
columns of ``documents``; the last returns doc_id, token_ids and
decoded_sha256, the digest of the text that the ids decode to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwise.llm import bpe, exact_dedup, langid, mixing, simhash
from cartwise.llm.common import read_table
from cartwise.session import checkpoint_root


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return langid.keep_known_languages(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts with close fingerprints."""
    return simhash.drop_near(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix, with the digest of what they decode to."""
    return bpe.encode_documents(docs)


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", without_copies),
    ("SimHash near-dedup", without_near_copies),
    ("mixing sources to target weights", mixed_sources),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each written to the shared folder and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
