"""From raw documents to training input: drop junk, exact and near copies, mix the sources, encode.

Each stage takes the rows that the one before it kept, as a table on disk.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkit.llm import exact_dedup, mixing, pieces, quality, simhash
from reelkit.llm.tables import stored
from reelkit.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality.keep_good_texts(docs, read_table(spark, base_dir, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encoded_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return pieces.encode_texts(docs, pieces.model_path())


STAGES = [
    ("quality classifier", good_texts),
    ("exact dedup", distinct_texts),
    ("near-duplicates", dissimilar_texts),
    ("source mix", mixed_sources),
    ("piece encoding", encoded_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take ``documents`` through all stages; each one's result is stored before the next reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
