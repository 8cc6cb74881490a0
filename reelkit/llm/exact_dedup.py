"""Exact deduplication of documents whose texts agree up to white space.

A text that a large share of all documents repeat would send all of them to one task.  The
Misra-Gries counters of ``approx_top_k`` find such digests in one pass, an exact count confirms
them, and the confirmed few are broadcast: their documents are settled where they are read.  All
other digests are rare enough to be grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.tables import SPACE, numbered_rows, row_key, stored
from reelkit.sources.tables import read_table

#: Digests that the Misra-Gries summary follows; also the largest number that is broadcast.
TRACKED = 1024

EXACT_COPIES_SQL = r"""
WITH digests AS (
  SELECT doc_id,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with every run of white space made one blank; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ").cast("binary"), 256)


def frequent_digests(digests: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """(text_sha256, keep_id, group_size) of the digests on more than 1 row in ``tracked``.

    Each input partition keeps one summary of at most ``tracked`` counters.  They are merged in
    two steps, and the candidates' exact counts then remove every false one.
    """
    summaries = (digests.groupBy((F.spark_partition_id() % 256).alias("_part"))
                 .agg(F.expr(f"approx_top_k_accumulate(text_sha256, {tracked})").alias("_s")))
    candidates = (summaries.groupBy(F.lit("all"))  # without a key, combining fails on empty partitions
                  .agg(F.expr(f"approx_top_k_combine(_s, {tracked})").alias("_s"))
                  .select(F.explode(F.expr(f"approx_top_k_estimate(_s, {tracked})")).alias("_c"))
                  .select(F.col("_c.item").alias("text_sha256")))
    rows = digests.agg(F.count(F.lit(1))).scalar()
    return (digests.join(F.broadcast(candidates), "text_sha256")
            .groupBy("text_sha256")
            .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .filter(F.col("group_size") * tracked > rows))


def exact_copies(docs: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per row of ``docs``.

    Of equal texts the smallest ``doc_id`` stays.  Null and empty texts are equal to each other.
    Rows that repeat a ``doc_id`` are judged alike.  A null ``doc_id`` is never the one that
    stays while the group has another; a group without any has a null ``keep_id`` and all its
    rows are kept.  An empty table gives an empty result; other columns are ignored.
    """
    digests = stored(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")),
                     "text_digests")
    frequent = F.broadcast(stored(frequent_digests(digests, tracked), "frequent_digests"))
    common = digests.join(frequent, "text_sha256")
    rare = digests.join(frequent, "text_sha256", "left_anti")
    groups = rare.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"),
                                             F.count(F.lit(1)).alias("group_size"))
    return (common.unionByName(rare.join(groups, "text_sha256"))
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, the one with the smallest ``doc_id``; same columns.

    Rows are judged each for itself, also where they repeat a ``doc_id`` or lack one.
    """
    rows = numbered_rows(docs, "exact_dedup_rows")
    copies = exact_copies(rows.select(row_key().alias("doc_id"), "doc.text")).filter("NOT kept")
    return rows.join(copies.select("doc_id.row"), "row", "left_anti").select("doc.*")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy that stays for it, the number of copies and its digest."""
    return exact_copies(read_table(spark, base_dir, "documents"))
