"""Keyword jobs over the catalogue: tokens, idf, tf-idf and TextRank keywords, merged keyword
sets, item profiles and dictionary segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import text as X
from reelkit.session import run_folder
from reelkit.sources.tables import read_table, stored_once


def tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    stops = X.lexicon_words(read_table(spark, base_dir, "lexicon"), "stop")
    return X.item_tokens(read_table(spark, base_dir, "item_info"), stops)


def item_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered lower-case words of each item without stop words."""
    return tokens(spark, base_dir)


def keyword_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10,000 most frequent corpus words with their idf."""
    tok = tokens(spark, base_dir)
    return X.vocabulary(X.term_frequencies(tok), tok)


def item_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each vocabulary word in each item."""
    tok = tokens(spark, base_dir)
    tf = X.term_frequencies(tok)
    return X.vocabulary_counts(tf, X.vocabulary(tf, tok))


class KeywordTables:
    """The shared stages of the keyword jobs, each written once under ``root`` and read back, also by a
    later run on the same ``root``.

    Tokens, term frequencies and the vocabulary are reused by the tf-idf, TextRank and merge
    steps, so they are materialised rather than recomputed by every consumer.
    """

    def __init__(self, spark: SparkSession, base_dir: str, root: str):
        self.spark, self.base_dir, self.root = spark, base_dir, root
        self._cache: dict[str, DataFrame] = {}

    def _stage(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = stored_once(self.spark, build, f"{self.root}/{name}")
        return self._cache[name]

    def tokens(self) -> DataFrame:
        return self._stage("tokens", lambda: tokens(self.spark, self.base_dir))

    def tf(self) -> DataFrame:
        return self._stage("term_frequencies", lambda: X.term_frequencies(self.tokens()))

    def idf(self) -> DataFrame:
        return self._stage("keyword_idf", lambda: X.vocabulary(self.tf(), self.tokens()))

    def tfidf(self) -> DataFrame:
        return self._stage("keyword_tfidf", lambda: X.tfidf_keywords(
            X.vocabulary_counts(self.tf(), self.idf()), self.idf()))

    def textrank(self) -> DataFrame:
        return self._stage("keyword_tr", lambda: X.textrank_keywords(
            X.word_textrank(self.tokens()), self.idf()))

    def merged(self) -> DataFrame:
        return self._stage("item_keyword", lambda: X.merge_keywords(self.tfidf(),
                                                                     self.textrank()))


def tfidf_keyword_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the idf table and each item's 20 best tf-idf words; returns the latter."""
    tables = KeywordTables(spark, base_dir, run_folder(spark, "tfidf_keyword_job"))
    tables.idf()
    return tables.tfidf()


def cooccurrence_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-item word links between different words at most four positions apart."""
    return X.cooccurrence_graph(tokens(spark, base_dir))


def word_textrank(spark: SparkSession, base_dir: str) -> DataFrame:
    """TextRank score of every distinct word of every item, converged per item."""
    return X.word_textrank(tokens(spark, base_dir))


def textrank_keyword_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each item's 10 best TextRank keywords (weighted by idf); returns them."""
    return KeywordTables(spark, base_dir, run_folder(spark, "textrank_keyword_job")).textrank()


def keyword_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the merged keyword set of every item having both kinds of keywords."""
    return KeywordTables(spark, base_dir, run_folder(spark, "keyword_merge_job")).merged()


def item_profile_job(spark: SparkSession, base_dir: str,
                     table: str = "item_profile") -> DataFrame:
    """Merged keywords plus catalogue attributes, saved as a catalog table."""
    root = run_folder(spark, "item_profile_job")
    merged = KeywordTables(spark, base_dir, root).merged()
    profile = X.item_profile(merged, read_table(spark, base_dir, "item_info"))
    (profile.write.mode("overwrite").format("parquet")
     .option("path", f"{root}/{table}").saveAsTable(table))
    # read this run's files rather than the table name, which a later run may repoint
    return spark.read.parquet(f"{root}/{table}")


def cjk_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary words of unspaced Chinese descriptions, leftmost-longest."""
    items = X.catalogue_rows(read_table(spark, base_dir, "item_info"))
    texts = items.filter((F.col("language") == "zh") & F.col("description").isNotNull()) \
        .select(F.col("id").alias("item_id"), F.col("description").alias("text"))
    dictionary = X.lexicon_words(read_table(spark, base_dir, "lexicon"), "dict")
    return X.segment_unspaced(texts, dictionary)
