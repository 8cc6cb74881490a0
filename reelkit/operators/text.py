"""Catalogue text: tokens, vocabulary and idf, tf-idf and TextRank keywords, merged keyword
sets, dictionary segmentation of unspaced Chinese text and word co-occurrence graphs.

Each item is one row carrying its ordered token array, so per-item work (co-occurrence edges,
TextRank) runs inside that row without a shuffle.  Corpus-wide statistics (term totals,
document frequencies) are partial aggregations keyed by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelkit.functions.columns import catalogue_rows, with_row, word_runs

VOCAB_SIZE = 10_000
TFIDF_TOP = 20
TEXTRANK_TOP = 10
MIN_DISTINCT_WORDS = 11
COOCCURRENCE_WINDOW = 4
DAMPING = 0.85
TOLERANCE = 0.001
MAX_ROUNDS = 200
#: Items whose scores are handed back to Spark at once.
SLICE_ITEMS = 256


def lexicon_words(lexicon: DataFrame, kind: str) -> DataFrame:
    """(word): the distinct words of one lexicon kind."""
    return lexicon.filter((F.col("kind") == kind) & F.col("word").isNotNull()) \
        .select("word").distinct()


def item_text(items: DataFrame) -> DataFrame:
    """(item_id, text): description, title and name of each catalogue row, nulls skipped."""
    return catalogue_rows(items).select(
        F.col("id").alias("item_id"),
        F.concat_ws(" ", "description", "title", "name").alias("text"))


def item_tokens(items: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(item_id, words): ordered lower-case letter-or-digit runs without stop words.

    The words of an item stay in its partition, so regrouping them needs no further shuffle
    while the stop words are few enough for Spark to broadcast them.
    """
    words = item_text(items).select(
        "item_id", F.posexplode_outer(word_runs(F.col("text"))).alias("pos", "word"))
    kept = F.when(F.col("_stop").isNull() & F.col("word").isNotNull(), F.struct("pos", "word"))
    return (words.join(stop_words.select("word", F.lit(True).alias("_stop")), "word", "left")
            .groupBy("item_id").agg(F.array_sort(F.collect_list(kept)).alias("_words"))
            .select("item_id", F.col("_words.word").alias("words")))


def term_frequencies(tokens: DataFrame) -> DataFrame:
    """(item_id, word, tf): occurrences of each word in each item."""
    return (tokens.select("item_id", F.explode("words").alias("word"))
            .groupBy("item_id", "word").agg(F.count(F.lit(1)).alias("tf")))


def vocabulary(tf: DataFrame, tokens: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """(index, word, idf) of the ``size`` most frequent words, ties by word.

    ``idf = ln((N + 1) / (df + 1))`` with N counting every document, empty ones included.
    Words below the size-th largest total are cut first; the remaining global top-k is a
    bounded ``TakeOrderedAndProject`` and only its ``size`` rows are numbered in a single
    partition.
    """
    n_docs = tokens.agg(F.count(F.lit(1)).alias("n_docs"))
    stats = tf.groupBy("word").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    # The size-th largest total, from a histogram of totals (one row per distinct total):
    # only words at or above it can be in the vocabulary, so the final single-task sort sees
    # about ``size`` rows instead of every word's statistics.
    hist = stats.groupBy("total").agg(F.count(F.lit(1)).alias("_c"))
    cum = hist.withColumn("_above", F.sum("_c").over(
        Window.orderBy(F.col("total").desc()).rowsBetween(Window.unboundedPreceding, 0)))
    cutoff = cum.filter(F.col("_above") >= size).agg(F.max("total").alias("_cutoff"))
    candidates = with_row(stats, cutoff).filter(
        F.col("_cutoff").isNull() | (F.col("total") >= F.col("_cutoff"))).drop("_cutoff")
    top = candidates.orderBy(F.col("total").desc(), F.col("word")).limit(size)
    ranked = top.withColumn(
        "index", (F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("word"))) - 1)
        .cast("int"))
    return (with_row(ranked, n_docs)
            .select("index", "word",
                    F.log((F.col("n_docs") + 1) / (F.col("df") + 1)).alias("idf")))


def vocabulary_counts(tf: DataFrame, vocab: DataFrame) -> DataFrame:
    """(item_id, index, word, tf) for vocabulary words; the vocabulary is size-bounded."""
    return tf.join(F.broadcast(vocab.select("index", "word")), "word") \
        .select("item_id", "index", "word", "tf")


def top_per_item(df: DataFrame, score: str, k: int) -> DataFrame:
    """The ``k`` highest ``score`` rows per item, ties by word ascending."""
    w = Window.partitionBy("item_id").orderBy(F.col(score).desc(), F.col("word"))
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def tfidf_keywords(counts: DataFrame, vocab: DataFrame, k: int = TFIDF_TOP) -> DataFrame:
    """(item_id, word, tfidf): raw count times idf, the ``k`` best per item."""
    scored = counts.join(F.broadcast(vocab.select("word", "idf")), "word").select(
        "item_id", "word", (F.col("tf") * F.col("idf")).alias("tfidf"))
    return top_per_item(scored, "tfidf", k)


def cooccurrence_pairs(words: Column, window: int = COOCCURRENCE_WINDOW) -> Column:
    """Directed pairs (src, dst) of different words at most ``window`` positions apart,
    earlier word first, with repeats."""
    n = F.size(words)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
        lambda i: F.transform(
            F.sequence(F.lit(1), F.lit(window)),
            lambda k: F.struct(F.get(words, i).alias("src"), F.get(words, i + k).alias("dst")))))
    return F.filter(pairs, lambda p: p["dst"].isNotNull() & (p["src"] != p["dst"]))


def cooccurrence_graph(tokens: DataFrame, window: int = COOCCURRENCE_WINDOW) -> DataFrame:
    """(item_id, src, dst): undirected links stored in both directions, each once.

    Pairs are generated inside each item's row; the de-duplication is an aggregation keyed by
    (item, src, dst) whose map-side partial step removes most repeats before the shuffle.
    """
    pairs = (tokens.filter(F.size("words") >= 2)
             .select("item_id", F.explode(cooccurrence_pairs(F.col("words"), window)).alias("p")))
    both = pairs.select("item_id", F.explode(F.array(
        F.struct(F.col("p.src").alias("src"), F.col("p.dst").alias("dst")),
        F.struct(F.col("p.dst").alias("src"), F.col("p.src").alias("dst")))).alias("e"))
    return both.select("item_id", "e.src", "e.dst").distinct()


def textrank_scores(words: list[str], window: int = COOCCURRENCE_WINDOW,
                    damping: float = DAMPING, tol: float = TOLERANCE,
                    max_rounds: int = MAX_ROUNDS) -> tuple[list[str], np.ndarray]:
    """TextRank of one token list (Mihalcea and Tarau, 2004).

    Scores start at 0 and are updated together: ``s(v) = 1 - d + d * sum s(u) / deg(u)``
    over neighbours u, until no score moves by more than ``tol`` in a round.
    """
    vocab = sorted(set(words))
    if not vocab:
        return vocab, np.zeros(0)
    ids = {w: i for i, w in enumerate(vocab)}
    seq = np.fromiter((ids[w] for w in words), dtype=np.int64, count=len(words))
    src, dst = [], []
    for k in range(1, window + 1):
        a, b = seq[:-k], seq[k:]
        keep = a != b
        src.append(a[keep])
        dst.append(b[keep])
    if src and sum(len(s) for s in src):
        u = np.concatenate(src + dst)
        v = np.concatenate(dst + src)
        edges = np.unique(u * len(vocab) + v)
        u, v = edges // len(vocab), edges % len(vocab)
    else:
        u = v = np.zeros(0, dtype=np.int64)
    deg = np.bincount(u, minlength=len(vocab)).astype(float)
    score = np.zeros(len(vocab))
    for _ in range(max_rounds):
        share = np.divide(score, deg, out=np.zeros_like(score), where=deg > 0)
        new = (1 - damping) + damping * np.bincount(v, weights=share[u], minlength=len(vocab))
        moved = np.max(np.abs(new - score))
        score = new
        if moved <= tol:
            break
    return vocab, score


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _textrank_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for start in range(0, len(batch), SLICE_ITEMS):
            yield pa.array([textrank_scores(words.as_py())[1] for words in batch.slice(start, SLICE_ITEMS)],
                           pa.list_(pa.float64()))


def word_textrank(tokens: DataFrame) -> DataFrame:
    """(item_id, word, rank) for every distinct word of every item.

    Items converge independently, so the iteration runs per row in Python instead of up to 200
    cluster-wide join rounds.  A batch stays in its Arrow buffers, from which the words of one item at a
    time become Python strings; only bare scores, in the order of the sorted words, go back.
    """
    scored = tokens.filter(F.size("words") > 0).select(
        "item_id", F.array_sort(F.array_distinct("words")).alias("word"), _textrank_udf("words").alias("rank"))
    return (scored.select("item_id", F.explode(F.arrays_zip("word", "rank")).alias("r"))
            .select("item_id", "r.word", "r.rank"))


def textrank_keywords(ranks: DataFrame, vocab: DataFrame, k: int = TEXTRANK_TOP,
                      min_words: int = MIN_DISTINCT_WORDS) -> DataFrame:
    """(item_id, word, weight): rank times idf (rank alone outside the vocabulary).

    Items with fewer than ``min_words`` distinct words are dropped; the ``k`` best remain.
    """
    sized = ranks.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("item_id")))
    weighted = (sized.filter(F.col("_n") >= min_words)
                .join(F.broadcast(vocab.select("word", "idf")), "word", "left")
                .select("item_id", "word",
                        (F.col("rank") * F.coalesce(F.col("idf"), F.lit(1.0))).alias("weight")))
    return top_per_item(weighted, "weight", k)


def merge_keywords(tfidf: DataFrame, textrank: DataFrame) -> DataFrame:
    """(item_id, keywords): sorted union of both keyword lists, for items present in both.

    Each side is aggregated to one row per item before the join.
    """
    a = tfidf.groupBy("item_id").agg(F.collect_set("word").alias("a"))
    b = textrank.groupBy("item_id").agg(F.collect_set("word").alias("b"))
    return a.join(b, "item_id").select(
        "item_id", F.array_sort(F.array_union("a", "b")).alias("keywords"))


def item_profile(keywords: DataFrame, items: DataFrame) -> DataFrame:
    """Merged keywords with the catalogue attributes of each item."""
    cat = catalogue_rows(items).drop("keywords")
    return keywords.join(cat, keywords.item_id == cat.id).select(
        "id", "keywords", "create_date", "air_date", "length", "content_model", "area",
        "language", "quality", "is_3d")


def leftmost_longest(starts: list[int], words: list[str]) -> list[str]:
    """Words that don't overlap, given where each begins: the leftmost first, the longest of those
    that begin together."""
    out, end = [], 0
    for start, word in sorted(zip(starts, words), key=lambda found: (found[0], -len(found[1]))):
        if start >= end:
            out.append(word)
            end = start + len(word)
    return out


def segment_unspaced(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(item_id, pos, word): dictionary words of each text by leftmost-longest match.

    Every piece of a text that is as long as some dictionary word is looked up by a join, so the
    dictionary may have any size.  Only the choice among a text's own words runs in Python.
    """
    @F.pandas_udf(T.ArrayType(T.StringType()))
    def choose(starts: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([leftmost_longest(s, w) for s, w in zip(starts, words)])

    words = dictionary.filter("word <> ''")
    lengths = words.agg(F.collect_set(F.length("word")).alias("_lengths"))

    def pieces(chars: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(1), F.size(chars)), lambda start: F.transform(
            F.filter("_lengths", lambda length: start + length <= F.size(chars) + 1),
            lambda length: F.struct((start - 1).alias("start"), F.array_join(
                F.slice(chars, start, length), "").alias("word")))))

    # the characters are bound to a lambda's name, so a text is split once and not for each piece
    cut = F.flatten(F.transform(F.array(F.split("text", "")), pieces))
    found = (with_row(texts.filter("text <> ''"), lengths)
             .select("item_id", F.explode(cut).alias("_p"))
             .select("item_id", "_p.*").join(words, "word")
             .groupBy("item_id").agg(F.collect_list(F.struct("start", "word")).alias("_found")))
    return (found.select("item_id", F.posexplode(choose("_found.start", "_found.word"))
                         .alias("pos", "word"))
            .select("item_id", F.col("pos").cast("int").alias("pos"), "word"))


# DuckDB statements stating the same results over the raw tables.
CATALOGUE_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY title NULLS LAST, length NULLS LAST,
         create_date NULLS LAST, air_date NULLS LAST, name NULLS LAST, description NULLS LAST,
         keywords NULLS LAST, focus NULLS LAST, content_model NULLS LAST, area NULLS LAST,
         language NULLS LAST, quality NULLS LAST, is_3d NULLS LAST) AS rn
  FROM item_info) WHERE rn = 1
"""

ITEM_TOKENS_SQL = f"""
WITH c AS ({CATALOGUE_ROWS_SQL}),
t AS (SELECT id AS item_id,
             regexp_extract_all(lower(concat_ws(' ', description, title, name)), '[\\pL\\p{{Nd}}]+') AS w
      FROM c),
s AS (SELECT list(word) AS stops FROM lexicon WHERE kind = 'stop')
SELECT item_id, list_filter(w, lambda x: NOT list_contains(stops, x)) AS words FROM t, s
"""

TERM_FREQUENCIES_SQL = f"""
SELECT item_id, word, count(*) AS tf
FROM (SELECT item_id, unnest(words) AS word FROM ({ITEM_TOKENS_SQL})) GROUP BY item_id, word
"""

KEYWORD_IDF_SQL = f"""
WITH tf AS ({TERM_FREQUENCIES_SQL}),
n AS (SELECT count(*) AS n_docs FROM ({ITEM_TOKENS_SQL})),
s AS (SELECT word, sum(tf) AS total, count(*) AS df FROM tf GROUP BY word),
r AS (SELECT *, row_number() OVER (ORDER BY total DESC, word) - 1 AS idx FROM s)
SELECT CAST(idx AS INTEGER) AS "index", word, ln((n_docs + 1.0) / (df + 1.0)) AS idf
FROM r, n WHERE idx < 10000
"""

ITEM_TERM_COUNTS_SQL = f"""
SELECT tf.item_id, v."index", tf.word, tf.tf
FROM ({TERM_FREQUENCIES_SQL}) tf JOIN ({KEYWORD_IDF_SQL}) v USING (word)
"""

TFIDF_KEYWORDS_SQL = f"""
SELECT item_id, word, tfidf FROM (
  SELECT tf.item_id, tf.word, tf.tf * v.idf AS tfidf,
         row_number() OVER (PARTITION BY tf.item_id ORDER BY tf.tf * v.idf DESC, tf.word) AS r
  FROM ({TERM_FREQUENCIES_SQL}) tf JOIN ({KEYWORD_IDF_SQL}) v USING (word))
WHERE r <= 20
"""

COOCCURRENCE_GRAPH_SQL = f"""
WITH w AS (SELECT item_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos
           FROM ({ITEM_TOKENS_SQL})),
e AS (SELECT a.item_id, a.word AS src, b.word AS dst
      FROM w a JOIN w b ON a.item_id = b.item_id AND b.pos > a.pos AND b.pos - a.pos <= 4
      WHERE a.word <> b.word)
SELECT DISTINCT item_id, src, dst FROM (SELECT * FROM e UNION ALL
                                        SELECT item_id, dst, src FROM e)
"""
