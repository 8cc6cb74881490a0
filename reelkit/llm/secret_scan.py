"""Secrets in texts: by pattern, and by how random a string looks.

Three patterns name secrets outright.  What they find also serves as labelled samples of random
strings, and the other words of the texts as samples of ordinary identifiers.  Two Markov models of
neighbouring characters, one of each kind, then judge every long string: where the model of random
strings explains it far better, it is reported too.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.tables import stored
from reelkit.sources.tables import read_table

#: Kinds of secrets in the order of the report: pattern, group that holds the value, characters that
#: the value has at least.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Strings that the Markov models judge: keys in groups and the alphabets of base64 included.
LONG_STRING = r"[A-Za-z0-9+/_=-]{16,}"
#: Samples of ordinary identifiers, too short to be judged, and the documents that they are taken from,
#: about.
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{4,15}(?![A-Za-z0-9+/_=-])"
SAMPLE_DOCS = 5000
MARKOV = "markov"
KINDS = [*PATTERNS, MARKOV]
#: Characters that the models know; capitals count as small letters, separators say nothing.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789"
#: Natural logarithm of how much likelier a string must be as a random one.
MIN_RATIO = 12.0


def pattern_spans(text: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """Array of (start, kind, finish, value) of a pattern's leftmost matches whose value is long
    enough.  Places count characters; ``finish`` is exclusive.

    The lengths of the matches and of the texts between them give the places.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    between = F.split(text, pattern, -1)
    matches = F.arrays_zip(whole.alias("whole"), values.alias("value"),
                           F.slice(between, 1, F.size(whole)).alias("before"))
    empty = F.array().cast("array<struct<start: int, kind: int, finish: int, value: string>>")

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["before"])
        finish = start + F.length(match["whole"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), finish.alias("finish"),
                        match["value"].alias("value"))
        return F.struct(finish.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add,
                        lambda state: state["spans"])
    return F.when(text.rlike(pattern), F.filter(found, lambda s: F.length(s["value"]) >= least)) \
        .otherwise(empty)


def neighbours(value: Column) -> Column:
    """Every two letters or digits that follow each other, in order and in lower case."""
    return F.regexp_extract_all(F.lower(value), F.lit("(?=([a-z0-9]{2}))"), F.lit(1))


def character_pairs(strings: DataFrame) -> DataFrame:
    """(random, pair, n): how often two characters follow each other in labelled strings
    (value, random)."""
    return (strings.select("random", F.explode(neighbours(F.col("value"))).alias("pair"))
            .groupBy("random", "pair").agg(F.count(F.lit(1)).alias("n")))


def ratio_table(strings: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each pair of ALPHABET characters, random against ordinary, row by row.

    Every pair counts once more than it was seen, so without samples all ratios are zero.  Half of
    the random model is uniform, for random strings of other characters than the samples have.
    """
    size = len(ALPHABET)
    counts = np.ones((2, size, size))
    for random, pair, n in character_pairs(strings).collect():
        counts[int(random), ALPHABET.index(pair[0]), ALPHABET.index(pair[1])] += n
    ordinary, random = counts / counts.sum(2, keepdims=True)
    return np.log((random + 1 / size) / 2 / ordinary).ravel()


def randomness(value: Column, table: np.ndarray) -> Column:
    """Sum of the ratios of a string's neighbouring ALPHABET characters."""
    ratios = F.lit(table)
    return F.aggregate(neighbours(value), F.lit(0.0), lambda total, pair: total + F.get(
        ratios, character_place(pair.substr(1, 1)) * len(ALPHABET)
        + character_place(pair.substr(2, 1))))


def character_place(character: Column) -> Column:
    """Place of a character in ALPHABET, from 0."""
    return F.position(character, F.lit(ALPHABET)) - 1


def ordinary_samples(docs: DataFrame, rows: int) -> DataFrame:
    """(value, random): identifiers of about SAMPLE_DOCS documents, picked by a hash of their ids,
    without what the patterns find."""
    picked = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(max(rows, 1))) < SAMPLE_DOCS)
    rest = F.col("text")
    for pattern, _, _ in PATTERNS.values():
        rest = F.regexp_replace(rest, pattern, " ")
    return picked.select(F.explode(F.regexp_extract_all(rest, F.lit(IDENTIFIER), F.lit(0)))
                         .alias("value"), F.lit(False).alias("random"))


def scan_secrets(docs: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """(doc_id, spans), one row per row of ``docs``: an array of (start, kind, finish), in order.

    ``kind`` is a place in KINDS.  Strings that overlap a pattern's match aren't judged again,
    nor are plain numbers.  A null text counts as empty and has no spans; other columns are ignored,
    and rows with the same ``doc_id`` are scanned each for itself.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.concat(*[pattern_spans(text, pattern, group, least, kind)
                      for kind, (pattern, group, least) in enumerate(PATTERNS.values())])
    found = docs.select("doc_id", base.alias("base"), pattern_spans(
        text, LONG_STRING, 0, 0, len(PATTERNS)).alias("strings"))
    apart = F.filter("strings", lambda s: s["value"].rlike("[A-Za-z]") & ~F.exists("base", lambda b: (
        b["start"] < s["finish"]) & (s["start"] < b["finish"])))
    found = stored(found.select("doc_id", "base", apart.alias("strings")), "secret_candidates")
    table = ratio_table(
        found.select(F.explode("base.value").alias("value"), F.lit(True).alias("random"))
        .unionByName(ordinary_samples(docs, found.count())))
    judged = F.filter("strings", lambda s: randomness(s["value"], table) >= min_ratio)
    spans = F.transform(F.array_sort(F.concat("base", judged)), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["finish"].alias("finish")))
    return found.select("doc_id", spans.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` each, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["finish"].cast("string"))), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: how many each pattern found, a digest of those, and all spans."""
    found = scan_secrets(read_table(spark, base_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select(
        "doc_id", *[of_kind(i).alias(f"n_{name}") for i, name in enumerate(PATTERNS)],
        F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"))
