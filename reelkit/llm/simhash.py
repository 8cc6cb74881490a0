"""Near-duplicate documents by SimHash fingerprints.

Equal fingerprints are joined to one first.  Different ones within the bit distance must agree in
some two of ``bits + 2`` parts of the fingerprint, so the fingerprints that share two parts form a
shard.  Each shard's fingerprints go into a BK-tree, whose edges carry the Hamming distance of a
child to its parent; a search follows only the edges within the radius of its own distance.
The trees stay in the tasks that hold their shards: together they are as large as the corpus, too
large to broadcast.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.components import connected_components
from reelkit.llm.tables import numbered_rows, row_key, stored
from reelkit.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Fingerprints in one tree; a larger shard becomes several trees, each pair of which is compared.
TREE_SIZE = 2000


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over the word shingles of a UTF-8 text, as a signed number; 0 without words.

    A text shorter than one shingle is a shingle as a whole.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles, ones = max(1, len(words) - shingle_words + 1), np.zeros(64, np.int64)
    for start in range(0, shingles, 65536):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                           for i in range(start, min(start + 65536, shingles))], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), "big", signed=True)


def tree_links(codes: list[int], radius: int) -> list[tuple[int, int]]:
    """Links between unsigned codes up to ``radius`` bits apart that connect all who have any.

    The codes enter a BK-tree one by one; each is linked to those it finds there unless
    earlier links connect them already.
    """
    children: list[dict[int, int]] = []
    leader = list(range(len(codes)))

    def top(i: int) -> int:
        while leader[i] != i:
            leader[i] = i = leader[leader[i]]
        return i

    links = []
    for i, code in enumerate(codes):
        children.append({})
        if not i:
            continue
        ways = [0]
        while ways:
            at = ways.pop()
            bits = (codes[at] ^ code).bit_count()
            if bits <= radius and (one := top(at)) != (other := top(i)):
                leader[max(one, other)] = min(one, other)
                links.append((codes[at], code))
            ways += [child for edge, child in children[at].items()
                     if bits - radius <= edge <= bits + radius and child != i]
        at = 0
        while (nearer := children[at].get(bits := (codes[at] ^ code).bit_count())) is not None:
            at = nearer
        children[at][bits] = i
    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) between different fingerprints, enough to connect all within ``max_bits``."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in
              (a | b for a, b in combinations(parts, 2))]
    shared = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(m)
                                .alias("part")) for i, m in enumerate(signed)])
    rows = fingerprints.select("fingerprint", F.explode(shared).alias("_s")) \
        .select("fingerprint", "_s.pair", "_s.part")
    shards = rows.groupBy("pair", "part").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    trees = F.ceil(F.col("_n") / TREE_SIZE)
    own = F.pmod(F.xxhash64("fingerprint"), trees)
    cells = (rows.join(shards, ["pair", "part"]).withColumn("_own", own)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), trees - 1)))
             .groupBy("pair", "part", F.least("_own", "_other").alias("_low"),
                      F.greatest("_own", "_other").alias("_high"))
             .agg(F.collect_list("fingerprint").alias("codes")))

    @F.pandas_udf("array<struct<a: bigint, b: bigint>>")
    def links(codes: pd.Series) -> pd.Series:
        found = [np.array(tree_links(np.sort(shard).view(np.uint64).tolist(), max_bits),
                          np.uint64).reshape(-1, 2).view(np.int64).tolist() for shard in codes]
        return pd.Series([[{"a": a, "b": b} for a, b in shard] for shard in found])

    return cells.select(F.explode(links("codes")).alias("_l")).select("_l.a", "_l.b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Null texts and those
    without words have fingerprint zero and are linked like any other.  A row without a
    ``doc_id`` gets the component of its fingerprint, null if all its rows lack an id.
    An empty table gives an empty result; other columns are ignored.
    """
    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    prints = stored(docs.select("doc_id", fingerprint(F.col("text").cast("binary"))
                                .alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                      "distinct_fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    members = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    components = members.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(members.join(components, "root").select("fingerprint", "component_id"),
                        "fingerprint")
            .select("doc_id", hex_fingerprint(F.col("fingerprint")).alias("fingerprint"),
                    "component_id"))


def hex_fingerprint(fingerprint: Column) -> Column:
    """A signed 64-bit fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest ``doc_id``;
    same columns.  Rows are judged each for itself, also where they repeat a ``doc_id`` or lack one.
    """
    rows = numbered_rows(docs, "near_duplicate_rows")
    dropped = near_duplicates(rows.select(row_key().alias("doc_id"), "doc.text")).filter(
        "doc_id <> component_id")
    return rows.join(dropped.select("doc_id.row"), "row", "left_anti").select("doc.*")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
