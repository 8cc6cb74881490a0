"""Nearest neighbours of embeddings by multi-index hashing.

A rotation learned from a sample turns each vector into a binary code whose Hamming distances follow
the angles between vectors.  Each shard of the vectors indexes its codes by every one of their
bytes.  Codes within a radius of ``r`` bits must be within ``r / 8`` bits in one of the eight bytes
(pigeonhole), so probing the nearby values of each byte finds all of them.  The original vectors
then rank what was found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.llm.tables import stored
from reelkit.sources.tables import read_table

NEIGHBOURS = 5
#: Bits in which the codes of a query and of what it is compared with differ at most; more only
#: where a shard has too few such codes.
RADIUS = 28
BYTES = 8
#: Vectors that the rotation is learned from at most.
SAMPLE_ROWS = 20_000
#: Vectors of a shard, and queries that visit it together.
SHARD_ROWS = 20_000
QUERY_ROWS = 4_000

_VALUES = np.arange(256, dtype=np.uint8)
_BITS_APART = np.bitwise_count(_VALUES[:, None] ^ _VALUES[None, :])


def learn_rotation(vectors: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Columns that map a unit vector to the 64 numbers whose signs are its code.

    Principal directions are rotated until the signs lose as little as possible (iterative
    quantisation).  Vectors with fewer than 64 components are projected to more directions.
    """
    width = vectors.shape[1]
    start = np.random.default_rng(0).normal(size=(max(width, 8 * BYTES), 8 * BYTES))
    if not len(vectors) or width < 8 * BYTES:
        return start[:width]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    _, directions = np.linalg.eigh(unit.T @ unit)
    directions = directions[:, ::-1][:, :8 * BYTES]
    projected, rotation = unit @ directions, np.linalg.qr(start[:8 * BYTES])[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return directions @ rotation


def codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Binary codes, one row of bytes per vector."""
    return np.packbits(vectors @ rotation > 0, axis=1)


class CodeIndex:
    """Binary codes indexed by each of their bytes."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.order = [np.argsort(rows[:, i], kind="stable") for i in range(BYTES)]
        self.starts = [np.searchsorted(rows[o, i], np.arange(257))
                       for i, o in enumerate(self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes at most ``radius`` bits from ``code``."""
        found = np.zeros(len(self.rows), bool)
        for i in range(BYTES):
            near = np.flatnonzero(_BITS_APART[code[i]] <= radius // BYTES)
            starts, order = self.starts[i], self.order[i]
            found[np.concatenate([order[starts[v]:starts[v + 1]] for v in near])] = True
        places = np.flatnonzero(found)
        return places[np.bitwise_count(self.rows[places] ^ code).sum(1) <= radius]


def search_shard(queries: pd.DataFrame, vectors: pd.DataFrame, rotation: np.ndarray, k: int,
                 radius: int) -> pd.DataFrame:
    """(query_id, vec_id, score) of the ``k`` best finds in one shard for each query.

    The radius of a query grows until it holds ``k`` vectors or the whole shard.
    """
    ids = vectors["vec_id"].to_numpy()
    rows = np.array(vectors["embedding"].tolist(), dtype=float)
    norms = np.sqrt((rows * rows).sum(1))
    index, found = CodeIndex(codes(rows, rotation)), []
    wanted = np.array(queries["embedding"].tolist(), dtype=float)
    for query_id, vector, code in zip(queries["vec_id"], wanted, codes(wanted, rotation)):
        for reach in range(radius, 8 * BYTES + BYTES, BYTES):
            places = index.within(code, min(reach, 8 * BYTES))
            places = places[ids[places] != query_id]
            if len(places) >= k:
                break
        scores = (rows[places] * vector).sum(1) / (norms[places] * np.sqrt((vector * vector).sum()))
        best = np.lexsort((ids[places], -scores))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[places][best],
                                   "score": scores[best]}))
    return pd.concat(found)


def usable(vector: Column) -> Column:
    """True for vectors whose components are all finite numbers and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS,
                       radius: int = RADIUS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest cosine to each query.

    ``is_query`` picks the queries among the rows (vec_id, embedding); each is compared with
    all other rows of its length.  Ties go to the smaller ``vec_id``.  Vectors that are null,
    zero or not finite and rows without an id take no part, and an id that comes repeatedly counts
    once.  Of identical vectors only the ``k + 1`` smallest ids can be among the nearest, so the
    others are left out of the index, though they may be queries.
    """
    rows = stored(vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
                  .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
                  .withColumn("width", F.size("embedding")), "vectors")
    same = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = stored(rows.withColumn("_n", F.row_number().over(same)).filter(F.col("_n") <= k + 1)
                     .drop("_n"), "indexed_vectors")
    queries = rows.filter(is_query)
    shards = -(-indexed.count() // SHARD_ROWS)
    blocks = -(-queries.count() // QUERY_ROWS)
    rotations = {}
    for width, in indexed.select("width").distinct().collect():
        sample = (indexed.filter(F.col("width") == width).orderBy(F.xxhash64("vec_id"))
                  .limit(SAMPLE_ROWS).select("embedding").toPandas())
        rotations[width] = learn_rotation(np.array(sample["embedding"].tolist(), dtype=float))

    def search(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_shard(asked, held, rotations[key[0]], k, radius)

    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))).cast("int")
    keys = ["width", "shard", "block"]
    found = (queries.withColumn("block", dealt(blocks)).withColumn("shard", each(shards))
             .groupBy(*keys).cogroup(
                 indexed.withColumn("shard", dealt(shards)).withColumn("block", each(blocks))
                 .groupBy(*keys))
             .applyInPandas(search, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding among all others."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)
