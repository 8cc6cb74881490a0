"""Graph ranking: PageRank over the item transition graph of user watch sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkit.session import checkpoint

DAMPING = 0.85
ROUNDS = 10
CHECKPOINT_EVERY = 3


def consecutive_pairs(df: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """(key, src, dst): each row's ``value`` with the next row's, per ``key`` in ``order``.

    Skew-safe: rows are range-partitioned on (key, order) -- a key holding a third of all rows
    is spread over many partitions -- and tagged with their partition (checkpointed so the
    tag is stable).  Pairs inside a partition come from ``lead`` over that partition; the pair
    that straddles two neighbouring partitions joins each partition's last row to the next
    partition's first row, a table of two rows per partition.
    """
    cols = [key, *order, value]
    tagged = checkpoint(df.select(*cols).repartitionByRange(key, *order)
                        .withColumn("_pid", F.spark_partition_id()))
    w = Window.partitionBy("_pid").orderBy(key, *order)
    inside = (tagged.select(key, F.col(value).alias("src"),
                            F.lead(key).over(w).alias("_next_key"),
                            F.lead(value).over(w).alias("dst"))
              .filter(F.col("_next_key") == F.col(key)).select(key, "src", "dst"))
    ordering = F.struct(*[F.col(c) for c in [key, *order]])
    ends = tagged.groupBy("_pid").agg(
        F.min_by(F.struct(key, value), ordering).alias("first"),
        F.max_by(F.struct(key, value), ordering).alias("last"))
    nonempty = ends.select("_pid", "first", "last")
    nxt = Window.orderBy("_pid")
    linked = nonempty.select(F.col("last"), F.lead("first").over(nxt).alias("next_first"))
    across = (linked.filter(F.col("next_first").isNotNull()
                            & (F.col(f"last.{key}") == F.col(f"next_first.{key}")))
              .select(F.col(f"last.{key}").alias(key), F.col(f"last.{value}").alias("src"),
                      F.col(f"next_first.{value}").alias("dst")))
    return inside.unionByName(across)


def watch_transitions(actions: DataFrame) -> DataFrame:
    """(src, dst) for consecutive different items in each user's time-ordered watches.

    Rows are ordered per user by (time, item, duration); repeated edges are kept.
    """
    pairs = consecutive_pairs(actions, "sn", ["event_time", "item_id", "duration"], "item_id")
    return pairs.filter(F.col("src") != F.col("dst")).select("src", "dst")


def pagerank(edges: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING,
             checkpoint_every: int = CHECKPOINT_EVERY) -> DataFrame:
    """(node, rank) after ``rounds`` synchronous updates, unnormalised.

    Every source starts at 1; ``rank(v) = (1 - d) + d * sum rank(u) * m(u, v) / outdeg(u)``
    where ``m`` counts repeated edges.  Only nodes reached from a ranked node in the previous
    round keep a rank, so mass of nodes without out-edges is lost.  Edges are first reduced to
    weighted distinct pairs; the rank lineage is cut with a checkpoint every few rounds.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weighted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    out = weighted.groupBy("src").agg(F.sum("m").alias("outdeg"))
    # Edge shares are checkpointed, then hash-partitioned by source and cached (a cached plan
    # keeps its partitioning), so each round shuffles only the node-sized rank table, never
    # the edges; a lost cache block is rebuilt from the checkpoint.
    share = checkpoint(weighted.join(out, "src").select(
        "src", "dst", (F.col("m") / F.col("outdeg")).alias("w"))).repartition(parts, "src").cache()
    ranks = out.select(F.col("src").alias("node"), F.lit(1.0).alias("rank"))
    for i in range(rounds):
        contrib = (share.join(ranks.withColumnRenamed("node", "src"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("s")))
        ranks = contrib.select(F.col("dst").alias("node"),
                               ((1 - damping) + damping * F.col("s")).alias("rank"))
        if i + 1 == rounds or checkpoint_every and (i + 1) % checkpoint_every == 0:
            ranks = checkpoint(ranks)
    share.unpersist()
    return ranks


def _pagerank_sql(rounds: int = ROUNDS) -> str:
    steps = []
    for i in range(1, rounds + 1):
        steps.append(f"""r{i} AS (SELECT e.dst AS node, 0.15 + 0.85 * sum(r.rank / o.outdeg) AS rank
  FROM e JOIN o USING (src) JOIN r{i - 1} r ON r.node = e.src GROUP BY e.dst)""")
    chain = ",\n".join(steps)
    return f"""
WITH a AS (SELECT DISTINCT * FROM user_action WHERE sn IS NOT NULL AND sn <> 'unknown'),
t AS (SELECT sn, item_id, duration,
             CASE WHEN regexp_full_match(time, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                  THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS ts FROM a),
s AS (SELECT item_id AS src,
             lead(item_id) OVER (PARTITION BY sn ORDER BY ts, item_id, duration) AS dst
      FROM t WHERE ts IS NOT NULL),
e AS (SELECT src, dst FROM s WHERE dst IS NOT NULL AND dst <> src),
o AS (SELECT src, count(*) AS outdeg FROM e GROUP BY src),
r0 AS (SELECT src AS node, 1.0 AS rank FROM o),
{chain}
SELECT node AS item_id, rank FROM r{rounds}
"""


ITEM_PAGERANK_SQL = _pagerank_sql()
