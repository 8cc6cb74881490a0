"""Scoring and evaluation: logistic scores, accuracy, ROC AUC, regression errors,
silhouette, seeded splits and class capping.

Every metric is an aggregation; nothing is collected row by row.  Rank-based metrics group by
score first and turn the global order into per-partition offsets, so no single task sees all
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.functions.columns import with_row
from reelkit.session import checkpoint


def logistic_scores(df: DataFrame, weights: dict[str, float], intercept: float,
                    out: str = "score") -> DataFrame:
    """``1 / (1 + exp(-(w.x + b)))``; null when any weighted input is null."""
    margin = None
    for name, w in weights.items():
        term = F.lit(w) * F.col(name)
        margin = term if margin is None else margin + term
    margin = F.lit(intercept) if margin is None else margin + F.lit(intercept)
    return df.withColumn(out, 1.0 / (1.0 + F.exp(-margin)))


def threshold_predictions(score: Column, threshold: float) -> Column:
    """1.0 when the score is strictly above ``threshold``, else 0.0."""
    return F.when(score > threshold, 1.0).otherwise(0.0)


def accuracy(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """(n, accuracy, error): share of right and wrong predictions."""
    right = (F.col(prediction) == F.col(label)).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(right).alias("accuracy")) \
        .withColumn("error", 1.0 - F.col("accuracy"))


def running_offsets(df: DataFrame, order: str, weight: str) -> DataFrame:
    """Add ``_before``: the sum of ``weight`` over all rows with a smaller ``order`` value.

    ``order`` must be unique.  Rows are range-partitioned by ``order``; each partition sums
    its weights, a window over those few partition totals gives each partition an offset, and
    a window inside each partition finishes the running sum.
    """
    tagged = checkpoint(df.repartitionByRange(order).withColumn("_pid", F.spark_partition_id()))
    totals = tagged.groupBy("_pid").agg(F.sum(weight).alias("_t"))
    prev = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_t").over(prev), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn("_before", F.col("_off") + F.coalesce(F.sum(weight).over(inside),
                                                              F.lit(0)))
            .drop("_pid", "_off"))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label",
            positive: float = 1.0) -> DataFrame:
    """Rank-sum AUC with mid-ranks for ties; null when a class is empty.

    ``auc = (sum of positive ranks - M(M+1)/2) / (M * N)``.  Only equal scores tie.
    """
    s = scored.filter(F.col(score).isNotNull())
    by_score = s.groupBy(F.col(score).alias("s")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col(label) == positive, 1)).alias("pos"))
    ranked = running_offsets(by_score, "s", "n")
    mid = F.col("_before") + (F.col("n") + 1) / 2.0
    return ranked.agg(F.sum(F.col("pos") * mid).alias("rank_sum"),
                      F.sum("pos").alias("m"), F.sum(F.col("n") - F.col("pos")).alias("nn")) \
        .select(F.when((F.col("m") > 0) & (F.col("nn") > 0),
                       (F.col("rank_sum") - F.col("m") * (F.col("m") + 1) / 2.0)
                       / (F.col("m") * F.col("nn"))).alias("auc"))


def regression_metrics(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """(n, mae, rmse) of the residuals ``label - prediction``."""
    r = F.col(label) - F.col(prediction)
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(r)).alias("mae"),
                  F.sqrt(F.avg(r * r)).alias("rmse"))


def silhouette(df: DataFrame, features: list[str], cluster: str) -> DataFrame:
    """Mean squared-Euclidean silhouette, computed in closed form.

    For a point x and cluster C with n members, vector sum S and summed squared norms Q, the
    summed squared distance from x to C is ``n |x|^2 - 2 x.S + Q``.  The per-cluster sums are
    one small array broadcast to every row, so the cost is linear in the rows and no pairs
    are formed.  A point alone in its cluster scores 0; fewer than two clusters gives null.
    """
    norm2 = sum((F.col(c) * F.col(c) for c in features), F.lit(0.0))
    stats = df.groupBy(F.col(cluster).alias("c")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(norm2).alias("q"),
        F.array(*[F.sum(c) for c in features]).alias("s"))
    packed = stats.agg(F.collect_list(F.struct("c", "n", "q", "s")).alias("_cl"))
    x = F.array(*[F.col(c) for c in features])

    def total(cl):
        dot = F.aggregate(F.zip_with(x, cl["s"], lambda a, b: a * b), F.lit(0.0),
                          lambda acc, v: acc + v)
        return cl["n"] * F.col("_norm2") - 2 * dot + cl["q"]

    rows = with_row(df.select(cluster, *features).withColumn("_norm2", norm2), packed)
    own = F.get(F.filter("_cl", lambda cl: cl["c"] == F.col(cluster)), 0)
    others = F.filter("_cl", lambda cl: cl["c"] != F.col(cluster))
    a = total(own) / (own["n"] - 1)
    b = F.array_min(F.transform(others, lambda cl: total(cl) / cl["n"]))
    s = F.when(own["n"] <= 1, 0.0).otherwise(
        F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0)))
    return rows.agg(F.when(F.max(F.size("_cl")) >= 2, F.avg(s)).alias("silhouette"))


def seeded_side(key: Column, seed: int, weights: tuple[float, float] = (0.7, 0.3),
                names: tuple[str, str] = ("train", "test")) -> Column:
    """'train' or 'test' from a hash of (seed, key): the same on every run and partitioning."""
    u = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)).cast("double") / float(1 << 53)
    cut = weights[0] / (weights[0] + weights[1])
    return F.when(u < cut, names[0]).otherwise(names[1])


def cap_class(df: DataFrame, label: str, value: float, cap: int, order: str) -> DataFrame:
    """Keep every row of other classes and the first ``cap`` rows of class ``value`` by
    ``order``.  The capped class is a bounded global top-k (each partition keeps at most
    ``cap`` rows before they are merged), so a large class is never gathered in one task."""
    others = df.filter(~F.col(label).eqNullSafe(F.lit(value)))
    kept = df.filter(F.col(label) == value).orderBy(order).limit(cap)
    return others.unionByName(kept)


# DuckDB statements for the metrics over the health records with the given scoring model.
HEALTH_SCORES_SQL = """
SELECT record_id,
       1.0 / (1.0 + exp(-(0.06 * age + 0.12 * bmi + 0.5 * glucose + 0.2 * cholesterol
                          - 0.08 * activity - 9.5))) AS score, label
FROM health_checks
"""

THRESHOLD_ACCURACY_SQL = f"""
SELECT count(*) AS n, avg(CASE WHEN (CASE WHEN score > 0.3 THEN 1.0 ELSE 0.0 END) = label
                               THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({HEALTH_SCORES_SQL}) WHERE score IS NOT NULL
"""

CLASSIFICATION_ACCURACY_SQL = f"""
SELECT acc AS accuracy, 1 - acc AS error FROM (
  SELECT avg(CASE WHEN (CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END) = label
                  THEN 1.0 ELSE 0.0 END) AS acc
  FROM ({HEALTH_SCORES_SQL}) WHERE score IS NOT NULL)
"""

ROC_AUC_SQL = f"""
WITH s0 AS (SELECT score, label FROM ({HEALTH_SCORES_SQL})
            WHERE score IS NOT NULL),
s AS (SELECT score, label, rank() OVER (ORDER BY score) AS r0,
             count(*) OVER (PARTITION BY score) AS c FROM s0),
m AS (SELECT sum(CASE WHEN label = 1.0 THEN r0 + (c - 1) / 2.0 END) AS rs,
             count(*) FILTER (WHERE label = 1.0) AS mp,
             count(*) FILTER (WHERE label <> 1.0) AS nn FROM s)
SELECT CASE WHEN mp > 0 AND nn > 0 THEN (rs - mp * (mp + 1) / 2.0) / (mp * nn) END AS auc FROM m
"""

SILHOUETTE_SQL = """
WITH p AS (SELECT row_number() OVER () AS i, label AS c, age, bmi, glucose FROM health_checks
           WHERE age IS NOT NULL AND bmi IS NOT NULL AND glucose IS NOT NULL),
d AS (SELECT a.i, a.c, b.c AS oc,
             sum((a.age - b.age) ^ 2 + (a.bmi - b.bmi) ^ 2 + (a.glucose - b.glucose) ^ 2) AS s,
             count(*) AS n
      FROM p a JOIN p b ON a.i <> b.i GROUP BY a.i, a.c, b.c),
per AS (SELECT i, max(CASE WHEN oc = c THEN s / n END) AS a,
               min(CASE WHEN oc <> c THEN s / n END) AS b FROM d GROUP BY i),
k AS (SELECT count(DISTINCT c) AS k FROM p)
SELECT CASE WHEN (SELECT k FROM k) >= 2 THEN
  avg(CASE WHEN per.a IS NULL THEN 0.0
           WHEN greatest(per.a, per.b) = 0 THEN 0.0
           ELSE (per.b - per.a) / greatest(per.a, per.b) END) END AS silhouette
FROM p LEFT JOIN per USING (i)
"""

CLASS_RESAMPLE_SQL = """
SELECT * FROM health_checks WHERE label IS DISTINCT FROM 1.0
UNION ALL
(SELECT * FROM health_checks WHERE label = 1.0 ORDER BY record_id LIMIT 1)
"""
