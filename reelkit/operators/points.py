"""Loyalty-points orders: order hour and trailing-window burst counts for abuse models.

The burst count of an order is the number of the member's orders in ``(t - window, t]``.
Orders are first counted per (member, second); the range window then runs over those per-second
counts, so a member with a huge number of orders costs at most one row per distinct second,
and the result joins back on (member, second).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkit.functions.columns import strict_time

BURST_SECONDS = 10


def order_times(orders: DataFrame) -> DataFrame:
    """Distinct orders with a member and a valid time: + (ts, epoch_s, hour)."""
    return (orders.dropDuplicates()
            .filter(F.col("member_id").isNotNull())
            .withColumn("ts", strict_time("time"))
            .filter(F.col("ts").isNotNull())
            .withColumn("epoch_s", F.unix_seconds("ts"))
            .withColumn("hour", F.hour("ts")))


def burst_counts(timed: DataFrame, seconds: int = BURST_SECONDS) -> DataFrame:
    """Adds ``n``: the member's orders in ``(t - seconds, t]``, the order and ties included."""
    per_second = timed.groupBy("member_id", "epoch_s").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("member_id").orderBy("epoch_s").rangeBetween(-(seconds - 1), 0)
    trailing = per_second.select("member_id", "epoch_s", F.sum("_c").over(w).alias("n"))
    return timed.join(trailing, ["member_id", "epoch_s"])


def order_features(orders: DataFrame, seconds: int = BURST_SECONDS) -> DataFrame:
    """(id, member_id, hour, n) per valid order."""
    return burst_counts(order_times(orders), seconds).select(
        "id", "member_id", F.col("hour").cast("int").alias("hour"),
        F.col("n").cast("bigint").alias("n"))


def member_summary(orders: DataFrame, seconds: int = BURST_SECONDS) -> DataFrame:
    """Per member: valid orders, the largest burst and the first and last order time."""
    b = burst_counts(order_times(orders), seconds)
    return b.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("orders"), F.max("n").cast("bigint").alias("max_burst"),
        F.min("ts").alias("first_time"), F.max("ts").alias("last_time"))


def labelled_examples(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Order features joined to their labels (repeated label rows count once)."""
    return features.join(labels.dropDuplicates(["id"]).select("id", "label"), "id")


def libsvm_lines(examples: DataFrame) -> DataFrame:
    """(id, line) with ``label 1:hour 2:n`` in plain integers."""
    return examples.select("id", F.concat_ws(
        " ", F.col("label").cast("bigint").cast("string"),
        F.concat(F.lit("1:"), F.col("hour").cast("string")),
        F.concat(F.lit("2:"), F.col("n").cast("string"))).alias("line"))


ORDER_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT * FROM points_orders WHERE member_id IS NOT NULL),
t AS (SELECT id, member_id,
             CASE WHEN regexp_full_match(time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                  THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS ts FROM d),
v AS (SELECT id, member_id, ts, epoch(ts) AS s FROM t WHERE ts IS NOT NULL)
SELECT a.id, a.member_id, CAST(hour(a.ts) AS INTEGER) AS hour,
       (SELECT count(*) FROM v b WHERE b.member_id = a.member_id
          AND b.s > a.s - 10 AND b.s <= a.s) AS n
FROM v a
"""

MEMBER_SUMMARY_SQL = f"""
WITH f AS ({ORDER_FEATURES_SQL.replace("SELECT a.id, a.member_id,", "SELECT a.id, a.member_id, a.ts,")})
SELECT member_id, count(*) AS orders, max(n) AS max_burst, min(ts) AS first_time,
       max(ts) AS last_time
FROM f GROUP BY member_id
"""

LIBSVM_EXPORT_SQL = f"""
SELECT f.id, CAST(l.label AS VARCHAR) || ' 1:' || f.hour || ' 2:' || f.n AS line
FROM ({ORDER_FEATURES_SQL}) f JOIN (SELECT DISTINCT id, label FROM points_labels) l USING (id)
"""

LIBSVM_READ_SQL = f"""
SELECT f.id, CAST(l.label AS DOUBLE) AS label, [1, 2] AS indices,
       [CAST(f.hour AS DOUBLE), CAST(f.n AS DOUBLE)] AS "values"
FROM ({ORDER_FEATURES_SQL}) f JOIN (SELECT DISTINCT id, label FROM points_labels) l USING (id)
"""

ORDER_EVENT_TIMES_SQL = """
WITH d AS (SELECT DISTINCT * FROM points_orders),
t AS (SELECT *, CASE WHEN regexp_full_match(time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                     THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS event_time FROM d)
SELECT id, member_id, time, event_time, CAST(hour(event_time) AS INTEGER) AS hour,
       epoch_ms(event_time) AS epoch_ms
FROM t
"""
