"""Watch actions: cleaning, interest scores, engagement and daily item engagement.

``ratio`` below means ``duration / length``, the share of an item that was watched.  Ratio tests
are written in integers (``10 * duration > length``) so no rounding is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions.columns import catalogue_rows, covers_more_than, strict_time

DEFAULT_AS_OF = "2026-04-01 00:00:00"
SECONDS_PER_DAY = 86400
#: Parts that the watches of one item are joined in.
ITEM_PARTS = 16


def clean_actions(actions: DataFrame) -> DataFrame:
    """One row per distinct action with its parsed ``event_time`` and a ``valid`` flag.

    A row is valid when the user and a non-negative duration are present and the time parses.
    """
    distinct = actions.dropDuplicates()
    with_time = distinct.withColumn("event_time", strict_time("time"))
    valid = (F.col("sn").isNotNull() & F.col("event_time").isNotNull()
             & F.col("duration").isNotNull() & (F.col("duration") >= 0))
    return with_time.withColumn("valid", F.coalesce(valid, F.lit(False)))


def item_lengths(items: DataFrame) -> DataFrame:
    """Every distinct (item_id, length) of the catalogue with a positive length."""
    return (items.filter(F.col("length") > 0)
            .select(F.col("id").alias("item_id"), "length").distinct())


def with_lengths(actions: DataFrame, lengths: DataFrame) -> DataFrame:
    """``actions`` with the ``length`` of their item, by (item_id, length); other items drop out.

    The watches of an item are dealt over ITEM_PARTS parts, each with its own copy of the length, so
    that an item with much of all watches isn't joined, sorted and counted in a single task.  The copies
    are shuffled like the watches, as they would take much memory in every task.
    """
    parts = F.sequence(F.lit(0), F.lit(ITEM_PARTS - 1))
    what = [c for c in actions.columns if c != "item_id"]
    part = F.pmod(F.xxhash64(*what), F.lit(ITEM_PARTS)).cast("int")
    dealt = actions.withColumn("_part", part)
    copies = lengths.withColumn("_part", F.explode(parts)).hint("merge")
    return dealt.join(copies, ["item_id", "_part"]).drop("_part")


def timed_actions(actions: DataFrame) -> DataFrame:
    """Actions with a known user, a duration and a valid time (``event_time``)."""
    return (actions.filter(F.col("sn").isNotNull() & F.col("duration").isNotNull())
            .withColumn("event_time", strict_time("time"))
            .filter(F.col("event_time").isNotNull()))


def user_interest(actions: DataFrame, items: DataFrame,
                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How much each user cares about each watched item.

    An action scores ``10 * ratio / (ln(days) + 1)`` when the item was not watched to the end,
    else 0, where ``days`` is the whole number of days from the action to ``as_of`` (UTC text,
    at least 1 day).
    Per (user, item) the best score (floor 0) and the latest time are kept.  The aggregation is
    partial before the shuffle, so hot users and hot items are combined map-side.
    """
    acts = timed_actions(actions).select("sn", "item_id", "duration", "event_time")
    joined = with_lengths(acts, item_lengths(items))
    seconds = F.lit(as_of).cast("timestamp").cast("long") - F.col("event_time").cast("long")
    days = F.greatest(F.floor(seconds / SECONDS_PER_DAY), F.lit(1))
    score = F.when(F.col("duration") < F.col("length"),
                   10.0 * F.col("duration") / F.col("length") / (F.log(days) + 1.0)
                   ).otherwise(F.lit(0.0))
    return (joined.groupBy("sn", "item_id")
            .agg(F.max("event_time").alias("last_time"), F.max(score).alias("best"))
            .select("sn", "item_id", "last_time",
                    F.greatest(F.col("best"), F.lit(0.0)).alias("score")))


def engaged_pairs(actions: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (user, item) where a known user watched more than a tenth but not all of it."""
    acts = actions.filter(F.col("sn").isNotNull() & (F.col("sn") != "unknown")
                          & F.col("duration").isNotNull()).select("sn", "item_id", "duration")
    joined = with_lengths(acts, item_lengths(items))
    keep = covers_more_than(F.col("duration"), F.col("length"), 10) & (F.col("duration") < F.col("length"))
    return joined.filter(keep).select("sn", "item_id").distinct()


def flagged_watches(actions: DataFrame, catalogue: DataFrame, spread: bool = False) -> DataFrame:
    """Each action with a duration on an item of known length, with the item's length and three flags.

    ``engaged`` covers more than a tenth of the item but not all of it (content recall), ``clicked`` more
    than a tenth (click model), ``triggers`` more than half (online recall).  ``catalogue`` has one
    row per id.  Tables that are stored by item are joined as they lie; with ``spread``, the watches of an
    item go to several tasks (:func:`with_lengths`).
    """
    length, duration = F.col("length"), F.col("duration")
    clicked = covers_more_than(duration, length, 10)
    watched, lengths = actions.filter("duration IS NOT NULL"), catalogue.filter("length > 0").select("id", "length")
    joined = (with_lengths(watched, lengths.withColumnRenamed("id", "item_id")) if spread
              else watched.join(lengths, F.col("item_id") == F.col("id")))
    return (joined
            .select("sn", "item_id", "duration", "time", "length",
                    (clicked & (duration < length)).alias("engaged"), clicked.alias("clicked"),
                    covers_more_than(duration, length, 2).alias("triggers")))


def item_engagement_daily(actions: DataFrame, items: DataFrame) -> DataFrame:
    """Per item and UTC day: actions, distinct users, engaged watches and full watches."""
    acts = (actions.dropDuplicates()
            .withColumn("event_time", strict_time("time"))
            .filter(F.col("event_time").isNotNull() & F.col("duration").isNotNull()))
    lengths = (catalogue_rows(items).filter(F.col("length") > 0)
               .select(F.col("id").alias("item_id"), "length"))
    joined = with_lengths(acts, lengths)
    engaged = covers_more_than(F.col("duration"), F.col("length"), 10) & (F.col("duration") < F.col("length"))
    full = F.col("duration") >= F.col("length")
    return (joined.groupBy("item_id", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("actions"),
                 F.countDistinct("sn").alias("users"),
                 F.count(F.when(engaged, 1)).alias("engaged"),
                 F.count(F.when(full, 1)).alias("full")))


USER_INTEREST_SQL = """
WITH acts AS (
  SELECT sn, item_id, duration,
         CASE WHEN regexp_full_match(time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM user_action WHERE sn IS NOT NULL AND duration IS NOT NULL),
lens AS (SELECT DISTINCT id AS item_id, length FROM item_info WHERE length > 0),
j AS (
  SELECT a.sn, a.item_id, a.event_time, a.duration, l.length,
         greatest(floor(epoch(TIMESTAMP '2026-04-01 00:00:00' - a.event_time) / 86400), 1) AS days
  FROM acts a JOIN lens l USING (item_id) WHERE a.event_time IS NOT NULL)
SELECT sn, item_id, max(event_time) AS last_time,
       greatest(max(CASE WHEN duration < length
                         THEN 10.0 * duration / length / (ln(days) + 1) ELSE 0 END), 0) AS score
FROM j GROUP BY sn, item_id
"""

ENGAGED_PAIRS_SQL = """
SELECT DISTINCT a.sn, a.item_id
FROM user_action a JOIN (SELECT DISTINCT id, length FROM item_info WHERE length > 0) i
  ON a.item_id = i.id
WHERE a.sn IS NOT NULL AND a.sn <> 'unknown' AND a.duration IS NOT NULL
  AND 10 * a.duration > i.length AND a.duration < i.length
"""

ACTION_CLEANING_SQL = """
WITH d AS (SELECT DISTINCT * FROM user_action),
t AS (SELECT *, CASE WHEN regexp_full_match(time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                     THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS event_time FROM d)
SELECT sn, item_id, duration, time, position, event_time,
       coalesce(sn IS NOT NULL AND event_time IS NOT NULL AND duration IS NOT NULL
                AND duration >= 0, false) AS valid
FROM t
"""


def _catalogue_sql() -> str:
    from reelkit.operators.text import CATALOGUE_ROWS_SQL
    return CATALOGUE_ROWS_SQL


ITEM_ENGAGEMENT_DAILY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM user_action),
t AS (SELECT *, CASE WHEN regexp_full_match(time, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                     THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS event_time FROM d),
j AS (SELECT t.*, c.length FROM t JOIN ({_catalogue_sql()}) c ON t.item_id = c.id
      WHERE t.event_time IS NOT NULL AND t.duration IS NOT NULL AND c.length > 0)
SELECT item_id, CAST(event_time AS DATE) AS day, count(*) AS actions, count(DISTINCT sn) AS users,
       count(*) FILTER (WHERE 10 * duration > length AND duration < length) AS engaged,
       count(*) FILTER (WHERE duration >= length) AS "full"
FROM j GROUP BY item_id, CAST(event_time AS DATE)
"""

INTEREST_VECTORS_SQL = f"""
WITH kw AS (SELECT DISTINCT trim(unnest(string_split(keywords, ','))) AS value FROM item_info),
ix AS (SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS idx
       FROM kw WHERE value IS NOT NULL AND value <> ''),
slots AS (SELECT c.id AS item_id, list_sort(list(DISTINCT ix.idx)) AS indices
          FROM (SELECT id, trim(unnest(string_split(keywords, ','))) AS value
                FROM ({_catalogue_sql()})) c JOIN ix USING (value) GROUP BY c.id)
SELECT i.sn, i.item_id, CAST((SELECT count(*) FROM ix) AS INTEGER) AS size,
       coalesce(s.indices, []) AS indices,
       list_transform(coalesce(s.indices, []), lambda x: i.score) AS "values"
FROM ({USER_INTEREST_SQL}) i LEFT JOIN slots s USING (item_id)
"""

FLAGGED_WATCHES_SQL = """
WITH c AS (SELECT id, length FROM (
  SELECT id, length, row_number() OVER (PARTITION BY id ORDER BY title NULLS LAST, length NULLS LAST) AS r
  FROM item_info) WHERE r = 1 AND length > 0)
SELECT sn, item_id, duration, time, length,
       10::HUGEINT * duration > length AND duration < length AS engaged,
       10::HUGEINT * duration > length AS clicked, 2::HUGEINT * duration > length AS triggers
FROM user_action JOIN c ON item_id = id WHERE duration IS NOT NULL
"""
