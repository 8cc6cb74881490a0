"""Watch-event messages (``sn,item_id,duration,time,position``) as read from a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions.columns import INTEGER_PATTERN, covers_more_than, parse_bigint, strict_time


def parse_watch_messages(messages: DataFrame) -> DataFrame:
    """Validate messages by position; good rows typed, bad rows with a reason in ``err``.

    Fields are split on commas with empty fields kept and numbered from 1: user, item,
    duration, then an optional event time.
    """
    f = F.split(F.col("value"), ",", -1)
    n = F.size(f)
    user, item, dur, when = F.get(f, 0), F.get(f, 1), F.get(f, 2), F.get(f, 3)
    item_id, duration = parse_bigint(item), parse_bigint(dur)
    err = (F.when(F.col("value").isNull() | (n < 3), F.lit("too_few_fields"))
           .when(F.trim(user) == "", F.lit("empty_user"))
           .when(~item.rlike(INTEGER_PATTERN) | ~dur.rlike(INTEGER_PATTERN)
                 | item_id.isNull() | duration.isNull(), F.lit("bad_number")))
    ok = err.isNull()
    return messages.select(
        "msg_offset", F.when(ok, user).alias("sn"), F.when(ok, item_id).alias("item_id"),
        F.when(ok, duration).alias("duration"), F.when(ok, strict_time(when)).alias("event_time"),
        err.alias("err"))


def triggering_watches(parsed: DataFrame, lengths: DataFrame) -> DataFrame:
    """Good watches that covered more than half of a known item (``2 * duration > length``)."""
    return (parsed.filter(F.col("err").isNull())
            .join(lengths, "item_id")
            .filter(covers_more_than(F.col("duration"), F.col("length"), 2)))


WATCH_MESSAGE_PARSE_SQL = """
WITH s AS (SELECT msg_offset, value, string_split(value, ',') AS f FROM watch_stream),
e AS (SELECT *, CASE WHEN value IS NULL OR len(f) < 3 THEN 'too_few_fields'
                     WHEN trim(f[1], ' ') = '' THEN 'empty_user'
                     WHEN NOT regexp_full_match(f[2], '-?[0-9]+') OR NOT regexp_full_match(f[3], '-?[0-9]+')
                          OR TRY_CAST(f[2] AS BIGINT) IS NULL OR TRY_CAST(f[3] AS BIGINT) IS NULL
                     THEN 'bad_number' END AS err FROM s)
SELECT msg_offset,
       CASE WHEN err IS NULL THEN f[1] END AS sn,
       CASE WHEN err IS NULL THEN CAST(f[2] AS BIGINT) END AS item_id,
       CASE WHEN err IS NULL THEN CAST(f[3] AS BIGINT) END AS duration,
       CASE WHEN err IS NULL AND regexp_full_match(f[4], '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
            THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS event_time,
       err
FROM e
"""


def _triggers_sql() -> str:
    from reelkit.operators.text import CATALOGUE_ROWS_SQL
    return f"""
SELECT w.sn, w.item_id FROM ({WATCH_MESSAGE_PARSE_SQL}) w
JOIN ({CATALOGUE_ROWS_SQL}) c ON w.item_id = c.id
WHERE w.err IS NULL AND c.length > 0 AND 2 * w.duration > c.length
"""


def _online_sql() -> str:
    from reelkit.operators.recall import KEYWORD_NEIGHBOURS_SQL
    return f"""
SELECT DISTINCT t.sn, s.similar_id AS item_id
FROM ({_triggers_sql()}) t JOIN ({KEYWORD_NEIGHBOURS_SQL}) s USING (item_id)
"""


HOT_ITEMS_SQL = f"SELECT item_id, count(*) AS n FROM ({_triggers_sql()}) GROUP BY item_id"
ONLINE_RECALL_SQL = _online_sql()

LATEST_UPSERT_SQL = f"""
WITH cur AS (
  SELECT sn, item_id, CASE WHEN regexp_full_match(time, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                           THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS event_time,
         duration, 0 AS src
  FROM user_action WHERE sn IS NOT NULL AND duration IS NOT NULL),
upd AS (SELECT sn, item_id, event_time, duration, 1 AS src FROM ({WATCH_MESSAGE_PARSE_SQL})
        WHERE err IS NULL AND event_time IS NOT NULL),
a AS (SELECT * FROM cur WHERE event_time IS NOT NULL UNION ALL SELECT * FROM upd)
SELECT sn, item_id, arg_max(event_time, (event_time, duration, src)) AS event_time,
       arg_max(duration, (event_time, duration, src)) AS duration
FROM a GROUP BY sn, item_id
"""
