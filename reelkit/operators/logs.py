"""Web access-log and tagged-log structuring, key-store memory reports and log word counts.

The transforms are stateless column expressions, so the same function structures a batch
DataFrame or a streaming one.  Nothing is dropped for being malformed: a record keeps the
fields found before the problem and gets an error code instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.functions.columns import parse_bigint, url_parts, with_row

MARKER = "[AUTHLOG]"
MIN_TOKENS = 11
LINE_TIME = "yyyy-MM-dd HH:mm:ss.SSS"
KEY_DUMP_HEADER = "database,type,key,size_in_bytes,encoding,num_elements,len_largest_element,expiry"

ACCESS_COLUMNS = ["msg_offset", "message", "date", "client_id", "method", "url",
                  "protocol", "authority", "path", "err_msg"]
TAGGED_COLUMNS = ["msg_offset", "message", "tags", "request_time", "client_id", "method", "url",
                  "protocol", "authority", "path", "err_msg"]


def _access_fields(message: Column) -> dict[str, Column]:
    """Fields of an access line: tokens split on runs of spaces, empty tokens dropped.

    Tokens 0 and 1 are date and time, 8 the client, 9 the method and 10 the URL.
    """
    tokens = F.array_remove(F.split(message, " "), "")
    n = F.size(tokens)
    url = F.get(tokens, 10)
    protocol, authority, path = url_parts(url)
    return {
        "date": F.when(n >= 2, F.concat_ws(" ", F.get(tokens, 0), F.get(tokens, 1))),
        "client_id": F.get(tokens, 8),
        "method": F.get(tokens, 9),
        "url": url,
        "protocol": protocol,
        "authority": authority,
        "path": path,
        "short": n < MIN_TOKENS,
    }


def structure_access_lines(lines: DataFrame) -> DataFrame:
    """One record per raw access line (``msg_offset``, ``value``), never dropped.

    Lines with fewer than 11 tokens keep what was found and get ``err_msg = 'short_line'``.
    """
    f = _access_fields(F.col("value"))
    return lines.select(
        "msg_offset", F.col("value").alias("message"), f["date"].alias("date"),
        f["client_id"].alias("client_id"), f["method"].alias("method"), f["url"].alias("url"),
        f["protocol"].alias("protocol"), f["authority"].alias("authority"),
        f["path"].alias("path"),
        F.when(f["short"], F.lit("short_line")).alias("err_msg"))


def structure_tagged_logs(records: DataFrame, marker: str = MARKER, keep: tuple[str, ...] = ()
                          ) -> DataFrame:
    """Keep records whose raw text contains ``marker`` and structure their JSON.

    Invalid JSON gives ``err_msg = 'bad_json'`` and nothing else; a missing or null
    ``message`` gives ``'no_message'`` and keeps only ``tags``; otherwise the message is an
    access line structured as in :func:`structure_access_lines`.  ``tags`` is the member as
    text: a string's content, or the compact JSON of any other value.  Columns of ``records`` named in
    ``keep`` come along.
    """
    kept = records.filter(F.col("value").contains(marker))
    # Inside brackets, text after the object or single quotes break the strict parser.
    boxed = F.concat(F.lit("["), F.col("value"), F.lit("]"))
    is_object = (F.try_parse_json(boxed).isNotNull() & (F.json_array_length(boxed) == 1)
                 & F.json_object_keys("value").isNotNull())
    parsed = F.from_json("value", "message string, tags string")
    staged = kept.select("msg_offset", *keep, is_object.alias("_ok"), parsed.alias("_j"))
    message = F.when(F.col("_ok"), F.col("_j.message"))
    f = _access_fields(message)
    has_msg = message.isNotNull()

    def when_msg(c: Column) -> Column:
        return F.when(has_msg, c)

    err = (F.when(~F.col("_ok"), F.lit("bad_json"))
           .when(~has_msg, F.lit("no_message"))
           .when(f["short"], F.lit("short_line")))
    return staged.select(
        "msg_offset", message.alias("message"),
        F.when(F.col("_ok"), F.col("_j.tags")).alias("tags"),
        when_msg(f["date"]).alias("request_time"), when_msg(f["client_id"]).alias("client_id"),
        when_msg(f["method"]).alias("method"), when_msg(f["url"]).alias("url"),
        when_msg(f["protocol"]).alias("protocol"), when_msg(f["authority"]).alias("authority"),
        when_msg(f["path"]).alias("path"), err.alias("err_msg"), *keep)


def as_json_records(structured: DataFrame, key: str = "msg_offset") -> DataFrame:
    """(key, value) with each row as one JSON text; null fields are omitted."""
    return structured.select(F.col(key).cast("string").alias("key"),
                             F.to_json(F.struct(*structured.columns)).alias("value"))


def access_log_table(lines: DataFrame) -> DataFrame:
    """Well-formed access lines with a parsed ``event_time`` (``yyyy-MM-dd HH:mm:ss.SSS``)."""
    s = structure_access_lines(lines).filter(F.col("err_msg").isNull())
    return s.select(
        "msg_offset",
        F.try_to_timestamp(F.col("date"), F.lit(LINE_TIME)).alias("event_time"),
        "client_id", "method", "url", "protocol", "authority", "path")


def hourly_traffic(lines: DataFrame) -> DataFrame:
    """(hour, authority, requests, failures, slowest_ms) of well-formed access lines.

    Failures have a three-digit status from 400 to 599.  Lines without a valid time or host count in
    groups of their own; costs that aren't written as ``cost=<digits>ms`` are ignored.
    """
    tokens = F.array_remove(F.split("message", " "), "")
    cost = parse_bigint(F.regexp_extract(F.get(tokens, 7), r"^cost=([0-9]+)ms\z", 1))
    failed = F.coalesce(F.get(tokens, 11).rlike(r"^[45][0-9]{2}\z"), F.lit(False)).cast("bigint")
    time = F.try_to_timestamp(F.col("date"), F.lit(LINE_TIME))
    return (structure_access_lines(lines).filter("err_msg IS NULL")
            .select(F.date_trunc("hour", time).alias("hour"), "authority", failed.alias("failed"),
                    cost.alias("cost"))
            .groupBy("hour", "authority")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("failed").alias("failures"),
                 F.max("cost").alias("slowest_ms")))


def url_dimensions(table: DataFrame) -> DataFrame:
    """Distinct requested URLs split into protocol, authority and path."""
    urls = table.select("url").filter(F.col("url").isNotNull()).distinct()
    protocol, authority, path = url_parts(F.col("url"))
    return urls.select("url", protocol.alias("protocol"), authority.alias("authority"),
                       path.alias("path"))


def error_records(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Access lines and marked records that could not be fully structured, with source, error code and
    raw text."""
    access = structure_access_lines(lines).withColumnRenamed("message", "raw")
    tagged = structure_tagged_logs(records, keep=("value",)).withColumnRenamed("value", "raw")
    failed = lambda found, source: found.filter("err_msg IS NOT NULL").select(
        F.lit(source).alias("source"), "msg_offset", "err_msg", "raw")
    return failed(access, "tomcat").unionByName(failed(tagged, "app"))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of each lower-cased word; words split on single spaces, empties dropped."""
    words = lines.select(F.explode(F.split(F.lower(F.col(column)), " ")).alias("word"))
    return words.filter(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def client_request_counts(table: DataFrame) -> DataFrame:
    """Requests per (client, method) with the first and last request time."""
    return table.groupBy("client_id", "method").agg(
        F.count(F.lit(1)).alias("requests"), F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"))


def keyspace_lines(dump: DataFrame, header: str = KEY_DUMP_HEADER) -> DataFrame:
    """(prefix, size) per counted line of a key-store memory dump.

    Fields are split on commas without quoting.  Field 2 is the key and field 3 its size in
    bytes when it is all digits (else 0).  The prefix is the first non-empty ``:`` part of the
    key (or the key itself); a line with fewer than four fields is its own prefix.
    """
    lines = dump.filter(F.col("line") != F.lit(header)) if header else dump
    fields = F.split(F.col("line"), ",", -1)
    key = F.get(fields, 2)
    raw_size = F.get(fields, 3)
    size = F.coalesce(F.when(raw_size.rlike(r"^[0-9]+\z"), raw_size.try_cast("bigint")),
                      F.lit(0).cast("bigint"))
    first_part = F.get(F.filter(F.split(key, ":"), lambda p: p != ""), 0)
    full = F.size(fields) >= 4
    return lines.select(
        F.when(full, F.coalesce(first_part, key)).otherwise(F.col("line")).alias("prefix"),
        F.when(full, size).otherwise(F.lit(0).cast("bigint")).alias("size"))


def keyspace_report(dump: DataFrame, header: str = KEY_DUMP_HEADER) -> DataFrame:
    """Keys and bytes per key prefix, with the total number of counted keys.

    One aggregation; the total is summed from the per-prefix result (its shuffle is reused)
    and read back as a scalar subquery.
    """
    per_prefix = (keyspace_lines(dump, header).groupBy("prefix")
                  .agg(F.count(F.lit(1)).alias("keys"), F.sum("size").alias("bytes")))
    total = per_prefix.agg(F.sum("keys").alias("total_keys"))
    return with_row(per_prefix, total)


KEYSPACE_REPORT_SQL = """
WITH l AS (
  SELECT line, string_split(line, ',') AS f FROM key_dump
  WHERE line <> 'database,type,key,size_in_bytes,encoding,num_elements,len_largest_element,expiry'),
p AS (
  SELECT CASE WHEN len(f) >= 4
              THEN coalesce(list_filter(string_split(f[3], ':'), lambda x: x <> '')[1], f[3])
              ELSE line END AS prefix,
         CASE WHEN len(f) >= 4 AND regexp_full_match(f[4], '[0-9]+')
              THEN coalesce(TRY_CAST(f[4] AS BIGINT), 0) ELSE 0 END AS size
  FROM l)
SELECT prefix, count(*) AS keys, sum(size) AS bytes, (SELECT count(*) FROM p) AS total_keys
FROM p GROUP BY prefix
"""

LOG_WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(lower(value), ' ')) AS word FROM tomcat_lines)
WHERE word <> '' GROUP BY word
"""

# Token and URL rules shared by the access-line checks below.
_TOKENS_SQL = "list_filter(string_split(value, ' '), lambda x: x <> '')"
_URL_SQL_PARTS = """
  CASE WHEN url LIKE '%://%' AND lower(regexp_extract(url, '^(.*?)://', 1)) IN ('http','https','ftp','file')
       THEN lower(regexp_extract(url, '^(.*?)://', 1)) END AS protocol,
  CASE WHEN url LIKE '%://%' AND lower(regexp_extract(url, '^(.*?)://', 1)) IN ('http','https','ftp','file')
       THEN regexp_extract(url, '^(.*?)://([^/?#]*)', 2) END AS authority,
  CASE WHEN url LIKE '%://%' AND lower(regexp_extract(url, '^(.*?)://', 1)) IN ('http','https','ftp','file')
       THEN regexp_extract(url, '^(.*?)://([^/?#]*)(/[^?#]*)?', 3) END AS path"""

ACCESS_LINES_SQL = f"""
WITH t AS (SELECT msg_offset, value, {_TOKENS_SQL} AS tk FROM tomcat_lines),
u AS (SELECT msg_offset, value AS message,
             CASE WHEN len(tk) >= 2 THEN tk[1] || ' ' || tk[2] END AS date,
             tk[9] AS client_id, tk[10] AS method, tk[11] AS url,
             CASE WHEN len(tk) < 11 THEN 'short_line' END AS err_msg FROM t)
SELECT msg_offset, message, date, client_id, method, url, {_URL_SQL_PARTS}, err_msg FROM u
"""

ACCESS_LOG_TABLE_SQL = f"""
SELECT msg_offset, try_strptime(date, '%Y-%m-%d %H:%M:%S.%g') AS event_time,
       client_id, method, url, protocol, authority, path
FROM ({ACCESS_LINES_SQL}) WHERE err_msg IS NULL
"""

URL_DIMENSIONS_SQL = f"""
SELECT url, {_URL_SQL_PARTS}
FROM (SELECT DISTINCT url FROM ({ACCESS_LOG_TABLE_SQL}) WHERE url IS NOT NULL)
"""

CLIENT_REQUEST_COUNTS_SQL = f"""
SELECT client_id, method, count(*) AS requests, min(event_time) AS first_time,
       max(event_time) AS last_time
FROM ({ACCESS_LOG_TABLE_SQL}) GROUP BY client_id, method
"""

TAGGED_LOGS_SQL = f"""
WITH k AS (SELECT msg_offset, value,
                  coalesce(json_valid(value) AND json_type(value) = 'OBJECT', false) AS ok
           FROM app_logs WHERE contains(value, '[AUTHLOG]')),
j AS (SELECT msg_offset, ok,
             CASE WHEN ok THEN json_extract_string(value, '$.message') END AS message,
             CASE WHEN ok AND json_type(value, '$.tags') = 'VARCHAR'
                  THEN json_extract_string(value, '$.tags')
                  WHEN ok AND json_type(value, '$.tags') <> 'NULL'
                  THEN CAST(json_extract(value, '$.tags') AS VARCHAR) END AS tags
      FROM k),
t AS (SELECT *, list_filter(string_split(message, ' '), lambda x: x <> '') AS tk FROM j),
u AS (SELECT msg_offset, message, tags,
             CASE WHEN len(tk) >= 2 THEN tk[1] || ' ' || tk[2] END AS request_time,
             tk[9] AS client_id, tk[10] AS method, tk[11] AS url,
             CASE WHEN NOT ok THEN 'bad_json' WHEN message IS NULL THEN 'no_message'
                  WHEN len(tk) < 11 THEN 'short_line' END AS err_msg FROM t)
SELECT msg_offset, message, tags, request_time, client_id, method, url, {_URL_SQL_PARTS},
       err_msg FROM u
"""

LOG_ERROR_RECORDS_SQL = f"""
SELECT 'tomcat' AS source, a.msg_offset, a.err_msg, a.message AS raw
FROM ({ACCESS_LINES_SQL}) a WHERE a.err_msg IS NOT NULL
UNION ALL
SELECT 'app', t.msg_offset, t.err_msg, l.value
FROM ({TAGGED_LOGS_SQL}) t JOIN app_logs l USING (msg_offset) WHERE t.err_msg IS NOT NULL
"""

KEYSPACE_RUN_TOTALS_SQL = f"""
SELECT CAST(sum(keys) AS BIGINT) AS lines, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM ({KEYSPACE_REPORT_SQL})
"""

HOURLY_TRAFFIC_SQL = r"""
WITH split AS (
  SELECT list_filter(string_split(value, ' '), lambda word: word <> '') AS t FROM tomcat_lines),
lines AS (
  SELECT t[1] || ' ' || t[2] AS date, t[11] AS url, t[8] AS cost, t[12] AS status
  FROM split WHERE len(t) >= 11)
SELECT date_trunc('hour', CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}')
                          THEN try_strptime(date, '%Y-%m-%d %H:%M:%S.%g') END) AS hour,
       CASE WHEN lower(split_part(url, '://', 1)) IN ('http', 'https', 'ftp', 'file') AND contains(url, '://')
            THEN regexp_extract(url, '^.*?://([^/?#]*)', 1) END AS authority,
       count(*) AS requests,
       count(*) FILTER (regexp_full_match(status, '[45][0-9]{2}')) AS failures,
       max(CASE WHEN regexp_full_match(cost, 'cost=[0-9]+ms') THEN try_cast(cost[6:-3] AS BIGINT) END) AS slowest_ms
FROM lines GROUP BY ALL
"""
