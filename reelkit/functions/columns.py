"""Column expressions used across jobs.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage code
generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text times must look exactly like this and name a real calendar date.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A word is a maximal run of Unicode letters or decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"

# URL schemes whose authority and path we extract.
URL_SCHEMES = ["http", "https", "ftp", "file"]
URL_PATTERN = r"^(.*?)://([^/?#]*)(/[^?#]*)?"

# A signed integer as written in text fields.
INTEGER_PATTERN = r"^-?\d+\z"


def strict_time(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC timestamp; anything else gives null.

    The regular expression rejects extra fractions and other separators, and
    ``try_to_timestamp`` rejects impossible dates such as 30 February.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(TIME_PATTERN), F.try_to_timestamp(c, F.lit(TIME_FORMAT)))


def parse_bigint(col: Column | str) -> Column:
    """An optional minus and digits that fit a bigint, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def covers_more_than(duration: Column, length: Column, part: int) -> Column:
    """True where ``part`` times a whole duration exceeds a whole length, without overflow."""
    return duration > F.call_function("div", length, F.lit(part).cast("bigint"))


def word_runs(text: Column) -> Column:
    """Lower-case ``text`` and cut it into letter-or-digit runs, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """(protocol, authority, path) of a URL, or three nulls for a relative or odd URL.

    The scheme is the text before the first ``://``, lower-cased, and must be one of
    :data:`URL_SCHEMES`.  The authority runs to the next ``/``, ``?`` or ``#``; the path runs
    from that ``/`` to ``?`` or ``#`` and is empty when there is none.
    """
    scheme = F.lower(F.regexp_extract(url, URL_PATTERN, 1))
    ok = url.contains("://") & scheme.isin(URL_SCHEMES)
    protocol = F.when(ok, scheme)
    authority = F.when(ok, F.regexp_extract(url, URL_PATTERN, 2))
    path = F.when(ok, F.regexp_extract(url, URL_PATTERN, 3))
    return protocol, authority, path


def catalogue_rows(items: DataFrame) -> DataFrame:
    """One catalogue row per item id.

    Of an id's distinct rows the one with the smallest title wins (nulls last), then the
    smallest length (nulls last); the remaining columns only break exact ties so the choice is
    deterministic.  One hash-partitioned aggregation over the catalogue.
    """
    rest = [c for c in items.columns if c not in ("id", "title", "length")]
    key = F.struct(
        F.col("title").isNull().alias("_t_null"), F.col("title").alias("title"),
        F.col("length").isNull().alias("_l_null"), F.col("length").alias("length"),
        *[F.col(c).isNull().alias(f"_{c}_null") for c in rest], *[F.col(c) for c in rest],
    )
    best = items.groupBy("id").agg(F.min(key).alias("_best"))
    return best.select("id", *[F.col(f"_best.{c}").alias(c) for c in items.columns if c != "id"])


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a single-row frame (a global aggregate) to every row.

    The row is evaluated once as a scalar subquery and read as constants, so no join is
    planned; ``one_row`` must hold exactly one row.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
    return df.select("*", *[packed[c].alias(c) for c in one_row.columns])


def event_time_features(df: DataFrame, column: str, pattern: str = TIME_FORMAT) -> DataFrame:
    """Add ``event_time`` (UTC timestamp, null when the text does not parse), ``hour`` and
    ``epoch_ms`` for a text time column."""
    parsed = (strict_time(column) if pattern == TIME_FORMAT
              else F.try_to_timestamp(F.col(column), F.lit(pattern)))
    return (df.withColumn("event_time", parsed)
            .withColumn("hour", F.hour("event_time"))
            .withColumn("epoch_ms", F.unix_millis("event_time")))
