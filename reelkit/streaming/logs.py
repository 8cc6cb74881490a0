"""Streaming log structuring: raw access lines and tagged JSON logs to JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import logs as L
from reelkit.session import run_folder
from reelkit.sources.streams import table_stream, write_changes, write_json_lines

ACCESS_SCHEMA = ("msg_offset bigint, message string, date string, client_id string, "
                 "method string, url string, protocol string, authority string, path string, "
                 "err_msg string")
TAGGED_SCHEMA = ("msg_offset bigint, message string, tags string, request_time string, "
                 "client_id string, method string, url string, protocol string, "
                 "authority string, path string, err_msg string")


def read_json_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read published JSON records back into typed columns (omitted fields become null)."""
    cols = [c.split(" ")[0] for c in schema.split(", ")]
    return (spark.read.text(path).select(F.from_json("value", schema).alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in cols]))


def run_access_log_stream(source: DataFrame, out: str, checkpoint: str, **trigger):
    """Structure every access line of ``source`` and publish it as JSON."""
    records = L.as_json_records(L.structure_access_lines(source))
    return write_json_lines(records, out, checkpoint, **trigger)


def run_tagged_log_stream(source: DataFrame, out: str, checkpoint: str,
                          marker: str = L.MARKER, **trigger):
    """Keep marked tagged-log records, structure them and publish them as JSON."""
    records = L.as_json_records(L.structure_tagged_logs(source, marker))
    return write_json_lines(records, out, checkpoint, **trigger)


def traffic_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Current traffic per hour and host, read from the state of the stream with this checkpoint."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.hour", "key.authority", F.col("value.count").alias("requests"),
                        F.col("value.sum").alias("failures"), F.col("value.max").alias("slowest_ms"))


def access_traffic_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replay the access-line topic through the traffic counter; returns the totals so far.

    A late line counts in its own hour, however late.  Changed hours are written to ``root``/changes after
    every batch; a further run on the same ``root`` goes on where the last one stopped.
    """
    root = root or run_folder(spark, "access_traffic_stream")
    lines = table_stream(spark, base_dir, "tomcat_lines", f"{root}/topic")
    write_changes(L.hourly_traffic(lines), f"{root}/changes", f"{root}/checkpoint",
                  availableNow=True).awaitTermination()
    return traffic_totals(spark, f"{root}/checkpoint")


def tomcat_log_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the access-line topic through the streaming job; returns the published records."""
    root = run_folder(spark, "tomcat_log_stream")
    q = run_access_log_stream(table_stream(spark, base_dir, "tomcat_lines", f"{root}/topic"),
                              f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return read_json_records(spark, f"{root}/out", ACCESS_SCHEMA)


def authserver_log_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the tagged-log topic through the streaming job; returns the published records."""
    root = run_folder(spark, "authserver_log_stream")
    q = run_tagged_log_stream(table_stream(spark, base_dir, "app_logs", f"{root}/topic"),
                              f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return read_json_records(spark, f"{root}/out", TAGGED_SCHEMA)
