"""Batch log jobs over the access-line, tagged-log and key-dump tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import logs as L
from reelkit.session import run_folder
from reelkit.sources.tables import read_table, write_parquet


def access_log_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed access lines, written as a Parquet table (overwritten) and returned."""
    out = f"{run_folder(spark, 'access_log_table')}/access_log"
    write_parquet(L.access_log_table(read_table(spark, base_dir, "tomcat_lines")), out)
    return spark.read.parquet(out)


def url_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct requested URL of the well-formed access lines with its protocol, authority
    and path (nulls for relative or unsupported URLs)."""
    return L.url_dimensions(L.access_log_table(read_table(spark, base_dir, "tomcat_lines")))


def client_request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per (client, method) over well-formed access lines, with first and last time."""
    return L.client_request_counts(
        L.access_log_table(read_table(spark, base_dir, "tomcat_lines")))


def log_error_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of access lines and tagged records that carry an error code."""
    return L.error_records(read_table(spark, base_dir, "tomcat_lines"),
                           read_table(spark, base_dir, "app_logs"))


def log_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of the raw access lines, written as tab-separated text and returned.

    The counts are computed once into a Parquet table; the delimited export (standard CSV
    quoting, so words holding tabs or quotes survive) is written from that table.
    """
    root = run_folder(spark, "log_word_count")
    write_parquet(L.word_count(read_table(spark, base_dir, "tomcat_lines")), f"{root}/counts")
    counts = spark.read.parquet(f"{root}/counts")
    counts.write.mode("overwrite").option("sep", "\t").csv(f"{root}/counts_text")
    return counts


def keyspace_memory_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys and bytes per key prefix of a key-store dump, written as a Parquet table.

    The run totals (lines counted and bytes) are summed from the written report, a table of
    one row per prefix, and stored beside it as ``run_totals``.
    """
    out = run_folder(spark, "keyspace_memory_report")
    write_parquet(L.keyspace_report(read_table(spark, base_dir, "key_dump")), f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    (report.agg(F.sum("keys").alias("lines"), F.sum("bytes").alias("bytes"))
     .write.mode("overwrite").json(f"{out}/run_totals"))
    return report


def keyspace_run_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines counted (header excluded, repeats included) and bytes summed by one key-store
    memory report run, as one row."""
    lines = L.keyspace_lines(read_table(spark, base_dir, "key_dump"))
    return lines.agg(F.count(F.lit(1)).alias("lines"),
                     F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"))
