"""Streaming jobs: results equal the batch statements and survive a restart unchanged."""

import os

from pyspark.sql import functions as F

from reelkit.operators import logs
from reelkit.sources.streams import folder_stream
from reelkit.sources.tables import read_table
from reelkit.streaming import logs as log_streams
from tests.helpers import assert_same, canon


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, one folder each, named in arrival order."""
    ordered = df.withColumn("_part", F.col("msg_offset") % parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_files(spark, src_paths, dest):
    """Hard-link the staged files into the folder the stream watches."""
    os.makedirs(dest, exist_ok=True)
    for p in src_paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(dest, f"{os.path.basename(p)}-{name}"))


def test_access_log_stream_restart(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "tomcat_lines")
    parts = split_into_files(lines, str(tmp_path / "staged"), 3)
    inbox, out, ckpt = (str(tmp_path / "inbox"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    move_files(spark, parts[:1], inbox)
    log_streams.run_access_log_stream(folder_stream(spark, inbox, lines.schema), out, ckpt
                                      ).awaitTermination()
    move_files(spark, parts[1:], inbox)
    log_streams.run_access_log_stream(folder_stream(spark, inbox, lines.schema), out, ckpt
                                      ).awaitTermination()
    got = log_streams.read_json_records(spark, out, log_streams.ACCESS_SCHEMA)
    assert got.count() == lines.count()
    assert_same(got, small_dir, logs.ACCESS_LINES_SQL)


def test_batch_and_stream_share_transforms(spark, small_dir):
    lines = read_table(spark, small_dir, "tomcat_lines")
    batch = logs.structure_access_lines(lines)
    assert canon(batch.collect()) == canon(
        log_streams.tomcat_log_stream(spark, small_dir).collect())


def test_tagged_log_stream_restart(spark, small_dir, tmp_path):
    records = read_table(spark, small_dir, "app_logs")
    parts = split_into_files(records, str(tmp_path / "staged"), 2)
    inbox, out, ckpt = (str(tmp_path / "inbox"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    for part in parts:
        move_files(spark, [part], inbox)
        log_streams.run_tagged_log_stream(folder_stream(spark, inbox, records.schema), out, ckpt
                                          ).awaitTermination()
    got = log_streams.read_json_records(spark, out, log_streams.TAGGED_SCHEMA)
    assert got.count() == got.select("msg_offset").distinct().count()
    assert_same(got, small_dir, logs.TAGGED_LOGS_SQL)
