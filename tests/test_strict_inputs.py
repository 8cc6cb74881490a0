"""Inputs at the edge of what is valid, and tables stored as folders; all rows are made up."""

import pytest
from pyspark.sql import functions as F

from reelkit.functions.columns import parse_bigint, strict_time
from reelkit.operators import actions, evaluate, logs, watch
from reelkit.operators.actions import timed_actions
from reelkit.session import build_session, work_root
from reelkit.sources.streams import table_stream
from reelkit.sources.tables import read_table

HUGE = 9223372036854775807


def test_trailing_line_breaks_are_rejected(spark):
    row = spark.range(1).select(parse_bigint(F.lit("12\n")).alias("n"), parse_bigint(F.lit("-12")),
                                strict_time(F.lit("2026-03-01 00:00:00\n")).alias("t")).first()
    assert tuple(row) == (None, -12, None)


def test_only_one_valid_json_object_is_accepted(spark):
    texts = ['{"message": "[AUTHLOG]"}', "{'message': '[AUTHLOG]'}", '{"message": "[AUTHLOG]"} x',
             '{"message": "[AUTHLOG]"},{}', '["[AUTHLOG]"]']
    records = spark.createDataFrame(list(enumerate(texts)), "msg_offset bigint, value string")
    found = {r.msg_offset: r.err_msg for r in logs.structure_tagged_logs(records).collect()}
    assert found == {0: "short_line", 1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "bad_json"}


def test_close_scores_do_not_tie(spark):
    scored = spark.createDataFrame([(1e-14, 0.0), (2e-14, 1.0)], "score double, label double")
    assert evaluate.roc_auc(scored).first().auc == 1.0


def test_huge_durations(spark):
    acts = spark.createDataFrame([("u", 1, HUGE, "2026-03-01 00:00:00"),
                                  ("v", 1, 11, "2026-03-01 00:00:00"),
                                  ("w", 1, 10, "2026-03-01 00:00:00")],
                                 "sn string, item_id bigint, duration bigint, time string")
    items = spark.createDataFrame([(1, 100)], "id bigint, length bigint")
    assert [r.sn for r in actions.engaged_pairs(acts, items).collect()] == ["v"]
    messages = spark.createDataFrame([(1, f"u,1,{HUGE}"), (2, "v,1,50"), (3, "w,1,51")],
                                     "msg_offset bigint, value string")
    lengths = items.select(F.col("id").alias("item_id"), "length")
    good = watch.triggering_watches(watch.parse_watch_messages(messages), lengths)
    assert {r.sn for r in good.collect()} == {"u", "w"}


@pytest.mark.parametrize("files", [1, 3])
def test_tables_stream_in_several_batches(spark, small_dir, tmp_path, files):
    messages = read_table(spark, small_dir, "watch_stream")
    base = small_dir
    if files > 1:
        base = str(tmp_path)
        messages.repartition(files).write.parquet(f"{base}/watch_stream.parquet")
    sizes = []
    stream = table_stream(spark, base, "watch_stream", str(tmp_path / "topic"))
    stream.writeStream.foreachBatch(lambda df, _: sizes.append(df.count())).option(
        "checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start() \
        .awaitTermination()
    assert sum(sizes) == messages.count() and len([n for n in sizes if n]) >= 3


def test_work_folder_without_a_setting(spark):
    assert work_root(build_session())
