"""Tables read back from stores and files, on rows made up for the test."""

from datetime import datetime

from pyspark.sql import functions as F

from reelkit.plans import serving
from reelkit.sources.tables import read_table


def put(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_similar_cells_keep_the_last_good_version(spark, tmp_path):
    day = lambda d: datetime(2026, 3, d)
    rows = [("1", "similar", "2", "0.5", day(1)), ("1", "similar", "2", "4.1E-4", day(2)),
            ("1", "similar", "2", "NaN", day(3)), ("1", "similar", "2", "0.7", day(2)),
            ("2", "meta", "1", "0.5", day(1)), ("x", "similar", "1", "0.5", day(1)),
            ("3", "similar", "1", "1E999", day(1))]
    base = put(spark, tmp_path, "similar_cells", rows,
               "row_key string, family string, qualifier string, value string, written timestamp")
    assert [tuple(r) for r in serving.similar_items_cells(spark, base).collect()] == [(1, 2, 4.1e-4)]


def test_living_recall_lists(spark, tmp_path):
    rows = [("u", "als", [3, None, 1], datetime(2026, 3, 1)), ("u", "als", [1], datetime(2026, 3, 5)),
            ("u", "als", [9], datetime(2026, 2, 28, 23)), ("u", "als", None, datetime(2026, 3, 9)),
            ("u", None, [4], datetime(2026, 3, 5)), ("v", "als", [], datetime(2026, 3, 5)),
            ("w", "als", [4], datetime(2026, 4, 5)), ("w", "als", [4], None)]
    base = put(spark, tmp_path, "recall_lists", rows,
               "sn string, channel string, items array<bigint>, published timestamp")
    found = serving.recall_lists_active(spark, base).select(
        "sn", "channel", "items", F.date_format("last_published", "MM-dd")).collect()
    assert [tuple(r) for r in found] == [("u", "als", [1, 3], "03-05")]


def test_key_dump_fields(spark, tmp_path):
    lines = [",".join(serving.KEY_DUMP_COLUMNS), "0,hash,a:b,12,zip,1.5,,2026-03-01T00:00:01",
             "x,,,,,,,2026-02-30T00:00:00", "1,2,3", ""]
    base = put(spark, tmp_path, "key_dump", [(x,) for x in lines], "line string")
    found = serving.key_dump_table(spark, base).orderBy(F.desc("key")).collect()
    assert [tuple(r)[:7] for r in found] == [(0, "hash", "a:b", 12, "zip", None, None),
                                             (None, "", "", None, "", None, None)]
    assert found[0].expiry is not None and found[1].expiry is None


def test_labelled_layouts(spark, tmp_path):
    rows = [("label_last", " 1,2,0 "), ("label_first", "1,2 3"), ("blanks", "1 -2.5"),
            ("tabs", "1\tid 7\t2\t3"), ("optional_label", "1,2,3,4,5"), ("optional_label", "1,2"),
            ("point", "(1,[2,3])"), ("blanks", "1  2"), ("other", "1,2"), ("label_last", "1")]
    base = put(spark, tmp_path, "labeled_lines", rows, "layout string, line string")
    found = sorted((r.layout, r.label, r.features)
                   for r in serving.labeled_text_read(spark, base).collect() if r.label is not None)
    assert found == [("blanks", 1, [-2.5]), ("label_first", 1, [2, 3]), ("label_last", 0, [1, 2]),
                     ("optional_label", 5, [1, 2, 3, 4]), ("point", 1, [2, 3]), ("tabs", 1, [2, 3])]
    assert serving.labeled_text_read(spark, base).count() == 7


def test_partition_balance(spark, data_dir):
    actions = read_table(spark, data_dir, "user_action")
    found = serving.action_partition_balance(spark, data_dir).collect()
    assert [r.partition_id for r in sorted(found)] == [0, 1, 2]
    assert sum(r.rows for r in found) == actions.count()
    assert sum(r.users for r in found) == actions.select("sn").distinct().count()
    assert max(r.top_rows for r in found) == actions.groupBy("sn").count().agg(
        F.max("count")).first()[0]
