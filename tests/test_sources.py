"""Round trips of the text sources and sinks through a fresh temporary folder."""

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from reelkit.operators.models import parse_libsvm_lines, read_libsvm
from reelkit.sources.text_files import (export_delimited, labeled_points, partition_profile,
                                        read_delimited, read_split_lines)


def test_delimited_round_trip(spark, tmp_path):
    src = tmp_path / "in.tsv"
    src.write_text('1\t"a\t3\n2\t\t\n')
    df = read_delimited(spark, str(src), "id long, name string, n long")
    rows = sorted(df.collect())
    assert rows[0].name == '"a' and rows[0].n == 3
    assert rows[1].name == "" and rows[1].n is None


def test_split_lines_drop_empty(spark, tmp_path):
    src = tmp_path / "in.txt"
    src.write_text("a  b c\n")
    row = read_split_lines(spark, str(src)).first()
    assert row.fields == ["a", "b", "c"]


def test_labeled_layouts(spark):
    lines = spark.createDataFrame([("1.5, 2, 1",)], "value string")
    r = labeled_points(lines, "label_last").first()
    assert r.label == 1.0 and list(r.features) == [1.5, 2.0]
    lines = spark.createDataFrame([("0,1 2 3",)], "value string")
    r = labeled_points(lines, "label_comma_spaces").first()
    assert r.label == 0.0 and list(r.features) == [1.0, 2.0, 3.0]
    lines = spark.createDataFrame([("1 4\t5",)], "value string")
    r = labeled_points(lines, "label_first_spaces").first()
    assert r.label == 1.0 and list(r.features) == [4.0, 5.0]


def test_libsvm_export_and_read(spark, tmp_path):
    df = spark.createDataFrame([(1.0, Vectors.sparse(3, [0, 2], [1.0, 5.0]))],
                               ["label", "features"])
    df.write.format("libsvm").save(str(tmp_path / "svm"))
    back = read_libsvm(spark, str(tmp_path / "svm"), num_features=3).first()
    assert back.label == 1.0 and back.features == Vectors.sparse(3, [0, 2], [1.0, 5.0])
    lines = spark.createDataFrame([("1  1:3 2:10",)], "line string")
    r = parse_libsvm_lines(lines).first()
    assert r.label == 1.0 and r.indices == [1, 2] and r.values == [3.0, 10.0]


def test_export_delimited_spreads_vectors(spark, tmp_path):
    df = spark.createDataFrame([("u:1", Vectors.dense([1.0, 0.5]))], ["key", "v"])
    export_delimited(df, str(tmp_path / "out"), vector="v")
    assert spark.read.text(str(tmp_path / "out")).first().value == "u:1\t1.0\t0.5"


def test_partition_profile(spark):
    df = partition_profile(spark.range(30), 3)
    counts = {r.partition_id: r["count"] for r in df.groupBy("partition_id").count().collect()}
    assert set(counts) == {0, 1, 2} and sum(counts.values()) == 30
    assert df.select(F.countDistinct("id")).first()[0] == 30


def test_more_labeled_layouts(spark):
    lines = spark.createDataFrame([("1, 2, 3, 4, setosa",), ("5, 6, 7, 8",)], "value string")
    got = {r.label: list(r.features) for r in labeled_points(lines, "optional_label").collect()}
    assert got == {"setosa": [1.0, 2.0, 3.0, 4.0], None: [5.0, 6.0, 7.0, 8.0]}
    lines = spark.createDataFrame([("(1.0,[0.5,2.0])",)], "value string")
    r = labeled_points(lines, "labeled_point").first()
    assert r.label == 1.0 and list(r.features) == [0.5, 2.0]


def test_named_feature_file(spark, tmp_path):
    from reelkit.sources.text_files import read_named_features
    src = tmp_path / "samples.txt"
    # made-up app-download samples for the test
    src.write_text("1\tapp=1:1;os,ver=ios,17:1\n-1 app=2:1\n")
    rows = read_named_features(spark, str(src)).collect()
    ok = [r for r in rows if r.accepted]
    assert len(rows) == 2 and len(ok) == 1 and ok[0].names == ["app=1", "os,ver=ios,17"]


def test_event_time_features(spark):
    from reelkit.functions.columns import event_time_features
    df = spark.createDataFrame([("2026-03-01 13:00:01",), ("bad",)], "t string")
    rows = event_time_features(df, "t").collect()
    assert rows[0].hour == 13 and rows[0].epoch_ms == 1772370001000
    assert rows[1].event_time is None and rows[1].epoch_ms is None
