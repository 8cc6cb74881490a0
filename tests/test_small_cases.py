"""Boundary cases on small hand-made inputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkit.functions.columns import strict_time, url_parts
from reelkit.operators import actions, evaluate, graph, logs, points, text


def test_access_line_tokens_and_short_lines(spark):
    # made-up access lines for the test
    good = "2026-03-01  00:00:01.000 [t] INFO x - rid=1 cost=1ms app-1 GET http://h/a 200"
    short = "2026-03-01 00:00:01.000 [t] INFO x - rid=1 cost=1ms app-1"
    df = spark.createDataFrame([(1, good), (2, short)], "msg_offset long, value string")
    rows = {r.msg_offset: r for r in logs.structure_access_lines(df).collect()}
    assert rows[1].err_msg is None and rows[1].url == "http://h/a" and rows[1].path == "/a"
    assert rows[1].date == "2026-03-01 00:00:01.000"
    assert rows[2].err_msg == "short_line" and rows[2].client_id == "app-1"
    assert rows[2].method is None and rows[2].date == "2026-03-01 00:00:01.000"


def test_tagged_log_cases(spark):
    # made-up tagged log records for the test
    line = "2026-03-01 00:00:01.000 [t] INFO x - rid=1 cost=1ms app-1 GET /a 200 [AUTHLOG]"
    records = [
        (1, '{"message": "no marker here", "tags": "x"}'),
        (2, '{"message": "[AUTHLOG] truncated'),
        (3, '{"tags": ["a", "[AUTHLOG]"]}'),
        (4, '{"message": "%s", "tags": "web"}' % line),
    ]
    df = spark.createDataFrame(records, "msg_offset long, value string")
    rows = {r.msg_offset: r for r in logs.structure_tagged_logs(df).collect()}
    assert set(rows) == {2, 3, 4}
    assert rows[2].err_msg == "bad_json" and rows[2].tags is None and rows[2].message is None
    assert rows[3].err_msg == "no_message" and rows[3].tags == '["a","[AUTHLOG]"]'
    assert rows[4].err_msg is None and rows[4].tags == "web" and rows[4].url == "/a"
    assert rows[4].protocol is None and rows[4].request_time == "2026-03-01 00:00:01.000"


def test_json_records_omit_nulls(spark):
    df = spark.createDataFrame([(1, "a b")], "msg_offset long, value string")
    value = logs.as_json_records(logs.structure_access_lines(df)).first().value
    assert value == '{"msg_offset":1,"message":"a b","date":"a b","err_msg":"short_line"}'


@pytest.mark.parametrize("url,expected", [
    ("http://u@h:80/a?b=1", ("http", "u@h:80", "/a")),
    ("/a/b", (None, None, None)),
    ("HTTPS://Host/P#x", ("https", "Host", "/P")),
    ("ws://h/a", (None, None, None)),
    ("ftp://h?x", ("ftp", "h", "")),
])
def test_url_parts(spark, url, expected):
    df = spark.createDataFrame([(url,)], "url string")
    assert tuple(df.select(*url_parts(F.col("url"))).first()) == expected


def test_key_size_before_a_line_break_counts_nothing(spark):
    dump = spark.createDataFrame([("0,string,a:1,12\n",), ("0,string,a:2,12,x",)], "line string")
    assert [r["bytes"] for r in logs.keyspace_report(dump).collect()] == [12]


def test_keyspace_report(spark):
    dump = spark.createDataFrame([("0,s,a:1,10",), ("0,s,a:2,x",), ("0,s,b,5",), ("junk",)],
                                 "line string")
    got = sorted(tuple(r) for r in logs.keyspace_report(dump).collect())
    assert got == [("a", 2, 10, 4), ("b", 1, 5, 4), ("junk", 1, 0, 4)]


def test_strict_time(spark):
    df = spark.createDataFrame([("2026-02-30 00:00:00",), ("2026-03-05 10:00:00.0",),
                                ("2026/03/05 10:00:00",), ("2026-03-05 10:00:00",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(strict_time("t")).collect()]
    assert got[:3] == [None, None, None] and got[4] is None
    assert got[3].isoformat() == "2026-03-05T10:00:00"


def test_segmentation_leftmost_longest(spark):
    words = spark.createDataFrame([("数据",), ("数据分析",), ("分析",), ("引擎",)], "word string")
    texts = spark.createDataFrame([(1, "数据分析引擎"), (2, "x数据y"), (3, ""), (4, None),
                                   (5, "数据数据")], "item_id long, text string")
    got = sorted(tuple(r) for r in text.segment_unspaced(texts, words).collect())
    assert got == [(1, 0, "数据分析"), (1, 1, "引擎"), (2, 0, "数据"), (5, 0, "数据"), (5, 1, "数据")]
    assert text.segment_unspaced(texts, words.limit(0)).count() == 0


def test_idf(spark):
    tokens = spark.createDataFrame([(1, ["a", "a", "a", "b"]), (2, ["b", "c"]), (3, ["b", "a"])],
                                   "item_id long, words array<string>")
    vocab = {r.word: r.idf for r in text.vocabulary(text.term_frequencies(tokens), tokens)
             .collect()}
    assert vocab["a"] == pytest.approx(math.log(4 / 3))
    assert vocab["b"] == pytest.approx(0.0)
    assert vocab["c"] == pytest.approx(math.log(2))


def test_cooccurrence_window(spark):
    tokens = spark.createDataFrame([(1, list("abcdefg"))], "item_id long, words array<string>")
    edges = {(r.src, r.dst) for r in text.cooccurrence_graph(tokens).collect()}
    assert len(edges) == 36
    assert ("a", "e") in edges and ("e", "a") in edges and ("a", "f") not in edges


def test_textrank_turns_one_item_at_a_time_into_python(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(text, "SLICE_ITEMS", 2)
    items = [list("abcdefg"), ["solo"], list("abab")]
    parts = list(text._textrank_udf.func(iter([pa.array(items)])))
    assert [len(p) for p in parts] == [2, 1]
    assert [s for p in parts for s in p.to_pylist()] == [text.textrank_scores(i)[1].tolist() for i in items]


def test_textrank_values():
    vocab, score = text.textrank_scores(list("abcdefg"))
    s = dict(zip(vocab, score))
    assert s["a"] == pytest.approx(0.7999, abs=1e-4) and s["g"] == pytest.approx(0.7999, abs=1e-4)
    assert s["b"] == pytest.approx(0.9698, abs=1e-4) and s["f"] == pytest.approx(0.9698, abs=1e-4)
    for w in "cde":
        assert s[w] == pytest.approx(1.1426, abs=1e-4)
    assert text.textrank_scores(["solo"])[1][0] == pytest.approx(0.15)


def test_textrank_keywords_drop_small_items(spark):
    ranks = spark.createDataFrame(
        [(1, f"w{i}", 1.0) for i in range(10)] + [(2, f"w{i}", 1.0) for i in range(11)],
        "item_id long, word string, rank double")
    vocab = spark.createDataFrame([], "index int, word string, idf double")
    got = text.textrank_keywords(ranks, vocab).collect()
    assert {r.item_id for r in got} == {2} and len(got) == 10


def test_interest_scores(spark):
    items = spark.createDataFrame([(1, 100)], "id long, length long")
    acts = spark.createDataFrame([
        ("u0", 1, 50, "2026-03-31 12:00:00"), ("u1", 1, 50, "2026-03-31 00:00:00"),
        ("u10", 1, 50, "2026-03-22 00:00:00"), ("full", 1, 100, "2026-03-31 00:00:00"),
    ], "sn string, item_id long, duration long, time string")
    got = {r.sn: r.score for r in actions.user_interest(acts, items).collect()}
    assert got["u0"] == pytest.approx(5.0) and got["u1"] == pytest.approx(5.0)
    assert got["u10"] == pytest.approx(5 / (math.log(10) + 1), abs=1e-4)
    assert got["full"] == 0.0


def test_engagement_thresholds(spark):
    items = spark.createDataFrame([(1, 100)], "id long, length long")
    acts = spark.createDataFrame([(f"u{d}", 1, d) for d in (10, 11, 50, 51, 100)],
                                 "sn string, item_id long, duration long")
    engaged = {r.sn for r in actions.engaged_pairs(acts, items).collect()}
    assert engaged == {"u11", "u50", "u51"}


def test_burst_counts(spark):
    orders = spark.createDataFrame(
        [(f"o{i}", "m", f"2026-03-01 00:00:{s:02d}") for i, s in enumerate([0, 0, 9, 10, 20])]
        + [("dup", "m", "2026-03-01 00:00:20"), ("dup", "m", "2026-03-01 00:00:20")],
        "id string, member_id string, time string")
    got = {r.id: r.n for r in points.order_features(orders).collect()}
    assert [got[f"o{i}"] for i in range(5)] == [2, 2, 3, 2, 2]
    assert got["dup"] == 2


def test_scalers(spark):
    from reelkit.operators.models import minmax_scale, standard_scale
    df = spark.createDataFrame([(1, 2.0, 3.0), (2, 4.0, 3.0)], "id long, x double, y double")
    s = {r.id: (r.x, r.y) for r in standard_scale(df, ["x", "y"]).collect()}
    assert s[1][0] == pytest.approx(-0.7071, abs=1e-4) and s[1][1] == 0.0
    m = {r.id: (r.x, r.y) for r in minmax_scale(df, ["x", "y"]).collect()}
    assert m[1] == (0.0, 0.5)


def test_pagerank_repeated_edge_and_dead_end(spark):
    edges = spark.createDataFrame([("x", "y"), ("x", "y"), ("x", "z"), ("y", "x"), ("y", "z")],
                                  "src string, dst string")
    # x gives two thirds to y and a third to z; y halves to x and z; z has no way out
    got = {r.node: r.rank for r in graph.pagerank(edges, rounds=2).collect()}
    assert got == pytest.approx({"x": 0.15 + 0.425 * 0.43 / 0.6, "y": 0.15 + 0.575 * 1.7 / 3,
                                 "z": 0.6175})


def test_threshold_and_auc(spark):
    df = spark.createDataFrame([(0.3, 0.0)], "score double, label double")
    pred = df.withColumn("prediction", evaluate.threshold_predictions(F.col("score"), 0.3))
    assert pred.first().prediction == 0.0
    scored = spark.createDataFrame([(0.9, 1.0), (0.6, 1.0), (0.6, 0.0), (0.2, 0.0)],
                                   "score double, label double")
    assert evaluate.roc_auc(scored).first().auc == pytest.approx(0.875)
    one_class = spark.createDataFrame([(0.9, 1.0)], "score double, label double")
    assert evaluate.roc_auc(one_class).first().auc is None


def test_regression_metrics(spark):
    df = spark.createDataFrame([(3.0, 0.0), (-4.0, 0.0)], "y double, prediction double")
    r = evaluate.regression_metrics(df, "y").first()
    assert r.mae == pytest.approx(3.5) and r.rmse == pytest.approx(3.5355, abs=1e-4)


def test_silhouette_closed_form_matches_pairs(spark):
    rng = np.random.default_rng(3)
    pts = [(float(x), float(y), int(c)) for (x, y), c in
           zip(rng.normal(size=(40, 2)), rng.integers(0, 3, size=40))]
    df = spark.createDataFrame(pts, "x double, y double, c int")
    got = evaluate.silhouette(df, ["x", "y"], "c").first().silhouette
    arr = np.array([p[:2] for p in pts])
    lab = np.array([p[2] for p in pts])
    d = ((arr[:, None, :] - arr[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(pts)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == k].mean() for k in set(lab) if k != lab[i])
        s.append((b - a) / max(a, b))
    assert got == pytest.approx(float(np.mean(s)))


def test_consecutive_pairs_across_partitions(spark):
    rows = [("hot", t, t % 7) for t in range(200)] + [("b", t, t % 3) for t in range(5)]
    df = spark.createDataFrame(rows, "k string, t long, v long").repartition(5)
    got = sorted(tuple(r) for r in graph.consecutive_pairs(df, "k", ["t"], "v").collect())
    want = sorted([("hot", t % 7, (t + 1) % 7) for t in range(199)]
                  + [("b", t % 3, (t + 1) % 3) for t in range(4)])
    assert got == want


def test_upsert_twice_is_stable(spark, small_dir):
    from reelkit.operators import cells, watch
    from reelkit.sources.tables import read_table
    current = (actions.timed_actions(read_table(spark, small_dir, "user_action"))
               .select("sn", "item_id", "event_time", "duration"))
    updates = (watch.parse_watch_messages(read_table(spark, small_dir, "watch_stream"))
               .filter(F.col("err").isNull() & F.col("event_time").isNotNull())
               .select("sn", "item_id", "event_time", "duration"))
    keys, order = ["sn", "item_id"], ["event_time", "duration"]
    once = cells.upsert_latest(current, updates, keys, order)
    twice = cells.upsert_latest(once, updates, keys, order)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_profile_cells_format_scores_half_up(spark, small_dir):
    from decimal import ROUND_HALF_UP, Decimal
    from reelkit.operators import cells
    profile = spark.createDataFrame(
        [("u", 1, ["a", "b"], 1.23455, "P", None), ("u", 2, [], 0.00005, "P", None)],
        "sn string, item_id long, keywords array<string>, score double, province string, "
        "city string")
    got = {(r.family, r.qualifier): r.value for r in cells.profile_cells(profile).collect()}
    want = Decimal(repr(1.23455)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    assert got[("label", "itemID:1")] == f"keyWord:a\tb|score:{want}"
    assert got[("label", "itemID:2")] == "keyWord:|score:0.0001"
    assert got[("info", "province")] == "P" and ("info", "city") not in got
    back = {r.item_id: (r.keywords, r.score) for r in cells.cells_to_profile(
        cells.profile_cells(profile)).collect()}
    assert back[1] == (["a", "b"], float(want)) and back[2] == ([], 0.0001)


def test_jobs_read_times_as_utc(spark, small_dir):
    from reelkit.plans import points as points_jobs
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = points_jobs.order_event_times(spark, small_dir).filter(
            F.col("event_time").isNotNull()).first()
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert row.hour == int(row.time[11:13])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
