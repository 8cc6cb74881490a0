"""Ranking of recalled items and scoring of orders: laws on the tables, features by hand on small rows."""

import pytest
from pyspark.sql import functions as F
from reelkit.plans import points as points_jobs


@pytest.fixture
def watched(spark):
    """Catalogue of four items (two keywords), one user's interest and the users' regions."""
    items = spark.createDataFrame(
        [(1, "a", 100, "x,y"), (2, "b", 100, "x"), (3, "c", 100, ""), (4, "d", 100, "y")],
        "id bigint, title string, length bigint, keywords string")
    interest = spark.createDataFrame([("u", 1, 4.0), ("u", 2, 1.0)], "sn string, item_id bigint, score double")
    users = spark.createDataFrame([("u", "p", "c"), ("u", "p", "c"), ("v", "q", None)],
                                  "sn string, province string, city string")
    index = spark.createDataFrame([("keyword", "x", 0), ("keyword", "y", 1)],
                                  "kind string, value string, idx int")
    return items, users, interest, index


def test_points_abuse_scoring_job(spark, data_dir):
    found = points_jobs.points_abuse_scoring_job(spark, data_dir)
    orders = points_jobs.points_order_features(spark, data_dir)
    assert found.select("id", "hour", "n").exceptAll(orders.select("id", "hour", "n")).count() == 0
    assert found.count() == orders.count()
    assert found.groupBy("hour", "n").agg(F.countDistinct("score").alias("s")).filter("s > 1").count() == 0
    labelled = found.filter("label IS NOT NULL")
    leaves = labelled.groupBy("score").agg(F.avg("label").alias("share")).collect()
    assert len(leaves) <= 32 and all(abs(r.score - r.share) < 1e-9 for r in leaves)
    right, ones = labelled.agg(F.avg((F.col("abuse") == F.col("label")).cast("int")), F.avg("label")).first()
    assert right >= max(ones, 1 - ones)
    assert found.filter("label IS NULL").count() > 0


def test_orders_without_labels(spark, tmp_path):
    orders = spark.createDataFrame([("a", 3, 1)], "id string, hour int, n bigint")
    labels = spark.createDataFrame([("a", 7)], "id string, label int")
    row = points_jobs.abuse_scores(orders, labels, f"{tmp_path}/model").first()
    assert (row.label, row.score, row.abuse) == (None, None, 0)
