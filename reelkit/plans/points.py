"""Loyalty-points abuse jobs: order features, member review, LIBSVM export and models."""

from __future__ import annotations

from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier,
                                       LogisticRegression, NaiveBayes)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import evaluate as E
from reelkit.operators import models as M
from reelkit.operators import points as P
from reelkit.plans.health import kmeans_clusters, scaled_pca_svc_pipeline
from reelkit.session import run_folder
from reelkit.sources.tables import materialize, read_table

SPLIT_SEED = 11
SPLIT = (0.8, 0.2)


def points_order_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour and 10-second burst count per valid order, written as Parquet (overwritten)."""
    out = f"{run_folder(spark, 'points_order_features')}/features"
    return materialize(spark, P.order_features(read_table(spark, base_dir, "points_orders")),
                       out)


def member_burst_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per member: valid orders, largest 10-second burst, first and last order time."""
    return P.member_summary(read_table(spark, base_dir, "points_orders"))


def _examples(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = P.order_features(read_table(spark, base_dir, "points_orders"))
    return P.labelled_examples(feats, read_table(spark, base_dir, "points_labels"))


def points_libsvm_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled orders as ``label 1:hour 2:n`` lines, also written as a text file."""
    root = run_folder(spark, "points_libsvm_export")
    lines = materialize(spark, P.libsvm_lines(_examples(spark, base_dir)), f"{root}/lines")
    lines.select("line").write.mode("overwrite").text(f"{root}/libsvm")
    return lines


def libsvm_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported lines parsed back into label, indices and values."""
    lines = P.libsvm_lines(_examples(spark, base_dir))
    return M.parse_libsvm_lines(lines).select("id", "label", "indices", "values")


def _training_sets(spark: SparkSession, base_dir: str):
    ex = _examples(spark, base_dir).select(
        "id", F.col("label").cast("double").alias("label"),
        F.col("hour").cast("double").alias("hour"), F.col("n").cast("double").alias("n"))
    ex = VectorAssembler(inputCols=["hour", "n"], outputCol="features").transform(ex)
    ex = ex.withColumn("side", E.seeded_side(F.col("id"), SPLIT_SEED, SPLIT))
    return ex.filter("side = 'train'"), ex.filter("side = 'test'")


def _held_out(spark: SparkSession, name: str, model, test: DataFrame) -> DataFrame:
    acc = E.accuracy(model.transform(test))
    return acc.select(F.lit(name).alias("model"), F.col("n").alias("test_rows"),
                      F.coalesce(F.col("accuracy"), F.lit(0.0)).alias("accuracy"))


def points_abuse_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gini tree (depth 5) on hour and burst count; held-out accuracy.  The model and its
    printed rules are saved."""
    train, test = _training_sets(spark, base_dir)
    model = DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32).fit(train)
    root = run_folder(spark, "points_abuse_tree")
    model.write().overwrite().save(f"{root}/model")
    spark.createDataFrame([(model.toDebugString,)], "rules string").write.mode(
        "overwrite").text(f"{root}/rules")
    return _held_out(spark, "tree", model, test)


def abuse_scores(orders: DataFrame, labels: DataFrame, model_path: str) -> DataFrame:
    """(id, hour, n, label, score, abuse) of every order, by a tree over the labelled ones.

    Labels other than 0 and 1 count as missing.  The score is the share of abuse among the training
    orders of an order's leaf.  The tree is saved at ``model_path`` and loaded from there to score.
    Without any labelled order all scores are null.
    """
    known = labels.filter(F.col("label").isin(0, 1)).select(
        "id", F.col("label").cast("int").alias("label")).dropDuplicates(["id"])
    marked = F.col("label").cast("double").alias(
        "label", metadata={"ml_attr": {"name": "label", "type": "nominal", "vals": ["0", "1"]}})
    rows = VectorAssembler(inputCols=["hour", "n"], outputCol="features").transform(
        orders.join(known, "id", "left"))
    train = rows.filter(F.col("label").isNotNull()).select("features", marked)
    if train.isEmpty():
        return rows.select("id", "hour", "n", "label", F.lit(None).cast("double").alias("score"),
                           F.lit(0).alias("abuse"))
    DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32).fit(train).write().save(model_path)
    model = DecisionTreeClassificationModel.load(model_path)
    return model.transform(rows).select(
        "id", "hour", "n", "label", M.probability_of_one().alias("score"),
        (M.probability_of_one() > 0.5).cast("int").alias("abuse"))


def points_abuse_scoring_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every order, labelled or not, for abuse; the model and the scored orders are stored."""
    root = run_folder(spark, "points_abuse_scoring")
    orders = materialize(spark, P.order_features(read_table(spark, base_dir, "points_orders")),
                         f"{root}/orders")
    scores = abuse_scores(orders, read_table(spark, base_dir, "points_labels"), f"{root}/model")
    return materialize(spark, scores, f"{root}/scores")


def points_abuse_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial naive Bayes on (hour, burst count); held-out accuracy."""
    train, test = _training_sets(spark, base_dir)
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train)
    return _held_out(spark, "naive_bayes", model, test)


def points_abuse_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression (50 rounds) on (hour, burst count); held-out accuracy."""
    train, test = _training_sets(spark, base_dir)
    model = LogisticRegression(maxIter=50).fit(train)
    return _held_out(spark, "logistic", model, test)


def points_abuse_svc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised, PCA-projected (2 components) linear SVC; held-out accuracy."""
    train, test = _training_sets(spark, base_dir)
    model = scaled_pca_svc_pipeline(k=2).fit(train)
    return _held_out(spark, "scaled_pca_svc", model, test)


def points_abuse_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two clusters of labelled orders by (hour, n), with each cluster's centre."""
    ex = _examples(spark, base_dir).select(
        "id", F.col("hour").cast("double").alias("hour"), F.col("n").cast("double").alias("n"))
    rows = kmeans_clusters(VectorAssembler(inputCols=["hour", "n"], outputCol="features")
                           .transform(ex))
    centres = rows.groupBy("cluster").agg(F.avg("hour").alias("centre_hour"),
                                          F.avg("n").alias("centre_n"))
    return rows.join(F.broadcast(centres), "cluster").select("id", "cluster", "centre_hour",
                                                            "centre_n")


def order_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders with their text time normalised: UTC timestamp (null when it is not a
    real ``yyyy-MM-dd HH:mm:ss`` time), hour of day and epoch milliseconds."""
    from reelkit.functions.columns import event_time_features
    orders = read_table(spark, base_dir, "points_orders").dropDuplicates()
    return event_time_features(orders, "time").select(
        "id", "member_id", "time", "event_time", F.col("hour").cast("int").alias("hour"),
        "epoch_ms")
