"""Model and metric jobs over the labelled health records."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       NaiveBayes, RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import evaluate as E
from reelkit.operators.categories import (band, category_features, fit_category_forest,
                                          fit_category_tree)
from reelkit.operators.models import (HEALTH_MEASURES, assemble, coefficient_table,
                                      complete_rows, expand_features as expand,
                                      minmax_scale as minmax, probability_of_one,
                                      standard_scale as standardise)
from reelkit.session import run_folder
from reelkit.sources.tables import materialize, read_table

# A given scoring model of the condition (weights per measure and intercept).
SCORE_WEIGHTS = {"age": 0.06, "bmi": 0.12, "glucose": 0.5, "cholesterol": 0.2,
                 "activity": -0.08}
SCORE_INTERCEPT = -9.5
SPLIT_SEED = 11
#: Lower bounds of the bands that cut a measure into categories; the band below the first is one too.
BANDS = {"age": [35, 50, 65], "bmi": [18.5, 25, 30], "systolic": [120, 140], "glucose": [5.6, 7]}
REGRESSORS = ["age", "bmi", "glucose", "cholesterol", "activity"]


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "health_checks")


def _complete(spark: SparkSession, base_dir: str) -> DataFrame:
    return assemble(complete_rows(_records(spark, base_dir), HEALTH_MEASURES), HEALTH_MEASURES)


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each measure centred and divided by its sample standard deviation."""
    return standardise(_records(spark, base_dir), HEALTH_MEASURES).drop("label")


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each measure rescaled to [0, 1] (0.5 for a constant column)."""
    return minmax(_records(spark, base_dir), HEALTH_MEASURES).drop("label")


def expand_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """(age, bmi) expanded three ways: with their product, a leading 1, or a copy of age."""
    return expand(_records(spark, base_dir), "age", "bmi", "record_id")


def pca_project(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Raw vectors projected on the k leading principal components of the covariance."""
    rows = _complete(spark, base_dir)
    model = PCA(k=k, inputCol="features", outputCol="pc").fit(rows)
    return model.transform(rows).select("record_id",
                                        vector_to_array("pc").alias("components"))


def scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.logistic_scores(_records(spark, base_dir), SCORE_WEIGHTS, SCORE_INTERCEPT)


def logistic_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of the given logistic model, per record."""
    return scores(spark, base_dir).select("record_id", "score", "label")


def threshold_accuracy(spark: SparkSession, base_dir: str, threshold: float = 0.3
                       ) -> DataFrame:
    """Accuracy of predicting the condition when the given model's score exceeds the threshold."""
    s = scores(spark, base_dir).filter(F.col("score").isNotNull())
    pred = s.withColumn("prediction", E.threshold_predictions(F.col("score"), threshold))
    return E.accuracy(pred).select("n", "accuracy")


def classification_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of right and wrong predictions of the given model at threshold 0.5."""
    s = scores(spark, base_dir).filter(F.col("score").isNotNull())
    pred = s.withColumn("prediction", E.threshold_predictions(F.col("score"), 0.5))
    return E.accuracy(pred).select("accuracy", "error")


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank-sum ROC AUC (mid-ranks for ties) of the given model's scores."""
    return E.roc_auc(scores(spark, base_dir))


def silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette of the records grouped by their label, on (age, bmi, glucose)."""
    cols = ["age", "bmi", "glucose"]
    return E.silhouette(complete_rows(_records(spark, base_dir), cols), cols, "label")


def _regression_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = complete_rows(_records(spark, base_dir), REGRESSORS + ["systolic"])
    return assemble(rows, REGRESSORS)


def fit_systolic(rows: DataFrame) -> LinearRegressionModel:
    """Ordinary least squares with an intercept, solved exactly by the normal equations."""
    return LinearRegression(featuresCol="features", labelCol="systolic", regParam=0.0,
                            solver="normal", fitIntercept=True).fit(rows)


def linear_regression_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """OLS of systolic pressure on the other measures; the model is saved and reloaded."""
    rows = _regression_rows(spark, base_dir)
    path = f"{run_folder(spark, 'linear_regression_fit')}/model"
    fit_systolic(rows).write().overwrite().save(path)
    model = LinearRegressionModel.load(path)
    return coefficient_table(spark, REGRESSORS, model.coefficients, model.intercept)


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute and root mean squared residual of the least-squares systolic fit."""
    rows = _regression_rows(spark, base_dir)
    return E.regression_metrics(fit_systolic(rows).transform(rows), "systolic")


def logistic_regression_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression of the label on the six measures; probability and prediction per
    record."""
    rows = _complete(spark, base_dir)
    model = LogisticRegression(maxIter=10, regParam=0.0, fitIntercept=True).fit(rows)
    out = model.transform(rows).withColumn("p1", probability_of_one())
    return out.select("record_id", F.col("p1").alias("probability"),
                      E.threshold_predictions(F.col("p1"), 0.5).alias("prediction"))


def elastic_net_logistic(spark: SparkSession, base_dir: str, reg: float = 0.2,
                         l1_ratio: float = 1.0) -> DataFrame:
    """Penalised logistic regression (strength 0.2, L1 share 1.0 by default); coefficients."""
    rows = _complete(spark, base_dir)
    model = LogisticRegression(regParam=reg, elasticNetParam=l1_ratio).fit(rows)
    return coefficient_table(spark, HEALTH_MEASURES, model.coefficients, model.intercept)


def age_band(age: F.Column) -> F.Column:
    return F.when(age < 40, 0).when(age < 65, 1).otherwise(2)


def multinomial_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Softmax regression of an age band; (class, term, coefficient)."""
    feats = ["bmi", "systolic", "glucose", "cholesterol", "activity"]
    rows = complete_rows(_records(spark, base_dir), HEALTH_MEASURES)
    rows = assemble(rows.withColumn("band", age_band(F.col("age")).cast("double")), feats)
    model = LogisticRegression(labelCol="band", family="multinomial", regParam=0.3,
                               elasticNetParam=0.8).fit(rows)
    matrix = model.coefficientMatrix.toArray()
    out = []
    for c in range(matrix.shape[0]):
        out.append((c, "intercept", float(model.interceptVector[c])))
        out.extend((c, n, float(matrix[c][j])) for j, n in enumerate(feats))
    return spark.createDataFrame(out, "class int, term string, coefficient double")


def linear_svc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear SVC (10 rounds, penalty 0.1); margin and prediction per record."""
    rows = _complete(spark, base_dir)
    model = LinearSVC(maxIter=10, regParam=0.1).fit(rows)
    out = model.transform(rows)
    return out.select("record_id", F.get(vector_to_array("rawPrediction"), 1).alias("margin"),
                      "prediction")


def split_sides(df: DataFrame, key: str, seed: int = SPLIT_SEED,
                weights: tuple[float, float] = (0.7, 0.3)) -> DataFrame:
    return df.withColumn("side", E.seeded_side(F.col(key), seed, weights))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 70/30 side per record, fixed by the seed and the record id alone."""
    return split_sides(_records(spark, base_dir), "record_id").select("record_id", "side")


def scaled_pca_svc_pipeline(k: int = 5, input_col: str = "features") -> Pipeline:
    """Standardise, project on k components and train a linear SVC, all fitted on training
    rows only."""
    return Pipeline(stages=[
        StandardScaler(inputCol=input_col, outputCol="_scaled", withMean=True, withStd=True),
        PCA(k=k, inputCol="_scaled", outputCol="_pcs"),
        LinearSVC(featuresCol="_pcs", maxIter=10, regParam=0.1),
    ])


def scaled_pca_svc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of standardise + PCA(5) + linear SVC fitted on the training side."""
    rows = split_sides(_complete(spark, base_dir), "record_id")
    train, test = rows.filter("side = 'train'"), rows.filter("side = 'test'")
    model = scaled_pca_svc_pipeline().fit(train)
    return E.accuracy(model.transform(test)).select(F.col("n").alias("test_rows"), "accuracy")


def naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on non-negative measures; predicted class."""
    rows = _complete(spark, base_dir)
    for c in HEALTH_MEASURES:
        rows = rows.filter(F.col(c) >= 0)
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(rows)
    return model.transform(rows).select("record_id", "prediction")


def decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gini tree of depth 5; its rules are printed, and saved beside the model."""
    rows = _complete(spark, base_dir)
    model = DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32).fit(rows)
    print(model.toDebugString)
    root = run_folder(spark, "decision_tree")
    model.write().overwrite().save(f"{root}/model")
    spark.createDataFrame([(model.toDebugString,)], "rules string").write.mode(
        "overwrite").text(f"{root}/rules")
    return model.transform(rows).select("record_id", "prediction")


def category_records(records: DataFrame) -> DataFrame:
    """Complete records with a 0/1 label, their banded measures as categories and a seeded ``side``."""
    rows = complete_rows(records, list(BANDS)).filter(F.col("label").isin(0.0, 1.0)).select(
        "record_id", "label", *[band(F.col(c), bounds).alias(c) for c, bounds in BANDS.items()])
    sides = split_sides(rows, "record_id")
    return category_features(sides, {c: len(bounds) + 1 for c, bounds in BANDS.items()})


def category_tree_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entropy tree and random forest on banded measures, whose bands a split may group in any way.

    Both learn from the training side.  Returns each model's score and prediction per record.  The
    models, their rules and their errors on the test side are saved, and the latter two printed.
    """
    root = run_folder(spark, "category_tree_models")
    rows = category_records(_records(spark, base_dir))
    train = rows.filter("side = 'train'")
    if train.isEmpty():
        return spark.createDataFrame([], "model string, record_id bigint, side string, score double, "
                                         "prediction double")
    scored = None
    for name, fit in (("tree", fit_category_tree), ("forest", fit_category_forest)):
        model = fit(train)
        model.write().overwrite().save(f"{root}/{name}")
        print(model.toDebugString)
        spark.createDataFrame([(model.toDebugString,)], "rules string").write.text(f"{root}/{name}_rules")
        score = probability_of_one()
        found = model.transform(rows).select(
            F.lit(name).alias("model"), "record_id", "side", "label", score.alias("score"),
            E.threshold_predictions(score, 0.5).alias("prediction"))
        scored = found if scored is None else scored.unionByName(found)
    scored = materialize(spark, scored, f"{root}/scores")
    errors = materialize(spark, scored.filter("side = 'test'").groupBy("model").agg(
        F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("error")), f"{root}/errors")
    for row in errors.collect():
        print(f"{row.model}: error on the test side {row.error:.4f}")
    return scored.drop("label")


def random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entropy forest of three depth-5 trees using every feature at each split; predictions."""
    rows = _complete(spark, base_dir)
    model = RandomForestClassifier(numTrees=3, maxDepth=5, maxBins=32, impurity="entropy",
                                   featureSubsetStrategy="all", seed=11).fit(rows)
    return model.transform(rows).select("record_id", "prediction")


def kmeans_clusters(rows: DataFrame, features: str = "features", k: int = 2, seed: int = 1
                    ) -> DataFrame:
    """Lloyd's k-means run to convergence; adds ``cluster``."""
    model = KMeans(k=k, seed=seed, maxIter=300, tol=0.0, featuresCol=features,
                   predictionCol="cluster").fit(rows)
    return model.transform(rows).withColumn("cluster", F.col("cluster").cast("int"))


def kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two clusters; each record's squared distance to the mean of its cluster."""
    rows = kmeans_clusters(_complete(spark, base_dir))
    centres = rows.groupBy("cluster").agg(*[F.avg(c).alias(f"_c_{c}") for c in HEALTH_MEASURES])
    dist = sum(((F.col(c) - F.col(f"_c_{c}")) ** 2 for c in HEALTH_MEASURES), F.lit(0.0))
    return rows.join(F.broadcast(centres), "cluster").select("record_id", "cluster",
                                                            dist.alias("distance"))


def class_resample(spark: SparkSession, base_dir: str, value: float = 1.0, cap: int = 1
                   ) -> DataFrame:
    """Every record of other classes and the first ``cap`` records (by id) of class
    ``value``."""
    return E.cap_class(_records(spark, base_dir), "label", value, cap, "record_id")


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def knn_classify(spark: SparkSession, base_dir: str, k: int = 3,
                 holdout_every: int = 100) -> DataFrame:
    """Label held-out records (id divisible by ``holdout_every``) by their k nearest
    training records."""
    from reelkit.operators.neighbors import knn_classify as classify
    rows = complete_rows(_records(spark, base_dir), HEALTH_MEASURES)
    held = F.col("record_id") % holdout_every == 0
    return classify(rows.filter(~held), rows.filter(held), "record_id", HEALTH_MEASURES, k=k)
