"""Laws the model and similarity jobs must satisfy, checked on the small tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelkit.operators import categories
from reelkit.plans import health
from reelkit.plans import points as points_jobs
from reelkit.plans import text as text_jobs
from reelkit.sources.tables import read_table

MEASURES = ["age", "bmi", "systolic", "glucose", "cholesterol", "activity"]


def complete(spark, base):
    df = read_table(spark, base, "health_checks")
    for c in MEASURES:
        df = df.filter(F.col(c).isNotNull())
    return df


def majority_share(df):
    counts = [r[1] for r in df.groupBy("label").count().collect()]
    return max(counts) / sum(counts)


def accuracy_of(pred, truth):
    j = pred.join(truth.select("record_id", "label"), "record_id")
    return j.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def test_logistic_fit_laws(spark, small_dir):
    rows = complete(spark, small_dir)
    out = health.logistic_regression_fit(spark, small_dir)
    assert out.count() == rows.count()
    bad = out.filter((F.col("probability") < 0) | (F.col("probability") > 1)
                     | ((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)))
    assert bad.count() == 0
    assert accuracy_of(out, rows) >= majority_share(rows) - 1e-9


def test_tree_and_forest_beat_majority(spark, small_dir):
    rows = complete(spark, small_dir)
    tree = health.decision_tree(spark, small_dir)
    assert accuracy_of(tree, rows) >= majority_share(rows)
    forest = health.random_forest(spark, small_dir)
    assert accuracy_of(forest, rows) >= majority_share(rows)


def test_trees_split_categories_by_sets(spark):
    """Bands 1 and 4 differ from the others: one split by sets tells them apart, by order none does."""
    made = spark.createDataFrame([(i, float(i % 6), float(i % 6 in (1, 4))) for i in range(120)],
                                 "record_id bigint, kind double, label double")
    rows = categories.category_features(made, {"kind": 6})
    for model in (categories.fit_category_tree(rows, depth=1),
                  categories.fit_category_forest(rows, depth=1)):
        assert model.transform(rows).filter("prediction <> label").count() == 0
    unused = made.filter("kind > 2")  # categories that training lacks keep the others' meaning
    model = categories.fit_category_tree(categories.category_features(unused, {"kind": 6}), depth=1)
    assert model.transform(rows.filter("kind > 2")).filter("prediction <> label").count() == 0


def test_category_tree_models(spark, data_dir):
    found = health.category_tree_models(spark, data_dir).toPandas()
    records = health.category_records(read_table(spark, data_dir, "health_checks")).toPandas()
    rows = found.merge(records.drop(columns=["side", "features"]), on="record_id")
    assert len(rows) == 2 * len(records) and set(found.side) == {"train", "test"}
    assert (rows.prediction == (rows.score > 0.5)).all()
    for model, of_model in rows.groupby("model"):
        assert of_model.groupby(list(health.BANDS)).score.nunique().max() == 1
        majority = max(of_model.label.mean(), 1 - of_model.label.mean())
        assert (of_model.prediction == of_model.label).mean() >= majority
    tree = rows[(rows.model == "tree") & (rows.side == "train")].groupby("score").label.mean()
    assert len(tree) <= 8 and (abs(tree.index - tree) < 1e-9).all()


def test_svc_laws(spark, small_dir):
    rows = complete(spark, small_dir)
    out = health.linear_svc(spark, small_dir)
    assert out.filter((F.col("margin") > 0) != (F.col("prediction") == 1.0)).count() == 0
    assert accuracy_of(out, rows) >= majority_share(rows) - 0.05


def test_elastic_net_is_sparser(spark, small_dir):
    lasso = health.elastic_net_logistic(spark, small_dir, reg=0.2, l1_ratio=1.0).collect()
    ridge = health.elastic_net_logistic(spark, small_dir, reg=0.2, l1_ratio=0.0).collect()
    assert all(np.isfinite(r.coefficient) for r in lasso)
    zeros = lambda rows: sum(r.coefficient == 0 for r in rows if r.term != "intercept")
    assert zeros(lasso) >= zeros(ridge)


def test_multinomial_shape(spark, small_dir):
    rows = health.multinomial_logistic(spark, small_dir).collect()
    assert len(rows) == 18 and all(np.isfinite(r.coefficient) for r in rows)


def test_linear_regression_is_least_squares(spark, small_dir):
    cols = ["age", "bmi", "glucose", "cholesterol", "activity"]
    pdf = read_table(spark, small_dir, "health_checks").toPandas().dropna(
        subset=cols + ["systolic"])
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy() for c in cols])
    beta = np.linalg.lstsq(x, pdf["systolic"].to_numpy(), rcond=None)[0]
    got = {r.term: r.coefficient for r in health.linear_regression_fit(spark, small_dir).collect()}
    assert got["intercept"] == pytest.approx(beta[0], rel=1e-6, abs=1e-6)
    for c, b in zip(cols, beta[1:]):
        assert got[c] == pytest.approx(b, rel=1e-6, abs=1e-6)
    m = health.regression_metrics(spark, small_dir).first()
    resid = pdf["systolic"].to_numpy() - x @ beta
    assert m.mae == pytest.approx(np.abs(resid).mean(), rel=1e-6)
    assert m.rmse == pytest.approx(np.sqrt((resid ** 2).mean()), rel=1e-6)


def test_pca_matches_eigenvectors(spark, small_dir):
    pdf = complete(spark, small_dir).toPandas().sort_values("record_id")
    x = pdf[MEASURES].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:5]]
    want = x @ top
    got = np.array([r.components for r in health.pca_project(spark, small_dir)
                    .orderBy("record_id").collect()])
    for j in range(5):
        sign = np.sign(got[0, j]) * np.sign(want[0, j])
        assert np.allclose(got[:, j], sign * want[:, j], rtol=1e-6, atol=1e-6)


def test_kmeans_laws(spark, small_dir):
    out = health.kmeans(spark, small_dir)
    rows = complete(spark, small_dir).join(out, "record_id").toPandas()
    assert set(rows.cluster) == {0, 1}
    centres = rows.groupby("cluster")[MEASURES].mean()
    x = rows[MEASURES].to_numpy()
    d = np.stack([((x - centres.loc[c].to_numpy()) ** 2).sum(1) for c in (0, 1)], 1)
    assert (d[np.arange(len(x)), rows.cluster] <= d.min(1) + 1e-9).all()
    assert np.allclose(rows.distance, d[np.arange(len(x)), rows.cluster])


def test_split_is_stable_and_near_weights(spark, small_dir):
    a = {r.record_id: r.side for r in health.train_test_split(spark, small_dir).collect()}
    b = {r.record_id: r.side for r in health.train_test_split(
        spark, small_dir).repartition(7).collect()}
    assert a == b and set(a.values()) <= {"train", "test"}
    n = health.split_sides(spark.range(20000), "id").filter("side = 'test'").count()
    assert abs(n / 20000 - 0.3) < 0.01


def test_class_resample_caps_one_class(spark, small_dir):
    out = health.class_resample(spark, small_dir)
    src = read_table(spark, small_dir, "health_checks")
    assert out.filter("label = 1.0").count() == 1
    assert out.filter("label <> 1.0").count() == src.filter("label <> 1.0").count()


def test_points_models(spark, small_dir):
    for job in (points_jobs.points_abuse_tree, points_jobs.points_abuse_bayes,
                points_jobs.points_abuse_logistic, points_jobs.points_abuse_svc):
        r = job(spark, small_dir).first()
        assert 0.0 <= r.accuracy <= 1.0 and r.test_rows > 0
    held = points_jobs._training_sets(spark, small_dir)[1]
    tree = points_jobs.points_abuse_tree(spark, small_dir).first()
    assert tree.accuracy >= majority_share(held) - 0.02
    export = points_jobs.points_libsvm_export(spark, small_dir).count()
    assert 0.15 * export <= tree.test_rows <= 0.25 * export


def test_points_kmeans_centres(spark, small_dir):
    pdf = points_jobs.points_abuse_kmeans(spark, small_dir).toPandas()
    ex = points_jobs.libsvm_read(spark, small_dir).toPandas()
    ex["hour"] = ex["values"].map(lambda v: v[0])
    ex["n"] = ex["values"].map(lambda v: v[1])
    j = pdf.merge(ex[["id", "hour", "n"]], on="id")
    means = j.groupby("cluster")[["hour", "n"]].mean()
    for c, row in means.iterrows():
        sub = j[j.cluster == c]
        assert np.allclose(sub.centre_hour, row.hour) and np.allclose(sub.centre_n, row.n)


def test_keyword_merge_is_sorted_union(spark, small_dir):
    from reelkit.plans.text import KeywordTables
    import tempfile
    tables = KeywordTables(spark, small_dir, tempfile.mkdtemp(prefix="kw-", dir="/tmp"))
    merged = {r.item_id: r.keywords for r in tables.merged().collect()}
    a = tables.tfidf().groupBy("item_id").agg(F.collect_set("word").alias("w")).collect()
    b = {r.item_id: set(r.w) for r in tables.textrank().groupBy("item_id")
         .agg(F.collect_set("word").alias("w")).collect()}
    for r in a:
        if r.item_id in b:
            assert merged[r.item_id] == sorted(set(r.w) | b[r.item_id])
    assert set(merged) == {r.item_id for r in a} & set(b)


def test_word_textrank_nodes(spark, small_dir):
    ranks = text_jobs.word_textrank(spark, small_dir)
    tokens = text_jobs.item_tokens(spark, small_dir)
    want = tokens.select("item_id", F.explode(F.array_distinct("words")).alias("word"))
    assert ranks.select("item_id", "word").exceptAll(want).count() == 0
    assert want.exceptAll(ranks.select("item_id", "word")).count() == 0
