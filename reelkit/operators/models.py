"""Model training helpers on top of Spark ML.

Trainers take a DataFrame with a ``features`` vector column and a ``label`` column and return a
fitted model; the results users need (coefficients, predictions, held-out accuracy) are
returned as DataFrames.  Feature vectors are assembled by Spark's own transformers.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.columns import with_row

HEALTH_MEASURES = ["age", "bmi", "systolic", "glucose", "cholesterol", "activity"]


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every column of ``cols`` is present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Add a dense feature vector of ``cols`` (rows must be complete)."""
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="error").transform(df)


def coefficient_table(spark: SparkSession, names: list[str], coefficients, intercept: float
                      ) -> DataFrame:
    """(term, coefficient) with the intercept first; model-sized, built on the driver."""
    rows = [("intercept", float(intercept))] + [
        (n, float(c)) for n, c in zip(names, list(coefficients))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def probability_of_one(col: str = "probability") -> F.Column:
    return F.get(vector_to_array(F.col(col)), 1)


def standard_scale(df: DataFrame, cols: list[str]) -> DataFrame:
    """Centre each column and divide by its sample standard deviation (0 when it is 0 or
    undefined); nulls stay null.  One aggregation, broadcast back as a single row."""
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols],
                   *[F.stddev_samp(c).alias(f"_s_{c}") for c in cols])
    out = with_row(df, stats)
    return out.select(*[
        F.when(F.col(c).isNull(), None)
         .when(F.coalesce(F.col(f"_s_{c}"), F.lit(0.0)) == 0, 0.0)
         .otherwise((F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).alias(c)
        if c in cols else F.col(c) for c in df.columns])


def minmax_scale(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rescale each column to [0, 1]; a constant column gives 0.5; nulls stay null."""
    stats = df.agg(*[F.min(c).alias(f"_lo_{c}") for c in cols],
                   *[F.max(c).alias(f"_hi_{c}") for c in cols])
    out = with_row(df, stats)
    return out.select(*[
        F.when(F.col(c).isNull(), None)
         .when(F.col(f"_hi_{c}") == F.col(f"_lo_{c}"), 0.5)
         .otherwise((F.col(c) - F.col(f"_lo_{c}")) / (F.col(f"_hi_{c}") - F.col(f"_lo_{c}")))
         .alias(c)
        if c in cols else F.col(c) for c in df.columns])


def expand_features(df: DataFrame, a: str, b: str, key: str) -> DataFrame:
    """Three expansions of (a, b): append the product, prepend 1, prepend a copy of a."""
    modes = F.array(
        F.struct(F.lit("product").alias("mode"),
                 F.array(F.col(a), F.col(b), F.col(a) * F.col(b)).alias("features")),
        F.struct(F.lit("bias").alias("mode"),
                 F.array(F.lit(1.0), F.col(a), F.col(b)).alias("features")),
        F.struct(F.lit("duplicate").alias("mode"),
                 F.array(F.col(a), F.col(a), F.col(b)).alias("features")))
    return (df.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
            .select(key, F.explode(modes).alias("m")).select(key, "m.mode", "m.features"))


def parse_libsvm_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """(label, indices, values) from ``label idx:value ...`` text, split on runs of blanks."""
    tokens = F.split(F.trim(F.col(column)), r"[ \t]+")
    pairs = F.transform(F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
                        lambda t: F.split(t, ":"))
    return lines.withColumn("label", F.get(tokens, 0).cast("double")) \
        .withColumn("indices", F.transform(pairs, lambda p: F.get(p, 0).cast("int"))) \
        .withColumn("values", F.transform(pairs, lambda p: F.get(p, 1).cast("double")))


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """(label, features) from LIBSVM files with Spark's own reader."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


# DuckDB statements for the closed-form health-record transforms.
STANDARD_SCALE_SQL = """
WITH s AS (SELECT avg(age) ma, stddev_samp(age) sa, avg(bmi) mb, stddev_samp(bmi) sb,
                  avg(systolic) ms, stddev_samp(systolic) ss, avg(glucose) mg,
                  stddev_samp(glucose) sg, avg(cholesterol) mc, stddev_samp(cholesterol) sc,
                  avg(activity) mt, stddev_samp(activity) st FROM health_checks)
SELECT record_id,
  CASE WHEN age IS NULL THEN NULL WHEN coalesce(sa, 0) = 0 THEN 0 ELSE (age - ma) / sa END AS age,
  CASE WHEN bmi IS NULL THEN NULL WHEN coalesce(sb, 0) = 0 THEN 0 ELSE (bmi - mb) / sb END AS bmi,
  CASE WHEN systolic IS NULL THEN NULL WHEN coalesce(ss, 0) = 0 THEN 0 ELSE (systolic - ms) / ss END AS systolic,
  CASE WHEN glucose IS NULL THEN NULL WHEN coalesce(sg, 0) = 0 THEN 0 ELSE (glucose - mg) / sg END AS glucose,
  CASE WHEN cholesterol IS NULL THEN NULL WHEN coalesce(sc, 0) = 0 THEN 0 ELSE (cholesterol - mc) / sc END AS cholesterol,
  CASE WHEN activity IS NULL THEN NULL WHEN coalesce(st, 0) = 0 THEN 0 ELSE (activity - mt) / st END AS activity
FROM health_checks, s
"""

MINMAX_SCALE_SQL = """
WITH s AS (SELECT min(age) la, max(age) ha, min(bmi) lb, max(bmi) hb, min(systolic) ls,
                  max(systolic) hs, min(glucose) lg, max(glucose) hg, min(cholesterol) lc,
                  max(cholesterol) hc, min(activity) lt, max(activity) ht FROM health_checks)
SELECT record_id,
  CASE WHEN age IS NULL THEN NULL WHEN ha = la THEN 0.5 ELSE (age - la) / (ha - la) END AS age,
  CASE WHEN bmi IS NULL THEN NULL WHEN hb = lb THEN 0.5 ELSE (bmi - lb) / (hb - lb) END AS bmi,
  CASE WHEN systolic IS NULL THEN NULL WHEN hs = ls THEN 0.5 ELSE (systolic - ls) / (hs - ls) END AS systolic,
  CASE WHEN glucose IS NULL THEN NULL WHEN hg = lg THEN 0.5 ELSE (glucose - lg) / (hg - lg) END AS glucose,
  CASE WHEN cholesterol IS NULL THEN NULL WHEN hc = lc THEN 0.5 ELSE (cholesterol - lc) / (hc - lc) END AS cholesterol,
  CASE WHEN activity IS NULL THEN NULL WHEN ht = lt THEN 0.5 ELSE (activity - lt) / (ht - lt) END AS activity
FROM health_checks, s
"""

EXPAND_FEATURES_SQL = """
SELECT record_id, 'product' AS mode, [age, bmi, age * bmi] AS features FROM health_checks
WHERE age IS NOT NULL AND bmi IS NOT NULL
UNION ALL SELECT record_id, 'bias', [1.0, age, bmi] FROM health_checks
WHERE age IS NOT NULL AND bmi IS NOT NULL
UNION ALL SELECT record_id, 'duplicate', [age, age, bmi] FROM health_checks
WHERE age IS NOT NULL AND bmi IS NOT NULL
"""

_COMPLETE = """age IS NOT NULL AND bmi IS NOT NULL AND systolic IS NOT NULL
  AND glucose IS NOT NULL AND cholesterol IS NOT NULL AND activity IS NOT NULL"""

NAIVE_BAYES_SQL = f"""
WITH r AS (SELECT * FROM health_checks WHERE {_COMPLETE} AND age >= 0 AND bmi >= 0
           AND systolic >= 0 AND glucose >= 0 AND cholesterol >= 0 AND activity >= 0),
c AS (SELECT label, count(*) AS nc, sum(age) sa, sum(bmi) sb, sum(systolic) ss,
             sum(glucose) sg, sum(cholesterol) sc, sum(activity) st FROM r GROUP BY label),
t AS (SELECT label, ln(nc + 1) - ln((SELECT count(*) FROM r) + 2) AS prior,
             sa + sb + ss + sg + sc + st AS tot, sa, sb, ss, sg, sc, st FROM c),
s AS (SELECT r.record_id, t.label,
             t.prior + r.age * (ln(t.sa + 1) - ln(t.tot + 6)) + r.bmi * (ln(t.sb + 1) - ln(t.tot + 6))
             + r.systolic * (ln(t.ss + 1) - ln(t.tot + 6)) + r.glucose * (ln(t.sg + 1) - ln(t.tot + 6))
             + r.cholesterol * (ln(t.sc + 1) - ln(t.tot + 6)) + r.activity * (ln(t.st + 1) - ln(t.tot + 6)) AS sc
      FROM r, t)
SELECT record_id, arg_max(label, sc ORDER BY sc, -label) AS prediction FROM s GROUP BY record_id
"""

KNN_CLASSIFY_SQL = f"""
WITH r AS (SELECT * FROM health_checks WHERE {_COMPLETE}),
q AS (SELECT * FROM r WHERE record_id % 100 = 0),
t AS (SELECT * FROM r WHERE record_id % 100 <> 0),
d AS (SELECT q.record_id AS qid, t.record_id AS tid, t.label,
             row_number() OVER (PARTITION BY q.record_id ORDER BY
               sqrt((q.age - t.age) ^ 2 + (q.bmi - t.bmi) ^ 2 + (q.systolic - t.systolic) ^ 2
                    + (q.glucose - t.glucose) ^ 2 + (q.cholesterol - t.cholesterol) ^ 2
                    + (q.activity - t.activity) ^ 2), t.record_id) AS rk
      FROM q, t),
v AS (SELECT qid, label, count(*) AS votes, min(rk) AS best FROM d WHERE rk <= 3
      GROUP BY qid, label)
SELECT qid AS record_id, label FROM (
  SELECT *, row_number() OVER (PARTITION BY qid ORDER BY votes DESC, best, label) AS o FROM v)
WHERE o = 1
"""
