"""Telling good prose from junk by the look of a text.

A text becomes a dozen measures of its characters, words and lines.  An additive model with
pairwise interactions, fitted to labelled documents, turns them into the probability that a reader
would call the text good.
"""

from __future__ import annotations

import math
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.additive_model import AdditiveModel, fit
from reelkit.sources.tables import read_table

#: Labelled documents that a model is fitted to at most; more are thinned evenly by a hash.
SAMPLE_ROWS = 20_000
#: Scores from which a text counts as good.
THRESHOLD = 0.7

_UPPER = np.arange(65, 91)
_LOWER = np.r_[97:123]
_DIGITS = np.r_[48:58]
_STOPS = np.frombuffer(b".,;:'\"-?()", np.uint8)
_SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)


def text_measures(text: bytes | None) -> list[float]:
    """Measures of a whole UTF-8 text; all are defined for a text without words too."""
    raw = text or b""
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.split(), raw.split(b"\n")
    n, chars = max(1, len(words)), max(1, int(counts.sum() - counts[_SPACES].sum()))
    upper, letters = int(counts[_UPPER].sum()), int(counts[_LOWER].sum() + counts[128:].sum())
    plain = upper + letters + int(counts[_DIGITS].sum() + counts[_STOPS].sum())
    marks = chars - plain
    return [
        math.log1p(len(words)),
        upper / max(1, upper + letters),
        int(counts[_DIGITS].sum()) / chars,
        int(counts[_STOPS].sum()) / chars,
        marks / chars,
        marks / n,
        chars / n,
        len(set(words)) / n ** 0.8,
        sum(map(eq, words, words[1:])) / n,
        sum(map(eq, words, words[5:])) / n,
        len(set(lines)) / len(lines),
        n / len(lines),
    ]


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents whose labels no model is fitted to."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def measures(texts: pd.Series) -> np.ndarray:
    return np.array([text_measures(t) for t in texts], dtype=float).reshape(
        -1, len(text_measures(b"")))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit a model to the documents with a 0/1 ``quality`` label that aren't held out.

    The model sees ``sample_rows`` of them at most, those with the smallest hashes of their ids.
    Rows without an id or label are left out.
    """
    rows = (labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
            .select("doc_id", "quality").filter("doc_id IS NOT NULL")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows))

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series(list(measures(texts)))

    sample = (docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id")
              .select("doc_id", "quality", measured(F.col("text").cast("binary")).alias("m"))
              .toPandas().sort_values(["doc_id", "quality"], kind="stable"))
    features = np.array(sample["m"].tolist(), dtype=float).reshape(-1, len(text_measures(b"")))
    return fit(features, sample["quality"].to_numpy(float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Probability that a text is good, from its own characters alone; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(measures(texts)))

    return score(text.cast("binary"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted), one row per row of ``docs``.

    Without any labelled document every text scores close to 1.  Other columns are ignored, and
    repeated rows get the same score.
    """
    model = fit_quality(docs, labels)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def keep_good_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that the fitted model rejects; same columns."""
    return docs.filter(quality_score(F.col("text"), fit_quality(docs, labels)) >= THRESHOLD)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_table(spark, base_dir, "documents"),
                         read_table(spark, base_dir, "labels"))
