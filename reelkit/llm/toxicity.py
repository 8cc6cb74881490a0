"""How severe the abuse in a text is, by cumulative-link ordinal regression.

A text is the set of its words and of their first letters, which also catches inflected and compound
forms.  One weight per term serves all grades; the grades differ only in the threshold that the sum
of the weights has to pass.  The expected severity is the sum of the chances of passing each.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.quality import held_out
from reelkit.llm.tables import stored
from reelkit.sources.tables import read_table

#: Labelled documents that a model is fitted to at most; more are thinned evenly by a hash.
SAMPLE_ROWS = 20_000
#: Terms of the model at most, and labelled documents that a term must be in.
TERMS = 5000
TERM_DOCS = 3
PREFIX = 4
#: Chi-square of a term's abusive documents from which the model uses it; chance alone rarely gives
#: as much, and terms without a signal would add up in long texts.
SIGNAL = 15.0


class OrdinalModel(NamedTuple):
    """weights by term, and the thresholds between neighbouring grades in rising order."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def passing(self, sums: np.ndarray) -> np.ndarray:
        """Chance of being above each threshold, one row per text."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - sums[:, None], -30, 30)))


def text_terms(text: str | None) -> set[str]:
    """Lower-case words, and the first letters of the longer ones marked by a star."""
    words = set(re.findall(r"\w+", (text or "").lower()))
    return words | {w[:PREFIX] + "*" for w in words if len(w) > PREFIX}


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, width: int, top: int,
                rounds: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``width`` terms and ``top`` thresholds for grades 0 to ``top``.

    ``rows`` holds the terms of each text.  Each threshold is a yes-or-no question, "is the
    grade higher?", and all questions share the weights; Adam steps follow the slope.
    """
    texts = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    terms = np.concatenate([*rows, np.zeros(0, int)]).astype(int)
    above = grades[:, None] > np.arange(top)[None, :]
    share = (above.sum(0) + 0.5) / (len(grades) + 1)
    state = np.concatenate([np.zeros(width), np.log((1 - share) / share)])
    first, second = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, rounds + 1):
        sums = np.bincount(texts, state[:width][terms], len(rows))
        chance = 1 / (1 + np.exp(np.clip(state[width:][None, :] - sums[:, None], -30, 30)))
        wrong = chance - above
        slope = np.concatenate([
            np.bincount(terms, wrong.sum(1)[texts], width) + 0.001 * state[:width], -wrong.sum(0)])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        state -= 0.1 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        state[width:] = np.maximum.accumulate(state[width:])
    return state[:width], state[width:]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit a model to the documents with a 0/1 ``toxic`` label that aren't held out.

    Abusive documents are graded 1, or 2 where they have more of the terms that only abusive
    documents use than the median of them.  The model keeps the terms whose documents differ most in
    their labels.  Without labels every text gets severity 0.
    """
    rows = (labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
            .filter("doc_id IS NOT NULL").select("doc_id", "toxic")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows))

    @F.pandas_udf("array<string>")
    def terms_of(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(text_terms(t)) for t in texts])

    terms = stored(docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id")
                   .select("doc_id", "toxic", terms_of("text").alias("terms")), "labelled_terms")
    size, abusive = terms.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not abusive:
        return OrdinalModel({}, np.array([30.0, 30.0]))
    seen = terms.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad")).filter(F.col("n") >= TERM_DOCS)
    expected = F.col("n") * (abusive / size)
    chosen = (seen.withColumn("_d", (F.col("bad") - expected) ** 2 / expected)
              .filter(F.col("_d") >= SIGNAL).orderBy(F.desc("_d"), "term").limit(TERMS).toPandas())
    places = {t: i for i, t in enumerate(chosen["term"])}
    only_bad = (chosen["bad"] == chosen["n"]).to_numpy()
    known = F.array_intersect("terms", F.lit(list(places)))
    sample = (terms.select("doc_id", "toxic", known.alias("terms"))
              .toPandas().sort_values(["doc_id", "toxic"], kind="stable"))
    found = [np.array([places[t] for t in ts], dtype=int) for ts in sample["terms"]]
    counts, toxic = np.array([only_bad[f].sum() for f in found]), sample["toxic"].to_numpy() > 0
    grades = np.where(toxic, 1 + (counts > np.median(counts[toxic])), 0)
    weights, thresholds = fit_ordinal(found, grades, len(places), 2)
    return OrdinalModel(dict(zip(places, weights.tolist())), thresholds)


def severity(text: Column, model: OrdinalModel) -> Column:
    """(expected, abusive) of a whole text: expected grade, and the chance of a grade above 0."""
    known = set(model.weights)

    @F.pandas_udf("struct<expected: double, abusive: double>")
    def score(texts: pd.Series) -> pd.DataFrame:
        sums = np.array([sum(model.weights[t] for t in sorted(text_terms(x) & known))
                         for x in texts], dtype=float)
        chances = model.passing(sums)
        return pd.DataFrame({"expected": chances.sum(1), "abusive": chances[:, 0]})

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, severity, toxic), one row per row of ``docs``.

    ``severity`` is the expected grade from 0 to 2; ``toxic`` is true where abuse is likelier than
    not.  Null and empty texts have no terms and are judged by the thresholds alone; repeated
    rows get the same score, and other columns are ignored.
    """
    return (docs.select("doc_id", severity(F.col("text"), fit_toxicity(docs, labels)).alias("_s"))
            .select("doc_id", F.col("_s.expected").alias("severity"),
                    (F.col("_s.abusive") >= 0.5).alias("toxic")))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity of the abuse in every document."""
    return score_toxicity(read_table(spark, base_dir, "documents"),
                          read_table(spark, base_dir, "labels"))
