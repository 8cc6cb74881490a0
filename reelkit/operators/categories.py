"""Features that are categories without an order, and trees that split them by sets.

A tree takes a feature as a category only where the column says so.  The marks made here give the
number of categories outright, so the same measure stays a category whatever values a table holds.
"""

from __future__ import annotations

from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.operators.models import assemble


def band(measure: Column, bounds: list[float]) -> Column:
    """Number of the band that a measure falls into; each bound belongs to the band above it."""
    return sum((F.when(measure >= b, 1.0).otherwise(0.0) for b in bounds), F.lit(0.0))


def as_category(column: str, size: int) -> Column:
    """``column``, holding 0 to ``size`` - 1, marked as a category of that many values."""
    values = [str(i) for i in range(size)]
    return F.col(column).cast("double").alias(
        column, metadata={"ml_attr": {"name": column, "type": "nominal", "vals": values}})


def category_features(rows: DataFrame, sizes: dict[str, int], label: str = "label") -> DataFrame:
    """Add ``features``, made of the columns in ``sizes`` as categories; the 0/1 label is marked too."""
    kept = [c for c in rows.columns if c not in sizes and c != label]
    marked = [as_category(c, n) for c, n in {**sizes, label: 2}.items()]
    return assemble(rows.select(*kept, *marked), list(sizes))


def fit_category_tree(rows: DataFrame, depth: int = 3) -> DecisionTreeClassificationModel:
    """Entropy tree over the output of :func:`category_features`."""
    return DecisionTreeClassifier(impurity="entropy", maxDepth=depth).fit(rows)


def fit_category_forest(rows: DataFrame, trees: int = 3, depth: int = 5, seed: int = 11
                        ) -> RandomForestClassificationModel:
    """Entropy forest that considers every feature at each split."""
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, impurity="entropy",
                                  featureSubsetStrategy="all", seed=seed).fit(rows)
