"""Delimited and labelled text files: positional readers and delimited exports."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_delimited(spark: SparkSession, path: str, schema: StructType | str,
                   sep: str = "\t") -> DataFrame:
    """Headerless delimited text read by position, without quoting.

    Empty fields are kept: empty text for string columns, null for other types (as are
    values that do not convert).  Missing trailing fields are null.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    fields = F.split(F.col("value"), _regex_literal(sep), -1)
    cols = []
    for i, f in enumerate(struct.fields):
        raw = F.get(fields, i)
        typed = raw if f.dataType.simpleString() == "string" else raw.try_cast(f.dataType)
        cols.append(typed.alias(f.name))
    return spark.read.text(path).select(*cols)


def _regex_literal(sep: str) -> str:
    import re
    return re.escape(sep)


def read_split_lines(spark: SparkSession, path: str, sep: str = " ",
                     keep_empty: bool = False) -> DataFrame:
    """(value, fields) of text lines split on ``sep``; empty fields dropped unless
    ``keep_empty``."""
    lines = spark.read.text(path)
    fields = F.split("value", sep, -1)
    if not keep_empty:
        fields = F.array_remove(fields, "")
    return lines.select("value", fields.alias("fields"))


# Layouts of dense labelled text lines.
LAYOUTS = ("label_last", "label_comma_spaces", "spaces", "label_first_spaces",
           "optional_label", "labeled_point")


def labeled_points(lines: DataFrame, layout: str, column: str = "value") -> DataFrame:
    """(label, features) from dense labelled text in one of :data:`LAYOUTS`.

    ``label_last``: comma-separated numbers, label last; ``label_comma_spaces``:
    ``label,f f f``; ``spaces``: space-separated, label first; ``label_first_spaces``: the same
    with tabs or runs of blanks; ``optional_label``: comma-separated numbers optionally followed
    by a text label (null when absent); ``labeled_point``: ``(label,[f,f,...])``.
    """
    text = F.trim(F.col(column))
    if layout == "label_last":
        parts = F.transform(F.split(text, ","), lambda x: F.trim(x).cast("double"))
        label = F.element_at(parts, -1)
        feats = F.slice(parts, 1, F.size(parts) - 1)
    elif layout == "label_comma_spaces":
        head = F.split(text, ",", 2)
        label = F.trim(F.get(head, 0)).cast("double")
        feats = F.transform(F.split(F.trim(F.get(head, 1)), " +"), lambda x: x.cast("double"))
    elif layout == "optional_label":
        parts = F.transform(F.split(text, ","), lambda x: F.trim(x))
        last = F.element_at(parts, -1)
        has_label = last.try_cast("double").isNull()
        label = F.when(has_label, last)
        numbers = F.when(has_label, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
        feats = F.transform(numbers, lambda x: x.cast("double"))
    elif layout == "labeled_point":
        label = F.regexp_extract(text, r"^\(\s*([^,]+),", 1).cast("double")
        inner = F.regexp_extract(text, r"\[(.*)\]", 1)
        feats = F.transform(F.split(inner, ","), lambda x: F.trim(x).cast("double"))
    elif layout in ("spaces", "label_first_spaces"):
        parts = F.transform(F.split(text, r"[ \t]+"), lambda x: x.cast("double"))
        label = F.get(parts, 0)
        feats = F.slice(parts, 2, F.size(parts) - 1)
    else:
        raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")
    return lines.select(label.alias("label"), array_to_vector(feats).alias("features"))


def export_delimited(df: DataFrame, path: str, sep: str = "\t",
                     vector: str | None = None) -> None:
    """Write rows as delimited text; a vector column is spread into its entries."""
    cols = []
    for c in df.columns:
        if c == vector:
            cols.append(F.array_join(F.transform(vector_to_array(F.col(c)),
                                                 lambda x: x.cast("string")), sep).alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    df.select(F.concat_ws(sep, *cols).alias("value")).write.mode("overwrite").text(path)


def save_table(df: DataFrame, name: str, path: str | None = None, grouped_by: str | None = None,
               groups: int = 64) -> None:
    """Overwrite a catalog table (external when ``path`` is given).

    With ``grouped_by`` its rows are stored in ``groups`` sorted buckets by that column; tables with
    as many buckets are joined on it without a shuffle.  A group is read by one task, so take enough.
    """
    if grouped_by:
        writer = df.repartition(groups, grouped_by).write.bucketBy(groups, grouped_by).sortBy(grouped_by)
    else:
        writer = df.write
    writer = writer.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def partition_profile(df: DataFrame, partitions: int = 3, *keys: str) -> DataFrame:
    """Redistribute rows (by ``keys`` when given) and tag each with its partition, to show
    how evenly the data is spread."""
    spread = df.repartition(partitions, *keys) if keys else df.repartition(partitions)
    return spread.withColumn("partition_id", F.spark_partition_id())


def read_named_features(spark: SparkSession, path: str) -> DataFrame:
    """App-download sample lines (``label<TAB>name:value;...``) parsed into label and names;
    see :func:`reelkit.operators.features.parse_named_features`."""
    from reelkit.operators.features import parse_named_features
    return parse_named_features(spark.read.text(path).withColumnRenamed("value", "line"))
