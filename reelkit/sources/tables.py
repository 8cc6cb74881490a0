"""Loading the input tables of the recommender, log and abuse-model jobs.

Every table is one Parquet data set ``<base_dir>/<name>.parquet``.  The catalogue is read with
its fixed schema so that a drifting file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ITEM_INFO_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("create_date", T.StringType()),
    T.StructField("air_date", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("keywords", T.StringType()),
    T.StructField("focus", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("content_model", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("quality", T.StringType()),
    T.StructField("is_3d", T.StringType()),
])

USER_ACTION_SCHEMA = T.StructType([
    T.StructField("sn", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("duration", T.LongType()),
    T.StructField("time", T.StringType()),
    T.StructField("position", T.LongType()),
])

FIXED_SCHEMAS = {"item_info": ITEM_INFO_SCHEMA, "user_action": USER_ACTION_SCHEMA}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table; tables with a fixed schema are read by it.

    All text times in these tables are UTC, and hours and days are taken in UTC, so the
    session time zone is set to UTC when it is anything else.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    if name in FIXED_SCHEMAS:
        reader = reader.schema(FIXED_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def write_parquet(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with ``df`` as Parquet and return the path."""
    df.write.mode("overwrite").parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting the lineage at a durable table."""
    write_parquet(df, path)
    return spark.read.parquet(path)


def stored_once(spark: SparkSession, build: Callable[[], DataFrame], path: str) -> DataFrame:
    """The table at ``path``; it is built and written only if no earlier run finished writing it."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        return spark.read.parquet(path)
    return materialize(spark, build(), path)


def store_vectors(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write rows with a sparse vector (size, indices, values) to ``path`` and read them back with
    the vector as ``features``, ready for Spark ML.

    Parquet keeps an ML vector as a struct of these fields, so no conversion is needed.
    """
    vector = F.struct(F.lit(0).cast("tinyint").alias("type"), "size", "indices", "values")
    packed = rows.withColumn("features", vector).drop("size", "indices", "values")
    fields = [f for f in packed.schema.fields if f.name != "features"]
    return spark.read.schema(T.StructType([*fields, T.StructField("features", VectorUDT())])) \
        .parquet(write_parquet(packed, path))
