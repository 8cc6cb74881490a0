"""Stream sources and sinks.

A topic is read either from a message broker (``format="kafka"``, when the connector is on
the class path) or, for replay and tests, from a Parquet table that already carries
``msg_offset`` and ``value`` columns.  Sinks write one JSON text per record and keep a
checkpoint, so a restarted query neither loses nor repeats output files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def table_stream(spark: SparkSession, base_dir: str, name: str, staging: str,
                 batches: int = 4) -> DataFrame:
    """Replay the Parquet table ``<base_dir>/<name>.parquet`` as a stream of several batches.

    A table that is a folder is streamed from where it lies.  One that is a single file would come
    as a single batch, so it is first dealt over some files in the folder ``staging``.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.getFileStatus(at).isDirectory():
        table.repartition(batches).write.mode("overwrite").parquet(staging)
        path = staging
    count = len(spark.read.schema(table.schema).parquet(path).inputFiles())
    return folder_stream(spark, path, table.schema, max(1, -(-count // batches)))


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int = 1
                  ) -> DataFrame:
    """Replay every Parquet file dropped into ``folder`` as a stream, a few files per batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder))


def topic_stream(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = 1_000_000) -> DataFrame:
    """Subscribe to one broker topic of strings: (msg_offset, topic_partition, arrival, value).

    ``max_offsets_per_trigger`` bounds each micro-batch, which also bounds what a batch
    joins or broadcasts.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(F.col("offset").alias("msg_offset"),
                      F.col("partition").alias("topic_partition"),
                      F.col("timestamp").alias("arrival"),
                      F.col("value").cast("string").alias("value"))


def write_json_lines(records: DataFrame, path: str, checkpoint: str,
                     available_now: bool = True, processing_time: str | None = None
                     ) -> StreamingQuery:
    """Publish ``records`` (a ``value`` JSON text column) as text files under ``path``."""
    writer = (records.select("value").writeStream.format("text")
              .option("path", path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def write_changes(totals: DataFrame, path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep running totals in the checkpoint; after each batch, write those that it changed to ``path``
    under the batch's id, where a repeated batch replaces its own rows."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))

    return (totals.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def write_topic(records: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Publish (key, value) records to a broker topic."""
    return (records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())
