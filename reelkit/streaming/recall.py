"""Streaming recall and hot-item counts over watch-event messages.

Both jobs parse messages with the batch parser, keep watches that covered more than half of a
known item (a stream-static join with the catalogue) and run in micro-batches with a
checkpoint.  Their sinks are idempotent per batch id, so a batch replayed after a failure
rewrites the same output instead of adding to it.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.columns import catalogue_rows
from reelkit.operators import recall as R
from reelkit.operators import watch as W
from reelkit.session import run_folder
from reelkit.sources.streams import table_stream
from reelkit.sources.tables import materialize, read_table, stored_once

BATCH_INTERVAL = "3 seconds"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def catalogue_lengths(items: DataFrame) -> DataFrame:
    """(item_id, length) of each id's catalogue row, positive lengths only."""
    return (catalogue_rows(items).filter(F.col("length") > 0)
            .select(F.col("id").alias("item_id"), "length"))


def _trigger(stream: DataFrame, lengths: DataFrame) -> DataFrame:
    return W.triggering_watches(W.parse_watch_messages(stream), lengths)


def first_offers(offers: DataFrame, offered: DataFrame) -> DataFrame:
    """The (sn, item_id) of ``offers`` that come for the first time and aren't in ``offered``, both streams.

    The state holds when each pair came first.  All rows of a batch have the batch's own time, which a
    repeated batch keeps, so a pair is new where the two are equal.
    """
    both = offers.select("sn", "item_id", F.lit(False).alias("offered")).unionByName(
        offered.select("sn", "item_id", F.lit(True).alias("offered")))
    pairs = both.withColumn("at", F.current_timestamp()).groupBy("sn", "item_id").agg(
        F.min("at").alias("first"), F.max("offered").alias("offered"))
    return pairs.filter(~F.col("offered") & (F.col("first") == F.current_timestamp())).select("sn", "item_id")


def start_online_recall(stream: DataFrame, lengths: DataFrame, similar: DataFrame,
                        store: R.RecallStore, checkpoint: str, available_now: bool = False,
                        channel: str = "online"):
    """Offer the neighbours of every triggering watch, batch by batch, through ``store``.

    What was offered is kept as state in the checkpoint.  Its first batch takes in the history that the
    store holds when the stream first starts, from a copy beside the state; no later one reads a history.

    Publications are named after the checkpoint's location: a restart from it repeats its batches
    under their old names, and a stream with another checkpoint adds to what the store holds.
    """
    spark, stream_id = stream.sparkSession, zlib.crc32(checkpoint.encode())

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.append(batch, channel, f"{channel}-{stream_id:08x}-{batch_id}")

    offers = (_trigger(stream, lengths).select("sn", "item_id")
              .join(similar.select("item_id", "similar_id"), "item_id")
              .select("sn", F.col("similar_id").alias("item_id")))
    before = f"{checkpoint.rstrip('/')}/offered_before"
    copy = stored_once(spark, lambda: store.history().select("sn", "item_id"), before)
    new = first_offers(offers, spark.readStream.schema(copy.schema).parquet(before))
    writer = (new.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=BATCH_INTERVAL))
    provider = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:  # a stream keeps the settings that it was started with
        return writer.start()
    finally:
        spark.conf.set(STATE_PROVIDER, provider)


def start_hot_items(stream: DataFrame, lengths: DataFrame, out: str, checkpoint: str,
                    available_now: bool = False):
    """Running count of triggering watches per item (state in the checkpoint); the counts
    updated by each batch are written under that batch's id."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.select("item_id", "n", F.lit(batch_id).cast("bigint").alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(out))

    counts = (_trigger(stream, lengths).groupBy("item_id")
              .agg(F.count(F.lit(1)).alias("n")))
    writer = (counts.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=BATCH_INTERVAL))
    return writer.start()


def hot_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Current count per item, read from the state of the stream with this checkpoint."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.item_id", F.col("value.count").alias("n"))


def online_recall_stream(spark: SparkSession, base_dir: str, store_path: str | None = None
                         ) -> DataFrame:
    """Replay the watch topic through streaming recall; returns every offered (sn, item_id).

    Offers go to the store at ``store_path``, or a fresh one; what it holds isn't offered again."""
    root = run_folder(spark, "online_recall_stream")
    items = read_table(spark, base_dir, "item_info")
    similar = materialize(spark, R.keyword_neighbours(items), f"{root}/similar")
    lengths = materialize(spark, catalogue_lengths(items), f"{root}/lengths")
    store = R.RecallStore(spark, store_path or f"{root}/store")
    q = start_online_recall(table_stream(spark, base_dir, "watch_stream", f"{root}/topic"), lengths, similar,
                            store, f"{root}/checkpoint", available_now=True)
    q.awaitTermination()
    return store.history().select("sn", "item_id")


def hot_items_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the watch topic through the hot-item counter; returns the final counts."""
    root = run_folder(spark, "hot_items_stream")
    lengths = materialize(spark, catalogue_lengths(read_table(spark, base_dir, "item_info")),
                          f"{root}/lengths")
    q = start_hot_items(table_stream(spark, base_dir, "watch_stream", f"{root}/topic"), lengths,
                        f"{root}/counts", f"{root}/checkpoint", available_now=True)
    q.awaitTermination()
    return hot_counts(spark, f"{root}/checkpoint")
