"""User profile jobs, serving cells, watch-message parsing, latest-watch upserts and item
PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import actions as A
from reelkit.operators import cells as C
from reelkit.operators import graph as G
from reelkit.operators import watch as W
from reelkit.plans.text import KeywordTables
from reelkit.session import run_folder
from reelkit.sources.tables import materialize, read_table


def _profile(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    items = read_table(spark, base_dir, "item_info")
    interest = A.user_interest(read_table(spark, base_dir, "user_action"), items)
    keywords = KeywordTables(spark, base_dir, root).merged()
    return C.user_profile(interest, keywords, read_table(spark, base_dir, "user_info"))


def user_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile table (interest, keywords, region) plus its serving cells."""
    root = run_folder(spark, "user_profile_job")
    profile = materialize(spark, _profile(spark, base_dir, root), f"{root}/profile")
    C.profile_cells(profile).write.mode("overwrite").parquet(f"{root}/profile_cells")
    return profile


def user_profile_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """User profiles laid out as wide-column serving cells (label and info families)."""
    root = run_folder(spark, "user_profile_cells")
    return C.profile_cells(materialize(spark, _profile(spark, base_dir, root), f"{root}/profile"))


def profile_cells_to_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile rows read back from the serving cells."""
    root = run_folder(spark, "profile_cells_to_rows")
    profile = _profile(spark, base_dir, root)
    cells = materialize(spark, C.profile_cells(profile), f"{root}/profile_cells")
    return C.cells_to_profile(cells)


def watch_message_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed watch events; good rows and quarantined rows are written separately."""
    root = run_folder(spark, "watch_message_parse")
    parsed = materialize(spark, W.parse_watch_messages(read_table(spark, base_dir,
                                                                  "watch_stream")),
                         f"{root}/all")
    parsed.filter(F.col("err").isNull()).drop("err").write.mode("overwrite").parquet(
        f"{root}/events")
    parsed.filter(F.col("err").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    return parsed


def user_item_latest_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge parsed stream events into the batch latest-watch state; write a new snapshot."""
    root = run_folder(spark, "latest_watch")
    current = (A.timed_actions(read_table(spark, base_dir, "user_action"))
               .select("sn", "item_id", "event_time", "duration"))
    current = materialize(spark, current, f"{root}/v=0")
    updates = (W.parse_watch_messages(read_table(spark, base_dir, "watch_stream"))
               .filter(F.col("err").isNull() & F.col("event_time").isNotNull())
               .select("sn", "item_id", "event_time", "duration"))
    merged = C.upsert_latest(current, updates, ["sn", "item_id"], ["event_time", "duration"])
    return materialize(spark, merged, f"{root}/v=1")


def item_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of items over consecutive watches of known users (10 rounds)."""
    acts = (read_table(spark, base_dir, "user_action").dropDuplicates()
            .filter(F.col("sn").isNotNull() & (F.col("sn") != "unknown")))
    acts = acts.withColumn("event_time", A.strict_time("time")).filter(
        F.col("event_time").isNotNull())
    ranks = G.pagerank(G.watch_transitions(acts))
    return ranks.select(F.col("node").alias("item_id"), "rank")
