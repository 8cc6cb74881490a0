"""Tables read back from the serving and key stores and from training files, rows checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.columns import parse_bigint
from reelkit.session import run_folder
from reelkit.sources.tables import materialize, read_table, write_parquet

KEY_DUMP_COLUMNS = ["database", "type", "key", "size_in_bytes", "encoding", "num_elements",
                    "len_largest_element", "expiry"]
LIST_DAYS = 30
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"
#: Form of a line in each layout of labelled training text.
LINE_LAYOUTS = {
    "label_last": rf"^{_NUMBER}(?:,{_NUMBER})+\z",
    "label_first": rf"^{_NUMBER},{_NUMBER}(?: {_NUMBER})*\z",
    "blanks": rf"^{_NUMBER}(?: {_NUMBER})+\z",
    "tabs": rf"^{_NUMBER}\t[^\t]*\t{_NUMBER}\t{_NUMBER}\z",
    "optional_label": rf"^{_NUMBER}(?:,{_NUMBER})*\z",
    "point": rf"^\({_NUMBER},\[{_NUMBER}(?:,{_NUMBER})*\]\)\z",
}


def similar_items_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """(item_id, similar_id, distance) of each pair's last well-formed version in the store."""
    cells = read_table(spark, base_dir, "similar_cells").filter("family = 'similar'")
    value = F.when(F.col("value").rlike(r"^[0-9]+(\.[0-9]+)?(E-?[0-9]+)?\z"),
                   F.col("value").try_cast("double"))
    good = cells.select(parse_bigint("row_key").alias("item_id"),
                        parse_bigint("qualifier").alias("similar_id"), value.alias("distance"),
                        "written").dropna(subset=["item_id", "similar_id", "distance"])
    return (good.filter(F.col("distance") < float("inf")).groupBy("item_id", "similar_id")
            .agg(F.max_by("distance", F.struct("written", -F.col("distance"))).alias("distance")))


def recall_lists_active(spark: SparkSession, base_dir: str,
                        at: str = "2026-03-31 00:00:00") -> DataFrame:
    """(sn, channel, items, last_published) of the lists that are alive at the UTC time ``at``:
    published by then, LIST_DAYS days before at most."""
    now = F.lit(at).cast("timestamp")
    alive = (F.col("published") <= now) & (
        F.col("published") >= now - F.expr(f"INTERVAL {LIST_DAYS} DAYS"))
    return (read_table(spark, base_dir, "recall_lists").filter(alive & F.col("channel").isNotNull())
            .select("sn", "channel", "published", F.explode("items").alias("item"))
            .filter("item IS NOT NULL").groupBy("sn", "channel")
            .agg(F.sort_array(F.collect_set("item")).alias("items"),
                 F.max("published").alias("last_published")))


def key_dump_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key-store dump as a typed table; lines without exactly eight fields go to quarantine."""
    root = run_folder(spark, "key_dump_table")
    lines = read_table(spark, base_dir, "key_dump").filter(
        F.col("line") != ",".join(KEY_DUMP_COLUMNS))
    fields = F.split("line", ",", -1)
    write_parquet(lines.filter(F.size(fields) != len(KEY_DUMP_COLUMNS)), f"{root}/quarantine")

    def number(field: Column) -> Column:
        return F.when(field.rlike(r"^[0-9]+\z"), field.try_cast("bigint"))

    def time(field: Column) -> Column:
        form = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
        return F.when(field.rlike(form),
                      F.try_to_timestamp(field, F.lit("yyyy-MM-dd'T'HH:mm:ss")))

    typed = {"type": F.col, "key": F.col, "encoding": F.col, "expiry": time}
    good = lines.filter(F.size(fields) == len(KEY_DUMP_COLUMNS)).select(
        *[F.get(fields, i).alias(c) for i, c in enumerate(KEY_DUMP_COLUMNS)])
    return materialize(spark, good.select(*[
        (F.col(c) if typed.get(c) is F.col else typed.get(c, number)(F.col(c))).alias(c)
        for c in KEY_DUMP_COLUMNS]), f"{root}/keys")


def labeled_text_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """(layout, label, features) of the lines that fit their layout; others go to quarantine."""
    line = F.trim("line")
    fits = F.lit(False)
    for layout, form in LINE_LAYOUTS.items():
        fits = fits | (F.col("layout") == layout) & line.rlike(form)
    fits = F.coalesce(fits, F.lit(False))
    lines = read_table(spark, base_dir, "labeled_lines")
    write_parquet(lines.filter(~fits), f"{run_folder(spark, 'labeled_text_read')}/quarantine")
    fields = F.split(line, "\t")
    texts = F.when(F.col("layout") == "tabs",
                   F.array(F.get(fields, 0), F.get(fields, 2), F.get(fields, 3))).otherwise(
        F.regexp_extract_all(line, F.lit(_NUMBER), F.lit(0)))
    n = F.size("numbers")
    last = (F.col("layout") == "label_last") | (F.col("layout") == "optional_label") & (n == 5)
    none = (F.col("layout") == "optional_label") & (n != 5)
    return (lines.filter(fits).select("layout", texts.cast("array<double>").alias("numbers"))
            .select("layout",
                    F.when(last, F.get("numbers", n - 1)).when(~none, F.get("numbers", 0))
                    .alias("label"),
                    F.when(none, F.col("numbers")).when(last, F.slice("numbers", 1, n - 1))
                    .otherwise(F.slice("numbers", 2, n)).alias("features")))


def action_partition_balance(spark: SparkSession, base_dir: str, partitions: int = 3) -> DataFrame:
    """Rows, users and largest user of each partition when watch actions are spread by user."""
    users = read_table(spark, base_dir, "user_action").groupBy("sn").agg(
        F.count(F.lit(1)).alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("n"), F.col("sn").isNull().alias("unnamed"), "sn"))
    spread = (users.groupBy(F.pmod(F.xxhash64("sn"), F.lit(partitions)).cast("int")
                            .alias("partition_id"))
              .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("users"), top.alias("top")))
    every = spark.range(partitions).select(F.col("id").cast("int").alias("partition_id"))
    return every.join(spread, "partition_id", "left").select(
        "partition_id", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("users", F.lit(0)).alias("users"), F.col("top.sn").alias("top_sn"),
        F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_rows"))
