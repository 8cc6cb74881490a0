"""Wide-column serving layouts (row key, family, qualifier, value) and their inverse.

Profiles and features are served from a key-value store; these functions produce and read
its cells as an ordinary long table, so the store loader is a plain bulk write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_profile(interest: DataFrame, keywords: DataFrame, users: DataFrame) -> DataFrame:
    """Interest rows with the item's merged keywords and the user's region.

    Pairs whose item has no keywords or whose user has no row are dropped.
    """
    u = users.dropDuplicates(["sn"]).select("sn", "province", "city")
    return (interest.join(keywords.select("item_id", "keywords"), "item_id")
            .join(u, "sn")
            .select("sn", "item_id", "last_time", "score", "keywords", "province", "city"))


def profile_cells(profile: DataFrame) -> DataFrame:
    """Label cells ``itemID:<id>`` = ``keyWord:<k1 TAB k2>|score:<x.xxxx>`` per (user, item)
    and ``info`` cells for the user's province and city when present."""
    label = profile.select(
        F.col("sn").alias("row_key"), F.lit("label").alias("family"),
        F.concat(F.lit("itemID:"), F.col("item_id").cast("string")).alias("qualifier"),
        F.concat(F.lit("keyWord:"), F.array_join("keywords", "\t"), F.lit("|score:"),
                 F.format_string("%.4f", F.col("score"))).alias("value"))
    regions = profile.select("sn", "province", "city").dropDuplicates(["sn"])
    info = regions.select(F.col("sn").alias("row_key"), F.lit("info").alias("family"),
                          F.explode(F.array(
                              F.struct(F.lit("province").alias("q"), F.col("province").alias("v")),
                              F.struct(F.lit("city").alias("q"), F.col("city").alias("v")))
                          ).alias("c")) \
        .filter(F.col("c.v").isNotNull()) \
        .select("row_key", "family", F.col("c.q").alias("qualifier"), F.col("c.v").alias("value"))
    return label.unionByName(info)


def cells_to_profile(cells: DataFrame) -> DataFrame:
    """Profile rows (sn, item_id, keywords, score, province, city) from serving cells."""
    label = cells.filter(F.col("family") == "label")
    body = F.regexp_extract("value", r"(?s)^keyWord:(.*)\|score:([^|]*)$", 1)
    score = F.regexp_extract("value", r"(?s)^keyWord:(.*)\|score:([^|]*)$", 2)
    rows = label.select(
        F.col("row_key").alias("sn"),
        F.regexp_extract("qualifier", r"^itemID:(.*)$", 1).cast("bigint").alias("item_id"),
        F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, "\t"))
        .alias("keywords"),
        score.cast("double").alias("score"))
    info = (cells.filter(F.col("family") == "info").groupBy("row_key")
            .agg(F.max(F.when(F.col("qualifier") == "province", F.col("value"))).alias("province"),
                 F.max(F.when(F.col("qualifier") == "city", F.col("value"))).alias("city"))
            .withColumnRenamed("row_key", "sn"))
    return rows.join(info, "sn", "left")


def upsert_latest(current: DataFrame, updates: DataFrame, keys: list[str],
                  order: list[str]) -> DataFrame:
    """Newest row per key: the largest ``order`` tuple wins, then an update over the state.

    One aggregation keyed by ``keys``; partial aggregation keeps hot keys cheap.
    """
    cols = [c for c in current.columns if c not in keys]
    both = (current.select(*keys, *cols, F.lit(0).alias("_src"))
            .unionByName(updates.select(*keys, *cols, F.lit(1).alias("_src"))))
    best = F.max(F.struct(*[F.col(c) for c in order], F.col("_src"),
                          *[F.col(c).alias(f"_{c}") for c in cols])).alias("_b")
    return both.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_b._{c}").alias(c) for c in cols])


def sparse_feature_cells(features: DataFrame) -> DataFrame:
    """Feature cells keyed ``user:item``: the vector width, then ``index:value`` entries, all
    tab-separated (sparse, so the text grows with the entries, not the width)."""
    entries = F.zip_with("indices", "values",
                         lambda i, v: F.concat(i.cast("string"), F.lit(":"), v.cast("string")))
    return features.select(
        F.concat_ws(":", "sn", F.col("item_id").cast("string")).alias("row_key"),
        F.lit("feature").alias("family"), F.lit("vector").alias("qualifier"),
        F.concat_ws("\t", F.col("size").cast("string"), F.array_join(entries, "\t"))
        .alias("value"))
