"""Mixing the words of several sources in given proportions.

The mix is a sequence of slots.  Slot ``i`` takes the ``i``-th van der Corput point, which falls
into one source's share of the unit interval, so that every stretch of the mix holds the sources
in nearly their target proportions.  Each source's documents are shuffled into a stream that is
cut into blocks of equal words, one block for each of its slots in turn; a source whose target is
above its size is read a second time.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.tables import WORD, running_total, stored
from reelkit.sources.tables import read_table

#: Weights by the position of the source in code-point order, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of input.
SHARE = 1.5
#: Times that a source is read at most.
PASSES = 2
#: Words in a slot.
SLOT_WORDS = 20_000
SEED = 7
#: Documents or slots of one source that are sorted together.
CHUNK = 4096


class Mix(NamedTuple):
    """documents: (doc_id, source, size, source_no); sources: (source_no, source, source_size,
    target, take); pieces: (slot, source_no, doc_id, pass, start, words), the words of documents
    that each slot holds."""

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def radical_inverse(number: Column, digits: int = 40) -> Column:
    """Van der Corput point in [0, 1) of a whole number: its binary digits mirrored at the point."""
    mirrored = F.reverse(F.lpad(F.bin(number), digits, "0"))
    return F.conv(mirrored, 2, 10).cast("double") / F.lit(float(2 ** digits))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   passes: int = PASSES) -> DataFrame:
    """(source_no, source, source_size, n_docs, target, take) per source.

    ``share`` times all words are dealt out by weight; a source gets ``passes`` times its size at
    most, and what it can't take goes to the others by weight until nothing is left over.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count(F.lit(1)).alias("n_docs"))
    by_name = F.col("source").asc_nulls_last()
    chunks = stored(totals.repartitionByRange(by_name)
                    .withColumn("chunk", F.spark_partition_id()), "mix_sources")
    numbered = running_total(chunks, [], "chunk", [by_name], F.lit(1), "source_no")
    choices = F.array(*[F.lit(float(w)) for w in weights])
    sources = stored(numbered.select(
        F.col("source_no").cast("long").alias("source_no"), "source", "source_size", "n_docs",
        F.get(choices, F.col("source_no") % len(weights)).alias("weight"),
        (F.col("source_size") * float(passes)).alias("most")), "mix_weights")

    level = F.lit(0.0)
    total, weight = sources.agg(F.sum("source_size") * share, F.sum("weight")).first()
    if total:
        reached = total / weight
        while True:
            full = F.col("most") <= F.col("weight") * reached
            taken, weight = sources.agg(
                F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)),
                F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
            if not weight or (total - taken) / weight <= reached:
                break
            reached = (total - taken) / weight
        level = F.lit(reached)
    return (sources.withColumn("target", F.least("most", F.col("weight") * level))
            .withColumn("take", F.round("target").cast("long")).drop("weight", "most"))


def schedule(sources: DataFrame, slot_words: int = SLOT_WORDS) -> DataFrame:
    """(source_no, block, slot): the slots of the mix, numbered within their source.

    The points go through the cumulative takes of the sources.  Sources and points meet in cells
    one slot wide, so neither side is compared with all of the other.  A source that is
    too small for any point gets one slot after the others.
    """
    total = sources.agg(F.coalesce(F.sum("take"), F.lit(0))).first()[0]
    slots = -(-total // slot_words)
    upto = running_total(sources.withColumn("chunk", F.floor(F.col("source_no") / CHUNK)), [],
                         "chunk", ["source_no"], F.col("take"), "low").filter("take > 0")
    cells = upto.select("source_no", "low", (F.col("low") + F.col("take")).alias("high"), F.explode(
        F.sequence(F.expr(f"low div {slot_words}"), F.expr(f"(low + take - 1) div {slot_words}"))
    ).alias("cell"))
    points = (sources.sparkSession.range(slots).withColumnRenamed("id", "slot")
              .withColumn("at", F.floor(radical_inverse(F.col("slot")) * F.lit(float(total))))
              .withColumn("cell", F.expr(f"`at` div {slot_words}")))
    hits = (points.join(cells, "cell").filter((F.col("at") >= F.col("low")) &
                                              (F.col("at") < F.col("high")))
            .select("source_no", "slot"))
    missed = upto.join(hits, "source_no", "left_anti").select(
        "source_no", (F.col("source_no") + slots).alias("slot"))
    dealt = hits.unionByName(missed).withColumn("chunk", F.floor(F.col("slot") / CHUNK))
    return running_total(dealt, ["source_no"], "chunk", ["slot"], F.lit(1), "block") \
        .select("source_no", F.col("block").cast("long").alias("block"), "slot")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                passes: int = PASSES, slot_words: int = SLOT_WORDS, seed: int = SEED) -> Mix:
    """Mix the documents' words by source; see :class:`Mix` for the result.

    A null source is a source of its own.  Null and empty texts have no words and no pieces, and
    an empty table gives an empty mix.  The same documents, weights and seed give the same words
    again.  Rows with the same ``doc_id`` are separate documents of the stream, whose pieces
    carry the same id.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")),
                   "mix_sizes")
    sources = stored(source_targets(sizes, weights, share, passes), "mix_targets")
    documents = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        "doc_id", sizes["source"], "size", "source_no", "source_size", "n_docs", "take")
    slots = stored(schedule(sources, slot_words), "mix_slots")
    blocks = slots.groupBy("source_no").agg(F.count(F.lit(1)).alias("_slots"))

    place = F.xxhash64(F.lit(seed), F.col("doc_id")).bitwiseAND(2 ** 63 - 1)
    shuffled = running_total(
        documents.filter("size > 0").withColumn("_place", place)
        .withColumn("chunk", F.floor(F.col("_place") / F.lit(2.0 ** 63)
                                     * F.ceil(F.col("n_docs") / CHUNK))),
        ["source_no"], "chunk", ["_place", "doc_id", "size"], F.col("size"), "_at")
    read = (shuffled.join(blocks, "source_no")
            .withColumn("_words", F.ceil(F.col("take") / F.col("_slots")))
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
            .withColumn("_from", F.col("_at") + F.col("pass") * F.col("source_size"))
            .withColumn("_to", F.least(F.col("_from") + F.col("size"), F.col("take")))
            .filter("_to > _from")
            .withColumn("block", F.explode(F.sequence(F.expr("_from div _words"),
                                                      F.expr("(_to - 1) div _words")))))
    first = F.greatest("_from", F.col("block") * F.col("_words"))
    last = F.least("_to", (F.col("block") + 1) * F.col("_words"))
    pieces = read.join(slots, ["source_no", "block"]).select(
        "slot", "source_no", "doc_id", "pass", (first - F.col("_from")).alias("start"),
        (last - first).alias("words"))
    return Mix(documents.select("doc_id", "source", "size", "source_no"), sources, pieces)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, whole, in the order of their slots and with the same columns.

    A document comes once for each pass that takes at least half of its words, and is left out
    if none does.  Documents without words, and those without a ``doc_id``, come once, before the
    others.
    """
    passes = (mix_sources(docs).pieces.filter(F.col("doc_id").isNotNull()).groupBy("doc_id", "pass")
              .agg(F.sum("words").alias("words"), F.min("slot").alias("slot")).groupBy("doc_id")
              .agg(F.collect_list(F.struct("words", "slot")).alias("passes")))
    rows = docs.select(F.struct("*").alias("doc"), word_count(F.col("text")).alias("size"))
    taken = F.transform(F.filter("passes", lambda p: p["words"] * 2 >= F.col("size")),
                        lambda p: p["slot"])
    slots = F.when((F.col("size") == 0) | F.col("doc.doc_id").isNull(), F.array(F.lit(-1))) \
        .otherwise(taken)
    return (rows.join(passes, F.col("doc.doc_id") == passes["doc_id"], "left")
            .select("doc", F.explode(slots).alias("slot")).orderBy("slot").select("doc.*"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its words, its source's words and target, the words that the mix takes from
    it, repeats counted, and the first slot that holds any of them."""
    mix = mix_sources(read_table(spark, base_dir, "documents"))
    taken = mix.pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"),
                                             F.min("slot").alias("first_slot"))
    return (mix.documents.join(mix.sources.select("source_no", "source_size", "target"),
                               "source_no")
            .join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot"))
