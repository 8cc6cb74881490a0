"""Small steps that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.session import run_folder
from reelkit.sources.tables import materialize

#: Runs of the ASCII white space characters: blank, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below the shared work folder and read back, so that later steps
    neither compute it again nor depend on the executors that made it."""
    return materialize(df.sparkSession, df, run_folder(df.sparkSession, job))


def numbered_rows(docs: DataFrame, job: str) -> DataFrame:
    """``docs`` as (row, doc): a key of its own for each row, and all its columns.

    A ``doc_id`` that every row has for itself is that key, so no second copy of the texts is written.
    Otherwise the rows are numbered, and stored to keep their numbers.
    """
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("doc_id IS NULL OR n > 1")
    if repeated.isEmpty():
        return docs.select(F.col("doc_id").alias("row"), F.struct("*").alias("doc"))
    return stored(docs.select(F.monotonically_increasing_id().alias("row"),
                              F.struct("*").alias("doc")), job)


def row_key() -> Column:
    """Unique key of a numbered row: by ``doc_id``, rows without one last, then by number."""
    return F.struct(F.col("doc.doc_id").isNull().alias("nameless"), "doc.doc_id", "row")


def totals_before(values: Column, block: int = 256) -> Column:
    """For each number of an array, the sum of those before it.

    Growing an array copies it, so only blocks of the array and the list of their sums are grown.
    """
    def grown(numbers: Column) -> Column:
        start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(numbers, start, lambda state, n: F.struct(
            (state["total"] + n).alias("total"),
            F.concat(state["before"], F.array(state["total"])).alias("before")),
            lambda state: state["before"])

    total = lambda numbers: F.aggregate(numbers, F.lit(0), lambda s, n: s + n)
    blocks = lambda v: F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / block).cast("int")),
                                   lambda i: F.slice(v, i * block + 1, F.lit(block)))
    moved = lambda b: F.flatten(F.zip_with(b, grown(F.transform(b, total)), lambda numbers, offset:
                                           F.transform(grown(numbers), lambda n: n + offset)))
    return bound(values, lambda v: bound(blocks(v), moved))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def running_total(df: DataFrame, keys: list[str], chunk: str, order: list[str],
                  value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows with the same ``keys``.

    Rows come in the order of ``chunk``, then ``order``; neither keys nor chunks are null.  Each
    chunk is summed by itself and then moved by the total of the chunks before it, so a key
    that holds much of the table is spread over as many tasks as it has chunks.
    """
    rows = df.withColumn("_value", value)
    chunks = rows.groupBy(*keys, chunk).agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(*keys, chunk,
                            F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    within = (Window.partitionBy(*keys, chunk).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .join(offsets, [*keys, chunk])
            .withColumn(name, F.col("_offset") + F.col("_within"))
            .drop("_value", "_within", "_offset"))
