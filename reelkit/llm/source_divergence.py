"""How far the sources of each language differ in their use of words.

Every source of a language has a share of each word, and two sources differ by the triangular
discrimination of their shares, summed over all words.  Words that a source uses equally often have
equal shares, so a source is kept as bitmaps: one bit for each word, in one map for each count.
The common bits of two sources' maps say how many words have this pair of counts, which is all that
the sum needs.  Words that a source lacks are those in none of its maps.

Maps are cut into pieces of 64 words, sorted by frequency, so that a piece of rare words has few
counts and no task holds the words of a whole language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.llm.tables import stored
from reelkit.sources.tables import read_table

#: Documents of a language that a word must be in.
LEAST_DOCUMENTS = 10
#: Words of a source that are reported as typical of it.
TOP_TERMS = 10
#: Shares are whole numbers of this fraction.
SCALE = 1_000_000_000
#: Different words of all sources that a task counts before it hands them on.
COUNTED_TERMS = 500_000

#: Keeps runs of letters: ASCII letters become lower-case, other ASCII characters blanks.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32
                 for c in range(256))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word and documents that hold it, for batches of (lang, source, text)."""
    counts, documents, size = defaultdict(Counter), defaultdict(Counter), 0

    def counted() -> pa.RecordBatch:
        rows = [(*group, term, n, documents[group][term])
                for group, terms in counts.items() for term, n in terms.items()]
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
        arrays[2] = arrays[2].cast(pa.string())
        return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "n", "documents"])

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            terms, group = Counter(text.encode().translate(_LETTERS).split()), (lang, source)
            size -= len(counts[group])
            counts[group].update(terms)
            documents[group].update(terms.keys())
            size += len(counts[group])
        if size > COUNTED_TERMS:
            yield counted()
            counts.clear()
            documents.clear()
            size = 0
    yield counted()


def share(count: str, total: str = "total") -> Column:
    """Smoothed share of a word in units of 1 / SCALE; exact for any count that fits a bigint."""
    return F.expr(f"1 + cast({SCALE} as decimal(10, 0)) * cast({count} + 2 as decimal(20, 0)) "
                  f"div cast(nullif({total} + 2 * terms, 0) as decimal(20, 0))")


def difference(p: str, q: str) -> str:
    """Expression for the triangular discrimination of two shares, a whole number."""
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences of each word in each source, and the documents
    that hold it."""
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kinds = "lang string, source string, term string, n bigint, documents bigint"
    return (texts.mapInArrow(count_terms, kinds).groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def pair_differences(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the difference of each source from each other one of its language.

    ``shares`` has (group, lang, term_id, p, rest) per source and word, ``groups`` (group, lang,
    source, terms, rest) per source; ``rest`` is the share of a word that the source lacks.

    A word that two sources lack adds the difference of their rests.  Each map corrects this for its
    own words, and common bits of two maps for words that both sources have.
    """
    maps = stored(shares.groupBy("lang", F.expr("term_id div 64").alias("piece"), "group", "p", "rest")
                  .agg(F.expr("bit_or(shiftleft(1L, cast(term_id % 64 as int)))").alias("bits")),
                  "term_maps")
    both, only_a, only_b, none = (difference(p, q) for p in ("a.p", "a.rest")
                                  for q in ("b.p", "b.rest"))
    common = (maps.alias("a").join(maps.alias("b"), F.expr(
        "a.lang = b.lang AND a.piece = b.piece AND a.group < b.group AND (a.bits & b.bits) <> 0"))
        .groupBy(F.col("a.group").alias("one"), F.col("b.group").alias("other"))
        .agg(F.sum(F.expr(f"bit_count(a.bits & b.bits) * ({both} - {only_a} - {only_b} + {none})"))
             .alias("common")))
    counts = maps.groupBy("lang", "group", "p", "rest").agg(F.sum(F.bit_count("bits")).alias("n"))
    own = (counts.alias("a").join(groups.alias("b"), F.expr("a.lang = b.lang AND a.group <> b.group"))
           .groupBy(F.col("a.group").alias("one"), F.col("b.group").alias("other"))
           .agg(F.sum(F.expr(f"n * ({only_a} - {none})")).alias("own")))
    corrections = own.select(F.least("one", "other").alias("one"),
                             F.greatest("one", "other").alias("other"), F.col("own").alias("value")) \
        .unionByName(common.withColumnRenamed("common", "value")) \
        .groupBy("one", "other").agg(F.sum("value").alias("correction"))
    pairs = groups.alias("a").join(groups.alias("b"), F.expr(
        "a.lang = b.lang AND a.group <> b.group")).select(
            "a.lang", "a.source", F.col("b.source").alias("item"),
            F.least("a.group", "b.group").alias("one"), F.greatest("a.group", "b.group").alias("other"),
            F.coalesce(F.expr(f"a.terms * {none}"), F.lit(0)).alias("value"))
    return pairs.join(corrections, ["one", "other"], "left").select(
        "lang", "source", "item", (F.col("value") + F.coalesce("correction", F.lit(0))).alias("value"))


def source_differences(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                       top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank), ranked from 1 by falling value, then by item.

    Part ``pair`` has the difference of each source from every other source of its language, part
    ``term`` the ``top_terms`` words that set a source most apart from its language as a whole,
    of those that it uses more often.  Words are runs of letters; those in fewer than
    ``least_documents`` documents of the language don't count.  Null languages, sources and texts
    count as empty ones.  Sources without any word are compared too, and where a language keeps no
    word all its differences are 0.  Rows that repeat a ``doc_id`` are separate documents, other columns
    are ignored, and an empty table gives an empty result.
    """
    counts = stored(term_counts(docs), "source_terms")
    words = (counts.groupBy("lang", "term").agg(F.sum("n").alias("total"),
                                                F.sum("documents").alias("documents"))
             .filter(F.col("documents") >= least_documents).drop("documents"))
    words = stored(words.repartitionByRange("lang", F.desc("total"), "term")
                   .sortWithinPartitions("lang", F.desc("total"))
                   .withColumn("term_id", F.monotonically_increasing_id()), "kept_terms")
    langs = words.groupBy("lang").agg(F.sum("total").alias("lang_total"),
                                      F.count(F.lit(1)).alias("terms"))
    kept = counts.join(words, ["lang", "term"]).select("lang", "source", "term", "term_id", "n",
                                                       F.col("total").alias("n_lang"))
    names = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(
        names.join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0, ["total", "terms"])
        .select("lang", "source", "total", "lang_total", "terms", share("0").alias("rest"),
                F.monotonically_increasing_id().alias("group")), "source_groups")

    shares = kept.join(groups, ["lang", "source"]).withColumn("p", share("n"))
    typical = (shares.withColumn("q", share("n_lang", "lang_total"))
               .filter("p > q").select("lang", "source", F.col("term").alias("item"),
                                       F.expr(difference("p", "q")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pair_differences(shares, groups).withColumn("rank", F.row_number().over(order))
    typical = typical.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).select(columns)
            .unionByName(typical.withColumn("part", F.lit("term")).select(columns)))


def document_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differences between the sources of all documents, and the words typical of each source."""
    return source_differences(read_table(spark, base_dir, "documents"))


SOURCE_DIFFERENCES_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang,
                  coalesce(source, '') AS source, translate(coalesce(text, ''),
                    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
           FROM documents),
w AS (SELECT id, lang, source,
             unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
k AS (SELECT lang, term, count(*) AS n FROM w GROUP BY ALL HAVING count(DISTINCT id) >= 10),
l AS (SELECT lang, count(*) AS v, sum(n) AS total FROM k GROUP BY ALL),
c AS (SELECT lang, source, term, count(*) AS n FROM w JOIN k USING (lang, term) GROUP BY ALL),
g AS (SELECT lang, source, coalesce(sum(n), 0) AS total
      FROM (SELECT DISTINCT lang, source FROM d) LEFT JOIN c USING (lang, source) GROUP BY ALL),
p AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
             CAST(1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 2) // (g.total + 2 * l.v) AS BIGINT) AS p,
             CAST(1 + 1000000000::HUGEINT * (k.n + 2) // (l.total + 2 * l.v) AS BIGINT) AS q
      FROM g JOIN l USING (lang) JOIN k USING (lang) LEFT JOIN c USING (lang, source, term)),
s AS (SELECT a.lang, a.source, b.source AS item,
             sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
      FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
r AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
      FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
      LEFT JOIN s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
      UNION ALL
      SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER)
         AS rank
FROM r QUALIFY part = 'pair' OR rank <= 10
"""
