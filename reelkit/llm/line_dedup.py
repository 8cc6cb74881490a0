"""Removing passages that an earlier document already holds.

Texts are cut into short units, at the ends of lines and clauses, so that a passage is found wherever
in a line it starts or ends.  Each unit is hashed without regard to case and white space, and the
hashes are grouped over all documents.  The first occurrence of a unit, by document and place, stays.
Later ones are removed where they make up a passage of some length: headings, licence notes and set
phrases repeat for good reason and stay.  The few units that a large share of all units repeat are
settled where they are read, so they don't meet in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.tables import stored
from reelkit.sources.tables import read_table

#: Words from which a repeated passage is removed.  Its first and last unit may hold other words
#: too and then don't count, so this finds passages of 50 words.
PASSAGE_WORDS = 40
#: Words that a unit has at least; a shorter clause takes in words of the next, which overlaps it.
UNIT_WORDS = 8
#: Last characters of a clause.
CLAUSE_ENDS = frozenset(".!?,;:。！？，；：、")
#: A unit that makes up more than one in so many is joined by broadcast; fewer than this many can be.
FREQUENT = 1024


def text_units(text: str | None) -> list[tuple[int, int, int, int, int]]:
    """First word, end word, begin, finish and hash of each unit of a text.

    Words are numbered from 0 and ends are exclusive.  ``finish`` is where the next word begins.
    The hash has 64 bits; a chance match is far too short to be a passage.
    """
    words = (text or "").lower().split()
    if not words:
        return []
    begins = [m.start() for m in re.finditer(r"\S+", text)]
    lines = np.searchsorted(begins, [m.start() for m in re.finditer("\n", text)])
    firsts = sorted({0, *lines.tolist(), *[i + 1 for i, w in enumerate(words) if w[-1] in CLAUSE_ENDS]}
                    - {len(words)})
    begins.append(len(text))
    units = []
    for first, following in zip(firsts, [*firsts[1:], len(words)]):
        end = min(max(first + UNIT_WORDS, following), len(words))
        units.append((first, end, begins[first], begins[end],
                      xxhash.xxh3_64_intdigest(" ".join(words[first:end])) - (1 << 63)))
    return units


def unit_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The hashes of each text's units, for batches of texts."""
    for batch in batches:
        digests = [[u[-1] for u in text_units(t.as_py())] for t in batch]
        yield pa.array(digests, pa.list_(pa.int64()))


def repeated_units(docs: DataFrame) -> DataFrame:
    """(doc_id, repeats): each document's units that occur earlier, as (unit, digest, kept_doc_id)."""
    units = stored(docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.posexplode(F.arrow_udf(unit_digests, "array<bigint>")("text"))
        .alias("unit", "digest")), "text_units")
    first = stored(units.groupBy("digest")
                   .agg(F.min(F.struct("doc_id", "unit")).alias("kept"), F.count(F.lit(1)).alias("_n"))
                   .filter("_n > 1"), "repeated_units")
    often = F.col("_n") * FREQUENT > units.count()
    common = F.broadcast(first.filter(often).drop("_n"))
    repeats = units.join(common, "digest").unionByName(
        units.join(common, "digest", "left_anti").join(first.filter(~often).drop("_n"), "digest"))
    return (repeats.filter(F.struct("doc_id", "unit") != F.col("kept")).groupBy("doc_id")
            .agg(F.collect_set(F.struct("unit", "digest", F.col("kept.doc_id").alias("kept_doc_id")))
                 .alias("repeats")))


def passages(text: str, repeats: dict[tuple[int, int], int], passage_words: int
             ) -> list[tuple[int, int, int]]:
    """(begin, finish, kept_doc_id) of each piece of text to remove, in order.

    ``repeats`` maps the number and hash of repeated units to the documents that keep them.  Units that
    touch or overlap form a passage, whichever documents keep them.
    """
    removed, passage, start, reached = [], [], 0, -1
    for number, (first, end, begin, finish, digest) in enumerate(text_units(text)):
        kept = repeats.get((number, digest))
        if kept is None:
            continue
        if first > reached:
            removed += passage if reached - start >= passage_words else []
            passage, start = [], first
        elif passage:
            passage[-1] = (passage[-1][0], begin, passage[-1][2])
        passage.append((begin, finish, kept))
        reached = end
    return removed + (passage if reached - start >= passage_words else [])


def remove_repeats(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """(doc_id, text, removed), one row per row of ``docs``.

    ``text`` lacks the repeated passages; ``removed`` lists them in order as (begin, finish,
    kept_doc_id), character offsets in the original text and the document that keeps the piece.
    It is empty, and the text as it was, for documents that repeat nothing, for null and empty
    texts and for rows without a ``doc_id``.  Rows with the same ``doc_id`` don't repeat each other
    in the same place.  Other columns are ignored.
    """
    kind = "struct<text: string, removed: array<struct<begin: int, finish: int, kept_doc_id: bigint>>>"

    def without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, repeats in batches:
            rows = []
            for text, found in zip(texts.to_pylist(), repeats.to_pylist()):
                removed = passages(text, {(r["unit"], r["digest"]): r["kept_doc_id"] for r in found},
                                   passage_words) if text and found else []
                if removed:
                    begins, finishes, _ = zip(*removed)
                    text = "".join(text[a:b] for a, b in zip([0, *finishes], [*begins, len(text)]))
                rows.append({"text": text, "removed": [
                    dict(zip(("begin", "finish", "kept_doc_id"), r)) for r in removed]})
            yield pa.array(rows, result)

    places = pa.struct([("begin", pa.int32()), ("finish", pa.int32()), ("kept_doc_id", pa.int64())])
    result = pa.struct([("text", pa.string()), ("removed", pa.list_(places))])
    return (docs.select("doc_id", "text").join(repeated_units(docs), "doc_id", "left")
            .select("doc_id", F.arrow_udf(without, kind)("text", "repeats").alias("_r"))
            .select("doc_id", "_r.text", "_r.removed"))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that earlier ones hold, and how many were removed."""
    return remove_repeats(read_table(spark, base_dir, "documents")).withColumn(
        "n_removed", F.size("removed"))
