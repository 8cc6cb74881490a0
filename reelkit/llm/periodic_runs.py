"""Stretches of words that repeat with a period, and texts without the repeats.

A run is a stretch in which words one period apart are the same, at least three periods long.  For
each power of two, texts are cut into blocks of that many words.  The squared differences
between a block and the words after it, summed for every distance at once by an integer
convolution, are zero exactly where the block comes again.  Each such distance is then
extended both ways, word by word, to the whole run.

The convolution is a number-theoretic transform.  Texts are joined, with a mark of its own after each,
and transformed together, so short texts cost little more than their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words and periods that a run has at least.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Words in the smallest blocks; any run of LEAST_WORDS holds a whole one that comes again in it.
FIRST_BLOCK = 8
#: A prime with roots of unity of every order up to 2**20, and a generator of its residues.
PRIME, GENERATOR = 7 * 2 ** 20 + 1, 3
#: Largest factor of a transform's size that is done as one matrix product.
RADIX = 64
#: Words that are searched together; a longer text is searched by itself.
BATCH_WORDS = 100_000


def reduced(values: np.ndarray) -> np.ndarray:
    """Residues next to zero.  Whole numbers below 2**53 stay exact in floating point."""
    return values - PRIME * np.rint(values / PRIME)


@lru_cache(maxsize=64)
def root_powers(size: int) -> np.ndarray:
    """Powers 0 to ``size`` - 1 of a root of unity of that order."""
    root, powers = pow(GENERATOR, (PRIME - 1) // size, PRIME), np.ones(1)
    while len(powers) < size:
        powers = np.concatenate([powers, reduced(powers * pow(root, len(powers), PRIME))])
    return powers


def transform(rows: np.ndarray, sign: int = 1) -> np.ndarray:
    """Number-theoretic transform of each row; ``sign`` -1 goes back, but for the factor of the size."""
    count, size = rows.shape
    powers, first = root_powers(size), min(size, RADIX)
    rest, near = size // first, np.arange(first)
    columns = rows.reshape(count, first, rest).swapaxes(1, 2).reshape(-1, first)
    columns = reduced(columns @ powers[sign * rest * np.outer(near, near) % size])
    if rest == 1:
        return columns
    turned = columns.reshape(count, rest, first) * powers[
        sign * np.outer(np.arange(rest), near) % size]
    columns = transform(reduced(turned).swapaxes(1, 2).reshape(-1, rest), sign)
    return columns.reshape(count, first, rest).swapaxes(1, 2).reshape(count, size)


def block_repeats(words: np.ndarray, block: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances at which an aligned block of words comes again, ``nearest`` to
    2 * ``block`` - 1 words on.

    ``words`` are numbers.  Sums are taken modulo PRIME, so a rare pair may be false.
    """
    count, distances = len(words) // block, 2 * block - nearest
    width = distances + block - 1
    size = 1 << (width - 1).bit_length()
    padded = reduced(np.concatenate([words, np.zeros(3 * block)]))
    blocks, after = np.zeros((2, count, size))
    blocks[:, :block] = padded[:count * block].reshape(count, block)
    after[:, :width] = np.lib.stride_tricks.sliding_window_view(
        padded, width)[nearest::block][:count]
    products = reduced(transform(after) * transform(blocks, -1))
    twice = transform(reduced(products * pow(size // 2, -1, PRIME)), -1)[:, :distances]
    squares = np.concatenate([[0.0], np.cumsum(reduced(padded ** 2))])
    of_block = squares[block:] - squares[:-block]
    starts = np.arange(count)[:, None] * block
    differences = of_block[starts] + of_block[starts + nearest + np.arange(distances)] - twice
    block_no, distance = np.nonzero(reduced(differences) == 0)
    return (block_no * block).astype(np.int32), (distance + nearest).astype(np.int32)


class Stretches:
    """Names for all stretches of 1, 2, 4, ... words: two are equal if their names are."""

    def __init__(self, words: np.ndarray):
        self.names = [pd.factorize(words)[0]]
        while (span := 1 << len(self.names)) <= len(words):
            last = self.names[-1]
            names, different = pd.factorize(last[:-span // 2] * len(words) + last[span // 2:])
            if len(different) == len(names):
                break
            self.names.append(names)

    def same(self, one: np.ndarray, other: np.ndarray, level: int) -> np.ndarray:
        """Whether the stretches of 2**``level`` words from both places on are equal."""
        if level >= len(self.names):
            return np.zeros(len(one), bool)
        names = self.names[level]
        inside = (np.minimum(one, other) >= 0) & (np.maximum(one, other) < len(names))
        return inside & (names[np.where(inside, one, 0)] == names[np.where(inside, other, 0)])

    def common(self, one: np.ndarray, other: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words agree from both places on, or going back from them."""
        agree = np.zeros(len(one), np.int64)
        for level in reversed(range(len(self.names))):
            moved = -agree - (1 << level) if back else agree
            agree += self.same(one + moved, other + moved, level).astype(np.int64) << level
        return agree


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """Runs of each text, given as its words: rows of (start, length, period) by start, then period."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    ends = np.cumsum(sizes + 1)
    codes = pa.array([w for i in order for w in texts[i]], pa.binary()).dictionary_encode()
    words = np.zeros(ends[-1] if len(ends) else 0, np.int64)
    words[ends - 1] = -1 - np.arange(len(ends))
    words[words == 0] = codes.indices.to_numpy() + 1

    repeats, block, nearest = [], FIRST_BLOCK, 1
    while active := np.searchsorted(-sizes, -max(LEAST_WORDS, LEAST_PERIODS * nearest), "right"):
        repeats.append((block, *block_repeats(words[:ends[active - 1]], block, nearest)))
        block = nearest = 2 * block
    repeating = np.zeros(len(ends), bool)
    for _, place, _ in repeats:
        repeating[np.searchsorted(ends, place, "right")] = True
    runs = [np.zeros((0, 3), np.int64)] * len(texts)
    if not repeating.any():
        return runs

    searched = np.repeat(repeating, sizes + 1)
    stretches, moved = Stretches(words[searched]), np.cumsum(searched) - 1
    firsts = []
    for block, place, period in repeats:
        one, level = moved[place], block.bit_length() - 1
        # the block before belongs to the same run if it comes again at the same distance
        first = (stretches.same(one, one + period, level)
                 & ~stretches.same(one - block, one - block + period, level))
        firsts.append((place[first], period[first]))
    place, period = map(np.concatenate, zip(*firsts))
    one, other = moved[place], moved[place] + period
    start = place - stretches.common(one, other, back=True)
    length = place + period + stretches.common(one, other) - start
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    # a run also keeps every multiple of its period, so of equal stretches the smallest counts
    found = pd.DataFrame({"start": start, "length": length, "period": period})[long] \
        .groupby(["start", "length"], as_index=False)["period"].min().sort_values(["start", "period"])
    text = np.searchsorted(ends, found["start"], "right")
    found["start"] -= (ends - sizes - 1)[text]
    for number, rows in found.groupby(text):
        runs[order[number]] = rows.to_numpy()
    return runs


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, without those that follow the first period of any run."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def slices(batch: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of a batch's texts, about BATCH_WORDS at a time."""
    texts, size = [], 0
    for text in batch:
        words = (text.as_py() or "").encode().split()
        if texts and size + len(words) > BATCH_WORDS:
            yield texts
            texts, size = [], 0
        texts.append(words)
        size += len(words)
    if texts:
        yield texts


def runs_of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Structs of ``runs`` and ``collapsed`` for batches of texts."""
    for batch in batches:
        runs, collapsed = [], []
        for texts in slices(batch):
            found = find_runs(texts)
            runs += found
            collapsed += [without_repeats(w, r) for w, r in zip(texts, found)]
        values = np.concatenate([*runs, np.zeros((0, 3), np.int64)])
        structs = pa.StructArray.from_arrays(
            [pa.array(values[:, i]) for i in range(3)], ["start", "length", "period"])
        ends = np.cumsum([0] + [len(r) for r in runs]).astype(np.int32)
        yield pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends), structs),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed), one row per row of ``docs``.

    Words are what ASCII white space parts, numbered from 0.  ``runs`` lists every stretch of at least
    LEAST_WORDS words and LEAST_PERIODS periods that can't be made longer, as (start, length,
    period) by start, then period; ``period`` is the smallest one.  ``collapsed`` holds the words that
    are in the first period of every run around them, joined by single blanks.  Null and empty
    texts have no runs and an empty ``collapsed``.  Rows are judged each for itself, whatever their
    ``doc_id``; other columns are ignored.
    """
    kind = ("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, "
            "collapsed: string>")
    return (docs.select("doc_id", F.arrow_udf(runs_of_texts, kind)("text").alias("_r"))
            .select("doc_id", "_r.runs", "_r.collapsed"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Runs of each text in short: their number, the one with most periods, and digests.

    (doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256).  Of runs
    with equally many periods the first counts, then the one of the smaller period; without a run
    these four columns are null.  ``exponent_milli`` is length / period in thousandths, rounded down.
    """
    # division rounds correctly, so only equal fractions tie for any text under 50 million words
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"),
        r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return collapse_runs(docs).withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length",
        "_best.period", F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
