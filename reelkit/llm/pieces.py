"""Encoding texts as the pieces of a SentencePiece model, and decoding them.

All pieces sit in one Aho-Corasick automaton.  It reads a text once; at each position its output
links name the pieces that end there, and each of them may improve the best score of that position
(Viterbi).  The best way back from the end is the encoding.

No piece holds a blank after another character, so no piece crosses the start of a word and the
best way through a text is the best way through each of its words.  Words repeat, so their
encodings are remembered.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.sources.tables import read_table

BLANK = "▁"
#: Stands for a BLANK character of the text itself; no text holds this half of a surrogate pair.
OWN_BLANK = "\ud800"
MODEL_NAME = "piece_bpe_32k.model"
#: Words whose encodings a task remembers before it starts afresh; it then keeps those of the last
#: such set that come again.
REMEMBERED = 200_000
#: Characters of the longest word that is remembered; texts without blanks are one word.
LONGEST_REMEMBERED = 64
#: Texts that a task encodes before it hands them on, which bounds its memory.
SLICE_ROWS = 256


class Pieces(NamedTuple):
    """A model's vocabulary: pieces with their id and score, the bytes that each id decodes to,
    the ids of the 256 byte pieces and the id of the unknown piece."""

    scores: dict[str, tuple[int, float]]
    decoded: list[bytes]
    byte_ids: list[int]
    unknown: int


def load_pieces(model_file: str) -> Pieces:
    """Read a model file.

    A unigram model's scores are log-probabilities and are used as they are.  A BPE model scores a
    piece by its rank alone, so its probability is taken from Zipf's law for that rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    byte_ids = [i for i in ids if model.is_byte(i)]
    special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
    plain = [i for i in ids if i not in special and not model.is_byte(i)]
    scores = {i: model.get_score(i) for i in plain}
    if all(float(s).is_integer() for s in scores.values()):
        ranks = {i: rank + 2.7 for rank, i in enumerate(plain)}
        total = math.log(sum(1 / r for r in ranks.values()))
        scores = {i: -math.log(r) - total for i, r in ranks.items()}
    decoded = [b"" if i in special else model.id_to_piece(i).replace(BLANK, " ").encode()
               for i in ids]
    for value, i in enumerate(byte_ids):
        decoded[i] = bytes([value])
    return Pieces({model.id_to_piece(i): (i, s) for i, s in scores.items()}, decoded, byte_ids,
                  model.unk_id())


class WordEncoder(dict):
    """Maps a word, with the blanks before it, to the int32 bytes of its piece ids."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces
        self.earlier: dict[str, bytes] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, (number, score) in pieces.scores.items():
            self.automaton.add_word(piece, (len(piece), number, score))
        unknown = min((s for _, s in pieces.scores.values()), default=0.0) - 10
        for character in set("".join(pieces.scores)) - pieces.scores.keys():
            self.automaton.add_word(character, (1, -1, unknown))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONGEST_REMEMBERED:
            return array("i", self.best_pieces(word.replace(" ", BLANK))).tobytes()
        if len(self) >= REMEMBERED:
            self.earlier = dict(self)
            self.clear()
        ids = self.earlier.get(word)
        if ids is None:
            ids = array("i", self.best_pieces(word.replace(" ", BLANK))).tobytes()
        self[word] = ids
        return ids

    def best_pieces(self, word: str) -> list[int]:
        """Ids of the pieces with the largest total score.

        A character that isn't a piece costs more than any piece and becomes its UTF-8 bytes.  One
        that is in no piece at all has no match: every way passes it, so its cost doesn't matter.
        """
        size = len(word) + 1
        best, back, number_at = [-1e9 * i for i in range(size)], list(range(-1, size)), [-1] * size
        for end, (length, number, score) in self.automaton.iter(word):
            end += 1
            score += best[end - length]
            if score > best[end]:
                best[end], back[end], number_at[end] = score, end - length, number
        ids, at = [], size - 1
        while at:
            number = number_at[at]
            if number >= 0:
                ids.append(number)
            else:
                ids += self.character_ids(word[at - 1])[::-1]
            at = back[at]
        ids.reverse()
        return ids

    def character_ids(self, character: str) -> list[int]:
        if not self.pieces.byte_ids:
            return [self.pieces.unknown]
        plain = character.replace(OWN_BLANK, BLANK)
        return [self.pieces.byte_ids[b] for b in plain.encode()]

    def encode(self, text: str | None) -> bytes:
        """Int32 bytes of a text's piece ids; a null or empty text has none."""
        if not text:
            return b""
        words = re.findall(r" *[^ ]+| +", " " + text.replace(BLANK, OWN_BLANK))
        return b"".join([self[w] for w in words])


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text of piece ids, without the blank that encoding puts before it."""
    return b"".join(map(pieces.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, n_pieces, decoded): the piece ids of each whole text and what they decode to.

    With a model that has byte pieces, ``decoded`` is always the text itself.  Null and empty
    texts have no pieces and decode to an empty text.  One row comes out for each row of ``docs``,
    whatever its ``doc_id``; other columns are ignored.
    """
    pieces = load_pieces(model_file)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(pieces)
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                rows = [np.frombuffer(encoder.encode(text.as_py()), np.int32)
                        for text in batch.slice(start, SLICE_ROWS)]
                ends = np.cumsum([0] + [len(r) for r in rows]).astype(np.int32)
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows))),
                     pa.array([decode(r, pieces) for r in rows], pa.string())], ["ids", "decoded"])

    return (docs.select("doc_id", encoded("text").alias("_e"))
            .select("doc_id", "_e.ids", F.size("_e.ids").alias("n_pieces"), "_e.decoded"))


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_NAME)


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as piece ids, with the text that they decode to."""
    return encode_texts(read_table(spark, base_dir, "documents"), model_path())
