"""Encoding and decoding by a SentencePiece model, through a table of distinct marked words.

Such a model writes a blank as a marker and joins characters into pieces.  If none of its pieces holds a marker behind
another character, no piece can reach from one word into the next, so a text has the ids of its marked words one after
another.  A task then segments each distinct marked word once, keeps its ids in a table and joins them back to the texts
by position.  A model with pieces over several words encodes whole texts instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from promocat.llm.words import Chunks, WordSlots, text_groups

MARKER = "▁"
MARKED_WORD = re.compile(" +[^ ]*")
PROBE = "ﬁ  é　\t½ "  # characters that a normalising model would rewrite
TABLE_CHARACTERS = 50_000_000


class PieceTable:
    """Ids of the distinct marked words that a worker process has met; starts anew when they grow too many or too long."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.marker_id = self.model.piece_to_id(MARKER)
        self.by_word = (self.marker_id != self.model.unk_id() and not any(MARKER in piece.lstrip(MARKER) for piece in pieces)
                        and self.model.normalize(PROBE) == MARKER + PROBE.replace(" ", MARKER))
        self.slots = WordSlots(self._segment, self._clear, limit=300_000)
        self._clear()

    def _clear(self) -> None:
        self.chunks, self.characters = Chunks(np.int32), 0

    def _segment(self, words: list[str]) -> None:
        # The model puts a marker before every text but an empty one; it stands for the word's first blank.
        found = self.model.encode([w[1:] for w in words], num_threads=1)
        self.chunks.add(*self._flat([ids or [self.marker_id] for ids in found]))
        self.characters += sum(map(len, words))

    @staticmethod
    def _flat(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int32, int(sizes.sum())), sizes

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has."""
        if not self.by_word:
            return self._flat(self.model.encode([t or "" for t in texts], num_threads=1))
        if self.characters > TABLE_CHARACTERS:
            self.slots.numbers.clear()
            self._clear()
        words, counts = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                own = MARKED_WORD.findall(" " + text.replace(MARKER, " "))  # the model takes both alike
                counts[i] = len(own)
                words += own
        numbers = self.slots.of(words)  # may start the table anew, so only then are its chunks looked up
        ids, ends = self.chunks.take(numbers)
        return ids, np.diff(np.concatenate([[0], ends])[np.cumsum(counts)], prepend=0)


@lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    """One table for each worker process, so that its words last over tasks."""
    return PieceTable(path)


def _with_column(docs: DataFrame, name: str, kind: ArrayType | StringType) -> StructType:
    return StructType([f for f in docs.schema if f.name != name]).add(name, kind)


def encode_texts(docs: DataFrame, model: str, column: str = "text") -> DataFrame:
    """``docs`` with ``ids`` in place of ``column``: its piece ids by the file ``model``, without begin or end ids.

    A null or empty text has no ids.  Rows are neither merged nor reordered, all other columns stay as they are, and one
    named ``ids`` is replaced.
    """
    texts = docs.select(*[c for c in docs.columns if c not in (column, "ids")], F.col(column).cast("string").alias("ids"))
    schema = _with_column(texts, "ids", ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model)
        for batch in batches:
            at, others = 0, batch.columns[:-1]
            for group in text_groups(t.as_py() for t in batch.columns[-1]):
                ids, sizes = table.encode(group)
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*(c.slice(at, len(group)) for c in others), lists], names=schema.names)
                at += len(group)

    return texts.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, model: str, column: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``: the text of the ids in ``column`` by the file ``model``; no ids give an empty text.

    All other columns stay as they are, and one named ``decoded`` is replaced.
    """
    rows = encoded.select(*[c for c in encoded.columns if c != "decoded"], F.col(column).alias("decoded"))
    schema = _with_column(rows, "decoded", StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = piece_table(model).model.decode
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = decode([ids or [] for ids in part.columns[-1].to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(run, schema)
