"""Packing of documents into training sequences, in order, by dynamic programming over possible cuts.

A sequence may end after a document (free), after a sentence, or at a regular step inside a long sentence (dearer).  The
best set of cuts minimises padding plus these penalties.  The cost of a sequence is linear in where it starts, so a
monotone queue holds the best start of each window and a pass takes time in proportion to the possible cuts.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from promocat.llm.words import text_encoder, text_groups

SENTENCE_COST, INNER_COST, INNER_STEP = 2, 24, 256


def best_cuts(ends: np.ndarray, costs: np.ndarray, size: int) -> list[int]:
    """Where sequences of at most ``size`` end, from possible ``ends`` (ascending, gaps at most ``size``)."""
    at, cost = [0, *ends.tolist()], [0, *costs.tolist()]
    total, back = [0] * len(at), [0] * len(at)
    queue = deque([(0, 0)])  # (best cost up to a start + the start's place, index), ascending in both
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - size:
            queue.popleft()
        value, i = queue[0]
        total[j], back[j] = value + size - here + cost[j], i
        value = total[j] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


class Packer:
    """Takes documents in order and gives finished pieces; the open sequence is carried to the next call."""

    def __init__(self, size: int, sentence_ends: np.ndarray, first_sequence: int) -> None:
        self.size, self.sentence_ends, self.sequence = size, sentence_ends, first_sequence
        self.open: list[tuple] = []  # (doc_id, start, ids, tokens of the document)

    def add(self, docs: list[tuple], last: bool = False) -> list[tuple]:
        parts = self.open + docs
        if not parts:
            return []
        ids = np.concatenate([p[2] for p in parts])
        of_part = np.cumsum([len(p[2]) for p in parts])
        cost = np.full(len(ids) + 1, -1, np.int64)
        cost[INNER_STEP::INNER_STEP] = INNER_COST
        cost[self.size::self.size] = INNER_COST
        cost[np.flatnonzero(np.isin(ids, self.sentence_ends)) + 1] = SENTENCE_COST
        cost[of_part] = 0
        ends = np.flatnonzero(cost[1:] >= 0) + 1
        cuts = best_cuts(ends, cost[ends], self.size)
        if not last:
            cuts.pop()
        elif cuts:
            cuts = cuts[:-1] + self._without_padding(cuts[-2] if len(cuts) > 1 else 0, cuts[-1])
        out, part, begin, used = [], 0, 0, 0
        for cut in cuts:
            offset = 0
            while begin < cut:
                doc_id, start, own, tokens = parts[part]
                take = min(cut - begin, len(own) - used)
                out.append((doc_id, start + used, take, zlib.crc32(own[used:used + take].tobytes()), tokens, self.sequence,
                            offset))
                begin, used, offset = begin + take, used + take, offset + take
                if used == len(own):
                    part, used = part + 1, 0
            self.sequence += 1
        self.open = [] if last else [(d, s + u, own[u:], n) for (d, s, own, n), u in
                                     zip(parts[part:], [used] + [0] * len(parts))]
        return out

    def _without_padding(self, begin: int, end: int) -> list[int]:
        """The last sequence as sequences of a power of two each, which need no padding, while that saves any."""
        cuts = []
        while end - begin > 64 and (end - begin) != self.size:
            begin += 1 << ((end - begin).bit_length() - 1)
            cuts.append(begin)
        return cuts + [end] * (begin < end)


@lru_cache(maxsize=4)
def sentence_end_ids(tokenizer: str, end_id: int) -> np.ndarray:
    encoder = text_encoder(tokenizer, end_id).tokenizer
    return np.unique([encoder.encode(f"a{mark}", add_special_tokens=False).ids[-1] for mark in ".!?"]).astype(np.uint32)


def pack(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2, batch_tokens: int = 1_000_000) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) in sequences of at most ``size`` tokens, in the order they are stored.

    Each partition is packed by itself, with at most ``batch_tokens`` and one batch in memory beyond its longest text,
    so nothing is shuffled.  A null or empty text is its end id alone.  Repeated rows are packed as often as they occur.
    Other columns are ignored.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.spark_partition_id().alias("part"))

    schema = StructType([texts.schema["doc_id"]])
    for name in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"):
        schema = schema.add(name, LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, waiting, held, kinds = text_encoder(tokenizer, end_id), None, [], 0, []

        def frame(pieces: list[tuple]) -> pa.RecordBatch:
            columns = zip(*pieces) if pieces else [[]] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=schema.names)

        for batch in batches:
            if packer is None and len(batch):
                packer = Packer(size, sentence_end_ids(tokenizer, end_id), batch.column("part")[0].as_py() << 36)
                kinds = [batch.column("doc_id").type] + [pa.int64()] * 6
            at = 0
            for group in text_groups(t.as_py() for t in batch.column("text")):
                ids, ends = encoder.encode(group)
                doc_ids = batch.column("doc_id").slice(at, len(group)).to_pylist()
                at += len(group)
                for doc_id, tokens in zip(doc_ids, np.split(ids.astype("<u4"), ends[:-1])):
                    waiting.append((doc_id, 0, tokens, len(tokens)))
                held += len(ids)
                if held >= batch_tokens:
                    yield frame(packer.add(waiting))
                    waiting, held = [], 0
        if packer:
            yield frame(packer.add(waiting, last=True))

    return texts.mapInArrow(run, schema)
