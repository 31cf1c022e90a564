"""Scores of texts by a language model that predicts every token from the tokens on both its sides.

A small network reads the two tokens before and after a place and gives a probability to every token of the tokenizer's
vocabulary, in two levels: first the token's group, then the token within it.  Groups hold tokens of similar frequency, so
that frequent tokens share theirs with few others and cost little.  Every text of the corpus takes part in the training:
each task trains a copy of the network on its own texts, and the copies are merged.  The score of a text is the sum of the
log probabilities of its tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from promocat.llm.words import text_encoder, text_groups
from promocat.sources.tables import work_dir

OFFSETS = (-2, -1, 1, 2)
GROUPS, HIDDEN, BATCH = 64, 32, 8_192
BLOCK = 32  # rows of a table that are merged at a time: few, since Spark hands on ten thousand such blocks at once
SLAB = 64 * BLOCK
TURNS = (0, 1, 8, 64)  # copies are merged after the rows of each range of turns, early ones soon, so that they stay alike


@dataclass
class MaskedModel:
    """Tokens are numbered by falling frequency; the number after the last stands for what lies beyond a text."""

    numbers: np.ndarray  # of each token id
    starts: np.ndarray  # first number of each group, and the end
    weights: list[np.ndarray]  # one input table for each neighbour, outputs of groups, outputs of tokens; the last column is a bias
    moved: list[np.ndarray]  # sum of squared gradients of each row of these

    @classmethod
    def untrained(cls, counts: np.ndarray) -> MaskedModel:
        """Knows how often each token id occurs, and nothing of its neighbours."""
        order, random = np.argsort(-counts, kind="stable"), np.random.default_rng(7)
        numbers, often = np.empty(len(counts), np.int64), counts[order] + 1.0
        numbers[order] = np.arange(len(counts))
        share = np.cumsum(np.sqrt(often))
        starts = np.unique([0, *np.searchsorted(share, share[-1] * np.arange(1, GROUPS) / GROUPS), len(counts)])
        inputs = [random.normal(0, 0.1, (len(counts) + 1, HIDDEN)) for _ in OFFSETS]
        outputs = [np.column_stack([np.zeros((len(n), HIDDEN)), np.log(n)]) for n in (np.add.reduceat(often, starts[:-1]), often)]
        weights = [w.astype(np.float32) for w in inputs + outputs]
        return cls(numbers, starts, weights, [np.full(len(w), 1e-2, np.float32) for w in weights])

    def places(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The neighbours and the token at every place of all texts, by number."""
        beyond = np.full(2, len(self.numbers))
        row = np.concatenate([beyond, *(part for t in texts for part in (self.numbers[t], beyond))])
        row = row.astype(np.min_scalar_type(len(self.numbers)))  # small numbers are sorted faster
        at = np.flatnonzero(row < len(self.numbers))
        return np.stack([row[at + k] for k in OFFSETS]), row[at]

    def log_probs(self, x: np.ndarray, y: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """Log probability of each token ``y`` between the neighbours ``x``; a ``rate`` above 0 also trains on them."""
        *tables, groups, tokens = self.weights
        order = np.argsort(y, kind="stable")  # the tokens of a group lie together
        x, y = x.take(order, axis=1), y[order].astype(np.int64)
        hidden = np.ones((len(y), HIDDEN + 1), np.float32)
        inner = tables[0].take(x[0], axis=0)
        for table, near in zip(tables[1:], x[1:]):
            inner += table.take(near, axis=0)
        np.tanh(inner, out=hidden[:, :-1])
        back, logs = np.zeros_like(inner), np.zeros(len(y), np.float32)

        def choose(rows: slice, level: int, options: slice, chosen: np.ndarray) -> None:
            out, values = self.weights[level][options], hidden[rows]
            scores = out @ values.T  # a column for each place, so that sums over the options run along rows
            scores -= scores.max(axis=0)
            right = chosen, np.arange(len(chosen))
            picked = scores[right]
            np.exp(scores, out=scores)
            total = scores.sum(axis=0)
            logs[rows] += picked - np.log(total)
            if rate:
                scores /= total
                scores[right] -= 1
                back[rows] += scores.T @ out[:, :-1]
                self._move(level, options, scores @ values, rate)

        ends = np.searchsorted(y, self.starts)
        choose(slice(None), -2, slice(None), np.repeat(np.arange(len(groups)), np.diff(ends)))
        for g in np.flatnonzero((np.diff(ends) > 0) & (np.diff(self.starts) > 1)):
            rows = slice(ends[g], ends[g + 1])
            choose(rows, -1, slice(self.starts[g], self.starts[g + 1]), y[rows] - self.starts[g])
        if rate:
            np.square(hidden[:, :-1], out=inner)
            np.subtract(1, inner, out=inner)
            back *= inner
            for k, near in enumerate(x):
                by = np.argsort(near, kind="stable")
                near = near[by].astype(np.int64)
                first = np.flatnonzero(np.diff(near, prepend=-1))
                pairs = back.take(by, axis=0).view(np.complex64)  # adds two columns at once
                self._move(k, near[first], np.add.reduceat(pairs, first).view(np.float32), rate)
        unsorted = np.empty_like(logs)
        unsorted[order] = logs
        return unsorted

    def _move(self, table: int, rows: np.ndarray | slice, gradient: np.ndarray, rate: float) -> None:
        self.moved[table][rows] += np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
        gradient *= (rate / np.sqrt(self.moved[table][rows]))[:, None]
        self.weights[table][rows] -= gradient

    def train(self, texts: list[np.ndarray], passes: int, rate: float = 0.1) -> None:
        x, y = self.places(texts)
        random = np.random.default_rng(len(y))
        for _ in range(passes):
            order = random.permutation(len(y))
            for i in range(0, len(y), BATCH):
                self.log_probs(x.take(order[i:i + BATCH], axis=1), y[order[i:i + BATCH]], rate)


def token_table(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of each row of ``docs`` (doc_id, text), stored; a null text has none."""
    texts = docs.select("doc_id", (F.monotonically_increasing_id() % TURNS[-1]).alias("turn"), F.col("text").cast("binary").alias("ids"))
    schema = StructType(texts.schema.fields[:-1]).add("ids", ArrayType(IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, 0)
        for batch in batches:
            at, others = 0, batch.columns[:-1]
            for group in text_groups(t.as_py() for t in batch.columns[-1]):
                ids, ends = encoder.encode(group)
                offsets = np.concatenate([[0], ends - np.arange(1, len(ends) + 1)])  # without the end ids
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.delete(ids, ends - 1).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*(c.slice(at, len(group)) for c in others), lists], names=schema.names)
                at += len(group)

    path = f"{work_dir(docs.sparkSession, 'masked-tokens')}/ids"
    texts.mapInArrow(encode, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def learn(model: MaskedModel, batches: Iterator[pd.DataFrame], passes: int, held: int) -> Iterator[pd.DataFrame]:
    """Train a copy of ``model`` on the ``ids`` of all texts; gives how each of its blocks of rows has changed.

    A part holds the change of every row, times how much was learned about it, and that weight.
    """
    text_encoder.cache_clear()  # the texts are encoded, and its words would take up the worker's memory
    own = MaskedModel(model.numbers, model.starts, [w.copy() for w in model.weights], [m.copy() for m in model.moved])
    waiting, size = [], 0
    for batch in batches:
        for ids in batch["ids"]:
            waiting.append(ids)
            size += len(ids)
            if size >= held:
                own.train(waiting, passes)
                waiting, size = [], 0
    if size:
        own.train(waiting, passes)
    for k, (w, v, m, n) in enumerate(zip(own.weights, model.weights, own.moved, model.moved)):
        for start in range(0, len(w), SLAB):
            rows = slice(start, start + SLAB)
            learned = (m[rows] - n[rows])[:, None]
            part = np.hstack([learned * (w[rows] - v[rows]), learned])
            found = [at for at in range(0, len(part), BLOCK) if learned[at:at + BLOCK].any()]
            if found:
                yield pd.DataFrame({"table": k, "at": [start + at for at in found], "part": [part[at:at + BLOCK].tobytes() for at in found]})


def add_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sum of the parts of each block, and how many copies had one."""
    sums = {}
    for batch in batches:
        for table, at, part in zip(batch["table"], batch["at"], batch["part"]):
            known = sums.setdefault((table, at), [0, np.zeros(len(part) // 4, np.float32)])
            known[0] += 1
            known[1] += np.frombuffer(part, np.float32)
    if sums:
        yield pd.DataFrame([(*key, copies, part.tobytes()) for key, (copies, part) in sums.items()], columns=["table", "at", "copies", "part"])


def fit(tokens: DataFrame, tokenizer: str, least: int = 1_000_000, held: int = 500_000) -> MaskedModel:
    """Train on every text of a token table.

    All texts are passed over equally often: once, or in a small corpus until ``least`` tokens were seen.  A task holds
    about ``held`` tokens at a time.  Rows of the network are merged by how much each copy learned about them, so a token
    that only a few tasks meet keeps what they learned.
    """
    context = tokens.sparkSession.sparkContext
    counts = np.zeros(text_encoder(tokenizer, 0).tokenizer.get_vocab_size(), np.int64)
    for row in tokens.select(F.explode("ids").alias("id")).groupBy("id").count().collect():
        counts[row["id"]] = row["count"]
    model = MaskedModel.untrained(counts)
    passes = math.ceil(least / max(int(counts.sum()), 1))
    for first, last in zip(TURNS, TURNS[1:]) if counts.any() else []:
        shared = context.broadcast(model)
        turn = tokens.filter(F.col("turn").between(first, last - 1)).select("ids")
        parts = turn.mapInPandas(lambda batches: learn(shared.value, batches, passes, held), "table int, at int, part binary")
        merged = parts.repartition("table", "at").mapInPandas(add_parts, "table int, at int, copies int, part binary")
        for k, at, copies, part in merged.collect():
            rows, width = slice(at, at + BLOCK), model.weights[k].shape[1]
            part = np.frombuffer(part, np.float32).reshape(-1, width + 1)
            model.weights[k][rows] += part[:, :-1] / np.maximum(part[:, -1:], 1e-30)
            model.moved[k][rows] += part[:, -1] / copies
        shared.unpersist()
    return model


def score_texts(tokens: DataFrame, model: MaskedModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``log_prob`` (sum over all tokens) and ``mean_log_prob`` of each row of a token table.

    A text without tokens, or null, has log_prob 0 and no mean.  Repeated rows score alike.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for texts in (batch.iloc[i:i + 500] for i in range(0, len(batch), 500)):
                x, y = shared.value.places(texts)
                logs = [shared.value.log_probs(x[:, i:i + BATCH], y[i:i + BATCH]) for i in range(0, len(y), BATCH)]
                sizes = [len(t) for t in texts]
                for own in np.split(np.concatenate([*logs, np.empty(0)]), np.cumsum(sizes)[:-1]):
                    rows.append((len(own), float(own.sum()), float(own.mean()) if len(own) else None))
            yield pd.DataFrame(rows, columns=["n_tokens", "log_prob", "mean_log_prob"])

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    udf = F.pandas_udf(score, "n_tokens long, log_prob double, mean_log_prob double")
    return tokens.select("doc_id", udf("ids").alias("s")).select("doc_id", "s.*")
