"""Ranked lexical search of many items at once, exact, by a dual-tree search.

A document is a vector: what each term adds to the score.  An item counts its terms, and its score for a document is the
product of both.  Documents and items each form a hierarchy whose nodes hold the greatest value of every coordinate
below them, so the product of two nodes bounds all scores between them.  Where the bound is under the weakest of the best
scores that the node's items hold so far, the whole batch of pairs is left out.

Spark stores the vectors of all documents, counts in how many each term occurs, lets every task rank its own documents,
and keeps the best of all tasks.  Items are searched in blocks of bounded size, so any number of them can be asked.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from promocat.sources.tables import work_dir

BLOCK_WORDS = 50_000  # words of the items that are searched together
CELLS = 4_000_000  # coordinates of the documents that a task holds at once
LETTERS = b"".join(bytes([c]).lower() if chr(c).isalnum() or c > 127 else b" " for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased."""
    return (text or b"").translate(LETTERS).split()


def term_vectors(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (terms with repeats), and number and count of each term in ``known``, for each row of ``docs``."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = StructType([texts.schema["doc_id"]]).add("n", LongType())
    schema = schema.add("terms", ArrayType(IntegerType())).add("counts", ArrayType(IntegerType()))
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text"):
                own = terms(text.as_py())
                sizes.append(len(own))
                found.append(np.unique(np.fromiter((i for i in map(number, own) if i is not None), np.int32), return_counts=True))
            ends = pa.array(np.cumsum([0, *(len(t) for t, _ in found)]), pa.int32())
            flat = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([f[k] for f in found] or [[]]), pa.int32())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *flat], names=schema.names)

    return texts.mapInArrow(run, schema)


@dataclass
class ItemNode:
    """Some items: the terms that occur in any of them, and how often each does at most."""

    items: np.ndarray
    terms: np.ndarray
    peak: np.ndarray
    counts: np.ndarray | None = None  # terms x items, in a leaf
    below: list[ItemNode] = field(default_factory=list)


def item_tree(items: list[Counter], order: list[int], leaf: int = 8) -> ItemNode:
    """A hierarchy over ``items`` (counts of term numbers); ``order`` brings items with much in common together."""
    own = np.array(sorted(set().union(*(items[i] for i in order))), np.int64)
    if len(order) <= leaf:
        counts = np.array([[items[i][t] for i in order] for t in own.tolist()], np.int64).reshape(len(own), len(order))
        return ItemNode(np.array(order), own, counts.max(axis=1, initial=0).astype(float), counts)
    half = len(order) // 2
    below = [item_tree(items, part, leaf) for part in (order[:half], order[half:])]
    peak = np.zeros(len(own))
    for node in below:
        at = np.searchsorted(own, node.terms)
        peak[at] = np.maximum(peak[at], node.peak)
    return ItemNode(np.array(order), own, peak, below=below)


class BestDocuments:
    """The ``k`` best documents of each item among those seen; of equal scores the earlier document stays."""

    def __init__(self, root: ItemNode, n_items: int, k: int) -> None:
        self.root, self.k, self.scored = root, k, 0
        self.best: list[list[tuple]] = [[] for _ in range(n_items)]  # (-score, place, doc_id)
        self.weakest = np.ones(n_items)  # a score that still counts

    def add(self, vectors: np.ndarray, places: np.ndarray, doc_ids: pa.Array, fan: int = 16) -> None:
        """See some documents: what each term (column) adds to a score, their places in the order of all, and their ids."""
        order = np.argsort(vectors.argmax(axis=1), kind="stable")  # documents with the same strongest term together
        self.levels = [vectors[order]]
        while len(self.levels[-1]) > fan:
            self.levels.append(np.maximum.reduceat(self.levels[-1], np.arange(0, len(self.levels[-1]), fan)))
        self.fan, self.places, self.order, self.doc_ids = fan, places[order], order, doc_ids
        self._descend(self.root, len(self.levels) - 1, np.arange(len(self.levels[-1])))

    def _descend(self, node: ItemNode, level: int, docs: np.ndarray) -> None:
        bounds = self.levels[level][np.ix_(docs, node.terms)] @ node.peak
        docs = docs[bounds * (1 + 1e-9) >= self.weakest[node.items].min()]
        if not len(docs):
            return
        if level:
            docs = (docs[:, None] * self.fan + np.arange(self.fan)).ravel()
            docs = docs[docs < len(self.levels[level - 1])]
        if level or node.below:
            for part in node.below or [node]:
                self._descend(part, max(level - 1, 0), docs)
            return
        scores = self.levels[0][np.ix_(docs, node.terms)].astype(np.int64) @ node.counts
        self.scored += scores.size
        for item, own in zip(node.items.tolist(), scores.T):
            good = np.flatnonzero(own >= self.weakest[item])
            if len(good) > self.k:
                good = good[np.lexsort((self.places[docs[good]], -own[good]))[:self.k]]
            if len(good):
                found = [(-int(own[i]), int(self.places[docs[i]]), self.doc_ids[int(self.order[docs[i]])].as_py()) for i in good]
                self.best[item] = sorted(self.best[item] + found, key=lambda entry: entry[:2])[:self.k]
                if len(self.best[item]) == self.k:
                    self.weakest[item] = -self.best[item][-1][0]


def _search_block(docs: DataFrame, items: list[Counter], k: int, folder: str) -> DataFrame:
    """``item`` (its number), ``doc_id`` and ``score`` of the best documents that each task finds for ``items``."""
    spark = docs.sparkSession
    known = {t: i for i, t in enumerate(dict.fromkeys(t for item in items for t in item))}
    numbered = [Counter({known[t]: n for t, n in item.items()}) for item in items]
    term_vectors(docs, known).write.parquet(folder)
    vectors = spark.read.parquet(folder)
    n_docs, n_terms = vectors.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
    found_in = np.zeros(len(known))
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each term of the block
        found_in[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in found_in.tolist()], np.int64)
    rarest = [max(item, key=lambda t: (weights[t], t), default=-1) for item in numbered]
    tree = item_tree(numbered, sorted(range(len(items)), key=rarest.__getitem__))
    shared = spark.sparkContext.broadcast((tree, weights))
    schema = StructType().add("item", IntegerType()).add(vectors.schema["doc_id"]).add("score", LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, weights = shared.value
        best, place, step = BestDocuments(root, len(items), k), 0, max(16, CELLS // max(len(weights), 1))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                sizes = part.column("terms").value_lengths().to_numpy(zero_copy_only=False)
                term, tf = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                length = 25 + 75 * part.column("n").to_numpy() * n_docs // max(n_terms or 0, 1)
                values = np.zeros((len(part), len(weights)))
                row = np.repeat(np.arange(len(part)), sizes)
                values[row, term] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[row]))
                best.add(values, np.arange(place, place + len(part)), part.column("doc_id"))
                place += len(part)
        rows = [(item, doc_id, -score) for item, own in enumerate(best.best) for score, _, doc_id in own]
        if rows:
            kinds = pa.int32(), batch.schema.field("doc_id").type, pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=schema.names)

    ordered = vectors.filter("size(terms) > 0").sortWithinPartitions(F.col("doc_id").asc_nulls_last())
    return ordered.mapInArrow(run, schema)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of all ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score (above 0).  Equal scores go by ascending doc_id, a null one last.
    A term's share of a score falls with the number of documents that hold it, and rises with its count in a document,
    less so in a long one.  Null and wordless texts are never found and find nothing.  Equal rows of ``items`` are one
    item; different texts under one item_id are ranked apart.  Repeated documents are ranked as often as they occur.
    Other columns are ignored.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "lexical-search")
    asked = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    size = asked.agg(F.sum(F.length("text") / 5)).first()[0] or 0
    blocks = math.ceil(size / BLOCK_WORDS) or 1
    asked.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))).write.parquet(f"{folder}/items")
    found = None
    for block in range(blocks):
        rows = spark.read.parquet(f"{folder}/items").filter(F.col("block") == block).select("item_id", "text").collect()
        best = _search_block(docs, [Counter(terms(r["text"])) for r in rows], k, f"{folder}/{block}")
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)],
                                      StructType().add("item", IntegerType()).add(items.schema["item_id"]))
        own = best.join(names, "item").withColumn("block", F.lit(block))
        found = own if found is None else found.unionByName(own)
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
