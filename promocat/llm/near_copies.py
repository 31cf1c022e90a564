"""Near copies by SimHash: fingerprints, vantage-point trees, exact links and their components.

Each text becomes a 64-bit fingerprint.  The bits are cut into ``max_bits + 2`` blocks, so fingerprints at most
``max_bits`` apart agree on at least two of them.  Every pair of blocks has a vantage-point tree that deals the distinct
fingerprints into shards by the Hamming distance of those bits alone: fingerprints that agree on them are never parted,
and each fingerprint visits one shard of every tree, at any size of the input.  A shard searches its own members exactly
around vantage points of all bits, and the links are joined into components over all shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from promocat.sources.tables import work_dir

SAMPLE = 10_000  # fingerprints that set the radii of the trees
SHARD = 2_000  # members that a shard should hold
EMPTY = np.empty(0, np.int64)


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of ``text``, repeats included; 0 when it has no word."""
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, sizes = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    starts, width = ends - sizes + 1, min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[:len(words) - width + 1].tolist(),
                                                              ends[width - 1:].tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * counts > len(hashes)).tolist())


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of each row."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = StructType([texts.schema["doc_id"]]).add("fp", LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=schema.names)

    return texts.mapInArrow(run, schema)


def distance(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """Differing bits of fingerprints."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int16)


def block_pairs(max_bits: int) -> np.ndarray:
    """Masks of every two of ``max_bits + 2`` blocks of bits."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return np.array([a | b for a, b in combinations(blocks, 2)], np.uint64).view(np.int64)


class VantageTree:
    """A tree over the bits of ``mask`` with one vantage point for each level; its leaves are numbered shards."""

    def __init__(self, mask: np.int64, sample: np.ndarray, levels: int) -> None:
        self.mask = mask
        self.points = np.random.default_rng(levels).integers(-2**63, 2**63 - 1, levels) & mask
        self.radii = [int(np.median(distance(sample & mask, p))) if len(sample) else 0 for p in self.points]

    def shards(self, fps: np.ndarray) -> np.ndarray:
        """The shard of each fingerprint: on which side of every radius it lies."""
        out = np.zeros(len(fps), np.int64)
        for point, radius in zip(self.points, self.radii):
            out = 2 * out + (distance(fps & self.mask, point) > radius)
        return out


def linked(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each member of ``fps`` that links to another, and the smallest member its links reach.

    Members are gathered around vantage points at most ``max_bits`` away.  By the triangle inequality members of two
    such balls can only link if their centres are at most three times as far apart, and balls that are joined already
    need no further look, so a dense group costs little.
    """
    fps = np.unique(fps)
    left, balls = np.arange(len(fps)), []
    while len(left):
        near = distance(fps[left], fps[left[0]]) <= max_bits
        balls.append(left[near])
        left = left[~near]
    centres, group = fps[[ball[0] for ball in balls]], np.arange(len(balls))
    for i, ball in enumerate(balls):
        for j in (np.flatnonzero(distance(centres[i + 1:], centres[i]) <= 3 * max_bits) + i + 1).tolist():
            if group[i] != group[j] and any((distance(fps[ball[at:at + 256], None], fps[None, balls[j]]) <= max_bits).any()
                                            for at in range(0, len(ball), 256)):
                group[group == group[j]] = group[i]
    of_ball = np.repeat(group, [len(ball) for ball in balls])
    members = np.concatenate(balls) if balls else EMPTY
    order = np.lexsort((members, of_ball))
    members, of_ball = members[order], of_ball[order]
    first = np.flatnonzero(np.diff(of_ball, prepend=-1)) if len(of_ball) else EMPTY
    root = np.repeat(members[first], np.diff(first, append=len(members)))
    own = np.sort(members[members != root])
    to = np.empty(len(fps), np.int64)
    to[members] = root
    return fps[own], fps[to[own]]


def links(distinct: DataFrame, max_bits: int = 3, sample_size: int = SAMPLE, shard: int = SHARD) -> DataFrame:
    """Links ``a``-``b`` that connect the same fingerprints as all pairs at most ``max_bits`` apart.

    The trees gain a level whenever the fingerprints double, so that a shard holds about ``shard`` of them.
    """
    total = distinct.count()
    rate = min(1.0, sample_size / max(total, 1))
    picked = distinct.filter(F.pmod(F.xxhash64("fp"), F.lit(1 << 40)) < math.ceil(rate * (1 << 40)))
    sample = picked.toPandas()["fp"].to_numpy(np.int64)
    levels = max(0, math.ceil(math.log2(max(total, 1) / shard)))
    trees = [VantageTree(mask, sample, levels) for mask in block_pairs(max_bits)]

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = batch["fp"].to_numpy(np.int64)
            for number, tree in enumerate(trees):
                yield pd.DataFrame({"tree": number, "shard": tree.shards(fps), "fp": fps})

    def link(group: pd.DataFrame) -> pd.DataFrame:
        fps = group["fp"].to_numpy(np.int64)
        same = fps & trees[group["tree"].iloc[0]].mask
        order = np.argsort(same, kind="stable")
        found = [linked(part, max_bits) for part in np.split(fps[order], np.flatnonzero(np.diff(same[order])) + 1) if len(part) > 1]
        return pd.DataFrame({"a": np.concatenate([EMPTY, *(a for a, _ in found)]), "b": np.concatenate([EMPTY, *(b for _, b in found)])})

    visits = distinct.select("fp").mapInPandas(visit, "tree long, shard long, fp long")
    return visits.groupBy("tree", "shard").applyInPandas(link, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that its links reach) of every node in ``edges`` (a, b).

    Alternates two steps until nothing changes: each node hangs its larger neighbours, then its smaller ones, on the
    smallest node it knows.  Every step is written to the shared folder, which also cuts the lineage.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")

    def stored(frame: DataFrame, step: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    def mark(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "0")
    before, now, step = None, mark(edges), 0
    while before != now and now[0]:
        step += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .filter("a <> b").distinct())
        large = stored(large, f"{step}-large")
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        edges = stored(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .unionByName(lowest.select("a", F.col("m").alias("b"))).filter("a <> b").distinct(), f"{step}")
        before, now = now, mark(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of each row of ``docs`` (doc_id, text).

    Two texts link when their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the smallest doc_id
    that links reach.  A null or blank text has fingerprint 0 and links like any other.  Repeated rows are kept.  A null
    doc_id gets a component too, and never names one unless the component has no other.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-copies")
    fingerprints(docs, shingle_words).write.parquet(f"{folder}/fingerprints")
    found = spark.read.parquet(f"{folder}/fingerprints")
    found.groupBy("fp").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    roots = components(links(distinct, max_bits))
    rooted = (distinct.join(roots, distinct["fp"] == roots["node"], "left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = rooted.join(smallest, "root").select("fp", "component_id")
    return found.join(of_print, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
