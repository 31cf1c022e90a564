"""Periodic runs: stretches of words that repeat with a period, such as a phrase printed again and again.

The words inside a run come again one period away, so words whose nearest equals are too far off part the text into
stretches that hold every run whole.  Most prose is parted away entirely.  What is left gets two suffix trees, one of
the words and one of their reversal (Ukkonen's construction).  The depth of the lowest common ancestor of two
leaves is the longest common extension of two places, and a range minimum over the Euler tour gives it in constant time.
Every run holds a place from which the longest Lyndon word, in the order of the words or in the reverse one, is one
period long.  So each place has two candidate periods, and extending them both ways finds every run.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from promocat.llm.words import text_groups

TREE_WORDS = 20_000  # short stretches share a tree up to this size
RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


class Extensions:
    """Longest common extensions of places in ``words`` (whole numbers from 1 on)."""

    def __init__(self, words: list[int]) -> None:
        leaves, turns = self._tour(*self._tree([*words, 0]))
        self.rank = np.empty(len(leaves), np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self.least = [turns]  # least[k][i]: shallowest turn of the tour among 2**k from i on
        while 2 << len(self.least) - 1 <= len(turns):
            row, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(row[:-half], row[half:]))

    @staticmethod
    def _tree(text: list[int]) -> tuple[dict[int, int], int, list[int]]:
        """Children by node * width + first word, that width, and the depth of each node; a leaf has -1 - its suffix."""
        size, width = len(text), max(text) + 1
        begin, end, link, depth = [0] * 2 * size, [size] * 2 * size, [0] * 2 * size, [0] * 2 * size
        end[0], child, nodes = 0, {}, 1
        node = edge = length = waiting = 0
        for i, word in enumerate(text):
            waiting += 1
            last = 0  # the link of the root is set at times, but never read
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = nodes
                    link[last], last = node, 0
                else:
                    first = begin[below]
                    span = end[below] - first
                    if length >= span:
                        edge, length, node = edge + span, length - span, below
                        continue
                    middle = first + length
                    if text[middle] == word:
                        length += 1
                        link[last] = node
                        break
                    child[key] = link[last] = last = nodes
                    begin[nodes], end[nodes], depth[nodes] = first, middle, waiting - 1
                    child[nodes * width + text[middle]] = below
                    begin[below] = middle
                    nodes += 1
                    child[last * width + word] = nodes
                begin[nodes], depth[nodes] = i, waiting - 2 - i
                nodes += 1
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length, edge = length - 1, i - waiting + 1
        return child, width, depth[:nodes]

    @staticmethod
    def _tour(child: dict[int, int], width: int, depth: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in order, and how deep the tour turns between each and the one before it."""
        keys = np.fromiter(child, np.int64, len(child))
        order = np.argsort(keys)
        below = np.fromiter(child.values(), np.int64, len(child))[order].tolist()
        bounds = np.searchsorted(keys[order], np.arange(len(depth) + 1) * width).tolist()
        leaves, turns, open_nodes, open_turns = [], [], [0], [0]
        while open_nodes:
            node, turn = open_nodes.pop(), open_turns.pop()
            while (deep := depth[node]) >= 0:  # down to the first leaf; the other children wait
                first, last = bounds[node], bounds[node + 1]
                if last - first == 2:
                    open_nodes.append(below[first + 1])
                    open_turns.append(deep)
                else:
                    open_nodes += below[last - 1:first:-1]
                    open_turns += [deep] * (last - first - 1)
                node = below[first]
            leaves.append(-1 - deep)
            turns.append(turn)
        return np.array(leaves, np.int64), np.array(turns, np.int32)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and from ``b`` on agree; the places of a pair differ."""
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.least[k][low[own] + 1], self.least[k][high[own] + 1 - (1 << k)])
        return out


def next_beyond(rank: np.ndarray) -> np.ndarray:
    """For each place the next one with a greater rank, or the length if there is none."""
    out, waiting = [len(rank)] * len(rank), []
    for i, own in enumerate(rank.tolist()):
        while waiting and waiting[-1][0] < own:
            out[waiting.pop()[1]] = i
        waiting.append((own, i))
    return np.array(out, np.int64)


def runs_of(words: list[Hashable], least: int, periods: int) -> np.ndarray:
    """``start``, ``length`` and ``period`` (columns) of all runs, by start and period.

    A run has at least ``least`` words and ``periods`` (2 or more) of its smallest periods, and cannot be extended.
    """
    known = {w: i for i, w in enumerate(dict.fromkeys(words), 1)}
    numbers = [known[w] for w in words]
    size, ahead, behind = len(numbers), Extensions(numbers), Extensions(numbers[::-1])
    root = np.concatenate([next_beyond(-ahead.rank), next_beyond(ahead.rank)])
    start = np.tile(np.arange(size + 1), 2)
    own = (root < size) & ((root - start) * periods <= size)
    start, root = start[own], root[own]
    if not len(start):
        return np.empty((0, 3), np.int64)
    before = behind.common(size - start, size - root)
    found = np.stack([start - before, root - start + before + ahead.common(start, root), root - start], axis=1)
    found = found[found[:, 1] >= np.maximum(least, periods * found[:, 2])]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def stretches(hashes: np.ndarray, text: np.ndarray, least: int, periods: int) -> list[tuple[int, int]]:
    """Begin and end of the parts of many texts that may hold runs, from a hash and the text number of each word.

    Every run lies whole in one part, since each of its words has an equal one a period away.
    """
    key = hashes ^ text * 0x5851F42D4C957F2D
    order = np.argsort(key, kind="stable")
    step = np.where(np.diff(key[order]) == 0, np.diff(order), len(key) + 1)
    gap = np.full(len(key), len(key) + 1)  # distance to the nearest equal word of the same text
    gap[order[1:]] = step
    gap[order[:-1]] = np.minimum(gap[order[:-1]], step)
    at = np.flatnonzero(gap <= len(key))
    for _ in range(32):  # the trees find the same runs in parts that are still too long
        cuts = np.flatnonzero((np.diff(at) != 1) | (np.diff(text[at]) != 0)) + 1
        sizes = np.diff(cuts, prepend=0, append=len(at))
        length = np.repeat(sizes, sizes)
        own = (length >= least) & (gap[at] * periods <= length)
        if own.all():
            break
        at = at[own]
    cuts = np.flatnonzero((np.diff(at) != 1) | (np.diff(text[at]) != 0)) + 1
    return [(int(part[0]), int(part[-1]) + 1) for part in np.split(at, cuts) if len(part) >= least]


def runs_of_texts(words: list[Hashable], text: np.ndarray, least: int, periods: int) -> np.ndarray:
    """Runs of many texts laid end to end; ``start`` counts from the first word of the first text."""
    found, parts, size = [np.empty((0, 3), np.int64)], [], 0

    def search() -> None:
        # A number that occurs once stands between two parts, so that no run reaches over it.
        joined = [w for i, (begin, end) in enumerate(parts) for w in (*words[begin:end], -1 - i)]
        lengths = np.array([end - begin + 1 for begin, end in parts])
        own, first = runs_of(joined, least, periods), np.cumsum(lengths) - lengths
        part = np.searchsorted(first, own[:, 0], "right") - 1
        own[:, 0] += np.array([begin for begin, _ in parts])[part] - first[part]
        found.append(own)

    for begin, end in stretches(np.fromiter(map(hash, words), np.int64, len(words)), text, least, periods):
        parts.append((begin, end))
        size += end - begin
        if size >= TREE_WORDS:
            search()
            parts, size = [], 0
    if parts:
        search()
    return np.concatenate(found)


def find_runs(docs: DataFrame, least: int = 6, periods: int = 4) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` in place of ``text``; columns of these names are replaced.

    ``runs`` holds start (word number from 0), length and period of every run of at least ``least`` words and
    ``periods`` (2 or more) periods, by start and then period.  ``collapsed`` is the text with one period left of each
    run and its words joined by single blanks.  Words are parted by ASCII white space.  A null or blank text has no
    runs and collapses to an empty text.  Rows are neither merged nor reordered.
    """
    if periods < 2:
        raise ValueError("a run has at least two periods")
    kept = [c for c in docs.columns if c not in ("text", "runs", "collapsed")]
    texts = docs.select(*kept, F.col("text").cast("binary").alias("collapsed"))
    schema = StructType(texts.schema.fields[:-1]).add("runs", RUNS).add("collapsed", BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in text_groups(batch.columns[-1].to_pylist()):
                split = [(t or b"").split() for t in group]
                ends = np.cumsum([0, *map(len, split)])
                words = [w for own in split for w in own]
                found = runs_of_texts(words, np.repeat(np.arange(len(split)), np.diff(ends)), least, periods)
                covered = np.zeros(len(words) + 1, np.int64)
                np.add.at(covered, found[:, 0] + found[:, 2], 1)
                np.add.at(covered, found[:, 0] + found[:, 1], -1)
                dropped = np.flatnonzero(np.cumsum(covered))
                for i in np.unique(np.searchsorted(ends, dropped, "right") - 1):
                    own = set((dropped[np.searchsorted(dropped, ends[i]):np.searchsorted(dropped, ends[i + 1])] - ends[i]).tolist())
                    split[i] = [w for k, w in enumerate(split[i]) if k not in own]
                text = np.searchsorted(ends, found[:, 0], "right") - 1
                found[:, 0] -= ends[text]
                found = found[np.lexsort((found[:, 2], found[:, 0], text))]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(np.sort(text), np.arange(len(split) + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(c) for c in found.T.copy()], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([*(c.slice(at, len(group)) for c in batch.columns[:-1]), lists,
                                                  pa.array(map(b" ".join, split), pa.binary())], names=schema.names)
                at += len(group)

    return texts.mapInArrow(run, schema).withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(found: DataFrame) -> DataFrame:
    """``doc_id``, number of runs, the longest run, and hashes of all runs and of the collapsed text.

    The longest run is null where there is none; of equally long ones it is the first, then that of smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (found.select("doc_id", "runs", "collapsed", longest.alias("longest"))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
                    F.col("longest.length"), (-F.col("longest.col3")).alias("period"), "runs", "collapsed", lines.alias("lines"))
            .select("doc_id", "n_runs", "start", "length", "period", F.expr("1000 * length div period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform("lines", lambda s: F.concat(s, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
