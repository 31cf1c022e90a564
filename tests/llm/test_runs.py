"""Periodic runs against a plain search over all starts and periods; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from promocat.llm import runs


def plain_runs(words: list, least: int = 6, periods: int = 4) -> list[tuple[int, int, int]]:
    found, size = {}, len(words)
    for period in range(1, size // periods + 1):
        i = 0
        while i + period < size:
            j = i
            while j + period < size and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(least, periods * period) and (i, j + period) not in found:
                found[i, j + period] = period  # a multiple of the smallest period spans the same words
            i = max(j, i) + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def made_up(pick: random.Random, size: int, kinds: int) -> list[str]:
    words: list[str] = []
    while len(words) < size:
        phrase = [f"w{pick.randrange(kinds)}" for _ in range(pick.randint(1, 6))]
        words += (phrase * pick.randint(1, 7))[:pick.randint(1, 30)]
    return words[:size]


def test_runs_equal_a_plain_search() -> None:
    pick = random.Random(2)
    for trial in range(600):
        words = made_up(pick, pick.randint(1, 90), pick.choice([1, 2, 3, 9]))
        for least, periods in ((6, 4), (2, 2), (9, 3)):
            expected = plain_runs(words, least, periods)
            assert [tuple(r) for r in runs.runs_of(words, least, periods).tolist()] == expected, words
            parted = runs.runs_of_texts(words, np.zeros(len(words), np.int64), least, periods)
            assert sorted(map(tuple, parted.tolist())) == expected, words


def test_common_extensions() -> None:
    pick = random.Random(3)
    for _ in range(50):
        words = [pick.randint(1, 3) for _ in range(pick.randint(2, 60))]
        a, b = np.array([(i, j) for i in range(len(words)) for j in range(len(words)) if i != j]).T
        expected = [next(k for k in range(99) if max(i, j) + k >= len(words) or words[i + k] != words[j + k]) for i, j in zip(a, b)]
        assert runs.Extensions(words).common(a, b).tolist() == expected


def test_texts_and_digests(spark, monkeypatch) -> None:
    monkeypatch.setattr(runs, "TREE_WORDS", 50)
    pick = random.Random(4)
    texts = [None, "", " \n ", "one", "a a a a a", "a a a a a a", "A a A a A a A a x", "x\t\r\n y\x0bz  " * 40,
             " ".join(made_up(pick, 30_000, 5_000))]
    texts += [pick.choice([" ", "\n"]).join(made_up(pick, pick.randint(1, 200), pick.choice([2, 40]))) for _ in range(120)]
    docs = spark.createDataFrame([(2**60 + i if i % 4 else None, i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, row int, text string, runs string")
    found = runs.find_runs(docs)
    rows, digests = {r["row"]: r for r in found.collect()}, {r["doc_id"]: r for r in runs.run_digests(found.drop("doc_id").withColumnRenamed("row", "doc_id")).collect()}
    assert len(rows) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        expected, dropped = plain_runs(words) if len(words) < 9_999 else None, set()
        own = [tuple(r) for r in rows[i]["runs"]]
        assert rows[i]["doc_id"] == (2**60 + i if i % 4 else None) and expected in (None, own)
        for start, length, period in own:
            dropped |= set(range(start + period, start + length))
        collapsed = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        assert rows[i]["collapsed"].encode() == collapsed
        best = min(own, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in own)
        assert digests[i][1:] == (len(own), *best, best[0] if best[0] is None else 1000 * best[1] // best[2],
                                  hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed).hexdigest()), i


def test_empty_table(spark) -> None:
    assert runs.run_digests(runs.find_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
