"""Ranked search against a plain ranking of all documents; texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa

from promocat.llm import jobs, lexical_search
from tests.oracle import assert_same, duck

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(texts: list, item: str | None, k: int) -> list[tuple[int, int]]:
    """Places of the best texts and their scores."""
    counted = [Counter(words(t)) for t in texts]
    n_docs, n_terms = sum(map(bool, counted)), sum(c.total() for c in counted)
    scores = []
    for i, own in enumerate(counted):
        score = 0
        for term in words(item):
            if own[term]:
                found_in = sum(term in c for c in counted)
                length = 25 + 75 * own.total() * n_docs // n_terms
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in + 1)))
                score += weight * (10**9 * own[term] // (1000 * own[term] + 8 * length))
        scores.append((-score, i))
    return [(i, -s) for s, i in sorted(scores)[:k] if s]


def made_up(n: int) -> list[str | None]:
    pick = random.Random(8)
    kinds = [f"{a}{b}" for a in ("a", "B", "é", "7", "ß", "日") for b in range(40)]
    texts: list[str | None] = [None, "", "!?", "a0", "A0 a0-a0_É0", "x" * 9_000]
    for i in range(n):
        texts.append(texts[-1] if i % 5 == 4 else pick.choice([" ", "-", "\n"]).join(pick.choices(kinds, weights=range(1, 241), k=pick.randint(1, 60))))
    return texts


def test_ranking_equals_a_plain_one(spark, monkeypatch) -> None:
    monkeypatch.setattr(lexical_search, "CELLS", 6_000)
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", 150)
    texts = made_up(250)
    docs = spark.createDataFrame([(2**60 + i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int").repartition(3)
    asked = [(i, t) for i, t in enumerate([None, "", "never", "a0", "É0 a0 a0 a0", *texts[20:50:2]])] + [(None, "b39"), (7, "a0 b0"), (7, "a0 b0")]
    found = lexical_search.search(docs, spark.createDataFrame(asked, "item_id int, text string"), k=7).collect()
    expected = [(item, rank, 2**60 + i, score) for item, text in set(asked) for rank, (i, score) in enumerate(plain_ranking(texts, text, 7), 1)]
    order = lambda row: tuple((v is None, v or 0) for v in row)
    assert sorted(map(tuple, found), key=order) == sorted(expected, key=order)


def test_bounds_leave_out_pairs_but_no_result() -> None:
    random_state = np.random.default_rng(5)
    vectors = (random_state.random((2_000, 60)) < 0.05) * random_state.integers(1, 10**9, (2_000, 60)).astype(float)
    items = [Counter(random_state.integers(0, 60, 6).tolist()) for _ in range(40)]
    best = lexical_search.BestDocuments(lexical_search.item_tree(items, list(range(40))), 40, 5)
    for at in range(0, 2_000, 500):
        best.add(vectors[at:at + 500], np.arange(at, at + 500), pa.array(range(at, at + 500)))
    for item, own in zip(items, best.best):
        scores = sum(n * vectors[:, t] for t, n in item.items()).astype(np.int64)
        assert [(-s, i) for s, i, _ in own] == [(int(scores[i]), int(i)) for i in np.lexsort((np.arange(2_000), -scores))[:5] if scores[i]]
        assert all(i == doc_id for _, i, doc_id in own)
    assert best.scored < 0.8 * 2_000 * 40


def test_nothing_to_find(spark) -> None:
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs, items).count() == 0
    assert lexical_search.search(items.select(items.item_id.alias("doc_id"), "text"), items.filter("item_id = 0")).count() == 0
    null_id = spark.createDataFrame([(None, "a b"), (3, "a b"), (4, "c")], "doc_id long, text string")
    assert [r["doc_id"] for r in lexical_search.search(null_id, items).orderBy("rank").collect()] == [3, None]


def test_job_matches_sql(spark, data_dir) -> None:
    sql = Path(jobs.__file__).with_name("ranked_documents.sql").read_text()
    assert_same(jobs.ranked_documents(spark, f"{data_dir}/sf0.01"), duck(f"{data_dir}/sf0.01", sql))
