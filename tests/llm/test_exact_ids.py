"""Large ids beside a missing one, and texts without letters; all rows are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

from promocat.llm import bit_packing, language, near_copies, packing, words

IDS = [None, 2**60 + 1, 2**60 + 2]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, f"rain and stone {i}") for i in IDS], "doc_id long, text string").coalesce(1)


def test_ids_stay_exact(spark, docs, tmp_path) -> None:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    bit_packing.write_ids(docs, str(tmp_path / "ids"), tokenizer)
    for found in (packing.pack(docs, tokenizer), near_copies.near_copies(docs), bit_packing.read_ids(spark, str(tmp_path / "ids"))):
        assert {r["doc_id"] for r in found.collect()} == set(IDS)


def test_text_ids_and_empty_tables(spark, tmp_path) -> None:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    named = spark.createDataFrame([("b", "rain"), ("a", "rain")], "doc_id string, text string")
    bit_packing.write_ids(named, str(tmp_path / "ids"), tokenizer)
    assert [r["doc_id"] for r in bit_packing.read_ids(spark, str(tmp_path / "ids")).orderBy("start").collect()] == ["a", "b"]
    assert packing.pack(named.limit(0), tokenizer).count() == near_copies.near_copies(named.limit(0)).count() == 0


def test_ids_of_words_equal_those_of_whole_texts() -> None:
    encoder = words.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    encoder.slots.limit = 3  # the word table starts anew for almost every text
    for text in ["Rain and STONE", "H\u0331 T\u0308at J\u030c w\u030a", "", "one two three four", "four <|endoftext|> TWO", "MÁS rain"]:
        assert encoder.encode([text.encode()])[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [2], text


def test_ids_beside_marks_and_blanks() -> None:
    encoder = words.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    pick = np.random.default_rng(3)
    parts = ["rain", "Stone", "É", "mañana", "ß", "\u0130", "\u0345", "我们", "½", "7", "'s", "'", "''ll", "&&&", "…", ".", "-", "<", "|>", "\u0338", " ", "  ",
             "\n", "\t", "\u00a0", "\u2003", "\x1c", "\x00", "\ufffd"]
    texts = ["".join(pick.choice(parts, 12)) for _ in range(3_000)] + [""]
    ids, ends = encoder.encode([None, *(t.encode() for t in texts)])
    whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in ["", *texts]]
    assert [own.tolist() for own in np.split(ids, ends[:-1])] == whole
    assert {b"rain", b"&&&"} <= encoder.slots.numbers.keys() and b"rain&&&" not in encoder.slots.numbers


def test_letter_words_end_at_number_signs() -> None:
    assert language.letter_words("Lluvia½piedra_x² ÁRBOL3a\u0301") == ["lluvia", "piedra", "x", "árbol", "a"]
    assert len(language.LETTERS.pattern) < 20  # a long list of signs in it slows down every character


def test_number_signs_are_no_letters(spark) -> None:
    model = language.fit(spark.createDataFrame([("la lluvia y la piedra", "es"), ("the rain and the stone", "en")], "text string, lang string"))
    found = language.identify(spark.createDataFrame([("½",), ("² ①",), ("la lluvia ½",)], "text string"), model)
    assert {r["text"]: r["lang_pred"] for r in found.collect()} == {"½": "und", "² ①": "und", "la lluvia ½": "es"}


def test_word_scores_last_over_tasks_but_not_over_models(spark) -> None:
    texts = spark.createDataFrame([("la lluvia y la piedra",), ("the rain and the stone",)] * 8, "text string").repartition(8)
    for first, second in [("es", "en"), ("b", "a")]:
        model = language.fit(spark.createDataFrame([("la lluvia y la piedra", first), ("the rain and the stone", second)], "text string, lang string"))
        assert {(r["text"][:2], r["lang_pred"]) for r in language.identify(texts, model).collect()} == {("la", first), ("th", second)}
        shared = spark.sparkContext.broadcast(model)
        assert language.word_scorer(shared) is language.word_scorer(shared)


def test_dense_groups_and_chains() -> None:
    pick = np.random.default_rng(6)
    for _ in range(30):
        start = pick.integers(-2**62, 2**62, 4)
        steps = [start]
        for _ in range(5):
            steps.append(steps[-1] ^ (1 << pick.integers(0, 62, 4)) ^ (1 << pick.integers(0, 62, 4)))
        fps = np.unique(np.concatenate(steps))
        root = np.arange(len(fps))
        near = near_copies.distance(fps[:, None], fps[None]) <= 3
        for _ in fps:
            root = np.array([root[row].min() for row in near])
        own = root != np.arange(len(fps))
        found, to = near_copies.linked(fps, 3)
        assert found.tolist() == fps[own].tolist() and to.tolist() == fps[root[own]].tolist()
