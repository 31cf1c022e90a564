"""SentencePiece ids and texts against the library on whole texts; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from promocat.llm import pieces

ODD = [None, "", " ", "   ", "a", " a", "a ", "a  b   c", "  two  ends  ", "\n", "a\nb\n\n c\t\td\r\n", "▁", "a▁b ▁ c", "<s> x </s>",
       "<0x41> \x00 \x7f", "½ ﬁ é 　x y", "日本語 テキスト", "🙂🙂 👩‍👩‍👧", "x" * 3_000, "ab" * 2_000 + " " + " " * 500 + "c", "the the the the"]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts() -> list[str | None]:
    pick = random.Random(4)
    letters = ["a", "the", "É", " ", " ", "  ", "\n", ".", "12", "ß", "🙂", "▁", "ing", "\t"]
    return ODD + ["".join(pick.choices(letters, k=pick.randint(1, 300))) for _ in range(300)]


def test_ids_and_texts_equal_those_of_whole_texts(spark, model) -> None:
    from sentencepiece import SentencePieceProcessor

    plain, rows = SentencePieceProcessor(model_file=model), texts()
    docs = spark.createDataFrame([(2**60 + i if i % 5 else None, i, t, "old", [i]) for i, t in enumerate(rows)],
                                 "doc_id long, row int, text string, decoded string, ids array<int>")
    found = {r["row"]: r for r in pieces.decode_ids(pieces.encode_texts(docs, model), model).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(rows):
        ids = plain.encode(text or "")
        assert (found[i]["ids"], found[i]["decoded"]) == (ids, plain.decode(ids)), (i, text)
        assert found[i]["doc_id"] == (2**60 + i if i % 5 else None)


def test_table_starts_anew_without_changing_ids(model, monkeypatch) -> None:
    monkeypatch.setattr(pieces, "TABLE_CHARACTERS", 100)
    table = pieces.PieceTable(model)
    assert table.by_word
    for text in texts():
        assert table.encode([text, "rain", text])[0].tolist() == table.model.encode(text or "") + table.model.encode("rain") + table.model.encode(text or "")


def test_too_many_words_start_the_table_anew_without_changing_ids(model) -> None:
    table = pieces.PieceTable(model)
    table.slots.limit = 20
    for text in texts():
        assert table.encode([text])[0].tolist() == table.model.encode(text or ""), text


def test_whole_texts_when_pieces_may_cross_words(model) -> None:
    table = pieces.PieceTable(model)
    expected = [table.encode([t])[0].tolist() for t in ODD]
    table.by_word = False
    assert [table.encode([t])[0].tolist() for t in ODD] == expected


def test_empty_table_and_null_ids(spark, model) -> None:
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.decode_ids(pieces.encode_texts(empty, model), model).columns == ["doc_id", "ids", "decoded"]
    assert pieces.decode_ids(pieces.encode_texts(empty, model), model).count() == 0
    assert pieces.decode_ids(spark.createDataFrame([(None,), ([],)], "ids array<int>"), model).collect() == [(None, ""), ([], "")]
