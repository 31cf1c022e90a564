"""Corpus operators against plain versions of what they compute, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from promocat.llm import bit_packing, decontaminate, language, masked_lm, near_copies, outliers, packing, private_data, tool_calls, url_rules
from promocat.llm.words import text_encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_hit int, extra string"


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up(seed: int = 1, n: int = 60) -> list[str | None]:
    """Invented texts: odd ones first, then random words with copies, repeats and passages in common."""
    pick = random.Random(seed)
    vocabulary = ["the", "of", "Éa", "b2", "naïve", "x", "and", "rain", "stone", "Walk", "über", "señal"]
    passage = " ".join(pick.choices(vocabulary, k=20))
    texts: list[str | None] = [None, "", " \n\t ", "word", "the the the the the the", "a\nb c\na\na", "# $ % 100%", "x" * 5_000,
                               " ".join(pick.choices(vocabulary, k=9_000))]
    for i in range(n):
        text = " ".join(pick.choices(vocabulary, k=pick.randint(1, 200)))
        texts.append(texts[-1] if i % 7 == 3 else f"{text}. {passage.upper() if i % 9 == 2 else ''}\n{text[:80]}\n{text[:80]}" if i % 5 == 0 else text)
    return texts


def frame(spark, texts, parts: int = 3):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", None, 5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def by_id(result) -> dict:
    return {r["doc_id"]: r.asDict() for r in result.collect()}


def test_contamination_matches_plain_search(spark) -> None:
    texts = made_up()
    items = [(10, texts[20]), (9, "the the the"), (8, None), (7, "of"), (6, "never seen words"), (5, texts[9][-300:]), (5, "x and rain")]
    split = lambda t: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
    found = by_id(decontaminate.contamination(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        own, hit, named = split(text), set(), set()
        for item, phrase in items:
            words = split(phrase)
            size = min(13, len(words))
            windows = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    named.add(str(item))
        digest = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        got = found[i]
        assert (got["n_words"], got["n_hit"], got["n_items"], got["items_sha256"], got["contaminated"]) == (
            len(own), len(hit), len(named), digest, bool(hit) and 20 * len(hit) >= len(own)), i


def test_near_passages_match_plain_search(spark) -> None:
    pick = random.Random(11)
    vocabulary = ["".join(pick.choices("abcdefgh", k=3)) for _ in range(300)]
    words = lambda n: pick.choices(vocabulary, k=n)
    long = words(60)
    items = {1: long, 2: words(13), 3: words(5), 4: ["only", "here"], 5: [long[0]], 6: words(20) + ["unseen"] + words(20)}
    changed = [w if k % 6 else "other" for k, w in enumerate(long)]
    texts = [words(40) + long[20:33] + words(40), words(9) + changed + words(9), items[2][:6] + words(17) + items[2][6:], items[6][10:20] + items[6][21:31],
             items[2][:1] + words(40) + items[2][1:], [], long[:1], *[words(pick.randint(1, 400)) for _ in range(60)]]
    found = by_id(decontaminate.contamination(frame(spark, [" ".join(t) for t in texts]), spark.createDataFrame(
        [(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")))
    counts = Counter(w for t in texts for w in t)
    for i, text in enumerate(texts):
        near = set()
        for item, own in items.items():
            size = min(13, len(own))
            for k in range(len(own) - size + 1):
                window = own[k:k + size]
                rare = sorted({(counts[w], w) for w in window if counts[w]})[:2]
                first = [k + window.index(w) for _, w in rare]
                shifts = [[p - place for p, t in enumerate(text) if t == w] for place, (_, w) in zip(first, rare)]
                if any(text[p:p + size] == window for p in range(len(text))) or len(rare) == 2 and any(abs(a - b) < 32 for a in shifts[0] for b in shifts[1]):
                    near.add(item)
        assert found[i]["n_near_items"] == len(near), i
    assert found[0]["n_near_items"] and found[1]["n_near_items"] and found[1]["n_hit"] == 0


def test_near_copies_match_all_pairs(spark) -> None:
    texts = made_up(n=80)
    texts += [texts[40] + " end", texts[8] + " end", texts[8] + " other end"]
    found = by_id(near_copies.near_copies(frame(spark, texts)))
    prints = {i: int(r["fingerprint"], 16) for i, r in found.items()}
    assert prints[0] == prints[1] == prints[2] == 0
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[a] == root[root[a]] for a in root):
            break
    assert {i: r["component_id"] for i, r in found.items()} == root


def test_shards_lose_no_link(spark) -> None:
    random_state = np.random.default_rng(3)
    base = random_state.integers(-2**62, 2**62, 3_000)
    crowd = base[0] ^ (1 << random_state.integers(0, 60, 900)) ^ (1 << random_state.integers(0, 60, 900))
    fps = np.unique(np.concatenate([base, base[:300] ^ 5, crowd]))
    edges = near_copies.links(spark.createDataFrame([(int(f),) for f in fps], "fp long"), sample_size=1_000, shard=200)
    roots = {r["node"]: r["root"] for r in near_copies.components(edges).collect()}
    nodes, expected = near_copies.linked(fps, 3)
    assert roots == dict(zip(nodes.tolist(), expected.tolist()))
    alone = set(fps.tolist()) - set(nodes.tolist())
    assert all((near_copies.distance(fps, np.int64(f)) <= 3).sum() == 1 or f in expected for f in list(alone)[:300])


def test_packing_keeps_every_id(spark, tokenizer) -> None:
    from tokenizers import Tokenizer

    texts, plain = made_up(), Tokenizer.from_file(tokenizer)
    pieces = packing.pack(frame(spark, texts, 2), tokenizer, size=512, batch_tokens=3_000).toPandas()
    for i, text in enumerate(texts):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() == len(ids)
        assert (own.doc_tokens == len(ids)).all()
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    padding = 0
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        total = int(own.length.sum())
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and total <= 512
        padding += 0 if total & (total - 1) == 0 else 512 - total
    assert padding < 0.05 * pieces.length.sum()


def test_cuts_are_the_cheapest() -> None:
    pick = random.Random(5)
    for _ in range(30):
        ends = np.cumsum([pick.randint(1, 9) for _ in range(10)])
        costs = np.array([pick.randint(0, 4) for _ in ends])
        least = {0: 0}
        for end, cost in zip(ends.tolist(), costs.tolist()):
            least[end] = min(v + 12 - (end - a) + cost for a, v in least.items() if end - a <= 12)
        cuts = packing.best_cuts(ends, costs, 12)
        price = dict(zip(ends.tolist(), costs.tolist()))
        assert sum(12 - (b - a) + price[b] for a, b in zip([0, *cuts], cuts)) == least[int(ends[-1])]


def test_ids_round_trip(spark, tokenizer, tmp_path) -> None:
    from tokenizers import Tokenizer

    texts, plain = made_up(), Tokenizer.from_file(tokenizer)
    bit_packing.write_ids(frame(spark, texts), str(tmp_path / "ids"), tokenizer)
    found, start = by_id(bit_packing.read_ids(spark, str(tmp_path / "ids"))), 0
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[i]["start"], np.frombuffer(found[i]["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    for width in (3, 8, 11, 16, 17, 32):
        ids = np.random.default_rng(width).integers(0, 2**width, 1_000).astype("<u4")
        assert (bit_packing.unpack_ids(bit_packing.pack_ids(ids, width), width, 333, 77) == ids[333:410]).all()


def test_word_probability_sums_all_segmentations(spark) -> None:
    labelled = spark.createDataFrame([("the rain and the stone walk", "en"), ("der regen und die straße", "de"), (None, "en"), ("x", None)],
                                     "text string, lang string")
    model = language.fit(labelled)
    scorer = language.WordScorer(model)

    def plain(rest: str) -> np.ndarray:
        if not rest:
            return np.ones(2)
        parts = [(n, scorer.ids[rest[:n]]) for n in range(1, len(rest) + 1) if rest[:n] in scorer.ids]
        if not any(n == 1 for n, _ in parts):
            parts.append((1, scorer.unknown))
        return sum(np.exp(model.pieces[piece]) * plain(rest[n:]) for n, piece in parts)

    for word in ("the", "straße", "ʘrain", "walking"):
        assert np.allclose(scorer.forward([word, "x"])[0], np.log(plain(language.MARK + word)))
    found = by_id(language.identify(frame(spark, ["the rain", "der regen", None, "", "12 !", "r" * 60_000]), model))
    assert [found[i]["lang_pred"] for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_url_rules(spark) -> None:
    rules = [url_rules.Rule("net/", "block"), url_rules.Rule("example.net/en/", "allow"), url_rules.Rule("bad", "block", "*" + "spam" * 20 + "*/**")]
    urls = ["http://A.Example.NET/en/1?q", "http://example.net/de/", "http://net/x", "http://fishnet/x", "http://a.org/b.net/c", None, "", "net/x",
            f"x://{'spam' * 20}.org/", "http://x.net", "http://x.net?/", "http://a.net/" + "é" * 9_000]
    got = {r["page_id"]: r for r in url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [got[i]["rule"] for i in range(12)] == ["example.net/en/", "net/", "net/", *[None] * 8, "net/"]
    assert [got[i]["verdict"] for i in range(12)] == ["allow", "block", "block", "allow", "allow", "allow", "allow", "allow", "block", "allow", "allow", "block"]
    assert (got[0]["host"], got[0]["path"], got[5]["host"], got[7]["path"]) == ("a.example.net", "/en/1", "", "")


def test_exact_private_spans() -> None:
    # Made-up addresses and numbers.
    parts = ["a.b@x-y.org", "@", "a@b", "q@w.e@r.t", "1.2.3.4.5.6.7.8", "999.1.1.1", "4111 1111-1111 1111", "+1 (743) 555-3824", "+12", "12345678901234", "é ", "\n", "0001.2.3.04"]
    pick = random.Random(2)
    for _ in range(300):
        text = "".join(pick.choice(parts) + pick.choice(["", " ", ", "]) for _ in range(8))
        expected = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()][::-1]
            if 13 <= len(digits) <= 19 and sum(digits[::2] + [2 * d - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0:
                expected.append(("card", *m.span()))
        expected += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
        assert private_data.exact_spans(text) == expected, text


def test_redaction_and_lookalikes(spark) -> None:
    # Made-up numbers: half are exact phone numbers, the others plain quantities.
    texts = [f"call +1 (743) 555-{1000 + i} now" if i % 2 else f"in total {10**7 + i * 7919} pieces" for i in range(200)]
    model = private_data.fit(frame(spark, texts))
    found = by_id(private_data.find_private(frame(spark, ["call (743) 555-1234 now", "in total 10007919 pieces", None, ""]), model))
    assert [found[i]["clean_text"] for i in range(4)] == ["call <phone> now", "in total 10007919 pieces", None, ""]


def test_many_local_phone_numbers_are_found(spark) -> None:
    # Made-up numbers: most texts hold a local phone number, some an exact one or a quantity.
    texts = [f"call (743) 555-{1000 + i} now" if i % 5 else f"call +1 (743) 555-{1000 + i} now" if i % 2 else f"in total {10**7 + i * 7919} pieces"
             for i in range(400)]
    found = by_id(private_data.find_private(frame(spark, texts), private_data.fit(frame(spark, texts))))
    assert all(r["clean_text"] == ("call <phone> now" if i % 5 or i % 2 else texts[i]) for i, r in found.items())


def test_prose_dates_and_ranges_stay(spark) -> None:
    # Made-up texts: exact addresses and phone numbers to learn from, and lookalikes to judge.
    texts = [f"some words about us. write to ana.{i}@mail{i % 9}.example.com or +1 ({200 + i}) 555-{1000 + i} today" for i in range(300)]
    models = private_data.fit(frame(spark, texts))
    clean = ["we met (at) noon. We left", "we met (at) noon.We left", "open 2019-2021 and 10.5.2020 12:30", "pages 1200-1250", "1.234.567 people",
             "score 1234 5678 90", "on 2020-05-10 it cost 1 234 567.50", "call 10.5.2020"]
    private = ["ask ana.b (at) example.com. We answer", "ask ana.7[at]mail2 [dot] example [dot] com now", "ring (743) 555-3824 now"]
    found = by_id(private_data.find_private(frame(spark, clean + private), models))
    assert [found[i]["clean_text"] for i in range(len(found))] == clean + ["ask <email>. We answer", "ask <email> now", "ring <phone> now"]
    # Without exact matches to learn from, nothing but those is found.
    found = by_id(private_data.find_private(frame(spark, private), private_data.fit(frame(spark, clean))))
    assert [found[i]["clean_text"] for i in range(3)] == private


def test_text_counts_match_plain_counts(spark) -> None:
    texts = made_up()
    found = by_id(outliers.judge_quality(frame(spark, texts)))
    for i, text in enumerate(texts):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\x0b\f")]
        got = found[i]
        assert [got[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)], i
        assert got["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (got["base_failed"] and got["kept"])


def test_outlier_is_rejected(spark) -> None:
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abcdefgh", k=pick.randint(2, 8)))
    texts = [" ".join(word() for _ in range(pick.randint(80, 300))) for _ in range(60)] + [" ".join("<|" + word() * 9 for _ in range(100))]
    found = by_id(outliers.judge_quality(frame(spark, texts)))
    assert [i for i, r in found.items() if not r["kept"]] == [60]


def masked_scores(spark, tokenizer: str, corpus: list, texts: list) -> dict:
    model = masked_lm.fit(masked_lm.token_table(frame(spark, corpus), tokenizer), tokenizer)
    return by_id(masked_lm.score_texts(masked_lm.token_table(frame(spark, texts), tokenizer), model))


def test_masked_model_prefers_known_order(spark, tokenizer) -> None:
    found = masked_scores(spark, tokenizer, ["red stone blue rain"] * 200 + [None, ""], ["red stone blue rain", "rain red blue stone", None])
    assert found[0]["log_prob"] > found[1]["log_prob"] and found[2]["log_prob"] == 0 and found[2]["mean_log_prob"] is None


def test_masked_model_learns_from_every_text(spark, tokenizer) -> None:
    pick = random.Random(3)
    corpus = [" ".join(pick.choices(["the", "of", "and", "to"], k=5)) for _ in range(6_000)]
    for i in range(6):  # each order of words occurs in one text only
        a, b, c = [("red", "stone", "rain"), ("green", "river", "moon"), ("black", "horse", "road"), ("white", "paper", "door"),
                   ("cold", "winter", "night"), ("sweet", "apple", "tree")][i]
        corpus[i * 1_000 + 7] = f"{a} {b} {c} " * 40
        corpus += [f"{a} {b} {c}", f"{c} {b} {a}"]
    found = masked_scores(spark, tokenizer, corpus[:6_000], corpus[6_000:])
    assert all(found[i]["log_prob"] > found[i + 1]["log_prob"] + 1 for i in range(0, 12, 2))


def test_masked_model_training_leaves_memory_to_others(tokenizer) -> None:
    model = masked_lm.MaskedModel.untrained(np.arange(5_000))
    text_encoder(tokenizer, 0)
    frames = [pd.DataFrame({"ids": [np.arange(i, i + 2_000), np.arange(0)]}) for i in (0, 1_500)]
    copies = [pd.concat(masked_lm.learn(model, iter([f]), 1, 1_000)) for f in frames]
    assert text_encoder.cache_info().currsize == 0  # the words of the encoder are given up
    assert max(len(part) for c in copies for part in c["part"]) * 10_000 < 50_000_000  # Spark hands on so many rows at once
    merged = {(r.table, r.at): r for r in pd.concat(masked_lm.add_parts(iter(copies))).itertuples()}
    parts = [{(r.table, r.at): np.frombuffer(r.part, np.float32) for r in c.itertuples()} for c in copies]
    assert merged.keys() == parts[0].keys() | parts[1].keys() and {r.copies for r in merged.values()} == {1, 2}
    for key, r in merged.items():
        assert np.allclose(np.frombuffer(r.part, np.float32), sum(p[key] for p in parts if key in p))


def test_masked_model_tells_rare_words_apart_by_context(spark, tokenizer) -> None:
    common = " ".join(f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst")
    found = masked_scores(spark, tokenizer, [common] * 60 + ["red stone", "blue phone"] * 20, ["red stone", "red phone", "blue phone", "blue stone"])
    assert found[0]["log_prob"] > found[1]["log_prob"] + 1 and found[2]["log_prob"] > found[3]["log_prob"] + 1


def test_tool_calls(spark) -> None:
    # Invented calls: a chain of 40, a circle, an unanswered one and a wrong argument.
    rows = [(1, f"c{i}", "add", '{"b": 1, "a": 2}', f"c{i - 1}" if i else None) for i in range(40)]
    rows += [(2, "x", "add", '{"a": 1}', "y"), (2, "y", "add", '{"a": 1}', "x"), (3, "z", "add", "not json", None), (1, "c0", "add", '{"b": 1, "a": 2}', None)]
    calls = spark.createDataFrame(rows, "conv_id long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, f"c{i}", "3") for i in range(39)], "conv_id long, call_id string, content string")
    found = {r["call_id"]: r for r in tool_calls.link_calls(calls, results, {"add": {"properties": {"a": {"type": "integer"}}}}).collect()}
    assert len(found) == 43 and [found[f"c{i}"]["depth"] for i in range(40)] == list(range(40))
    assert [found[c]["status"] for c in ("c0", "c39", "x", "z")] == ["ok", "no result", "circular", "invalid"]
    assert found["c1"]["message"] == '{"arguments":{"a":2,"b":1},"id":"c1","name":"add","result":"3"}'


def test_odd_arguments_stop_no_job(spark) -> None:
    # Invented calls: numbers beyond a double, half a surrogate pair, deep nesting, and schemas of every level.
    schema = {"type": "object", "required": ["to"], "additionalProperties": False, "properties": {
        "to": {"type": ["string", "null"]}, "n": {"enum": [1, 2]}, "way": {"type": None}, "tags": {"type": "array", "items": {"type": "integer"}},
        "at": {"type": "object", "properties": {"x": {"type": "number"}}, "required": ["x"]}}}
    expected = {
        '{"to": 1e999}': ["arguments: not JSON"], '{"to": NaN}': ["arguments: not JSON"], '{"to": ' + "[" * 5_000 + "]" * 5_000 + "}": ["arguments: nested too deeply"],
        r'{"to": "\ud800"}': [], r'{"to": "a", "\ud800": 1}': [r"arguments.\ud800: unknown"], '{"to": null, "way": 1}': [], '{"to": "[[{", "n": 2}': [],
        '{"n": true}': ["arguments.n: not allowed", "arguments.to: missing"], '{"to": 5}': ["arguments.to: not string or null"],
        '{"to": "a", "tags": [1, 2.0, "3", false]}': ["arguments.tags[2]: not integer", "arguments.tags[3]: not integer"],
        '{"to": "a", "at": {"x": "1"}}': ["arguments.at.x: not number"], '{"to": "a", "at": {}}': ["arguments.at.x: missing"],
        "[1]": ["arguments: not an object"], "": ["arguments: not an object"], "{": ["arguments: not JSON"]}
    rows = [(1, f"c{i}", "send", text, None) for i, text in enumerate(expected)]
    calls = spark.createDataFrame(rows, "conv_id long, call_id string, name string, arguments string, after string")
    none = spark.createDataFrame([], "conv_id long, call_id string, content string")
    found = {r["call_id"]: r for r in tool_calls.link_calls(calls, none, {"send": schema}).collect()}
    assert [found[f"c{i}"]["errors"] for i in range(len(rows))] == list(expected.values())
    assert found["c3"]["message"] == r'{"arguments":{"to":"\ud800"},"id":"c3","name":"send","result":null}'
    assert tool_calls.link_calls(calls.limit(0), none, {}).count() == 0


def test_no_call_or_result_is_lost(spark) -> None:
    # Invented calls and results: reused and missing identifiers, a result without a call, and one exact copy.
    rows = [(1, "a", "add", '{"a": 1}', None), (1, "a", "add", '{"a": 2}', None), (1, "a", "add", '{"a": 2}', None),
            (1, None, "add", '{"a": 3}', None), (None, "b", "add", '{"a": 4}', None)]
    calls = spark.createDataFrame(rows, "conv_id long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, "a", "5"), (1, "a", "6"), (1, None, "7"), (2, "c", "8")], "conv_id long, call_id string, content string")
    found = tool_calls.link_calls(calls, results, {"add": {}}).collect()
    assert sorted((r["status"], r["message"]) for r in found) == [
        ("duplicate id", '{"arguments":null,"id":"a","name":null,"result":"6"}'),
        ("duplicate id", '{"arguments":{"a":2},"id":"a","name":"add","result":null}'),
        ("no call", '{"arguments":null,"id":"c","name":null,"result":"8"}'),
        ("no id", '{"arguments":null,"id":null,"name":null,"result":"7"}'),
        ("no id", '{"arguments":{"a":3},"id":null,"name":"add","result":null}'),
        ("no id", '{"arguments":{"a":4},"id":"b","name":"add","result":null}'),
        ("ok", '{"arguments":{"a":1},"id":"a","name":"add","result":"5"}')]


def test_stages_decide_by_row(spark, tmp_path) -> None:
    pick = random.Random(8)
    text = lambda: " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(60))
    bad, *good = [text() for _ in range(5)]
    spark.createDataFrame([(1, bad)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, bad), (None, good[0]), (7, good[1]), (7, good[2]), (7, bad), (8, good[3])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert sorted(r["text"] for r in kept.collect()) == sorted(good)
    near = [(None, good[0]), (None, good[0].upper()), (9, good[3])]  # the same words or texts again, under other ids
    copies = docs.unionByName(spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in near], docs.schema))
    kept = corpus_pipeline.one_of_each(spark, copies, str(tmp_path)).collect()
    assert sorted(r["text"].lower() for r in kept) == sorted([bad, *good])
    assert {r["text"]: r["doc_id"] for r in kept}[good[3]] == 8


def test_empty_tables(spark, tokenizer, tmp_path) -> None:
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    bit_packing.write_ids(none, str(tmp_path / "none"), tokenizer)
    tokens = masked_lm.token_table(none, tokenizer)
    for result in (decontaminate.contamination(none, items), near_copies.near_copies(none), language.identify(none, language.fit(none)),
                   packing.pack(none, tokenizer), private_data.find_private(none, private_data.fit(none)), outliers.judge_quality(none),
                   masked_lm.score_texts(tokens, masked_lm.fit(tokens, tokenizer)), bit_packing.read_ids(spark, str(tmp_path / "none"))):
        assert result.count() == 0
    assert decontaminate.contamination(frame(spark, ["a b"]), items).first()["n_hit"] == 0
