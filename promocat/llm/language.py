"""Language identification by unigram pieces, summed over every way to cut a word into pieces.

Each language has a probability for every piece of a fixed public vocabulary.  The probability of a word is the sum over
all its segmentations, found by a forward pass; a text's is the product over its words.
"""

from __future__ import annotations

import os
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promocat.llm.words import WordSlots, text_groups

# Signs such as ½ and ① count as word characters in patterns, but are no letters.
NUMBER_SIGNS = {c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha() and not c.isdecimal()}
LETTERS = re.compile(r"[^\W\d_]+")
MARK = "▁"  # begins a word in the vocabulary


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def letter_words(text: str) -> list[str]:
    """All runs of letters, in small letters."""
    text = text.lower()
    for sign in NUMBER_SIGNS.intersection(text):  # in the pattern, so many signs would slow down every character
        text = text.replace(sign, " ")
    return LETTERS.findall(text)


@dataclass
class LanguageModel:
    """Languages, the log share of each, and the log probability of each piece (rows) in each language."""

    languages: list[str]
    priors: np.ndarray
    pieces: np.ndarray
    vocabulary: str


def fit(labelled: DataFrame, vocabulary: str | None = None, docs_per_language: int = 2_000,
        smoothing: float = 0.1) -> LanguageModel:
    """Learn piece probabilities from ``labelled`` (text, lang).

    About ``docs_per_language`` texts of each language are read, chosen by a hash of the text; languages with fewer are
    read whole.  Rows without a text or language teach nothing.
    """
    vocabulary = vocabulary or default_vocabulary()
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.empty(0), np.empty((0, 0)), vocabulary)
    rate = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / totals[k]))])
    chosen = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= rate[F.col("lang")] * 1_000_003)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(w for t in texts for w in letter_words(t))
                pieces: Counter = Counter()
                for ids, n in zip(model.encode(list(words), num_threads=1), words.values()):
                    for i in ids:
                        pieces[i] += n
                yield pd.DataFrame({"lang": lang, "piece": list(pieces), "n": list(pieces.values())})

    counted = chosen.mapInPandas(count, "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    import sentencepiece

    size = sentencepiece.SentencePieceProcessor(model_file=vocabulary).get_piece_size()
    table = np.full((size, len(languages)), smoothing)
    rows = counted.toPandas()
    np.add.at(table, (rows["piece"].to_numpy(np.int64), rows["lang"].map(languages.index).to_numpy(np.int64)),
              rows["n"].to_numpy(np.float64))
    shares = np.array([totals[k] for k in languages], float)
    return LanguageModel(languages, np.log(shares / shares.sum()), np.log(table / table.sum(axis=0)), vocabulary)


class PieceTrie:
    """Finds every piece that starts at each character of a text, all places at once.

    Nodes are numbered, and a step from a node by a character is one number in a sorted array.
    """

    CHARACTERS = 0x110000

    def __init__(self, ids: dict[str, int]) -> None:
        nodes = {"": 0}
        for piece in ids:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes))
        steps = np.array([nodes[p[:-1]] * self.CHARACTERS + ord(p[-1]) for p in nodes if p], np.int64)
        order = np.argsort(steps)
        self.steps, self.targets = steps[order], order + 1
        self.piece = np.array([ids.get(p, -1) for p in nodes], np.int64)

    def find(self, text: str, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, length and id of the pieces in ``text``; one at ``i`` has at most ``room[i]`` characters."""
        characters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        at, node, size, found = np.arange(len(characters)), np.zeros(len(characters), np.int64), 0, []
        while len(at):
            steps = node * self.CHARACTERS + characters[at + size]
            size += 1
            places = np.minimum(np.searchsorted(self.steps, steps), len(self.steps) - 1)
            known = self.steps[places] == steps
            at, node = at[known], self.targets[places[known]]
            piece = self.piece[node]
            whole = piece >= 0
            found.append((at[whole], np.full(int(whole.sum()), size), piece[whole]))
            more = room[at] > size
            at, node = at[more], node[more]
        return tuple(np.concatenate(part) for part in zip(*found))


class WordScorer:
    """Log probability of words in every language, each distinct word computed once for a task."""

    def __init__(self, model: LanguageModel) -> None:
        import sentencepiece

        self.model = model
        vocabulary = sentencepiece.SentencePieceProcessor(model_file=model.vocabulary)
        self.ids = {vocabulary.id_to_piece(i): i for i in range(vocabulary.get_piece_size())
                    if not (vocabulary.is_control(i) or vocabulary.is_byte(i) or vocabulary.is_unknown(i))}
        self.unknown = vocabulary.unk_id()
        self.trie = PieceTrie(self.ids)
        self.slots = WordSlots(self._compute, self._clear, limit=300_000)
        self._clear()

    def _clear(self) -> None:
        self.scores = np.empty((0, len(self.model.languages)))

    def _compute(self, words: list[str]) -> None:
        out, order = np.empty((len(words), len(self.model.languages))), sorted(range(len(words)), key=lambda i: len(words[i]))
        at = 0
        while at < len(order):
            end = min(at + 20_000, len(order))
            while end > at + 1 and (end - at) * len(words[order[end - 1]]) > 400_000:
                end = at + (end - at) // 2
            out[order[at:end]] = self.forward([words[i] for i in order[at:end]])
            at = end
        self.scores = np.concatenate([self.scores, out])

    def forward(self, words: list[str]) -> np.ndarray:
        """Log of the summed probability of all segmentations: one row for each word, one column for each language."""
        marked = [MARK + w for w in words]
        lengths = np.fromiter(map(len, marked), np.int64, len(words))
        row = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        begins, sizes, pieces = self.trie.find("".join(marked), lengths[row] - place)
        alone = np.ones(len(row), bool)  # characters that are no piece by themselves
        alone[begins[sizes == 1]] = False
        begins = np.concatenate([begins, np.flatnonzero(alone)])
        sizes = np.concatenate([sizes, np.ones(len(begins) - len(sizes), np.int64)])
        pieces = np.concatenate([pieces, np.full(len(begins) - len(pieces), self.unknown)])
        ends, rows = place[begins] + sizes, row[begins]
        order = np.argsort(ends * (sizes.max() + 1) + sizes, kind="stable")
        ends, sizes, rows, pieces = ends[order], sizes[order], rows[order], pieces[order]
        cuts = np.flatnonzero(np.diff(ends * (sizes.max() + 1) + sizes)) + 1
        total = np.full((max(map(len, words)) + 2, len(words), len(self.model.languages)), -np.inf)
        total[0] = 0
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ends)]):
            j, k, r = ends[a], sizes[a], rows[a:b]
            total[j, r] = np.logaddexp(total[j, r], total[j - k, r] + self.model.pieces[pieces[a:b]])
        return total[np.fromiter(map(len, words), np.int64, len(words)) + 1, np.arange(len(words))]

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """How many words each text has, and its log probability with each language."""
        words, counts = [], []
        for text in texts:
            own = letter_words(text) if text else []
            counts.append(len(own))
            words += own
        slots = self.slots.of(words)
        sums = np.concatenate([np.zeros((1, len(self.model.languages))), np.cumsum(self.scores[slots], axis=0)])
        ends = np.cumsum(counts)
        return np.array(counts), self.model.priors + sums[ends] - sums[ends - counts]


@lru_cache(maxsize=1)
def word_scorer(shared: Broadcast) -> WordScorer:
    """One scorer for each worker process and model, so that its words last over tasks."""
    return WordScorer(shared.value)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the share of the best language, 0 to 1), from the text alone.

    A null text, and one without a letter, is ``und`` with score 0; so is every text if the model knows no language.
    Ties go to the first language by name.  Columns of these names that ``docs`` has are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        scorer = word_scorer(shared) if model.languages else None
        for batch in batches:
            found = []
            for texts in text_groups(batch):
                if scorer is None:
                    found += [("und", 0.0)] * len(texts)
                    continue
                for n, total in zip(*scorer.score(texts)):
                    best = int(total.argmax())
                    found.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())) if n else ("und", 0.0))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    # Marked so that Spark does not predict anew wherever a later step uses the result.
    udf = F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()
    return docs.select(*kept, udf("text").alias("_found")).select(*kept, "_found.lang_pred", "_found.score")
