"""Personal data in texts: exact formats, and lookalikes that boosted trees accept.

Exact formats (e-mail and IP addresses, card and phone numbers) are always found.  Wider generators propose further
spans: numbers written without a country code and spelled-out e-mail addresses.  For each kind, boosted trees judge these
by format and context.  They learn from the exact matches, written the way the generators find them, against numbers known
to be something else and against wrong ones put in the same places: dates, ranges, amounts and digits in other groups for
a phone number, sentences with a bracketed "at" for an address.  A threshold calibrated on candidates left out of the
training decides.  A number that may well be a local phone number teaches nothing, so that texts full of those do not
speak against them.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The look-behind only saves the search from trying every digit of a long number anew.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![\w+])[(0-9](?:[ ().-]{0,2}[0-9]){6,18}(?!\w)")
AT, DOT = r" ?[\[(]at[\])] ?", r"(?:\.| \. | ?[\[(]dot[\])] ?)"
SPELLED = re.compile(rf"(?<![\w.])[A-Za-z0-9._-]{{1,64}}{AT}[A-Za-z0-9-]{{1,63}}(?:{DOT}[A-Za-z0-9-]{{1,63}}){{1,4}}(?!\w)", re.I)
HINT = re.compile(r"(?:tel|phone|call|fon|llam|móvil|mobile|fax|mail|contact|kontakt)\w*\W*$", re.I)
DIGITS = re.compile(r"[0-9]+")


def luhn(digits: str) -> bool:
    """True when the check digit of a card number is right."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Exact matches as (kind, start, end), leftmost and non-overlapping within a kind, by kind and start."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        match = EMAIL.match(text, start) if start < at else None
        if match:
            done = match.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(len, DIGITS.findall(m[0]))) <= 15]
    return found


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a span, without the country code that marks an exact phone number."""
    span, before = text[start:end], text[max(0, start - 24):start]
    hinted = float(bool(HINT.search(before)))
    if kind == "email":
        user, _, host = re.split(f"({AT})", span, maxsplit=1, flags=re.I)
        labels = re.split(DOT, host, flags=re.I)
        return [hinted, len(labels), len(labels[-1]), sum(c.isupper() for c in host), host.count(" . "), len(user), sum(not c.isalpha() for c in user)]
    if span[0] == "+":
        span = re.sub(r"^\+[0-9]{1,3}[ .-]?", "", span)
    groups = [len(g) for g in DIGITS.findall(span)] or [0]
    around = before + text[end:end + 24]
    return [hinted, sum(groups), len(groups), groups[0], groups[-1], max(groups), min(groups), span.count("-"), span.count(" "),
            span.count("."), span.count("("), sum(c.isdigit() for c in around), sum(c.isalpha() for c in around)]


def lookalikes(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans outside ``taken`` that the wider generators propose."""
    found = [("phone", *m.span()) for m in NUMBER.finditer(text)]
    if "at" in text and ("(" in text or "[" in text):
        found += [("email", *m.span()) for m in SPELLED.finditer(text)]
    out, held, reach = [], sorted((a, b) for _, a, b in taken), 0
    for kind, a, b in sorted(found, key=lambda s: s[1]):
        while reach < len(held) and held[reach][1] <= a:
            reach += 1
        if reach == len(held) or held[reach][0] >= b:
            out.append((kind, a, b))
    return out


def no_phone(text: str, start: int, end: int) -> bool:
    """True for a number known to be no phone number: as long as a card's, or an unbroken run that nothing announces."""
    span = text[start:end]
    return (sum(map(len, DIGITS.findall(span))) >= 13 and not span.startswith("00")
            or span.isdigit() and not HINT.search(text[max(0, start - 24):start]))


def wrong_numbers(pick: random.Random) -> list[str]:
    """Numbers that are no phone numbers, one of each form."""
    n = pick.randint
    day, month, year, page = n(1, 28), n(1, 12), n(1800, 2099), n(100, 9000)
    groups = ["".join(str(n(0, 9)) for _ in range(n(1, 5))) for _ in range(n(2, 5))]
    return [f"{day}.{month}.{year}", f"{day:02}-{month:02}-{year}", f"{year}-{month:02}-{day:02} {n(0, 23):02}", f"{day}.{month}.{year} {n(0, 23)}",
            f"{year}-{year + n(1, 30)}", f"{page}-{page + n(1, 99)}", f"{n(1, 999)}.{n(0, 999):03}.{n(0, 999):03}",
            f"{n(1, 999)} {n(0, 999):03} {n(0, 999):03}.{n(0, 99):02}", pick.choice(" -.").join(groups)]


def examples(text: str) -> Iterator[tuple[str, int, list[float]]]:
    """Training rows of a text: kind, 1 for a right candidate or 0 for a wrong one, and its features."""
    exact, pick = exact_spans(text), random.Random(len(text))
    for kind, a, b in exact:
        instead = []
        if kind == "phone":
            yield kind, 1, features(text, kind, a, b)
            instead = [(0, number) for number in wrong_numbers(pick) if NUMBER.fullmatch(number)]
        elif kind == "email":
            user, host = text[a:b].split("@")
            at, dot = pick.choice([" (at) ", "(at)", " [at] ", "[at]"]), pick.choice([".", ".", " . ", " [dot] ", "(dot)"])
            words = re.findall("[A-Za-z]+", text[max(0, a - 200):a]) or ["we"]
            first, second, third = (pick.choice(words).lower() for _ in range(3))
            instead = [(1, user + at + host.replace(".", dot)), (0, f"{first}{at}{second}.{third.capitalize()}"),
                       (0, f"{first}{at}{second} . {third.capitalize()}")]
        for right, span in instead:
            start = min(a, 24)
            yield kind, right, features(text[a - start:a] + span + text[b:b + 24], kind, start, start + len(span))
    for kind, a, b in lookalikes(text, exact):
        if kind == "phone" and no_phone(text, a, b):
            yield kind, 0, features(text, kind, a, b)


class BoostedTrees:
    """Gradient-boosted trees of two levels on logistic loss."""

    def __init__(self, rounds: int = 40, rate: float = 0.3) -> None:
        self.rounds, self.rate, self.trees, self.threshold = rounds, rate, [], np.inf

    @staticmethod
    def _split(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
        best = (-1.0, 0, np.inf)
        for f in range(x.shape[1]):
            for cut in np.unique(np.quantile(x[:, f], np.linspace(0.05, 0.95, 12), method="lower")) if len(x) else []:
                left = x[:, f] <= cut
                g, h = gradient[left].sum(), weight[left].sum()
                gain = g * g / (h + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - h + 1)
                best = max(best, (gain, f, float(cut)))
        return best[1:]

    def fit(self, x: np.ndarray, y: np.ndarray) -> None:
        total = np.zeros(len(y))
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-total))
            gradient, weight = y - p, p * (1 - p)
            top = self._split(x, gradient, weight)
            side = x[:, top[0]] <= top[1]
            below = [self._split(x[s], gradient[s], weight[s]) for s in (~side, side)]
            leaf = self._leaf(x, top, below)
            values = np.bincount(leaf, gradient, 4) / (np.bincount(leaf, weight, 4) + 1)
            self.trees.append((top, below, values * self.rate))
            total += self.trees[-1][2][leaf]

    @staticmethod
    def _leaf(x: np.ndarray, top: tuple, below: list) -> np.ndarray:
        side = (x[:, top[0]] <= top[1]).astype(int)
        inner = np.where(side, x[:, below[1][0]] <= below[1][1], x[:, below[0][0]] <= below[0][1])
        return 2 * side + inner

    def score(self, x: np.ndarray) -> np.ndarray:
        return sum((values[self._leaf(x, top, below)] for top, below, values in self.trees), np.zeros(len(x)))

    def calibrate(self, x: np.ndarray, y: np.ndarray, precision: float) -> None:
        """Accept spans from the lowest score on at and above which ``precision`` of the candidates are right."""
        scores = self.score(x)
        order = np.argsort(-scores, kind="stable")
        right = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
        last_of_score = np.append(np.diff(scores[order]) != 0, True)
        good = np.flatnonzero((right >= precision) & last_of_score)
        self.threshold = float(scores[order][good[-1]]) if len(good) else np.inf


def fit(docs: DataFrame, sample_docs: int = 20_000, per_text: int = 50, precision: float = 0.99) -> dict[str, BoostedTrees]:
    """Train one model for each kind on at most ``sample_docs`` different texts, chosen by a hash.

    Of a text, ``per_text`` candidates spread over all of it count.  Half of all candidates set the threshold.  A kind of
    which the texts hold no exact match gets no model, and none of its lookalikes is accepted.
    """
    rate = min(1.0, 2 * sample_docs / max(docs.count(), 1))
    chosen = docs.select("text").filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= rate * 1_000_003)

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                rows = list(examples(text or ""))
                if rows:
                    yield pd.DataFrame({"order": [zlib.crc32(text.encode("utf-8", "replace"))], "rows": [
                        [{"kind": k, "y": y, "x": x} for k, y, x in rows[::-(-len(rows) // per_text)]]]})

    # Copies of a text have the same number and rows; merged here, only candidates are shuffled, not texts.
    found = (chosen.mapInPandas(collect, "order long, rows array<struct<kind string, y int, x array<double>>>")
             .dropDuplicates(["order"]).orderBy("order").limit(sample_docs).select(F.inline("rows")).toPandas())
    models = {}
    for kind, rows in found.groupby("kind"):
        if rows["y"].any():
            x, y = np.stack(rows["x"].to_numpy()), rows["y"].to_numpy(float)
            order = np.lexsort((*x.T, y))
            x, y = x[order], y[order]
            models[kind] = BoostedTrees()
            models[kind].fit(x[::2], y[::2])
            models[kind].calibrate(*((x[1::2], y[1::2]) if y[1::2].any() else (x, y)), precision)
    return models


def accepted(text: str, exact: list[tuple[str, int, int]], models: dict[str, BoostedTrees]) -> list[tuple[str, int, int]]:
    """Lookalikes that the model of their kind accepts."""
    proposed, out = lookalikes(text, exact) if models else [], []
    for kind, model in models.items():
        own = [s for s in proposed if s[0] == kind]
        if own:
            scores = model.score(np.array([features(text, *s) for s in own]))
            out += [s for s, score in zip(own, scores) if score >= model.threshold]
    return out


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind; overlapping spans become one, named after the first."""
    out, done = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= done:
            out += [text[done:a], f"<{kind}>"]
        done = max(done, b)
    return "".join(out) + text[done:]


def find_private(docs: DataFrame, models: dict[str, BoostedTrees]) -> DataFrame:
    """``docs`` with the columns ``exact`` and ``spans`` (kind:start:end, comma-joined) and ``clean_text``.

    Positions count code points, the end excluded; spans are ordered by kind, then start.  ``spans`` holds all exact
    matches and the accepted lookalikes.  A null text has none and stays null.  Columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("exact", "spans", "clean_text")]
    by_kind = lambda s: (KINDS.index(s[0]), s[1], s[2])
    joined = lambda spans: ",".join(f"{k}:{a}:{b}" for k, a, b in spans)

    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            exact = exact_spans(text or "")
            spans = sorted(exact + accepted(text or "", exact, models), key=by_kind)
            rows.append((joined(exact), joined(spans), redacted(text, spans) if spans else text))
        return pd.DataFrame(rows, columns=["exact", "spans", "clean_text"])

    find.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    udf = F.pandas_udf(find, "exact string, spans string, clean_text string")
    return docs.select(*kept, udf("text").alias("_found")).select(*kept, "_found.*")
