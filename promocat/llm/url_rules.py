"""URL filters: all wildcard rules at once, as a bit-parallel Shift-And automaton.

Every rule takes one bit for each literal character and one for its start; bit k is set while the first k characters of
the rule have matched.  One shift, one AND with the mask of the next character, and the loops of the wildcards move all
rules and all URLs of a batch forward together.  Rules longer than a machine word simply go on in the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``site`` is a host and the start of a path (``net/``, ``example.net/en/``); it holds for all subdomains too.

    ``pattern`` replaces the glob made from the site: ``*`` stands for anything but ``/``, ``**`` for anything.
    """

    site: str
    verdict: str
    pattern: str = ""

    def glob(self) -> str:
        return self.pattern or f"*.{self.site}**"


class GlobAutomaton:
    """Matches byte strings against glob patterns."""

    def __init__(self, patterns: list[str]) -> None:
        literal, loops, self.starts, self.accepts = [], [], [], []
        for pattern in patterns:
            self.starts.append(len(literal))
            literal.append(None)
            loops.append("")
            rest = pattern.encode()
            while rest:
                stars = len(rest) - len(rest.lstrip(b"*"))
                if stars:
                    loops[-1] = "any" if stars > 1 or loops[-1] == "any" else "segment"
                    rest = rest[stars:]
                else:
                    literal.append(rest[0])
                    loops.append("")
                    rest = rest[1:]
            self.accepts.append(len(literal) - 1)
        self.words = len(literal) // 64 + 1
        self.step, self.loop = np.zeros((256, self.words), np.uint64), np.zeros((256, self.words), np.uint64)
        for k, (char, kind) in enumerate(zip(literal, loops)):
            bit = np.uint64(1 << k % 64)
            if char is not None:
                self.step[char, k // 64] |= bit
            if kind:
                self.loop[:, k // 64] |= bit
            if kind == "segment":
                self.loop[ord("/"), k // 64] &= ~bit
        self.first = np.zeros(self.words, np.uint64)
        for k in self.starts:
            self.first[k // 64] |= np.uint64(1 << k % 64)

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """One row for each text, one column for each pattern."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-sizes, kind="stable")
        data, at = np.frombuffer(b"".join(texts) + b"\0", np.uint8), (np.cumsum(sizes) - sizes)[order]
        state = np.tile(self.first, (len(texts), 1))
        lengths, alive = sizes[order], len(texts)
        for i in range(int(sizes.max(initial=0))):
            while lengths[alive - 1] <= i:
                alive -= 1
            now, char = state[:alive], data[at[:alive] + i]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:alive] = moved & self.step[char] | now & self.loop[char]
        found = np.empty((len(texts), len(self.accepts)), bool)
        for n, k in enumerate(self.accepts):
            found[order, n] = state[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)
        return found


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each row of ``pages`` (page_id, url).

    The longest site that fits decides; the first of equal ones.  Only if none fits do the rules with a pattern of their
    own count, in order, and then ``default``; ``rule`` is null in both cases.  A null url, and one without ``://``, has
    an empty host and path.  Repeated rows are judged alike and other columns are ignored.
    """
    ranked = sorted((r for r in rules if not r.pattern), key=lambda r: -len(r.site)) + [r for r in rules if r.pattern]

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = GlobAutomaton([r.glob() for r in ranked])
        for urls in batches:
            matched = automaton.matches([f".{u}".encode() for u in urls])
            first = np.where(matched.any(axis=1), matched.argmax(axis=1), -1) if ranked else np.full(len(urls), -1)
            yield pd.DataFrame({"rule": [ranked[i].site if i >= 0 and not ranked[i].pattern else None for i in first],
                                "verdict": [ranked[i].verdict if i >= 0 else default for i in first]})

    udf = F.pandas_udf(judge, "rule string, verdict string")
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = pages.select("page_id", F.regexp_extract(rest, r"^([^/?#]*)", 1).alias("host"),
                         F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))
    parts = parts.withColumn("host", F.translate("host", upper, lower))
    return (parts.withColumn("found", udf(F.concat("host", "path")))
            .select("page_id", "host", "path", "found.rule", "found.verdict"))
