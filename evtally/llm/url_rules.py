"""URL filtering by a bit-parallel wildcard automaton.

All glob rules together form one automaton: each rule character is one bit of
a row of 64-bit words, and reading a URL character shifts all bits on and masks
them with the bits that accept this character (Shift-And).  So every rule is
simulated at once, over many URLs at a time.

Globs match the canonical URL: the lower-cased host followed by the path.
``?`` is any character, ``*`` any run without a slash and ``**`` any run; other
characters stand for themselves.  Of the rules that match, the one with the
largest priority decides.

Defined cases: null URLs and those without ``://`` have an empty host and path.
A URL that no rule matches gets the default verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A glob with its verdict (``allow`` or ``block``).  ``name`` is shown in
    results, ``priority`` decides between rules that match."""

    glob: str
    verdict: str
    name: str | None = None
    priority: int = 0


def site_rule(site: str, verdict: str) -> list[UrlRule]:
    """Rules for ``host/path``: the host and its subdomains, where the URL's
    path starts with the given one.  Longer ones win."""
    return [UrlRule(f"{site}**", verdict, site, len(site)), UrlRule(f"*.{site}**", verdict, site, len(site))]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?``, ``#`` or the end."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class UrlAutomaton:
    """The rules' globs packed into rows of 64-bit words.

    Each glob takes one start bit and a bit for each of its characters; runs
    are flags of the bit before them, which then stays set.
    """

    def __init__(self, rules: list[UrlRule]):
        self.rules = sorted(rules, key=lambda r: -r.priority)
        symbols: list[str | None] = []  # the character of each bit, None for any
        stay_any: list[int] = []
        stay_segment: list[int] = []
        starts: list[int] = []
        self.ends: list[int] = []
        for rule in self.rules:
            starts.append(len(symbols))
            symbols.append("")  # the start bit, which no character reaches
            k = 0
            while k < len(rule.glob):
                if rule.glob.startswith("**", k):
                    stay_any.append(len(symbols) - 1)
                    k += 2
                elif rule.glob[k] == "*":
                    stay_segment.append(len(symbols) - 1)
                    k += 1
                else:
                    symbols.append(None if rule.glob[k] == "?" else rule.glob[k])
                    k += 1
            self.ends.append(len(symbols) - 1)
        self.words = max(1, -(-len(symbols) // 64))
        known = sorted({s for s in symbols if s} | {"/"})
        self.codes = np.array([ord(c) for c in known], np.uint32)
        # One mask for each known character, and a last one for all others.
        self.accept = np.stack([self._bits([i for i, s in enumerate(symbols) if s is None or s == c]) for c in [*known, "\0"]])
        segment, anywhere = self._bits(stay_segment), self._bits(stay_any)
        self.stay = np.stack([anywhere if c == "/" else anywhere | segment for c in [*known, "\0"]])
        self.start = self._bits(starts)

    def _bits(self, places: list[int]) -> np.ndarray:
        out = np.zeros(self.words, np.uint64)
        for p in places:
            out[p // 64] |= np.uint64(1 << (p % 64))
        return out

    def first_match(self, urls: list[str]) -> np.ndarray:
        """The place in ``self.rules`` of each URL's winning rule, or -1."""
        lengths = np.array([len(u) for u in urls], np.int64)
        order = np.argsort(-lengths, kind="stable")
        text = np.frombuffer("".join(urls).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        at = np.searchsorted(self.codes, text)
        at[at == len(self.codes)] = 0
        symbol = np.where(self.codes[at] == text, at, len(self.codes))
        begin = (np.cumsum(lengths) - lengths)[order]
        longest_first = lengths[order]
        state = np.tile(self.start, (len(urls), 1))
        for k in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(-longest_first, -k))  # URLs with a character here
            s, c = state[:live], symbol[begin[:live] + k]
            moved = s << np.uint64(1)
            moved[:, 1:] |= s[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.accept[c]) | (s & self.stay[c])
        won = np.full(len(urls), -1, np.int64)
        for r in range(len(self.rules) - 1, -1, -1):
            end = self.ends[r]
            won[order[(state[:, end // 64] >> np.uint64(end % 64)) & np.uint64(1) == 1]] = r
        return won


def judge_url(host: Column, path: Column, rules: list[UrlRule], default: str = "allow") -> Column:
    """A struct of the winning ``rule``'s name and the ``verdict``."""
    automaton = UrlAutomaton(rules)

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            won = automaton.first_match([u or "" for u in batch])
            yield pd.DataFrame(
                {
                    "rule": [automaton.rules[r].name if r >= 0 else None for r in won],
                    "verdict": [automaton.rules[r].verdict if r >= 0 else default for r in won],
                },
                dtype=object,
            )

    return judge(F.concat(host, path))
