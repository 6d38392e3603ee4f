"""Secrets in texts: fixed patterns, and a conditional random field that finds more.

The patterns find assignments to names like ``password``, access keys and long
hexadecimal runs.  A linear-chain conditional random field (``tagging``) then tags
all tokens as the begin or inside of a secret or outside of one, by their shape, the
words around them and features of the whole text.

The field learns from texts of the corpus itself: values in an assignment, access
keys and long key-like hexadecimal runs are secrets, other tokens aren't.  Each
example counts again without its surroundings, so that a secret is also known by its
shape, and with other names and values, so that letters alone can be a secret.

Defined cases: null and empty texts have no spans.  Without examples of both
kinds only the patterns find something.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evtally.llm.batches import small_batches
from evtally.llm.tagging import AROUND, BEGIN, INSIDE, OUTSIDE, TAGGED, SecretTagger, example_features, learn_tags, text_features, token_starts, tokens, variants
from evtally.sources.storage import Stages

KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Examples with longer tokens than this are not learnt from; tokens of any length are tagged.
LONGEST_EXAMPLE = 500

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def _matches(text: str) -> list[tuple[int, re.Match]]:
    """What the fixed patterns find, each with the place of its kind in KINDS."""
    found = [(0, m) for m in ASSIGN.finditer(text) if len(m[2]) >= 12] if "=" in text or ":" in text else []
    if "AKIA" in text:
        found += [(1, m) for m in ACCESS.finditer(text)]
    return found + [(2, m) for m in HEX.finditer(text)]


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by start and kind.  Positions are code points."""
    return sorted((m.start(), kind, m.end()) for kind, m in _matches(text))


def _values(text: str) -> list[tuple[int, int]]:
    """Where the patterns' secrets themselves are, without names; short or decimal runs are left out."""
    return sorted(m.span(2 if kind == 0 else 0) for kind, m in _matches(text) if kind != 2 or (len(m[0]) >= 32 and not m[0].isdigit()))


def _holds_secret(text: Column) -> Column:
    """Whether a text can hold an example of a secret."""
    named = text.rlike(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""")
    return ((text.contains("=") | text.contains(":")) & named) | (text.contains("AKIA") & text.rlike("AKIA[A-Z0-9]{14}")) | text.rlike("[0-9a-f]{32}")


def _examples(text: str) -> Iterator[tuple[str, list[str], list[str], list[int], list[str]]]:
    """Every secret of a text, one token that looks odd and any other one, each with the tokens around it."""
    words, marks = tokens(text)
    tags = [OUTSIDE] * len(words)
    firsts = []
    values = _values(text)
    starts = token_starts(words, marks) if values else None
    for start, end in values:
        first, last = np.searchsorted(starts, [start, end - 1], "right") - 1
        if tags[first] == OUTSIDE:
            firsts.append(int(first))
            tags[first : last + 1] = [BEGIN] + [INSIDE] * int(last - first)
    first = zlib.crc32(text.encode("utf-8", "replace")) % len(words)
    in_turn = (k for part in (range(first, len(words)), range(first)) for k in part if tags[k] == OUTSIDE)
    plain = next(in_turn, None)
    odd = next((k for k in in_turn if len(words[k]) > 7 and (len(words[k]) > 15 or not words[k].isalpha())), None)
    chosen = [("secret", k) for k in firsts] + [(kind, k) for kind, k in (("odd", odd), ("plain", plain)) if k is not None]
    of_text = text_features(text, len(words))
    for kind, k in chosen:
        left, right = max(0, AROUND - k), max(0, k + AROUND + 1 - len(words))
        part = slice(max(0, k - AROUND), k + AROUND + 1)
        around = ["", *marks, ""][part.start : part.stop + 1]
        yield kind, [""] * left + words[part] + [""] * right, [""] * left + around + [""] * right, [OUTSIDE] * left + tags[part] + [OUTSIDE] * right, of_text


def fit_secret_tagger(docs: DataFrame, text: str = "text", key: str = "doc_id", max_documents: int = 20000, max_examples: int = 1000, rounds: int = 12) -> SecretTagger:
    """Learn the tags from two samples of about ``max_documents`` texts each, chosen
    by a hash of ``key``: one of texts with secrets, however rare these are, and one of
    the others.  At most ``max_examples`` secrets and twice as many other tokens reach
    the driver."""
    small_batches(docs.sparkSession)
    holds = _holds_secret(F.col(text))
    held, texts = docs.agg(F.count_if(holds), F.count(text)).first()
    of_held, of_others = (min(1.0, max_documents / max(1, n)) for n in (held, texts - held))
    place = F.pmod(F.xxhash64(F.lit("secret sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = [e for value in frame["text"] for e in _examples(value) if max(map(len, [*e[1], *e[2]])) <= LONGEST_EXAMPLE]
            yield pd.DataFrame(rows, columns=["kind", "words", "marks", "tags", "of_text"])

    schema = "kind string, words array<string>, marks array<string>, tags array<int>, of_text array<string>"
    # Texts that both samples or neither would take need no search.
    taken = (place < min(of_held, of_others)) | ((place < max(of_held, of_others)) & (holds if of_held > of_others else ~holds))
    sample = docs.where(F.col(text).isNotNull() & taken).select(F.col(text).alias("text"))
    # Equal examples teach nothing new; the order by hash is the same in every run.
    order = F.xxhash64("words", "marks")
    with Stages(docs.sparkSession) as stages:
        rows = stages.store(sample.mapInPandas(examples, schema).distinct(), "secret_examples")
        chosen = {kind: rows.where(F.col("kind") == kind).orderBy(order, "words", "marks", "of_text").limit(max_examples).collect() for kind in ("secret", "odd", "plain")}
    if not chosen["secret"] or not chosen["odd"] + chosen["plain"]:
        return SecretTagger({}, np.zeros((0, 3)), np.zeros((3, 3)))
    rnd = random.Random(5)
    chains, tags = [], []
    for row in [r for part in chosen.values() for r in part]:
        example = row["words"], row["marks"], row["tags"]
        made = variants(example, rnd) if row["kind"] == "secret" else [example]
        for each, alone in [(e, False) for e in made] + [(e, True) for e in made[:2]]:
            chains.append(example_features(each, row["of_text"], alone))
            tags.append(each[2][TAGGED])
    return learn_tags(chains, tags, rounds)


def find_secrets(text: str | None, tagger: SecretTagger) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and these with the tagger's that lie outside them."""
    if not text:
        return [], []
    base = pattern_spans(text)
    more = [(start, 3, end) for start, end in tagger.spans(text) if not any(a < end and start < b for a, _, b in base)]
    return base, sorted(base + more)


def secret_spans(text: Column, tagger: SecretTagger) -> Column:
    """For each text a struct of two arrays, ``base`` and ``spans``, of
    (``kind``, ``start``, ``end``) in code points, end exclusive."""
    spans = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"base {spans}, spans {spans}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_secrets(t, tagger) for t in batch]
            named = [[[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in part] for part in pair] for pair in found]
            yield pd.DataFrame(named, columns=["base", "spans"])

    return scan(text)


def without_secrets(text: Column, tagger: SecretTagger, mark: str = "[SECRET]") -> Column:
    """Each text with ``mark`` in place of every secret."""

    def cleaned(value: str | None) -> str | None:
        if not value:
            return value
        parts, at = [], 0
        for start, _, end in find_secrets(value, tagger)[1]:
            if start >= at:
                parts += [value[at:start], mark]
            at = max(at, end)
        return "".join([*parts, value[at:]])

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([cleaned(t) for t in batch], dtype=object)

    return clean(text)
