"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens.  Where a token of each ends at the
same byte, the text can be cut for both.  These shared ends are found by divide
and conquer: bisection finds one near the middle of an interval, and both sides
are searched in turn; an interval without one is a group.  All tokens of a group
are linked with each other across the tokenizers.

In both vocabularies, no token holds a space after a word.  A single
space between words is therefore always a cut, so a worker aligns each distinct
part between such spaces once and remembers it.

Pairs of token ids are counted over the corpus by the number of texts that link
them.  The most frequent pairs, a bounded number, are broadcast; all others are
joined.

Defined cases: null and empty texts, and those that a tokenizer doesn't give back
byte for byte, have no tokens.  Repeated rows are texts of their own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evtally.llm.batches import small_batches
from evtally.sources.storage import Stages

SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Parts that a worker remembers before it starts anew, and characters encoded at a time.
REMEMBERED, TOGETHER = 200_000, 100_000
#: Groups with more links than this are counted by distinct ids.
SMALL_GROUP = 256


def _next_shared(a: np.ndarray, b: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each index into ``a``, the first one from there whose value ``b`` has too.

    The last values must be equal.
    """
    at = at.copy()
    rest = np.arange(len(at))
    while len(rest):
        other = b[np.searchsorted(b, a[at[rest]])]
        onward = np.searchsorted(a, other)
        moved = a[at[rest]] != other
        at[rest] = onward
        rest = rest[moved]
    return at


def _last_shared(a: np.ndarray, b: np.ndarray, at: np.ndarray, least: np.ndarray) -> np.ndarray:
    """As ``_next_shared``, but backwards; below ``least`` if there is none."""
    at = at.copy()
    rest = np.flatnonzero(at >= least)
    while len(rest):
        place = np.searchsorted(b, a[at[rest]], side="right") - 1
        other = np.where(place >= 0, b[place], -1)
        moved = a[at[rest]] != other
        at[rest] = np.searchsorted(a, other, side="right") - 1
        rest = rest[moved & (at[rest] >= least[rest])]
    return at


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The values that two ascending arrays share, by divide and conquer.

    ``a`` and ``b`` are the ends of the tokens in bytes; the last ones are equal.
    """
    cuts = [a[-1:]]
    first, last = np.zeros(1, np.int64), np.full(1, len(a) - 1, np.int64)  # tokens of a, up to a shared end
    while len(first):
        middle = (first + last) // 2
        cut = _next_shared(a, b, middle)
        none = cut >= last
        cut[none] = _last_shared(a, b, middle[none] - 1, first[none])
        found = cut >= first
        first, last, cut, none = first[found], last[found], cut[found], none[found]
        cuts.append(a[cut])
        # After a cut found backwards nothing is left on its right.
        first, last = np.concatenate([first, cut[~none] + 1]), np.concatenate([cut, last[~none]])
        several = last > first
        first, last = first[several], last[several]
    return np.sort(np.concatenate(cuts))


def _byte_characters() -> dict[str, int]:
    """The character by which a byte-level vocabulary names each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class TokenizerPair:
    """Tokens of two vocabularies, as ids and bytes.  Every text gets a space before it."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_vocabulary)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_vocabulary)
        names = _byte_characters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, k in self.a.get_vocab().items():
            if all(c in names for c in token):
                self.a_bytes[k] = bytes(names[c] for c in token)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else b"" if self.b.is_control(k) or self.b.is_unknown(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(self.b.id_to_piece(list(range(self.b.get_piece_size()))))
        ]
        if any(re.search(r"\S ", token.decode("utf-8", "ignore")) for token in (*self.a_bytes, *self.b_bytes)):
            raise ValueError("a token holds a space after a word")

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Both lists of ids, or None if one of them doesn't give the text back."""
        whole = f" {text}"
        a, b = self.a.encode_batch_fast([whole], add_special_tokens=False)[0].ids, self.b.encode(text, num_threads=1)
        data = whole.encode()
        same = b"".join([self.a_bytes[k] for k in a]) == data == b"".join([self.b_bytes[k] for k in b])
        return (a, b) if same else None


class Aligner:
    """Aligned parts of texts, remembered under a number each."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        self.pair = TokenizerPair(byte_vocabulary, piece_vocabulary)
        self.a_length, self.b_length = (np.array([len(t) for t in side], np.int64) for side in (self.pair.a_bytes, self.pair.b_bytes))
        self.width = len(self.b_length)
        #: Decimal ids, with the character that follows them.
        self.names = [np.array([f"{k}{mark}" for k in range(max(len(self.a_length), self.width))], object) for mark in ",|;"]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        #: For each part: tokens of a and b, groups, links, whether it was given back.
        self.numbers = np.zeros((0, 5), np.int64)
        self.codes, self.times, self.first = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def learn(self, parts: list[str]) -> None:
        together, size = [], 0
        for part in parts:
            if part[:1].isspace() or part[-1:].isspace() or "▁" in part:
                self._add([part])
                continue
            together.append(part)
            size += len(part)
            if size > TOGETHER:
                self._add(together)
                together, size = [], 0
        if together:
            self._add(together)

    def _add(self, parts: list[str]) -> None:
        """Align parts that can be encoded as one text."""
        ids = self.pair.encode(" ".join(parts))
        if ids is None:
            if len(parts) > 1:
                for part in parts:
                    self._add([part])
            else:
                self._remember(parts, [""], np.zeros((1, 5), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64))
            return
        a, b = (np.array(x, np.int64) for x in ids)
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        cuts = shared_ends(a_end, b_end)
        a_group, b_group = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)
        na, nb = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        part_end = np.cumsum([len(p.encode()) + 1 for p in parts])
        part = np.searchsorted(part_end, cuts)  # of each group

        # Ids in the order of the groups, those of a first: each goes on with a comma, a bar or a semicolon.
        a_first, b_first = np.cumsum(na) - na, np.cumsum(nb) - nb
        ids_in_order, mark = np.empty(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
        ids_in_order[np.arange(len(a)) + b_first[a_group]] = a
        ids_in_order[np.arange(len(b)) + (a_first + na)[b_group]] = b
        mark[a_first + na + b_first - 1] = 1
        mark[a_first + na + b_first + nb - 1] = 2
        named = np.choose(mark, [names[ids_in_order] for names in self.names]).tolist()
        tokens = np.cumsum(np.bincount(part, na + nb, len(parts)).astype(np.int64)).tolist()
        texts = ["".join(named[start:end])[:-1] for start, end in zip([0, *tokens[:-1]], tokens, strict=True)]

        links = na * nb
        small = np.flatnonzero(links <= SMALL_GROUP)
        n = links[small]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        width = np.repeat(nb[small], n)
        codes = [a[np.repeat(a_first[small], n) + within // width] * self.width + b[np.repeat(b_first[small], n) + within % width]]
        times, of = [np.ones(len(within), np.int64)], [np.repeat(part[small], n)]
        for g in np.flatnonzero(links > SMALL_GROUP):
            (x, x_times), (y, y_times) = (
                np.unique(side[start : start + count], return_counts=True) for side, start, count in ((a, a_first[g], na[g]), (b, b_first[g], nb[g]))
            )
            codes.append((x[:, None] * self.width + y).ravel())
            times.append((x_times[:, None] * y_times).ravel())
            of.append(np.full(len(x) * len(y), part[g]))
        codes, times, of = np.concatenate(codes), np.concatenate(times), np.concatenate(of)
        order = np.argsort(of, kind="stable")
        sums = [np.bincount(part, x, len(parts)).astype(np.int64) for x in (na, nb, np.ones(len(cuts)), links)]
        self._remember(parts, texts, np.stack([*sums, np.ones(len(parts), np.int64)], axis=1), codes[order], times[order], np.bincount(of, minlength=len(parts)))

    def _remember(self, parts, texts, numbers, codes, times, pairs) -> None:
        self.known.update(zip(parts, range(len(self.texts), len(self.texts) + len(parts)), strict=True))
        self.texts += texts
        self.numbers = np.concatenate([self.numbers, numbers])
        self.codes, self.times = np.concatenate([self.codes, codes]), np.concatenate([self.times, times])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(pairs)])

    def align(self, texts: list[str | None]) -> pd.DataFrame:
        """For each text its numbers, a digest of its groups and its distinct linked pairs."""
        if len(self.known) > REMEMBERED:
            self.forget()
        parts = [SINGLE_SPACE.split(t) if t else [] for t in texts]
        self.learn(list({p for some in parts for p in some if p not in self.known}))
        known = self.known
        numbered = [np.fromiter((known[p] for p in some), np.int64, len(some)) for some in parts]
        for k, some in enumerate(numbered):
            if not self.numbers[some, 4].all():
                numbered[k] = some[:0]
        doc = np.repeat(np.arange(len(texts)), [len(some) for some in numbered])
        part = np.concatenate([np.zeros(0, np.int64), *numbered])
        out = {
            name: np.bincount(doc, self.numbers[part, k], len(texts)).astype(np.int64) for k, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))
        }
        named = self.texts
        out["groups_sha256"] = [sha256(";".join([named[k] for k in some.tolist()]).encode()).hexdigest() if len(some) else "" for some in numbered]

        # Distinct parts of each text, then distinct pairs of each text.
        both, often = np.unique(doc << 40 | part, return_counts=True)
        part = both & ((1 << 40) - 1)
        n = self.first[part + 1] - self.first[part]
        place = np.arange(n.sum()) + np.repeat(self.first[part] - (np.cumsum(n) - n), n)
        key = np.repeat(both >> 40, n) << 48 | self.codes[place]
        times = self.times[place] * np.repeat(often, n)
        order = np.argsort(key, kind="stable")
        key, times = key[order], times[order]
        start = np.flatnonzero(np.diff(key, prepend=-1))
        times = np.add.reduceat(times, start) if len(start) else times
        bounds = np.searchsorted(key[start] >> 48, np.arange(1, len(texts)))
        out["codes"] = np.split(key[start] & ((1 << 48) - 1), bounds)
        out["times"] = np.split(times, bounds)
        return pd.DataFrame({name: pd.Series(list(values), dtype=object) if name in ("codes", "times", "groups_sha256") else values for name, values in out.items()})


@lru_cache(maxsize=1)
def _aligner(byte_vocabulary: str, piece_vocabulary: str) -> Aligner:
    """The aligner of this worker, which keeps what it knows between tasks."""
    return Aligner(byte_vocabulary, piece_vocabulary)


def align_tokenizers(
    docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, key: str = "doc_id", text: str = "text", frequent_pairs: int = 100_000
) -> DataFrame:
    """One row for each text: ``key``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best``, ``count_sum`` and ``groups_sha256``.

    A link is a pair of token occurrences in one group.  A pair of ids counts as
    often as texts link it; ``count_sum`` adds these counts over a text's links, and
    ``n_best`` counts the links whose pair is the most frequent of its first id.
    The vocabularies are paths on every executor: a byte-level one in JSON and a
    sentence-piece model.
    """
    small_batches(docs.sparkSession)
    key_type = docs.schema[key].dataType.simpleString()
    width = _piece_count(piece_vocabulary)

    def aligned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(byte_vocabulary, piece_vocabulary)
        for frame in frames:
            yield pd.concat([frame[["key"]].reset_index(drop=True), aligner.align(frame["text"].tolist())], axis=1)

    schema = f"key {key_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, codes array<bigint>, times array<bigint>"
    with Stages(docs.sparkSession) as stages:
        texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(aligned, schema)
        texts = stages.store(texts.withColumn("row", F.monotonically_increasing_id()), "aligned_texts")
        counts = texts.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count("*").alias("n"))
        counts = stages.store(counts.withColumn("a", F.floor(F.col("code") / width)), "aligned_counts")
        # One row for each id of a vocabulary.
        highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
        counts = counts.join(F.broadcast(highest), "a").select("code", "n", (F.col("n") == F.col("highest")).cast("int").alias("best"))
        frequent = stages.store(counts.orderBy(F.desc("n"), "code").limit(frequent_pairs), "aligned_frequent")

        pairs = texts.select("row", F.inline(F.arrays_zip("codes", "times"))).withColumnRenamed("codes", "code")
        named = pairs.join(F.broadcast(frequent), "code", "left")
        rare = pairs.join(F.broadcast(frequent.select("code")), "code", "left_anti").join(counts, "code")
        sums = named.where("n is not null").select("row", "n", "best", "times").union(rare.select("row", "n", "best", "times"))
        sums = sums.groupBy("row").agg(F.sum(F.col("best") * F.col("times")).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))
        out = texts.drop("codes", "times").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
        out = out.select(F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
        return stages.keep(stages.store(out, "aligned_documents"))


@lru_cache(maxsize=4)
def _piece_count(piece_vocabulary: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=piece_vocabulary).get_piece_size()


def default_vocabularies() -> tuple[str, str]:
    """A byte-level and a sentence-piece vocabulary in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
