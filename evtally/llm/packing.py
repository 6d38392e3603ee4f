"""Pack documents into training sequences by best two-fit.

A document is its token ids followed by one separator id.  Only documents
longer than a sequence are cut, into full pieces and a rest.  The pieces are
packed in blocks of documents that a hash puts together: a sequence is filled
greedily with the largest pieces that fit, then its smallest piece gives way to
two unpacked ones if these fill the gap better.

Defined cases: null and empty texts are one separator.  Repeated rows are packed
as separate documents.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evtally.llm.batches import small_batches
from evtally.llm.shingles import hash_words, word_bounds

#: Places for words whose ids a worker remembers; it starts anew when 70% are taken.
PLACES = 1 << 20
#: Words that the tokenizer gets at a time, that are looked up at a time, and characters of short texts encoded at a time.
TOGETHER, LOOKED_UP, CHARACTERS = 2000, 200_000, 1 << 17
#: Letters outside ASCII that are common in western languages, in lower case.
ACCENTED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: Words whose pieces are known without the tokenizer, and these pieces in lower case.
WESTERN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[a-z{ACCENTED}]+|[0-9]|[^a-z{ACCENTED}0-9]+")
#: Words in which a vocabulary shows whether the encoder's assumptions hold.
PROBE = (
    "The Quick bRown FOX's lazy.\tDogs,\n\n  jumped (over) 1,024 x-Rays... Été É\u0301! We'LL see: a.b,c U.S. <|END|>\r\nit 's  the end. "
    "I'm you'RE I'd they've don't O'Neil's'? ###a$$ 'ÀÉÎÕÜ' ÆÇÐÑØÝÞß, naïve. ÿ, ×÷, é×, 10€ "
)


class TextEncoder:
    """Token ids of whole texts as little-endian 32-bit numbers.

    The vocabulary lower-cases texts and never joins characters across white
    space, nor a letter with a full stop or comma, so a text's ids are those of
    the parts between, one after the other.  The ids of parts seen before are
    remembered in a hash table of plain arrays, under a 64-bit hash.  Other
    vocabularies are refused with a ``ValueError``.

    Added tokens, such as ``<|endoftext|>``, keep their own id where a text holds them.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.accented = {ord(letter): as_bytes.pre_tokenize_str(letter)[0][0] for letter in ACCENTED}
        self.names = np.zeros(PLACES, np.uint64)
        self.first, self.count = np.zeros(PLACES, np.int32), np.zeros(PLACES, np.int32)
        self.ids = np.zeros(1 << 16, "<u4")
        self.taken = self.used = 0
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = {token.content: np.array([k], "<u4").tobytes() for k, token in added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.at_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None
        wanted = self.tokenizer.encode(PROBE, add_special_tokens=False).ids
        unlike = any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in added.values())
        if unlike or self._encoded([PROBE])[0] != np.array(wanted, "<u4").tobytes():
            raise ValueError(f"{vocabulary}: not a vocabulary of lower-case words")

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        ends = np.cumsum([len(text) for text in texts])
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHARACTERS, "right")))
            split = [self.at_added.split(text) if self.at_added else [text] for text in texts[at:to]]
            between = iter(self._encoded([part for parts in split for part in parts[::2]]))
            for parts in split:
                yield b"".join(self.added[part] if k % 2 else next(between) for k, part in enumerate(parts))
            at = to

    def _encoded(self, texts: list[str]) -> list[bytes]:
        """The ids of texts without added tokens, which are looked up together."""
        encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
        joined = b"\n".join(encoded)
        data = np.frombuffer(joined, np.uint8)
        start, end = _parts(data)
        names = np.maximum(hash_words(data, start, end), np.uint64(1))
        ids, count = [np.zeros(0, "<u4")], [np.zeros(1, np.int64)]
        for k in range(0, len(names), LOOKED_UP):
            some = slice(k, k + LOOKED_UP)
            for found, known in zip((ids, count), self._ids(joined, start[some], end[some], names[some]), strict=True):
                found.append(known)
        text_ends = np.cumsum([len(text) + 1 for text in encoded])
        bounds = 4 * np.cumsum(np.concatenate(count))[np.searchsorted(start, text_ends)]
        every = np.concatenate(ids).tobytes()
        return [every[a:b] for a, b in pairwise([0, *bounds.tolist()])]

    def _places(self, names: np.ndarray) -> np.ndarray:
        """Each name's place, or the free one where it belongs."""
        at = (names & np.uint64(PLACES - 1)).astype(np.int64)
        held = self.names[at]
        rest = np.flatnonzero((held != names) & (held != 0))
        while len(rest):
            at[rest] = (at[rest] + 1) & (PLACES - 1)
            held = self.names[at[rest]]
            rest = rest[(held != names[rest]) & (held != 0)]
        return at

    def _ids(self, joined: bytes, start: np.ndarray, end: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and how many each word has."""
        at = self._places(names)
        new = np.flatnonzero(self.names[at] == 0)
        if len(new):
            once = new[np.unique(names[new], return_index=True)[1]]
            if self.taken + len(once) > 0.7 * PLACES:
                self.names[:] = 0
                self.taken = self.used = 0
                new = np.arange(len(names))
                once = np.unique(names, return_index=True)[1]
            words = [joined[a:b].decode("utf-8", "surrogatepass") for a, b in zip(start[once].tolist(), end[once].tolist(), strict=True)]
            self._learn(words, names[once])
            at[new] = self._places(names[new])
        count = self.count[at].astype(np.int64)
        before = np.cumsum(count) - count
        return self.ids[np.repeat(self.first[at] - before, count) + np.arange(count.sum())], count

    def _learn(self, words: list[str], names: np.ndarray) -> None:
        """Remember the ids of words that are all different and new."""
        found: list[list[int]] = [[]] * len(words)
        other = []
        tokenize = self.model.tokenize
        for k, word in enumerate(words):
            if WESTERN.fullmatch(word):
                pieces = PIECES.findall(word.lower())
                if not word.isascii():
                    pieces = [piece.translate(self.accented) for piece in pieces]
                found[k] = [token.id for piece in pieces for token in tokenize(piece)]
            else:
                other.append(k)
        for k in range(0, len(other), TOGETHER):
            part = other[k : k + TOGETHER]
            for n, e in zip(part, self.tokenizer.encode_batch_fast([words[n] for n in part], add_special_tokens=False), strict=True):
                found[n] = e.ids
        count = np.array([len(ids) for ids in found], np.int64)
        needed = self.used + int(count.sum())
        if needed > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(needed - len(self.ids), len(self.ids) // 2), "<u4")])
        self.ids[self.used : needed] = np.fromiter(chain.from_iterable(found), np.uint32, needed - self.used)
        first = self.used + np.cumsum(count) - count
        rest = np.arange(len(words))
        while len(rest):  # of several words that belong in one free place, one gets it
            at = self._places(names[rest])
            self.names[at] = names[rest]
            got = self.names[at] == names[rest]
            self.first[at[got]], self.count[at[got]] = first[rest[got]], count[rest[got]]
            rest = rest[~got]
        self.taken += len(words)
        self.used = needed


def _parts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word, with a full stop or comma after its last
    letter as a part of its own: it makes for fewer different parts."""
    start, end = word_bounds(data)
    letter = data[np.maximum(end - 2, 0)] | 32
    last = data[end - 1]
    split = (end - start > 1) & (letter >= 97) & (letter <= 122) & ((last == 46) | (last == 44))
    at = np.arange(len(start)) + np.cumsum(split) - split
    starts, ends = np.empty((2, len(start) + int(split.sum())), np.int64)
    starts[at], ends[at] = start, end - split
    starts[at[split] + 1], ends[at[split] + 1] = end[split] - 1, end[split]
    return starts, ends


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> TextEncoder:
    """The encoder of this worker, which keeps what it knows between tasks."""
    return TextEncoder(vocabulary)


def best_two_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """For each piece, the number of its sequence and its place there."""
    waiting: dict[int, list[int]] = defaultdict(list)
    for k, n in enumerate(lengths):
        waiting[n].append(k)
    sizes = 0  # bit n is set while a piece of length n waits
    for n in waiting:
        sizes |= 1 << n

    def take(n: int) -> int:
        nonlocal sizes
        k = waiting[n].pop()
        if not waiting[n]:
            sizes &= ~(1 << n)
        return k

    def give_back(k: int) -> None:
        nonlocal sizes
        waiting[lengths[k]].append(k)
        sizes |= 1 << lengths[k]

    def largest(most: int) -> int:
        return (sizes & ((1 << (most + 1)) - 1)).bit_length() - 1

    sequence, offset, number = [0] * len(lengths), [0] * len(lengths), 0
    while sizes:
        held: list[int] = []
        room = capacity
        while (n := largest(room)) > 0:
            held.append(take(n))
            room -= n
        if room and len(held) > 1:
            smallest = lengths[held[-1]]
            gap, best, pair = room + smallest, smallest, None
            first = largest(gap - 1)
            while first * 2 >= best and first > 0:  # the larger of the two, from above
                second = min(gap - first, first)
                second = largest(second)
                if second == first and len(waiting[first]) < 2:
                    second = largest(first - 1)
                if second > 0 and first + second > best:
                    best, pair = first + second, (first, second)
                    if best == gap:
                        break
                first = largest(first - 1)
            if pair:
                give_back(held.pop())
                held += [take(n) for n in pair]
        at = 0
        for k in held:
            sequence[k], offset[k] = number, at
            at += lengths[k]
        number += 1
    return sequence, offset


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    key: str = "doc_id",
    text: str = "text",
    length: int = 2048,
    separator: int = 0,
    block_documents: int = 20000,
) -> DataFrame:
    """One row for each piece: ``key``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.

    ``vocabulary`` is the path of the tokenizer's file on every executor.
    """
    small_batches(docs.sparkSession)
    end = np.array([separator], "<u4").tobytes()
    key_type = docs.schema[key].dataType.simpleString()

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary)
        for frame in frames:
            rows = []
            for doc, ids in zip(frame["key"], encoder.encode([t or "" for t in frame["text"]]), strict=True):
                ids += end
                for n, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((doc, n, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32"])

    blocks = max(1, math.ceil(docs.count() / block_documents))

    def pack(group: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "key", "piece"], kind="stable")
        sequence, offset = best_two_fit(frame["length"].tolist(), length)
        return frame.assign(sequence_id=np.array(sequence, np.int64) + (int(group[0]) << 40), offset=offset)

    schema = f"key {key_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .mapInPandas(pieces, schema)
        .withColumn("block", F.pmod(F.xxhash64("key", "piece"), F.lit(blocks)))
        .groupBy("block")
        .applyInPandas(pack, f"{schema}, block bigint, sequence_id bigint, offset bigint")
        .drop("block")
        .withColumnRenamed("key", key)
    )


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
