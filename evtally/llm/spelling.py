"""Group the spelling variants of words: typing errors beside the form they miss.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  The shorter word gives disjoint chunks, the other one its grams at
the same place or one further on: a single edit leaves all chunks but one whole.
Two halves would do, but many words share a half.  The half with the edit is
therefore cut again, so that a key holds one half and the quarter beside the
edit, three quarters of the word.  Pairs that share a key are then verified.

A word's form is its most frequent near word, if that is much more frequent.
Forms have forms in turn; the root is the last of them.

Defined cases: null and empty texts have no words.  Repeated rows count again.
Among equally frequent near words the first in code-point order is the form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evtally.llm.batches import small_batches
from evtally.sources.storage import Stages

LETTERS = "a-zÀ-ÿ"
#: Distinct words that a task holds before it hands on their counts.
HELD_WORDS = 300_000


def lower_ascii(text: str) -> str:
    """``text`` with only A to Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def _frame(counts: Counter[str]) -> pd.DataFrame:
    return pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": pd.Series(list(counts.values()), dtype="int64")})


def count_words(docs: DataFrame, text: str = "text", least_length: int = 7) -> DataFrame:
    """How often each ``word``, a run of letters, occurs in all texts (``n``)."""
    runs = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for frame in frames:
            for value in frame["text"]:
                if value:
                    counts.update(runs.findall(lower_ascii(value)))
                if len(counts) > HELD_WORDS:
                    yield _frame(counts)
                    counts.clear()
        yield _frame(counts)

    small_batches(docs.sparkSession)
    partial = docs.select(F.col(text).alias("text")).mapInPandas(counted, "word string, n bigint")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _without_quarter(quarter: int, length: Column, longer: int) -> Column:
    """``word`` without one quarter, as places in a word of ``length``.

    A word that is longer by an inserted character has it in that quarter.
    """
    start, end = F.floor(length * quarter / 4), F.floor(length * (quarter + 1) / 4) + longer
    return F.xxhash64(length, F.lit(quarter), F.substr("word", F.lit(1), start), F.substr("word", end + 1))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``) that differ by one edit, once each:
    ``word``, ``n``, ``other``, ``other_n``."""

    def keyed(longer: int) -> DataFrame:
        length = F.length("word") - longer
        keys = F.array(*[_without_quarter(q, length, longer) for q in range(4)])
        return words.select("word", "n", F.explode(keys).alias("key"), F.lit(bool(longer)).alias("longer"))

    chunks = keyed(0).select("key", "word", "n")
    grams = keyed(0).union(keyed(1)).select("key", F.col("word").alias("other"), F.col("n").alias("other_n"), "longer")
    one_edit = (F.col("longer") | (F.col("word") < F.col("other"))) & (F.levenshtein("word", "other", 1) == 1)
    pairs = chunks.join(grams, (chunks["key"] == grams["key"]) & one_edit)
    return pairs.select("word", "n", "other", "other_n").distinct()


def spelling_variants(
    docs: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2, times: int = 10
) -> DataFrame:
    """One row for each word of at least ``least_length`` letters that occurs at
    least ``least_count`` times.

    Returns ``word``, ``form`` (null if no near word is ``times`` as frequent),
    ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    with Stages(docs.sparkSession) as stages:
        words = stages.store(count_words(docs, text, least_length).where(F.col("n") >= least_count), "spelling_words")
        pairs = stages.store(near_words(words), "spelling_pairs")
        turned = pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
        best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
        near = pairs.union(turned).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
        has_form = -F.col("best.less") >= F.col("n") * times
        near = near.select("word", "n_near", F.when(has_form, F.col("best.other")).alias("form"), F.when(has_form, -F.col("best.less")).alias("form_n"))
        near = stages.store(near, "spelling_near")
        stages.remove(pairs)

        # Each step doubles the way to the root; counts grow with each form, so ways are short and end.
        roots = stages.store(near.where("form is not null").select("word", F.col("form").alias("root")), "spelling_roots")
        while True:
            onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
            further = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
            further = stages.store(further, "spelling_roots")
            stages.remove(roots)
            roots = further.select("word", "root")
            if further.where("moved").isEmpty():
                break
        out = words.join(near, "word", "left").join(roots, "word", "left")
        out = out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
        return stages.keep(stages.store(out, "spelling_variants"))
