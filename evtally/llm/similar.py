"""Near-duplicate texts by a prefix-tree join of their word shingles.

Two texts are linked when their sets of shingles have a Jaccard similarity of at
least a threshold.  All sets are in one global order, by how common a shingle is
in the corpus.  In that order, two similar sets share some of their rarest
shingles, which finds the candidates.  A bitmap of each set then gives the least
number of shingles in which two sets differ; pairs that differ too much go.

The sets of the remaining pairs are stored in prefix trees, one for each task and
each set once in it, commonest shingles first.  A set is compared with all its
partners in one walk through the tree: partners share the overlap of their common
path, and a path ends as soon as the shingles left can't reach the threshold.

Large groups of copies need no comparison of all their pairs.  Equal sets are one
node.  First each node is compared with one leader for each rare shingle; then
only pairs that are still in different components are.  No link between two
components is missed.

Defined cases: a text with fewer words than a shingle is one shingle; null texts
and those without words have none and are linked with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evtally.llm.batches import small_batches
from evtally.llm.components import connected_components
from evtally.llm.shingles import mixed, shingle_set
from evtally.sources.storage import Stages

#: Shingles are counted in 2**22 buckets; only buckets with more than chance would give are named.
COUNT_BITS = 22
#: Rare shingles that two candidates share at least.
SHARED = 4
#: Parts in which the rare shingles of all texts are brought together, one after the other.
PASSES = 4
#: Shingles in one prefix tree, about.
TREE_SHINGLES = 250_000
#: Bits of the bitmap that bounds the difference of two sets.
BITMAP = 1024


def common_shingles(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of common shingles and their counts, over all texts.

    Every task names the buckets that are clearly above its mean.  The result
    only orders the shingles; any order finds the same links.
    """

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << COUNT_BITS, np.int32)
        for frame in frames:
            for text in frame["text"]:
                counts[_bucket(shingle_set(text, size))] += 1
        mean = counts.mean()
        least = max(3, int(np.ceil(mean + 4 * np.sqrt(mean))))
        above = np.flatnonzero(counts >= least)
        yield pd.DataFrame({"bucket": above, "n": counts[above], "least": least})

    named = texts.select("text").mapInPandas(counted, "bucket int, n bigint, least int")
    # What only chance put above the mean of a task or two is left out again.
    sums = named.groupBy("bucket").agg(F.sum("n").alias("n"), F.min("least").alias("least")).where("n >= 3 * least")
    found = sums.select("bucket", "n").toPandas()
    return found["bucket"].to_numpy(np.int32), found["n"].to_numpy(np.int64).clip(max=2**31 - 1).astype(np.int32)


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _ordered(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rarest first; equally common ones by hash."""
    c = counts[_bucket(shingles)]
    common = np.flatnonzero(c)
    if not len(common):
        return shingles
    last = common[np.lexsort((shingles[common], c[common]))]
    return np.concatenate([shingles[c == 0], shingles[last]])


def _dense(common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    counts = np.zeros(1 << COUNT_BITS, np.int32)
    counts[common[0]] = common[1]
    return counts


def _least_shared(n: Column, percent: int) -> Column:
    """How many of its rarest shingles a set of ``n`` has in common with those of
    any similar one."""
    return F.least(F.lit(SHARED), F.ceil(n * percent / 100))


def _pairs_sharing(pairs: DataFrame, least_shared: Column) -> DataFrame:
    """Distinct pairs (``a``, ``b``) with enough rows, one for each shingle."""
    return pairs.groupBy("a", "na", "b", "nb").agg(F.count("*").alias("shared")).where(F.col("shared") >= least_shared).select("a", "b")


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """For each of 1,024 buckets, whether it holds an odd number of shingles.

    Sets differ by at least as many shingles as their bitmaps do by bits.
    """
    odd = np.bincount((shingles & np.uint64(BITMAP - 1)).astype(np.int64), minlength=BITMAP) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _bits_apart(a: Column, b: Column) -> Column:
    """The number of bits in which two bitmaps differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)


def _half(bitmap: Column) -> Column:
    """A bitmap of half the length that differs in no more bits."""
    middle = (F.size(bitmap) / 2).cast("int")
    return F.zip_with(F.slice(bitmap, F.lit(1), middle), F.slice(bitmap, middle + 1, middle), lambda x, y: x.bitwiseXOR(y))


def _not_too_different(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose bitmaps leave open that they are similar."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("key").alias(side), F.col("n").alias(f"{side}_n"), F.col("bitmap").alias(f"{side}_bits")), side)
    return pairs.where(_bits_apart(F.col("a_bits"), F.col("b_bits")) * (100 + percent) <= (F.col("a_n") + F.col("b_n")) * (100 - percent)).select("a", "b", "a_n", "b_n")


class PrefixTree:
    """Sets of numbers in one order, stored so that equal beginnings are one path."""

    def __init__(self, sets: list[np.ndarray]):
        size = [len(s) for s in sets]
        names, numbered = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(numbered.ravel(), np.cumsum(size)[:-1])
        in_order = sorted(range(len(sets)), key=lambda k: self.sets[k].astype(">u4").tobytes())
        #: Each set's place among the leaves, and how far it follows the path of the leaf before.
        self.place = np.empty(len(sets), np.int64)
        self.place[in_order] = np.arange(len(sets))
        self.shared = np.array([0] + [self._common(self.sets[x], self.sets[y]) for x, y in zip(in_order, in_order[1:], strict=False)], np.int64)
        self.wanted = np.zeros(len(names), bool)

    @staticmethod
    def _common(x: np.ndarray, y: np.ndarray) -> int:
        n = min(len(x), len(y))
        differ = x[:n] != y[:n]
        return int(np.argmax(differ)) if differ.any() else n

    def similar(self, probe: int, others: np.ndarray, percent: int) -> list[int]:
        """Those of ``others`` whose sets are similar enough to that of ``probe``."""
        own = self.sets[probe]
        self.wanted[own] = True
        found, before, overlap = [], -1, np.zeros(1, np.int64)
        for k in others[np.argsort(self.place[others])].tolist():
            path = self.sets[k]
            # Overlap needed: |x & y| >= t / (1 + t) * (|x| + |y|).
            needed = -(-percent * (len(own) + len(path)) // (100 + percent))
            spare = len(path) - needed
            at = 0
            if before >= 0:
                at = min(int(self.shared[before + 1 : self.place[k] + 1].min(initial=len(path))), len(overlap) - 1)
            now = np.zeros(len(path) + 1, np.int64)
            now[: at + 1] = overlap[: at + 1]
            step = 64
            while at < len(path) and at - now[at] <= spare:
                end = min(at + step, len(path))
                now[at + 1 : end + 1] = now[at] + np.cumsum(self.wanted[path[at:end]])
                at, step = end, step * 4
            before, overlap = int(self.place[k]), now[: at + 1]
            if at == len(path) and now[at] >= needed:
                found.append(k)
        self.wanted[own] = False
        return found


def _shared_shingles(nodes: DataFrame, stages: Stages) -> DataFrame:
    """Rare shingles that several nodes have, with one of them as leader.

    Most shingles are in one node only, which shows when all rows of a shingle
    meet.  They meet in several passes, each over a part of the shingles, so that
    the disk never holds the shuffled rows of all.
    """
    rare = nodes.select("key", "n", F.posexplode("rare").alias("place", "shingle"))
    parts = []
    for k in range(PASSES):
        part = rare.where(F.pmod("shingle", F.lit(PASSES)) == k)
        led = part.groupBy("shingle").agg(F.min(F.struct("key", "n")).alias("leader"), F.count("*").alias("nodes")).where("nodes > 1").drop("nodes")
        parts.append(stages.store(part.join(led, "shingle"), "similar_rare"))
    shared = stages.store(reduce(DataFrame.union, parts), "similar_rare")
    stages.remove(*parts)
    return shared


def _verified(pairs: DataFrame, texts: DataFrame, as_sets, percent: int, key_type: str, stages: Stages) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar enough.

    Each ``b`` goes to one tree, that of its first ``a``; large groups are dealt out
    by the hash of ``b``.  Trees get whole texts, which are smaller than their sets;
    ``as_sets`` turns those of one tree into sets.
    """
    pairs = stages.store(pairs, "similar_pairs")
    firsts = pairs.groupBy("b").agg(F.min("a").alias("group"), F.first("b_n").alias("size"))
    sizes = firsts.groupBy("group").agg(F.sum("size").alias("size"))
    trees = math.ceil((sizes.agg(F.sum("size")).first()[0] or 0) / TREE_SHINGLES) or 1
    slices = F.pmod(F.xxhash64("b"), F.ceil(F.col("size") / TREE_SHINGLES))
    tree = F.pmod(F.xxhash64("group", slices), F.lit(trees)).cast("int")
    placed = firsts.select("b", "group").join(sizes, "group").select("b", tree.alias("tree"))
    dealt = stages.store(pairs.join(placed, "b").select("tree", "a", "b"), "similar_pairs")
    stages.remove(pairs)
    needed = dealt.select(F.col("tree").alias("of"), F.col("a").alias("key")).union(dealt.select("tree", "b")).distinct()
    # The keys grow with the corpus, so they are never broadcast.
    sent = needed.hint("merge").join(texts, "key").select("of", "key", "text")

    def links(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(asked):
            return pd.DataFrame({"a": [], "b": []})
        keys = pd.Index(stored["key"])
        tree = PrefixTree(as_sets(stored["text"]))
        a, b = keys.get_indexer(asked["a"]), keys.get_indexer(asked["b"])
        order = np.argsort(a, kind="stable")
        a, b = a[order], b[order]
        starts = np.flatnonzero(np.diff(a, prepend=-1))
        found = [(a[start], k) for start, others in zip(starts, np.split(b, starts[1:]), strict=True) for k in tree.similar(int(a[start]), others, percent)]
        found = np.array(found, np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": keys[found[:, 0]], "b": keys[found[:, 1]]})

    found = sent.groupBy("of").cogroup(dealt.groupBy("tree")).applyInPandas(links, f"a {key_type}, b {key_type}")
    found = stages.store(found, "similar_links")
    stages.remove(dealt)
    return found


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85) -> DataFrame:
    """The group of near duplicates that each text belongs to.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest key that
    links of at least ``percent`` per cent similarity reach (itself, if none).
    Keys must be unique; repeated rows are linked with each other.
    """
    small_batches(docs.sparkSession)
    with Stages(docs.sparkSession) as stages:
        return _groups(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), size, percent, stages).withColumnRenamed("key", key)


def _groups(texts: DataFrame, size: int, percent: int, stages: Stages) -> DataFrame:
    key_type = texts.schema["key"].dataType.simpleString()
    common = common_shingles(texts, size)

    def rarest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = _dense(common)
        for frame in frames:
            rows = []
            for k, value in zip(frame["key"], frame["text"], strict=True):
                s = shingle_set(value, size)
                n = len(s)
                marks = mixed(s ^ np.uint64(0x5851F42D4C957F2D)).view(np.int64), mixed(s + np.uint64(0x14057B7EF767814F)).view(np.int64)
                needed = -(-n * percent // 100)
                rare = _ordered(s, counts)[: n - needed + SHARED] if n else s
                rows.append((k, n, int(marks[0].sum()), int(marks[1].sum()), _bitmap(s), rare.view(np.int64)))
            yield pd.DataFrame(rows, columns=["key", "n", "m1", "m2", "bitmap", "rare"])

    schema = f"key {key_type}, n int, m1 bigint, m2 bigint, bitmap array<bigint>, rare array<bigint>"
    described = stages.store(texts.mapInPandas(rarest, schema), "similar_sets")
    same = ["n", "m1", "m2"]
    classes = stages.store(described.where("n > 0").groupBy(*same).agg(F.min("key").alias("node")), "similar_classes")
    members = stages.store(described.select("key", *same), "similar_members")
    every = stages.store(described.join(classes.select("node"), F.col("key") == F.col("node"), "left_semi").select("key", "n", "bitmap", "rare"), "similar_nodes")
    stages.remove(described)

    rare = _shared_shingles(every, stages)
    contested = rare.groupBy("key", "n").agg(F.count("*").alias("shared")).where(F.col("shared") >= _least_shared(F.col("n"), percent))
    nodes = stages.store(every.select("key", "n", "bitmap").join(contested.select("key").hint("merge"), "key", "left_semi"), "similar_nodes")
    stages.remove(every)
    # Only these texts are ever compared.  They are shuffled once here, not for each comparison.
    # Looking them up among the keys of a partition saves sorting the texts.
    texts = stages.store_by(texts.join(nodes.select("key").hint("shuffle_hash"), "key", "left_semi"), "key", "similar_texts")

    rare = rare.join(nodes.select("key").hint("merge"), "key")
    leaders = rare.select(F.col("leader.key").alias("a"), F.col("leader.n").alias("na"), F.col("key").alias("b"), F.col("n").alias("nb"))
    sizes = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
    leaders = _pairs_sharing(leaders.where((F.col("a") != F.col("b")) & sizes), _least_shared(F.greatest("na", "nb"), percent))

    def commonest_first(values: pd.Series) -> list[np.ndarray]:
        counts = _dense(common)
        return [_ordered(shingle_set(t, size), counts)[::-1] for t in values]

    links = _verified(_not_too_different(leaders, nodes, percent), texts, commonest_first, percent, key_type, stages)
    found = connected_components(links)

    # Pairs that share a shingle and aren't in one component yet have a row
    # outside the shingle's largest component.
    # If a shingle is the rarest that two sets share, each lacks all that come before it,
    # and those between it and the next ones that they can share.
    onward = Window.partitionBy("key").orderBy("place")
    lacks = F.when(_least_shared(F.col("n"), percent) == SHARED, F.lead("place", SHARED - 1).over(onward) - (SHARED - 1)).otherwise(F.col("place"))
    grouped = rare.withColumn("lacks", lacks).where("lacks is not null").drop("leader", "place")
    # A set that is no larger than the other may lack fewer.
    grouped = grouped.withColumn("first", F.col("n") - F.col("lacks") >= F.ceil(2 * percent * F.col("n") / (100 + percent)))
    grouped = grouped.join(found, F.col("key") == F.col("node"), "left").withColumn("component", F.coalesce("component", "key")).drop("node")
    grouped = stages.store(grouped, "similar_open")
    by_component = grouped.groupBy("shingle", "component").agg(F.count("*").alias("rows"))
    largest = by_component.groupBy("shingle").agg(F.max(F.struct("rows", "component")).alias("largest"), F.count("*").alias("components")).where("components > 1")
    still_open = grouped.join(largest.select("shingle", F.col("largest.component").alias("main")), "shingle")
    still_open = stages.store(still_open.withColumn("outside", F.col("component") != F.col("main")).drop("main"), "similar_open")
    stages.remove(grouped)
    # Texts that only share a passage are told apart by a short bitmap before they become pairs.
    still_open = still_open.join(nodes.select("key", _half(F.col("bitmap")).alias("bits")), "key")
    smaller, larger = still_open.where("first").alias("x"), still_open.alias("y")
    needed = percent * (F.col("x.n") + F.col("y.n"))
    fits = (
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.component") != F.col("y.component"))
        & (F.struct("x.n", "x.key") < F.struct("y.n", "y.key"))
        & ((F.col("x.n") - F.col("x.lacks")) * (100 + percent) >= needed)
        & ((F.col("y.n") - F.col("y.lacks")) * (100 + percent) >= needed)
        & (F.col("x.n") * 100 >= F.col("y.n") * percent)
        & (_bits_apart(F.col("x.bits"), F.col("y.bits")) * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent))
    )
    crossing = smaller.where("outside").join(larger, fits).union(smaller.where("not outside").join(larger.where("outside"), fits))
    crossing = crossing.select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct()
    more = _verified(_not_too_different(crossing, nodes, percent), texts, commonest_first, percent, key_type, stages)
    components = found if more.isEmpty() else connected_components(links.union(more))

    named = classes.join(components, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    out = members.join(named, same, "left").select("key", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
    return stages.keep(stages.store(out, "similar_groups"))
