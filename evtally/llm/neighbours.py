"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash table cuts space into cells by the rounded positions of a vector on some
random lines.  A near neighbour often lies in a cell next to the query's own, so
several cells are visited, in the order of the estimated probability that a
neighbour lies there, until these add up to a target.  The vectors found in any
table are compared with the query exactly.

The index is a set of blocks, each with its own tables over an equal share of
the vectors; every query visits every block and its nearest are merged.  Blocks
are cut by a hash of the key, so dense regions of space don't fill one task.  Of
equal vectors only as many as a result can hold are indexed, those with the
smallest keys.

Defined cases: null vectors, those that are zero or have null or non-finite
components, and those of another length than most take no part.  Equal
similarities are ranked by key.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evtally.sources.storage import materialize


def usable_vector(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _normal_share(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The probability of a standard normal number between two others."""
    erf = np.vectorize(math.erf, otypes=[float])
    return (erf(high / math.sqrt(2)) - erf(low / math.sqrt(2))) / 2


class HashTables:
    """Tables over one block of unit vectors.

    ``reach`` is the distance between unit vectors within which neighbours are
    expected, ``found`` the probability with which one at that distance is.
    """

    def __init__(self, unit: np.ndarray, tables: int, lines: int, width: float, reach: float, found: float, seed: int):
        random = np.random.default_rng(seed)
        self.width, self.reach, self.lines = width, reach, lines
        self.share = 1 - (1 - found) ** (1 / tables)
        self.steps = np.array(list(itertools.product((-1, 0, 1), repeat=lines)))
        self.tables = []
        for _ in range(tables):
            directions = random.normal(size=(unit.shape[1], lines))
            shift = random.uniform(0, width, lines)
            cells = np.floor((unit @ directions + shift) / width).astype(np.int64)
            names, cell = np.unique(self._name(cells), return_inverse=True)
            self.tables.append((directions, shift, names, cell.ravel()))

    def _name(self, cells: np.ndarray) -> np.ndarray:
        """One number for each cell: its coordinates, 10 bits each."""
        return ((cells & 1023) << (10 * np.arange(self.lines))).sum(axis=-1)

    def candidates(self, queries: np.ndarray) -> np.ndarray:
        """For each query and indexed vector, whether some table finds it."""
        out = np.zeros((len(queries), len(self.tables[0][3])), bool)
        for directions, shift, names, cell in self.tables:
            place = (queries @ directions + shift) / self.width
            own = np.floor(place)
            inside = (place - own) * self.width
            # Probability of each step on each line: a neighbour's offset is normal with deviation ``reach``.
            edges = np.stack([-self.width - inside, -inside, self.width - inside, 2 * self.width - inside], axis=-1) / self.reach
            line = _normal_share(edges[..., :-1], edges[..., 1:])
            success = np.ones((len(queries), len(self.steps)))
            for k in range(self.lines):
                success *= line[:, k, self.steps[:, k] + 1]
            order = np.argsort(-success, axis=1, kind="stable")
            total = np.cumsum(np.take_along_axis(success, order, axis=1), axis=1)
            for q in range(len(queries)):
                visited = order[q, : int(np.searchsorted(total[q], self.share)) + 1]
                wanted = self._name(own[q].astype(np.int64) + self.steps[visited])
                at = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
                hit = np.zeros(len(names), bool)
                hit[at[names[at] == wanted]] = True
                out[q] |= hit[cell]
        return out


def nearest(index: tuple[np.ndarray, np.ndarray], queries: tuple[np.ndarray, np.ndarray], k: int, **settings) -> pd.DataFrame:
    """The ``k`` nearest candidates in one block, for each query."""
    keys, vectors = index
    size = np.linalg.norm(vectors, axis=1)
    unit = vectors / size[:, None]
    tables = HashTables(unit, **settings)
    rows = []
    for start in range(0, len(queries[0]), 200):
        wanted, asked = queries[0][start : start + 200], queries[1][start : start + 200]
        asked_size = np.linalg.norm(asked, axis=1)
        found = tables.candidates(asked / asked_size[:, None])
        for q, key in enumerate(wanted):
            at = np.flatnonzero(found[q] & (keys != key))
            if len(at) < k:  # too few cells were filled: every vector is a candidate
                at = np.flatnonzero(keys != key)
            rough = unit[at] @ (asked[q] / asked_size[q])
            if len(at) > k:
                near = rough >= np.partition(rough, -k)[-k] - 1e-9
                at = at[near]
            # Products are summed in one order for all rows, so equal vectors score the same.
            score = (vectors[at] * asked[q]).sum(axis=1) / (size[at] * asked_size[q])
            best = np.lexsort((keys[at], -score))[:k]
            rows += [(key, keys[at[b]], score[b]) for b in best]
    return pd.DataFrame(rows, columns=["query", "neighbour", "score"])


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    tables: int = 12,
    lines: int = 6,
    width: float = 1.5,
    reach: float = 1.13,
    found: float = 0.98,
    seed: int = 11,
    block_vectors: int = 20000,
    block_queries: int = 5000,
) -> DataFrame:
    """The ``k`` vectors with the largest cosine found for each query.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``, the cosine
    in double precision.  A query isn't its own neighbour.
    """
    key_type = vectors.schema[key].dataType.simpleString()

    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).where(usable_vector(F.col("vector")))

    first = F.row_number().over(Window.partitionBy("vector").orderBy("key"))
    index = materialize(usable(vectors).withColumn("copy", first).where(F.col("copy") <= k + 1).drop("copy"), "neighbour_index")
    asked = materialize(usable(queries), "neighbour_queries")
    length = index.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = length["n"] if length else 0
    blocks = max(1, math.ceil(index.count() / block_vectors))
    parts = max(1, math.ceil(asked.count() / block_queries))

    def placed(rows: DataFrame, own: int, others: int, names: tuple[str, str]) -> DataFrame:
        rows = rows.where(F.size("vector") == length).withColumn(names[0], F.pmod(F.xxhash64("key"), F.lit(own)).cast("int"))
        return rows.withColumn(names[1], F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    settings = {"tables": tables, "lines": lines, "width": width, "reach": reach, "found": found, "seed": seed}

    def search(indexed: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(indexed) or not len(wanted):
            return pd.DataFrame({"query": [], "neighbour": [], "score": []})
        return nearest(*[(x["key"].to_numpy(), np.stack(x["vector"].to_numpy())) for x in (indexed, wanted)], k, **settings)

    near = (
        placed(index, blocks, parts, ("block", "part"))
        .groupBy("block", "part")
        .cogroup(placed(asked, parts, blocks, ("part", "block")).groupBy("block", "part"))
        .applyInPandas(search, f"query {key_type}, neighbour {key_type}, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "neighbour"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", F.col("neighbour").alias(key), "score")
