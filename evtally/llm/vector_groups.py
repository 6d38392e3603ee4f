"""Group near-duplicate vectors by counting collisions of one-dimensional projections.

Every vector is projected on many random lines.  Two vectors collide on a line if
the second lies in a window centred on the first.  Near vectors collide on most
lines, others on few, so the number of collisions decides which pairs are
compared: as many as a pair at the threshold reaches with a chosen probability.

Windows are read from sorted projections.  Each of several tables sorts the
vectors by one line within cells that some other lines cut, so that a window
holds few vectors however many there are.  Cells with very many vectors are split
over several tasks.

Large groups of copies need no comparison of all their pairs.  A ball holds
vectors within half the threshold's angle of a centre: they are linked with each
other, whatever their number.  Balls and single vectors are compared by centre and
radius, and by their members only where these leave a link open.

Defined cases: null vectors, those that are zero or have null or non-finite
components, and those of another length than most are linked with nothing.
Repeated rows of a key are one vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evtally.llm.components import connected_components
from evtally.llm.neighbours import usable_vector
from evtally.llm.shingles import mixed
from evtally.sources.storage import Stages

#: Lines whose collisions are counted, half the width of their windows, and steps of one that a projection is rounded to.
LINES, WINDOW, STEPS = 64, 0.6, 16
#: Width of the cells on a line.
CELL = 2.0
#: Vectors in a cell from which a ball is tried, and tables of such cells.
CROWD, CROWD_TABLES = 32, 8
#: Vectors of one cell that a task sorts together.
CELL_VECTORS = 4000
#: Pairs whose collisions are counted at a time.
PAIRS = 200_000
#: Angles are certain to this.
CERTAIN = 1e-6


def _collide(distance: float) -> float:
    """Probability that two unit vectors at a distance collide on a line."""
    return 2 * NormalDist().cdf(WINDOW / distance) - 1


def _same_cell(distance: float) -> float:
    """Probability that they lie in one cell of a line."""
    x = CELL / distance
    return 1 - 2 * NormalDist().cdf(-x) - 2 / (math.sqrt(2 * math.pi) * x) * (1 - math.exp(-x * x / 2))


def needed_collisions(distance: float, recall: float) -> int:
    """The most collisions that two vectors at ``distance`` reach with probability ``recall``."""
    p, missed = _collide(distance), 0.0
    for k in range(LINES + 1):
        missed += math.comb(LINES, k) * p**k * (1 - p) ** (LINES - k)
        if missed > 1 - recall:
            return k
    return LINES


def _cells(unit: np.ndarray, tables: int, lines: int, seed: int) -> np.ndarray:
    """For each vector, a number for its cell in each table."""
    random = np.random.default_rng(seed)
    out = np.empty((len(unit), tables), np.uint64)
    for t in range(tables):
        place = np.floor((unit @ random.normal(size=(unit.shape[1], lines)) + random.uniform(0, CELL, lines)) / CELL)
        out[:, t] = np.uint64(t + 1)
        for k in range(lines):
            out[:, t] = mixed(out[:, t] * np.uint64(0x9E3779B97F4A7C15) + place[:, k].astype(np.int64).view(np.uint64))
    return out.view(np.int64)


def _unit(vectors: pd.Series) -> np.ndarray:
    v = np.stack(vectors.to_numpy()).astype(float)
    return v / np.linalg.norm(v, axis=1)[:, None]


def _dot(a: str | Column, b: str | Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _cosine(a: str, b: str) -> Column:
    return _dot(a, b) / (F.sqrt(_dot(a, a)) * F.sqrt(_dot(b, b)))


def _angle(a: str, b: str) -> Column:
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), _cosine(a, b))))


def _balls(vectors: DataFrame, count: int, limit: float, key_type: str, seed: int, stages: Stages) -> tuple[DataFrame, DataFrame]:
    """Balls around the centres of crowded cells.

    Returns their members (``key``, ``cell``, ``angle``), all within ``limit`` of the
    centre, and the balls (``cell``, ``node``, ``n``, ``radius``, ``centre``).
    """
    lines = math.ceil(math.log2(max(count, 2))) + 2

    def celled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"key": frame["key"], "cells": list(_cells(_unit(frame["vector"]), CROWD_TABLES, lines, seed))})

    cells = vectors.mapInPandas(celled, f"key {key_type}, cells array<bigint>").select("key", F.explode("cells").alias("cell"))
    cells = stages.store(cells, "vector_crowds")
    crowds = cells.groupBy("cell").agg(F.count("*").alias("crowd")).where(F.col("crowd") >= CROWD)
    crowded = stages.store(cells.join(crowds, "cell").join(vectors, "key"), "vector_crowds")
    stages.remove(cells)
    unit = crowded.withColumn("length", F.sqrt(_dot("vector", "vector")))
    unit = unit.withColumn("unit", F.transform("vector", lambda x: x / F.col("length")))
    centres = unit.groupBy("cell").agg(Summarizer.mean(array_to_vector("unit")).alias("centre"))
    centres = stages.store(centres.select("cell", vector_to_array("centre").alias("centre")).where(usable_vector(F.col("centre"))), "vector_centres")
    near = crowded.join(centres, "cell").withColumn("angle", _angle("vector", "centre")).where(F.col("angle") <= limit)
    best = near.groupBy("key").agg(F.max(F.struct("crowd", "cell", "angle")).alias("best"))
    members = stages.store(best.select("key", F.col("best.cell").alias("cell"), F.col("best.angle").alias("angle")), "vector_members")
    balls = members.groupBy("cell").agg(F.min("key").alias("node"), F.count("*").alias("n"), F.max("angle").alias("radius")).join(centres, "cell")
    balls = stages.store(balls, "vector_balls")
    stages.remove(crowded, centres)
    return members, balls


def _colliding(nodes: DataFrame, count: int, distance: float, recall: float, key_type: str, seed: int, stages: Stages) -> DataFrame:
    """Pairs (``a``, ``b``) of nodes that collide on as many lines as near vectors do."""
    far = math.sqrt(2)
    lines = max(1, round(math.log(max(count / 64, 2)) / -math.log(_same_cell(far))))
    tables = math.ceil(math.log(1 - recall) / math.log(1 - _same_cell(distance) ** lines * _collide(distance)))
    needed = needed_collisions(distance, 0.99)

    def projected(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                unit = _unit(frame["vector"])
                places = unit @ np.random.default_rng(seed).normal(size=(unit.shape[1], LINES))
                rounded = np.clip(np.rint(places * STEPS), -127, 127).astype(np.int8)
                yield pd.DataFrame({"key": frame["key"], "places": [r.tobytes() for r in rounded], "cells": list(_cells(unit, tables, lines, seed + 1))})

    rows = nodes.select(F.col("node").alias("key"), "vector").mapInPandas(projected, f"key {key_type}, places binary, cells array<bigint>")
    rows = stages.store(rows, "vector_projections")
    crowded = rows.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count("*").alias("vectors")).where(F.col("vectors") > CELL_VECTORS)
    rows = rows.select("key", "places", F.posexplode("cells").alias("line", "cell")).join(stages.store(crowded, "vector_cells"), "cell", "left")
    # A vector of a crowded cell has a part of its own and visits those after it.
    parts = F.ceil(F.coalesce("vectors", F.lit(1)) / CELL_VECTORS).cast("int")
    rows = rows.withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("key"), "parts").cast("int"))
    rows = rows.withColumn("part", F.explode(F.sequence("own", F.col("parts") - 1))).withColumn("visits", F.col("part") != F.col("own"))
    place = F.conv(F.hex(F.substring("places", F.col("line") % LINES + 1, F.lit(1))), 16, 10).cast("int")
    rows = rows.withColumn("place", (place + 128) % 256 - 128).select("cell", "part", "place", "key", "visits", "places")
    window = math.ceil(WINDOW * STEPS)

    def collided(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            done = 0 if held is None else len(held)
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            cell = frame["cell"].to_numpy() * 31 + frame["part"].to_numpy()
            start = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
            run = np.repeat(np.arange(len(start)), np.diff(np.r_[start, len(frame)]))
            order = run * 1024 + frame["place"].to_numpy() + 128
            first = np.searchsorted(order, np.maximum(order - window, run * 1024))  # of each row's window
            lines_of = np.frombuffer(b"".join(frame["places"]), np.int8).reshape(-1, LINES)
            visits, keys = frame["visits"].to_numpy(bool), frame["key"].to_numpy()
            later = np.arange(done, len(frame))
            total = np.cumsum(later - first[later])
            found = [np.zeros((0, 2), np.int64)]
            for some in np.split(later, np.searchsorted(total, np.arange(PAIRS, total[-1], PAIRS))) if len(later) else []:
                n = some - first[some]
                y = np.repeat(some, n)
                x = np.arange(n.sum()) + np.repeat(first[some] - (np.cumsum(n) - n), n)
                both = ~(visits[x] & visits[y])
                x, y = x[both], y[both]
                near = (np.abs(lines_of[x].astype(np.int16) - lines_of[y]) <= window).sum(axis=1) >= needed
                found.append(np.stack([x[near], y[near]], axis=1))
            pairs = np.concatenate(found)
            yield pd.DataFrame({"a": keys[pairs[:, 0]], "b": keys[pairs[:, 1]]})
            if len(frame):
                held = frame.iloc[first[-1] :]

    together = rows.repartition("cell", "part").sortWithinPartitions("cell", "part", "place")
    pairs = together.mapInPandas(collided, f"a {key_type}, b {key_type}")
    return stages.store(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "vector_pairs")


def vector_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9, recall: float = 0.98, seed: int = 5) -> DataFrame:
    """One row for each row of ``vectors``: ``key``, ``n_links``, the number of other
    vectors found with at least that ``cosine``, and ``component_id``, the smallest
    key that links reach (its own, if none).

    ``recall`` is the least share of links that the search should find; links above
    the threshold are found more often.
    """
    key_type = vectors.schema[key].dataType.simpleString()
    angle, distance = math.acos(cosine), math.sqrt(2 - 2 * cosine)
    with Stages(vectors.sparkSession) as stages:
        usable = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).where(usable_vector(F.col("vector")))
        usable = stages.store(usable.dropDuplicates(["key"]), "vectors")
        lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
        length, count = (lengths["length"], lengths["count"]) if lengths else (0, 0)
        usable = usable.where(F.size("vector") == length)
        members, balls = _balls(usable, count, angle / 2 - CERTAIN, key_type, seed, stages)

        single = usable.join(members, "key", "left_anti").select(F.col("key").alias("node"), F.lit(1).cast("long").alias("n"), F.lit(0.0).alias("radius"), "vector")
        nodes = stages.store(single.union(balls.select("node", "n", "radius", F.col("centre").alias("vector"))), "vector_nodes")
        pairs = _colliding(nodes, count, distance, recall, key_type, seed, stages)

        def side(name: str) -> DataFrame:
            return nodes.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("n", "radius", "vector")])

        compared = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("cosine", _cosine("a_vector", "b_vector"))
        between = F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), "cosine")))
        radii = F.col("a_radius") + F.col("b_radius")
        linked = F.when(radii == 0, F.col("cosine") >= cosine).when(between + radii <= angle - CERTAIN, True).when(between - radii > angle + CERTAIN, False)
        compared = compared.withColumn("linked", linked).where("linked is null or linked")
        compared = stages.store(compared.select("a", "b", "a_n", "b_n", "linked"), "vector_compared")

        # Links that centres and radii leave open are counted for each member.
        both = compared.select("a", "b", "linked", F.col("b_n").alias("n")).union(compared.select("b", "a", "linked", "a_n"))
        held = members.join(balls.select("cell", "node"), "cell").join(usable, "key").select("node", "key", "vector")
        held = held.union(usable.join(members, "key", "left_anti").select(F.col("key").alias("node"), "key", "vector"))
        asked = both.where("linked is null").join(held.withColumnRenamed("node", "a"), "a").join(side("b"), "b")
        asked = asked.withColumn("off", _angle("vector", "b_vector"))
        whole = F.when(F.col("off") + F.col("b_radius") <= angle - CERTAIN, True).when(F.col("off") - F.col("b_radius") > angle + CERTAIN, False)
        asked = stages.store(asked.select("a", "b", "key", "vector", "n", whole.alias("whole")).where("whole is null or whole"), "vector_open")
        others = held.select(F.col("node").alias("b"), F.col("vector").alias("other"))
        one_by_one = asked.where("whole is null").join(others, "b").where(_cosine("vector", "other") >= cosine).select("a", "b", "key", F.lit(1).cast("long").alias("n"))
        single_links = stages.store(asked.where("whole").select("a", "b", "key", "n").union(one_by_one).groupBy("a", "b", "key").agg(F.sum("n").alias("n")), "vector_links")

        links = compared.where("linked").select("a", "b").union(single_links.select("a", "b"))
        components = connected_components(links)
        of_node = both.where("linked").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("node_links"))
        of_key = single_links.groupBy("key").agg(F.sum("n").alias("key_links"))
        named = nodes.select("node", "n").join(of_node, "node", "left").join(components, "node", "left")
        out = vectors.select(F.col(key).alias("key")).join(members.join(balls.select("cell", "node"), "cell").select("key", "node"), "key", "left")
        out = out.withColumn("node", F.coalesce("node", "key")).join(named, "node", "left").join(of_key, "key", "left")
        count_links = reduce(lambda x, y: x + y, [F.coalesce(c, F.lit(0)) for c in (F.col("n") - 1, F.col("node_links"), F.col("key_links"))])
        out = out.select(F.col("key").alias(key), count_links.cast("long").alias("n_links"), F.coalesce("component", "node").alias("component_id"))
        return stages.keep(stages.store(out, "vector_groups"))
