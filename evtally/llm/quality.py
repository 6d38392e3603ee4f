"""Quality rules: base limits on words, then robust multivariate outliers.

Every text is described by a few transformed statistics.  For the texts of one
language and source, the minimum-covariance-determinant estimate finds the
centre and covariance of the densest half of them, undisturbed by junk: start
from medians, then repeatedly keep the half with the smallest Mahalanobis
distances and estimate again.  Texts far from the centre by that measure are
rejected.  All of it is DataFrame expressions and aggregates.

Defined cases: null and empty texts have no words and fail the base limits.
Null languages and sources are groups like any other.  Groups with fewer than
``least_rows`` texts are judged with the other small groups of their language,
and if those are too few, with all such texts.  Where these are too few as well,
they join the largest group of their language, or else of the corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evtally.sources.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Median and 99.99% point of the chi-squared distribution, by degrees of freedom.
CHI_SQUARED = {2: (1.386, 18.42), 3: (2.366, 21.11), 4: (3.357, 23.51), 5: (4.351, 25.74)}


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a run of three found twice or more.

    Runs are sorted by a 64-bit hash, so that equal ones stand side by side.
    """

    def count(w: Column) -> Column:
        def covered(runs: Column) -> Column:
            def paired(run: Column, k: Column) -> Column:
                same = [F.coalesce(run["name"] == F.get(runs, at)["name"], F.lit(False)) for at in (k + 1, k - 1)]
                return same[0] | same[1]

            starts = F.transform(F.filter(runs, paired), lambda run: run["place"])
            return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda s: F.array(s, s + 1, s + 2)))))

        def named(word: Column, k: Column) -> Column:
            return F.struct(F.xxhash64(word, F.get(w, k + 1), F.get(w, k + 2)).alias("name"), k.alias("place"))

        runs = F.transform(F.slice(w, F.lit(1), F.size(w) - 2), named)
        return F.when(F.size(w) < 4, F.lit(0)).otherwise(_let(F.sort_array(runs), covered))

    return _let(words, count)


def text_statistics(text: Column) -> Column:
    """A struct of the counts that the rules use, over the whole text."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    return _let(F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), counts)


def _features() -> list[Column]:
    """The statistics as numbers of like scale for clean texts of any length."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n),
        F.log1p(10 * F.col("n_symbols") / n),
        F.log1p(10 * F.col("n_repeat_words") / n),
    ]


#: Least standard deviation of each feature: smaller differences are no fault.
LEAST_SPREAD = (0.08, 0.12, 0.5)


def _distance(p: int) -> Column:
    """The squared Mahalanobis distance of x0.. from m0.. under the covariance
    c00, c10, c11.., by Cholesky factors written out as expressions."""
    low: dict[tuple[int, int], Column] = {}
    y: list[Column] = []
    for i in range(p):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - reduce(lambda a, k, i=i, j=j: a + low[i, k] * low[j, k], range(j), F.lit(0.0))
            low[i, j] = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / low[j, j]
        gap = F.col(f"x{i}") - F.col(f"m{i}")
        y.append((gap - reduce(lambda a, k, i=i: a + low[i, k] * y[k], range(i), F.lit(0.0))) / low[i, i])
    return reduce(lambda a, b: a + b * b, y, F.lit(0.0))


def _estimates(p: int) -> list[Column]:
    """Means and covariances, with the least spread added to the variances."""
    out = [F.avg(f"x{i}").alias(f"m{i}") for i in range(p)]
    for i in range(p):
        for j in range(i + 1):
            c = F.covar_pop(f"x{i}", f"x{j}")
            out.append((c + LEAST_SPREAD[i] ** 2 if i == j else c).alias(f"c{i}{j}"))
    return out


def robust_distances(rows: DataFrame, p: int, steps: int = 4) -> DataFrame:
    """``rows`` (``group``, ``x0``..) with ``distance``: squared, and scaled so
    that each group's median is that of a normal distribution."""
    half = [F.percentile_approx(f"x{i}", 0.5, 10000).alias(f"m{i}") for i in range(p)]
    centres = materialize(rows.groupBy("group").agg(*half), "robust_start")
    start = [F.percentile_approx(F.abs(F.col(f"x{i}") - F.col(f"m{i}")), 0.5, 10000) for i in range(p)]
    spread = [
        (F.pow(1.4826 * start[i], 2) + LEAST_SPREAD[i] ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in range(p) for j in range(i + 1)
    ]
    keep = [F.first(f"m{i}").alias(f"m{i}") for i in range(p)]
    fitted = materialize(rows.join(centres, "group").groupBy("group").agg(*keep, *spread), "robust_start")
    for step in range(steps + 1):
        measured = rows.join(fitted, "group").withColumn("distance", _distance(p))
        halves = materialize(measured.groupBy("group").agg(F.percentile_approx("distance", 0.5, 10000).alias("median")), "robust_half")
        if step < steps:
            inner = measured.join(halves, "group").where(F.col("distance") <= F.col("median"))
            fitted = materialize(inner.groupBy("group").agg(*_estimates(p)), "robust_fit")
    scale = F.greatest(F.col("median") / CHI_SQUARED[p][0], F.lit(1.0))
    return measured.join(halves, "group").withColumn("distance", F.col("distance") / scale).select(*rows.columns, "distance")


def judge_quality(
    docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", source: str = "source", least_rows: int = 40
) -> DataFrame:
    """The statistics and verdict of every document.

    Returns ``key``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``distance`` (null if
    not judged) and ``kept``.
    """
    counted = docs.select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(source).alias("source"), text_statistics(F.col(text)).alias("s"))
    counted = counted.select("key", "language", "source", "s.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = materialize(counted.withColumn("base_failed", failed), "text_statistics")
    features = _features()
    # Groups by language and source; small ones together, by language or over all.
    sizes = stats.where(~F.col("base_failed")).groupBy("language", "source").agg(F.count("*").alias("n"))
    small = F.col("n") < least_rows
    in_language = F.sum(F.when(small, F.col("n"))).over(Window.partitionBy("language"))
    named = F.when(~small, F.to_json(F.struct("language", "source"))).when(in_language >= least_rows, F.to_json(F.struct("language")))
    groups = sizes.select(F.col("language").alias("l"), F.col("source").alias("s"), "n", F.coalesce(named, F.lit("")).alias("group"))
    groups = groups.withColumn("group_rows", F.sum("n").over(Window.partitionBy("group")))
    groups = materialize(groups, "quality_groups")
    enough = F.col("group_rows") >= least_rows
    largest = F.max_by("group", F.struct("group_rows", "group"))
    of_language = groups.where(enough).groupBy(F.col("l").alias("of")).agg(largest.alias("largest"))
    of_corpus = groups.where(enough).agg(largest).first()[0] or ""
    chosen = F.when(enough, F.col("group")).otherwise(F.coalesce("largest", F.lit(of_corpus)))
    groups = groups.join(of_language, F.col("l").eqNullSafe(F.col("of")), "left").select("l", "s", chosen.alias("group"))
    same = F.col("language").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))
    described = stats.join(groups, same, "left").drop("l", "s")
    described = materialize(described.select("*", *[x.alias(f"x{i}") for i, x in enumerate(features)]), "quality_features")
    judged = F.col("group").isNotNull() & ~F.col("base_failed")
    shown = ["key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    measured = robust_distances(described.where(judged), len(features)).select(*shown, "distance")
    rest = described.where(~judged).select(*shown, F.lit(None).cast("double").alias("distance"))
    far = F.coalesce(F.col("distance") > CHI_SQUARED[len(features)][1], F.lit(False))
    return measured.unionByName(rest).withColumn("kept", ~F.col("base_failed") & ~far).withColumnRenamed("key", key)
