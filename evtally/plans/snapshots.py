"""Comparing and merging registration snapshots by vehicle id.

Both snapshots are typed and reduced to distinct rows first (copies
collapse in each task's partial aggregation).  Comparisons join whole rows
on all 17 columns with NULL-safe equality, which Spark runs as a hash join
on the full row, so even an id with very many versions spreads over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evtally.plans.breakdowns import distinct_rows
from evtally.plans.typed_sql import TYPED_REGISTRATIONS_SQL, typed_sql
from evtally.schema import TYPED_COLUMNS

ID = "dol_vehicle_id"


def snapshot_diff(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Per vehicle id of the later snapshot: 'new' (absent before),
    'unchanged' (same set of distinct rows) or 'changed'.  For changed ids
    with exactly one row on each side, the names of the differing columns
    in table order.

    One full outer join of the two sets of distinct rows on all 17 columns
    (NULL equal to NULL) pairs every row with its equal; one aggregate per
    id then counts each side's rows and the unpaired ones.  Both steps
    spread by whole rows or aggregate partially, so an id with very many
    versions does not land on one task.
    """
    a = distinct_rows(earlier).select(*[F.col(c).alias(f"a_{c}") for c in TYPED_COLUMNS], F.lit(True).alias("_a"))
    b = distinct_rows(later).select(*[F.col(c).alias(f"b_{c}") for c in TYPED_COLUMNS], F.lit(True).alias("_b"))
    cond = [F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")) for c in TYPED_COLUMNS]
    paired = a.join(b, cond, "full_outer")
    only_a = F.col("_a").isNotNull() & F.col("_b").isNull()
    only_b = F.col("_b").isNotNull() & F.col("_a").isNull()
    a_row = F.struct(*[F.col(f"a_{c}").alias(c) for c in TYPED_COLUMNS])
    b_row = F.struct(*[F.col(f"b_{c}").alias(c) for c in TYPED_COLUMNS])
    per_id = paired.groupBy(F.coalesce(F.col(f"a_{ID}"), F.col(f"b_{ID}")).alias(ID)).agg(
        F.count("_a").alias("a_n"),
        F.count("_b").alias("b_n"),
        F.count(F.when(only_a | only_b, 1)).alias("unpaired"),
        F.first(F.when(only_a, a_row), ignorenulls=True).alias("_ra"),
        F.first(F.when(only_b, b_row), ignorenulls=True).alias("_rb"),
    )
    listed = per_id.where(F.col("b_n") > 0)
    status = (
        F.when(F.col("a_n") == 0, F.lit("new"))
        .when(F.col("unpaired") == 0, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    names = F.array(*[F.when(~F.col(f"_ra.{c}").eqNullSafe(F.col(f"_rb.{c}")), F.lit(c)) for c in TYPED_COLUMNS])
    single = (F.col("a_n") == 1) & (F.col("b_n") == 1) & (F.col("unpaired") > 0)
    changed_columns = F.when(single, F.filter(names, lambda n: n.isNotNull()))
    return listed.select(ID, status.alias("status"), changed_columns.alias("changed_columns"))


def _typed_later_sql() -> str:
    return typed_sql("registration_updates")


_NAMES = ", ".join(
    f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in TYPED_COLUMNS
)

SNAPSHOT_DIFF_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM ({TYPED_REGISTRATIONS_SQL})),
b AS (SELECT DISTINCT * FROM ({_typed_later_sql()})),
an AS (SELECT {ID}, COUNT(*) AS a_n FROM a GROUP BY {ID}),
bn AS (SELECT {ID}, COUNT(*) AS b_n FROM b GROUP BY {ID}),
diff AS (
  SELECT {ID} FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
  UNION SELECT {ID} FROM (SELECT * FROM a EXCEPT SELECT * FROM b)),
st AS (
  SELECT bn.{ID}, CASE WHEN an.a_n IS NULL THEN 'new'
    WHEN bn.{ID} IN (SELECT {ID} FROM diff) THEN 'changed' ELSE 'unchanged' END AS status,
    a_n, b_n FROM bn LEFT JOIN an USING ({ID})),
pairs AS (
  SELECT a.{ID}, list_filter([{_NAMES}], lambda x: x IS NOT NULL) AS changed_columns
  FROM a JOIN b ON a.{ID} = b.{ID}
  WHERE a.{ID} IN (SELECT {ID} FROM st WHERE status = 'changed' AND a_n = 1 AND b_n = 1))
SELECT st.{ID}, st.status, pairs.changed_columns FROM st LEFT JOIN pairs USING ({ID})
"""


def merge_by_id(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """The stored table after merging ``updates`` by vehicle id: every id in
    the updates keeps exactly its distinct rows from the updates; other ids
    keep their distinct stored rows; rows with a NULL id stay from both.
    Applying the same updates again gives the same table."""
    a, b = distinct_rows(stored), distinct_rows(updates)
    has_id = F.col(ID).isNotNull()
    b_ids = b.where(has_id).select(ID).distinct()
    kept = a.where(has_id).join(b_ids, ID, "left_anti")
    # Only rows without an id can occur on both sides; only they need a
    # second deduplication, not the whole table.
    no_id = a.where(~has_id).unionByName(b.where(~has_id)).distinct()
    return kept.unionByName(b.where(has_id)).unionByName(no_id)


UPSERT_SNAPSHOT_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM ({TYPED_REGISTRATIONS_SQL})),
b AS (SELECT DISTINCT * FROM ({_typed_later_sql()}))
SELECT * FROM a WHERE {ID} IS NULL OR {ID} NOT IN (SELECT {ID} FROM b WHERE {ID} IS NOT NULL)
UNION
SELECT * FROM b
"""
