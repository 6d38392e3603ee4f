"""Conversion of raw registration rows to the typed schema.

One ``select`` does the whole conversion, so the scan, the casts and the
write that follows run in one stage with no shuffle.  Column pruning still
applies: a report that reads only ``city`` never evaluates the casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evtally.functions.casts import empty_to_null, fail_unless_converted, integer_value
from evtally.functions.points import parse_point, strict_ok
from evtally.schema import LOCATION_COLUMN, RAW_COLUMNS, TYPED_SCHEMA


def to_typed(
    raw: DataFrame,
    grammar: str = "lenient",
    swap_axes: bool = False,
    fail_on_invalid: bool = True,
    keep: tuple[str, ...] = (),
    check: str = "column",
) -> DataFrame:
    """Typed registrations from the 17 raw text columns.

    - Empty text becomes NULL in every column; other text is kept exactly.
    - Integer columns take integer text or text with a zero fraction.  With
      ``fail_on_invalid`` any other non-empty value raises an error naming
      the column and value; otherwise it becomes NULL.
    - The location follows ``grammar`` ('lenient' or 'strict').  Under the
      strict grammar with ``fail_on_invalid`` a rejected location fails the
      job.  ``swap_axes`` stores the second number as ``x``.
    - ``keep`` names extra input columns passed through after the 17.
    - ``check`` says where a failing value raises: 'column' raises only
      when the failing column is used (reports keep column pruning), 'row'
      checks every column of every row in one place (loads, which write
      every column anyway; this is also the cheaper code).
    """
    # First projection: each converted value once, next to its text.
    converted = [F.col(c) for c in RAW_COLUMNS]
    for field in TYPED_SCHEMA.fields:
        src = F.col(field.name)
        if field.name == LOCATION_COLUMN:
            converted.append(parse_point(src, grammar, swap_axes).alias("_v_" + field.name))
            if grammar == "strict" and fail_on_invalid:
                converted.append(strict_ok(src).alias("_ok_" + field.name))
        elif not isinstance(field.dataType, T.StringType):
            converted.append(integer_value(src, field.dataType).alias("_v_" + field.name))
    extra = [F.col(c) for c in keep]
    stage = raw.select(*converted, *extra)

    if fail_on_invalid and check == "row":
        return _checked_rows(stage, grammar, keep)

    # Second projection: the typed columns, failing on invalid text.
    cols = []
    for field in TYPED_SCHEMA.fields:
        src, value = F.col(field.name), F.col("_v_" + field.name)
        if field.name == LOCATION_COLUMN:
            if grammar == "strict" and fail_on_invalid:
                message = F.concat(
                    F.lit("vehicle_location: malformed point '"), src,
                    F.lit("' in row "), F.coalesce(F.col("dol_vehicle_id"), F.lit("?")),
                )
                ok = F.coalesce(F.col("_ok_" + field.name), F.lit(True))
                expr = F.when(~ok, F.raise_error(message)).otherwise(value)
            else:
                expr = value
        elif isinstance(field.dataType, T.StringType):
            expr = empty_to_null(src)
        elif fail_on_invalid:
            expr = fail_unless_converted(src, value, field.name, f"a {field.dataType.simpleString()} integer")
        else:
            expr = value
        cols.append(expr.cast(field.dataType).alias(field.name))
    return stage.select(*cols, *[F.col(c) for c in keep])


def _checked_rows(stage: DataFrame, grammar: str, keep: tuple[str, ...]) -> DataFrame:
    """Typed rows with one row-level check that raises on the first invalid
    value, naming the column, the value and the row's vehicle id."""
    failures = []
    for field in TYPED_SCHEMA.fields:
        src, value = F.col(field.name), F.col("_v_" + field.name)
        if field.name == LOCATION_COLUMN:
            if grammar != "strict":
                continue
            bad = ~F.coalesce(F.col("_ok_" + field.name), F.lit(True))
            label = "vehicle_location: malformed point"
        elif isinstance(field.dataType, T.StringType):
            continue
        else:
            bad = (src != F.lit("")) & value.isNull()
            label = f"column {field.name}: not a {field.dataType.simpleString()} integer"
        failures.append(F.when(bad, F.concat(F.lit(label + ": '"), src, F.lit("'"))))
    problem = F.coalesce(*failures)
    message = F.concat(problem, F.lit(" in row "), F.coalesce(F.col("dol_vehicle_id"), F.lit("?")))
    checked = stage.where(F.when(problem.isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))
    cols = []
    for field in TYPED_SCHEMA.fields:
        if isinstance(field.dataType, T.StringType):
            expr = empty_to_null(F.col(field.name))
        else:
            expr = F.col("_v_" + field.name)
        cols.append(expr.cast(field.dataType).alias(field.name))
    return checked.select(*cols, *[F.col(c) for c in keep])
