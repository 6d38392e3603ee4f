"""The typed registration table as DuckDB SQL over the raw table.

Queries in this package that have an exact answer carry a DuckDB statement
beside their Spark plan; tests run both over the same raw Parquet and
compare.  Each statement starts from this conversion, which states the load
rules in SQL: empty text is NULL, integer text may carry a zero fraction,
and the location is the first lenient ``POINT (a b)`` with x = a, y = b.
"""

# The lenient point grammar as a DuckDB pattern literal.
LENIENT_POINT_SQL = r"'POINT \(([-.0-9]+) ([-.0-9]+)\)'"


def _int(col: str, sql_type: str) -> str:
    return f"CAST(CAST(nullif({col}, '') AS DECIMAL(38, 6)) AS {sql_type}) AS {col}"


def lenient_coordinate_sql(i: int) -> str:
    """The i-th number (1 or 2) of the lenient point, NULL when invalid."""
    return f"TRY_CAST(regexp_extract(vehicle_location, {LENIENT_POINT_SQL}, {i}) AS DOUBLE)"



def typed_sql(table: str = "registrations", swap_axes: bool = False) -> str:
    """The 17 typed columns of a raw table, as the bulk load (or, with
    ``swap_axes``, the staged load) types them."""
    first, second = (lenient_coordinate_sql(2), lenient_coordinate_sql(1)) if swap_axes else (lenient_coordinate_sql(1), lenient_coordinate_sql(2))
    return f"""
SELECT
  nullif(vin_prefix, '') AS vin_prefix,
  nullif(county, '') AS county,
  nullif(city, '') AS city,
  nullif(state, '') AS state,
  nullif(postal_code, '') AS postal_code,
  {_int("model_year", "SMALLINT")},
  nullif(make, '') AS make,
  nullif(model, '') AS model,
  nullif(ev_type, '') AS ev_type,
  nullif(cafv_eligibility, '') AS cafv_eligibility,
  {_int("electric_range", "SMALLINT")},
  {_int("base_msrp", "BIGINT")},
  {_int("legislative_district", "SMALLINT")},
  {_int("dol_vehicle_id", "BIGINT")},
  CASE WHEN {lenient_coordinate_sql(1)} IS NOT NULL AND {lenient_coordinate_sql(2)} IS NOT NULL
       THEN struct_pack(x := {first}, y := {second}) END AS vehicle_location,
  nullif(electric_utility, '') AS electric_utility,
  {_int("census_tract_2020", "BIGINT")}
FROM {table}
"""


# The 17 typed columns, as loaded by the bulk path, from the raw table.
TYPED_REGISTRATIONS_SQL = typed_sql()


def over_typed(body: str) -> str:
    """A statement with the typed registrations available as ``typed``."""
    return f"WITH typed AS ({TYPED_REGISTRATIONS_SQL})\n{body}"
