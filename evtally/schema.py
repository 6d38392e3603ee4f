"""Column names and Spark types of the registration tables.

The raw snapshot has 17 text columns in the export's column order.  The
typed table keeps the order and names, and converts integers and the
location point.  The source header names (with spaces and brackets) map to
the snake-case names used everywhere in this package.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw export header -> column name, in the export's column order.
SOURCE_HEADER = {
    "VIN (1-10)": "vin_prefix",
    "County": "county",
    "City": "city",
    "State": "state",
    "Postal Code": "postal_code",
    "Model Year": "model_year",
    "Make": "make",
    "Model": "model",
    "Electric Vehicle Type": "ev_type",
    "Clean Alternative Fuel Vehicle (CAFV) Eligibility": "cafv_eligibility",
    "Electric Range": "electric_range",
    "Base MSRP": "base_msrp",
    "Legislative District": "legislative_district",
    "DOL Vehicle ID": "dol_vehicle_id",
    "Vehicle Location": "vehicle_location",
    "Electric Utility": "electric_utility",
    "2020 Census Tract": "census_tract_2020",
}

RAW_COLUMNS = list(SOURCE_HEADER.values())

POINT_TYPE = T.StructType(
    [T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]
)

# Declared type of each typed column.  VARCHAR(n) maps to string: lengths
# are not enforced, so long utility lists survive.
TYPED_SCHEMA = T.StructType(
    [
        T.StructField("vin_prefix", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("model_year", T.ShortType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("ev_type", T.StringType()),
        T.StructField("cafv_eligibility", T.StringType()),
        T.StructField("electric_range", T.ShortType()),
        T.StructField("base_msrp", T.LongType()),
        T.StructField("legislative_district", T.ShortType()),
        T.StructField("dol_vehicle_id", T.LongType()),
        T.StructField("vehicle_location", POINT_TYPE),
        T.StructField("electric_utility", T.StringType()),
        T.StructField("census_tract_2020", T.LongType()),
    ]
)

TYPED_COLUMNS = [f.name for f in TYPED_SCHEMA.fields]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

INTEGER_COLUMNS = [
    f.name
    for f in TYPED_SCHEMA.fields
    if isinstance(f.dataType, (T.ShortType, T.IntegerType, T.LongType))
]

LOCATION_COLUMN = "vehicle_location"

# The transaction feed, as delivered.
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("dol_vehicle_id", T.LongType()),
        T.StructField("vin_prefix", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("transaction_ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("legislative_district", T.ShortType()),
        T.StructField("location", POINT_TYPE),
        T.StructField("odometer", T.LongType()),
        T.StructField("sale_price", T.LongType()),
    ]
)

ACTIVITY_COLUMNS = [f.name for f in ACTIVITY_SCHEMA.fields]

# The address versions of each vehicle, as stored.
ADDRESS_HISTORY_SCHEMA = T.StructType(
    [
        *[ACTIVITY_SCHEMA[c] for c in ("dol_vehicle_id", "postal_code", "city", "county", "state")],
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)

# Transaction types of the feed.
NEW, RENEWAL, TRANSFER, ADDRESS_CHANGE, DEREGISTER = (
    "NEW",
    "RENEWAL",
    "TRANSFER",
    "ADDRESS CHANGE",
    "DEREGISTER",
)

# Values of ev_type.
BEV = "Battery Electric Vehicle (BEV)"
PHEV = "Plug-in Hybrid Electric Vehicle (PHEV)"


def field_type(name: str) -> T.DataType:
    """Declared Spark type of a typed column."""
    return TYPED_SCHEMA[name].dataType


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, e.g. ``a STRING, b SMALLINT``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
