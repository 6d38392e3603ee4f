"""City keys and utility lists on made-up spellings."""

from __future__ import annotations

from pyspark.sql import functions as F

from evtally.functions.text import city_key, split_list
from evtally.operators.conform import to_typed
from evtally.plans.breakdowns import cars_per_normalized_city, utility_vehicle_counts
from evtally.schema import RAW_SCHEMA
from tests.rows import raw_row


def test_spelling_variants_share_one_key(spark):
    variants = [
        "Pointe d'Orme", "POINTE D’ORME", " pointe  d'orme ", "Pointe d’Orme\t",
    ]
    # Composed, decomposed (e + combining acute) and upper case.
    accents = ["Cr\u00e9vecoeur", "Cre\u0301vecoeur", "CR\u00c9VECOEUR "]
    df = spark.createDataFrame([(v,) for v in variants + accents + ["", "   ", None]], "city string")
    keys = [r[0] for r in df.select(city_key(F.col("city"))).collect()]
    assert set(keys[:4]) == {"pointe d'orme"}
    assert set(keys[4:7]) == {"crévecoeur"}
    assert keys[7:] == [None, None, None]


def test_normalized_counts_sum_to_rows(spark):
    rows = [raw_row(city=c) for c in ["Fernhollow", "FERNHOLLOW", "fernhollow ", "", "Millbrook"]] + [raw_row(city="Fernhollow", state="OR")]
    counts = {
        (r["state"], r["city_key"]): r["electric_car_count"]
        for r in cars_per_normalized_city(to_typed(spark.createDataFrame(rows, RAW_SCHEMA))).collect()
    }
    assert counts == {("NW", "fernhollow"): 3, ("NW", None): 1, ("NW", "millbrook"): 1, ("OR", "fernhollow"): 1}


def test_utility_lists(spark):
    rows = [
        raw_row(electric_utility='A||B, "INC"'),
        raw_row(electric_utility="A|| A ||"),
        raw_row(electric_utility=""),
        raw_row(electric_utility="B"),
    ]
    got = {
        r["utility"]: (r["vehicle_rows"], r["shared_rows"])
        for r in utility_vehicle_counts(to_typed(spark.createDataFrame(rows, RAW_SCHEMA))).collect()
    }
    assert got == {"A": (2, 1), 'B, "INC"': (1, 1), "B": (1, 0)}
    parts = spark.range(1).select(split_list(F.lit(" x || y ||x"), r"\|\|")).first()[0]
    assert parts == ["x", "y"]
