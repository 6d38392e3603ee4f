"""Small raw registration rows built by the tests.

All values are made up for the tests.  They include the awkward cases the
loaders must handle: empty text, zero-fraction integers, leading zeros,
text such as NA, quotes and commas in a utility name, and every kind of
location text.
"""

from __future__ import annotations

from evtally.schema import RAW_COLUMNS

BASE = {
    "vin_prefix": "ZQ1AA7BB2M",
    "county": "Fernhollow",
    "city": "Fernhollow",
    "state": "NW",
    "postal_code": "41207",
    "model_year": "2020",
    "make": "OSTRA",
    "model": "LARK",
    "ev_type": "Battery Electric Vehicle (BEV)",
    "cafv_eligibility": "Clean Alternative Fuel Vehicle Eligible",
    "electric_range": "251",
    "base_msrp": "0",
    "legislative_district": "14",
    "dol_vehicle_id": "700100201",
    "vehicle_location": "POINT (-101.20304 41.50607)",
    "electric_utility": "RIVERBEND POWER",
    "census_tract_2020": "41002003001",
}


def raw_row(**changes) -> tuple:
    row = dict(BASE, **changes)
    return tuple(row[c] for c in RAW_COLUMNS)


def sample_rows() -> list[tuple]:
    return [
        raw_row(),
        raw_row(
            county="Port Ellery", city="Port Ellery", state="SW", postal_code="01234",
            model_year="2019.0", legislative_district="", dol_vehicle_id="700100302",
            vehicle_location="POINT (-99.80706 35.40302)", electric_utility="",
            census_tract_2020="07002003102",
        ),
        raw_row(
            city="NA", postal_code="41933", model_year="2021", make="BRANNE", model="B7",
            legislative_district="14.0", dol_vehicle_id="3",
            vehicle_location="POINT(-104.11213 42.14151)",
            electric_utility='CITY OF "STONEMERE", OR||RIVERBEND POWER',
        ),
        raw_row(dol_vehicle_id="4", vehicle_location="", city=" "),
        raw_row(dol_vehicle_id="5", vehicle_location=None, model_year=None),
    ]
