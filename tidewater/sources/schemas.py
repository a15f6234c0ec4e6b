"""Declared schemas of the raw input tables.

Reading with a declared schema skips inference, fixes the column types the
jobs rely on and fails fast when a file does not match.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()

DEATHS = _schema(
    ("iso_code", S), ("continent", S), ("location", S), ("date", T.DateType()),
    ("population", D), ("total_cases", D), ("new_cases", D), ("total_deaths", S),
    ("new_deaths", S), ("new_cases_smoothed", D), ("stringency_index", D),
)

VACCINATIONS = _schema(
    ("iso_code", S), ("continent", S), ("location", S), ("date", T.DateType()),
    ("new_vaccinations", S), ("total_vaccinations", S), ("people_vaccinated", S),
    ("new_tests", S),
)

HOUSING = _schema(
    ("unique_id", L), ("parcel_id", S), ("land_use", S), ("property_address", S),
    ("sale_date", T.TimestampNTZType()), ("sale_price", D), ("legal_reference", S),
    ("sold_as_vacant", S), ("owner_name", S), ("owner_address", S), ("acreage", D),
    ("tax_district", S), ("land_value", D), ("building_value", D), ("total_value", D),
    ("year_built", I), ("bedrooms", I), ("full_bath", I), ("half_bath", I),
)

CANDLES = _schema(
    ("instrument", S), ("ts", T.TimestampType()), ("o", D), ("h", D), ("l", D),
    ("c", D), ("volume", I), ("complete", T.BooleanType()),
)

TICKS = _schema(
    ("tick_id", L), ("instrument", S), ("ts", T.TimestampType()), ("bid", D),
    ("ask", D), ("received_at", T.TimestampType()),
)

FILLS = _schema(
    ("fill_id", L), ("instrument", S), ("time", T.TimestampType()), ("action", S),
    ("units", L), ("price", D), ("pl", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "deaths": DEATHS,
    "vaccinations": VACCINATIONS,
    "housing": HOUSING,
    "candles": CANDLES,
    "ticks": TICKS,
    "fills": FILLS,
}
