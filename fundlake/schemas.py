"""Declared schemas of the landed inputs and of every stored table.

Nothing in the library infers a schema: inputs are read with these types and
outputs are projected onto them before they are written.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Calendar horizons, in days, of the trailing metrics.
HORIZONS = (7, 30, 90, 180, 270, 366)

# Quarter lags: the 90-day metric one, two and three quarters back.
QUARTER_LAGS = (("q2", 90), ("q3", 180), ("q4", 270))

# Start of the stored history: NAV rows must be dated after this day.
HISTORY_START = "2015-01-01"

RETURN_COLUMNS = tuple(f"ret_{h}d" for h in HORIZONS) + tuple(f"ret_{q}" for q, _ in QUARTER_LAGS)
VARIANCE_COLUMNS = tuple(f"var_{h}d" for h in HORIZONS) + tuple(f"var_{q}" for q, _ in QUARTER_LAGS)
POSITIVE_COLUMNS = tuple(f"pos_{h}d" for h in HORIZONS)
METRIC_COLUMNS = RETURN_COLUMNS + VARIANCE_COLUMNS + POSITIVE_COLUMNS
RANKED_COLUMNS = RETURN_COLUMNS + VARIANCE_COLUMNS

KEY = ("category", "fund", "date")


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


NAV_PAYLOADS = _struct(
    ("fetch_id", LongType()),
    ("path", StringType()),
    ("fetched_at", TimestampType()),
    ("status", IntegerType()),
    ("payload", StringType()),
)

CATALOG_PAYLOADS = _struct(
    ("chunk_id", LongType()),
    ("fetched_at", TimestampType()),
    ("payload", StringType()),
)

FUND_TYPES = _struct(
    ("type_code", IntegerType()),
    ("label", StringType()),
    ("category", StringType()),
)

CATALOG = _struct(
    ("fund", StringType()),
    ("name", StringType()),
    ("type_code", IntegerType()),
    ("category", StringType()),
)

NAV = _struct(
    ("category", StringType()),
    ("fund", StringType()),
    ("date", DateType()),
    ("unit_nav", DoubleType()),
    ("acc_nav", DoubleType()),
    ("growth", DoubleType()),
)

KEY_SCHEMA = _struct(
    ("category", StringType()),
    ("fund", StringType()),
    ("date", DateType()),
)

REJECTS = _struct(
    ("category", StringType()),
    ("fund", StringType()),
    ("reason", StringType()),
)

METRICS = _struct(
    ("category", StringType()),
    ("fund", StringType()),
    ("date", DateType()),
    *[(c, DoubleType()) for c in METRIC_COLUMNS],
)

RANKS = _struct(
    ("category", StringType()),
    ("fund", StringType()),
    ("date", DateType()),
    *[f for c in RANKED_COLUMNS for f in ((f"{c}_rank", LongType()), (f"{c}_pct", DoubleType()))],
)

PAYLOAD_VALIDATION = _struct(
    ("fetch_id", LongType()),
    ("fund", StringType()),
    ("fetched_at", TimestampType()),
    ("as_of", DateType()),
    ("reason", StringType()),
)

ACC_REPAIR = _struct(
    ("category", StringType()),
    ("fund", StringType()),
    ("date", DateType()),
    ("unit_nav", DoubleType()),
    ("acc_nav_reported", DoubleType()),
    ("acc_nav", DoubleType()),
    ("repaired", BooleanType()),
)


def returns_columns() -> list[str]:
    return [*KEY, *RETURN_COLUMNS]


def variances_columns() -> list[str]:
    return [*KEY, *VARIANCE_COLUMNS]


def positive_rates_columns() -> list[str]:
    return [*KEY, *POSITIVE_COLUMNS]


def return_ranks_columns() -> list[str]:
    return [*KEY, *[f"{c}_{s}" for c in RETURN_COLUMNS for s in ("rank", "pct")]]


def variance_ranks_columns() -> list[str]:
    return [*KEY, *[f"{c}_{s}" for c in VARIANCE_COLUMNS for s in ("rank", "pct")]]


def sub_schema(schema: StructType, columns: list[str]) -> StructType:
    """The fields of ``schema`` named in ``columns``, in that order."""
    return StructType([schema[c] for c in columns])
