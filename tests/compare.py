"""Order-insensitive comparison of Spark results with pandas frames."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "tolist") and not hasattr(v, "item"):
        return list(v.tolist())
    if hasattr(v, "ndim") and getattr(v, "ndim", 0) == 1:
        return list(v.tolist())
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    if v is pd.NaT:
        return None
    return v


def _day(v):
    """A timestamp at midnight and a date compare equal: pandas turns dates into timestamps."""
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    return v


def rows_of_pandas(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_day(_cell(v)) for v in rec))
    return out


def rows_of_spark(df: DataFrame) -> list[tuple]:
    out = []
    for r in df.collect():
        cells = []
        for v in r:
            if hasattr(v, "tzinfo") and v.tzinfo is not None:
                v = v.replace(tzinfo=None)
            cells.append(_day(v))
        out.append(tuple(cells))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 0.0) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=lambda r: tuple(str(x) for x in r))
    e = sorted(expected, key=lambda r: tuple(str(x) for x in r))
    for ra, re in zip(a, e):
        assert len(ra) == len(re)
        for x, y in zip(ra, re):
            if isinstance(x, float) and isinstance(y, float) and rel:
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-15), (ra, re)
            else:
                assert x == y, (ra, re)
