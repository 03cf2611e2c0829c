"""String helpers for slicing landed script text without a JavaScript parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"


def strip_bom(text: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.when(text.startswith(BYTE_ORDER_MARK), text.substr(F.lit(2), F.length(text))).otherwise(text)


def text_between(text: Column, start: str, end: str) -> Column:
    """Text after the first ``start`` and before the next ``end``; null when either is absent."""
    start_at = F.locate(start, text)
    body_at = start_at + F.lit(len(start))
    end_at = F.call_function("locate", F.lit(end), text, body_at)
    return F.when((start_at > 0) & (end_at > 0), text.substr(body_at, end_at - body_at))


def unicode_trim(text: Column) -> Column:
    """Trim surrounding Unicode white space (ASCII and wide spaces alike)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def is_blank(text: Column) -> Column:
    """True for null text or text made only of white space."""
    return text.isNull() | text.rlike(r"(?U)^\s*$")


def strict_json(text: Column, schema: str) -> Column:
    """``text`` decoded as exactly one JSON value of type ``schema``; null if it is anything else or more.

    The text is decoded as a member of an object with another member after it,
    which is only reached if the value ends where the text does.  Single quotes
    and NaN are not JSON.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"closed":1}')), f"value {schema}, closed int", options)
    return F.when(wrapped["closed"] == 1, wrapped["value"])
