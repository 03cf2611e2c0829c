"""Parse landed per-fund NAV scripts into validated rows and exploded series.

A landed NAV file is JavaScript text holding two array literals: the unit-NAV
series (objects with an epoch-millisecond ``x`` and a NAV ``y``) and the
accumulated-NAV series (``[time, value]`` pairs).  Each literal is sliced out
between fixed comment markers and decoded with ``from_json`` against a declared
schema, so parsing runs inside the JVM, row by row and map-side, and a bad file
only yields a reject reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import trade_date_from_epoch_ms
from fundlake.functions.text import is_blank, strict_json, strip_bom, text_between

# Markers that delimit the publication header and the two series in a landed NAV script.
HEADER_START = "测试数据 * @type {arry} *//*"
HEADER_END = "*/var ishb=false"
UNIT_START = "Data_netWorthTrend = "
UNIT_END = ";/*累计净值走势*/var"
ACC_START = "Data_ACWorthTrend = "
ACC_END = ";/*累计收益率走势"
HEADER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
HEADER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

UNIT_SCHEMA = "array<struct<x:bigint,y:double>>"
ACC_SCHEMA = "array<array<double>>"

# Reject reasons, in the order the checks apply.
MISSING_PAYLOAD = "missing_payload"
BAD_HEADER = "bad_header"
BAD_UNIT_SERIES = "bad_unit_series"
BAD_ACC_SERIES = "bad_acc_series"


def fund_from_path(path: Column) -> Column:
    """The fund code is the landed file name without its ``.js`` suffix."""
    return F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), r"\.js$", "")


def scan(raw: DataFrame) -> DataFrame:
    """Landed rows tagged with their fund code; exact repeats are kept."""
    return raw.select(
        "fetch_id",
        fund_from_path(F.col("path")).alias("fund"),
        "fetched_at",
        "status",
        "payload",
    )


def distinct_fetches(scanned: DataFrame) -> DataFrame:
    """One row per fetch: rows that share a fetch_id are identical copies."""
    return scanned.dropDuplicates(["fetch_id"])


def _header_time(text: Column) -> Column:
    header = text_between(text, HEADER_START, HEADER_END)
    return F.when(header.rlike(HEADER_TIME_PATTERN), F.try_to_timestamp(header, F.lit(HEADER_TIME_FORMAT)))


def _as_of(text: Column) -> Column:
    header = text_between(text, HEADER_START, HEADER_END)
    return F.when(_header_time(text).isNotNull(), F.try_to_date(header.substr(1, 10), "yyyy-MM-dd"))


def _unit_ok(unit: Column) -> Column:
    return (
        unit.isNotNull()
        & (F.size(unit) > 0)
        & F.forall(unit, lambda e: e.isNotNull() & e["x"].isNotNull() & e["y"].isNotNull())
    )


def _acc_series(text: Column) -> Column:
    """``[time, value]`` pairs; the time may be of any JSON type, and is dropped if it is no number."""
    number = "^(VOID|BIGINT|DECIMAL|DOUBLE|FLOAT)"

    def pair(element: Column) -> Column:
        value = F.get(element, F.lit(1))
        fits = (F.size(element) == 2) & F.schema_of_variant(value).rlike(number)
        return F.when(fits, F.array(F.lit(None).cast("double"), F.try_variant_get(value, "$", "double")))

    return F.coalesce(strict_json(text, ACC_SCHEMA), F.transform(strict_json(text, "array<array<variant>>"), pair))


def _acc_ok(acc: Column) -> Column:
    return acc.isNotNull() & (F.size(acc) > 0) & F.forall(acc, lambda e: e.isNotNull() & (F.size(e) == 2))


def parse(scanned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every payload: publication date, both series and the first reject reason.

    Output columns: the ``keep`` columns, fetch_id, fund, fetched_at, status,
    as_of, reason, unit, acc.  ``unit`` is an array of (x, y) structs and ``acc``
    an array of [time, value] arrays; both are null when unreadable.
    """
    text = strip_bom(F.col("payload"))
    acc_text = text_between(text, ACC_START, ACC_END)
    sliced = scanned.select(
        *keep,
        "fetch_id",
        "fund",
        "fetched_at",
        "status",
        is_blank(text).alias("_blank"),
        _as_of(text).alias("_as_of"),
        strict_json(text_between(text, UNIT_START, UNIT_END), UNIT_SCHEMA).alias("unit"),
        acc_text.alias("_acc_text"),
    )
    decoded = sliced.withColumn("acc", _acc_series(F.col("_acc_text")))
    reason = (
        F.when(F.col("_blank"), F.lit(MISSING_PAYLOAD))
        .when(F.col("_as_of").isNull(), F.lit(BAD_HEADER))
        .when(~_unit_ok(F.col("unit")), F.lit(BAD_UNIT_SERIES))
        .when(~_acc_ok(F.col("acc")), F.lit(BAD_ACC_SERIES))
    )
    return decoded.select(
        *keep,
        "fetch_id",
        "fund",
        "fetched_at",
        "status",
        F.when(~F.col("_blank"), F.col("_as_of")).alias("as_of"),
        reason.alias("reason"),
        "unit",
        "acc",
    )


def validation(parsed: DataFrame) -> DataFrame:
    """One small row per landed row: fetch_id, fund, fetched_at, as_of, reason."""
    return parsed.select("fetch_id", "fund", "fetched_at", "as_of", "reason")


# The explode helpers below take payloads already known to be readable (joined to
# their validation rows by fetch_id).  They do not filter on ``reason`` themselves:
# such a filter would be pushed below the decode and re-run the JSON checks.


def _positions(parsed: DataFrame, series: str, element: str, *columns: str) -> DataFrame:
    """``columns`` once per element of ``series``, with its position ``pos``.

    An inner explode makes Spark infer a filter on the size of the series, push it
    below joins and so decode every landed payload, chosen or not; an outer one does not.
    """
    return parsed.select(*columns, F.posexplode_outer(series).alias("pos", element)).where(F.col("pos").isNotNull())


def unit_points(parsed: DataFrame) -> DataFrame:
    """Unit-NAV points with array positions, of payloads whose unit series is readable."""
    return _positions(parsed, "unit", "pt", "fetch_id", "fund").select(
        "fetch_id",
        "fund",
        F.col("pos").cast("int").alias("pos"),
        F.col("pt.x").alias("epoch_ms"),
        F.col("pt.y").alias("unit_nav"),
    )


def acc_points(parsed: DataFrame) -> DataFrame:
    """Accumulated-NAV elements of readable payloads; nulls kept, times dropped."""
    return _positions(parsed, "acc", "pair", "fetch_id", "fund").select(
        "fetch_id",
        "fund",
        F.col("pos").cast("int").alias("pos"),
        F.get(F.col("pair"), 1).alias("acc_nav"),
    )


def aligned_points(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unit points paired with the accumulated value at the same array position.

    The pairing is by position inside one row, so it needs no join and no
    shuffle.  Extra accumulated elements are dropped; a missing one is null.
    """
    return _positions(parsed, "unit", "pt", *keep, "fetch_id", "fund", "acc").select(
        *keep,
        "fetch_id",
        "fund",
        F.col("pos").cast("int").alias("pos"),
        trade_date_from_epoch_ms(F.col("pt.x")).alias("date"),
        F.col("pt.y").alias("unit_nav"),
        F.get(F.get(F.col("acc"), F.col("pos")), 1).alias("acc_nav"),
    )


def series_lengths(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Element counts of both series of each readable payload."""
    return parsed.select(
        *keep,
        "fetch_id",
        "fund",
        F.size("unit").cast("long").alias("n_unit"),
        F.size("acc").cast("long").alias("n_acc"),
    )
