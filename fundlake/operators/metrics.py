"""Metrics stage: trailing returns, rolling variances and non-losing-day rates.

Horizons are calendar days, and non-trading days count as zero growth.  The
plan never materialises the daily calendar: every "value h days ago" is an
as-of lookup, a ``last`` over a RANGE frame ending h days before the current
row on an integer day key, and every rolling sum is the difference of two
running sums.  A running frame and an as-of frame are both evaluated in one
pass over each fund's sorted rows, so the whole stage is one hash exchange on
(category, fund), one sort and two window passes, however long the horizons.

Growth is split into whole units and a rest, the rest scaled to an integer
(``GROWTH_SCALE``).  Squares of the rest are summed in three parts that each
fit a long, as decimals take many times longer; whole units are rare and summed
as DECIMAL(38, 0).  So window sums are exact for any growth that prices can show: a window of
equal values has variance exactly 0, two equal windows give equal variances,
and a history cut anywhere gives the same window sums (which is what lets an
incremental update read only a bounded look-back).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake import schemas
from fundlake.functions.dates import day_number, lit_date

GROWTH_SCALE = 10**12
# Sums over a century hold squares of whole units up to this; no ratio of two prices of ten digits reaches it.
MOST_UNITS = 1e15
# Days of a window up to which multiples of its sums fit a long.
LONG_DAYS = 1 << 15
# Result rows of any horizons that one task holds.
TASK_ROWS = 500_000
FUND = ("category", "fund")


def _offsets() -> tuple[set[int], set[int]]:
    """Day offsets of the as-of lookups: accumulated NAV and running sums."""
    acc = set(schemas.HORIZONS)
    sums = {h + 1 for h in schemas.HORIZONS}
    for _, lag in schemas.QUARTER_LAGS:
        acc |= {lag, lag + 90}
        sums |= {lag, lag + 91}
    return acc, sums


def category_latest(nav: DataFrame) -> DataFrame:
    """Latest NAV date of each category: one row per category."""
    return nav.groupBy("category").agg(F.max("date").alias("latest"))


def _low_bits(value: Column, bits: int) -> Column:
    return value.bitwiseAND(F.lit((1 << bits) - 1))


def _rounded(value: Column) -> Column:
    """The nearest whole number to a double below 2**52, halves away from zero; Spark's own rounding goes through decimal text."""
    whole = value.cast("long")
    rest = value - whole
    return whole + F.when(rest >= 0.5, 1).when(rest <= -0.5, -1).otherwise(0)


def _with_running_sums(rows: DataFrame) -> DataFrame:
    g = F.coalesce(F.col("growth"), F.lit(0.0))
    # null for nearly all rows, whose growth is below one unit
    units = F.when(F.abs(g) >= 1, F.signum(g) * F.floor(F.least(F.abs(g), F.lit(MOST_UNITS))))
    rest = F.when(F.abs(g) > MOST_UNITS, 0.0).otherwise(g - F.coalesce(units, F.lit(0.0)))
    scaled = _rounded(rest * F.lit(float(GROWTH_SCALE)))
    w = Window.partitionBy(*FUND).orderBy("_day")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = [c for c in ("first_date", "last_date", "watermark", "latest") if c in rows.columns]
    units2 = F.sum(F.col("_gu") * F.col("_gu")).over(running)
    return rows.select(
        *FUND,
        "date",
        "acc_nav",
        *carried,
        day_number(F.col("date")).alias("_day"),
        g.alias("_g"),
        scaled.alias("_gi"),
        units.cast("decimal(38,0)").alias("_gu"),
        F.shiftright(F.abs(scaled), 20).alias("_high"),
        _low_bits(F.abs(scaled), 20).alias("_low"),
    ).select(
        "*",
        F.struct(
            F.sum("_gi").over(running).alias("rest"),
            F.sum(F.col("_high") * F.col("_high")).over(running).alias("high"),
            F.sum(F.col("_high") * F.col("_low") * 2).over(running).alias("middle"),
            F.sum(F.col("_low") * F.col("_low")).over(running).alias("low"),
            # null until a growth reaches one unit
            F.when(
                units2.isNotNull(),
                F.struct(
                    F.sum("_gu").over(running).alias("sum"),
                    units2.alias("sum2"),
                    F.sum(F.col("_gu") * F.col("_gi").cast("decimal(38,0)")).over(running).alias("both"),
                ),
            ).alias("units"),
        ).alias("_sums"),
        F.sum((F.col("_g") < 0).cast("long")).over(running).alias("_lose"),
        F.min("_day").over(whole).alias("_first_day"),
        F.max("_day").over(whole).alias("_last_day"),
    )


def _asof(col: str, days: int) -> Column:
    w = Window.partitionBy(*FUND).orderBy("_day").rangeBetween(Window.unboundedPreceding, -days)
    return F.last(col).over(w)


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num, den)


def _variance(until: Column, before: Column, n: int) -> Column:
    """100 * sample variance of the n values summed up in ``until`` but not in ``before``."""
    none = F.lit(0).cast("long")
    rest, high, middle, low = (
        F.coalesce(until[name], none) - F.coalesce(before[name], none) for name in ("rest", "high", "middle", "low")
    )
    # the sum of squares, the square of the sum and n times the one less the other, as multiples of 2**48 and what is left
    squares = _low_bits(high, 8) * (1 << 40) + _low_bits(middle, 28) * (1 << 20) + low
    above = F.shiftright(high, 8) + F.shiftright(middle, 28) + F.shiftright(squares, 48)
    squares = _low_bits(squares, 48)
    upper, lower = F.shiftright(rest, 24), _low_bits(rest, 24)
    both = upper * lower * 2
    left = squares * n - _low_bits(both, 24) * (1 << 24) - lower * lower
    spread = (above * n - upper * upper - F.shiftright(both, 24) + F.shiftright(left, 48)).cast("double") * 2.0**48
    spread = spread + _low_bits(left, 48).cast("double")
    # a lambda, so that this rare case adds nothing to the code that Spark compiles
    sums = F.struct(rest.alias("rest"), above.alias("above"), squares.alias("squares"), until["units"].alias("until"), before["units"].alias("before"))
    exact = F.transform(F.array(sums), lambda window: _spread_with_units(window, n))[0]
    spread = exact if n >= LONG_DAYS else F.when(until["units"].isNull(), spread).otherwise(exact)
    return spread / F.lit(float(n * (n - 1))) / F.lit(float(GROWTH_SCALE) ** 2 / 100.0)


def _spread_with_units(window: Column, n: int) -> Column:
    """n times the sum of squares less the square of the sum, of growth that may reach whole units."""
    whole = lambda value: (F.lit(Decimal(value)) if isinstance(value, int) else value).cast("decimal(38,0)")
    times, rest = whole(n), whole(window["rest"])
    units, units2, both = (
        F.coalesce(window["until"][name], whole(0)) - F.coalesce(window["before"][name], whole(0)) for name in ("sum", "sum2", "both")
    )
    parts = (
        (times * (whole(window["above"]) * whole(1 << 48) + whole(window["squares"])) - rest * rest, 1),
        (times * both - units * rest, 2 * GROWTH_SCALE),
        (times * units2 - units * units, GROWTH_SCALE**2),
    )
    scaled = [F.try_multiply(part, whole(scale)) for part, scale in parts]
    # beyond 38 digits each part is exact, and their sum as good as doubles are
    rounded = sum((part.cast("double") * F.lit(float(scale)) for part, scale in parts[1:]), parts[0][0].cast("double"))
    return F.coalesce(F.try_add(F.try_add(scaled[0], scaled[1]), scaled[2]).cast("double"), rounded)


def compute(
    nav: DataFrame,
    *,
    active_only: bool = True,
    start: str = schemas.HISTORY_START,
    latest: DataFrame | None = None,
) -> DataFrame:
    """Metric rows for observed NAV dates.

    nav: category, fund, date, acc_nav, growth (unique per key).  When ``nav``
    is only a look-back slice of the stored history, its rows carry the fund's
    whole-history ``first_date`` and ``last_date``; a ``watermark`` column limits
    the output to later rows.
    latest: per-category latest date; computed from ``nav`` when omitted.
    """
    if latest is None:
        latest = category_latest(nav)
    # One row per category: categories come from the fixed type dictionary, so the broadcast is bounded.
    rows = nav.join(F.broadcast(latest), "category")
    summed = _with_running_sums(rows)
    first = day_number(F.col("first_date")) if "first_date" in nav.columns else F.col("_first_day")
    last = day_number(F.col("last_date")) if "last_date" in nav.columns else F.col("_last_day")
    acc_offsets, sum_offsets = _offsets()
    looked = summed.select(
        "*",
        *[_asof("acc_nav", k).alias(f"_a{k}") for k in sorted(acc_offsets)],
        *[_asof("_sums", k).alias(f"_sums_{k}") for k in sorted(sum_offsets)],
        *[_asof("_lose", h + 1).alias(f"_l{h + 1}") for h in schemas.HORIZONS],
    )
    i = F.col("_day") - first

    out: list[Column] = []
    for h in schemas.HORIZONS:
        past = F.col(f"_a{h}")
        out.append(F.when(i >= h, _ratio(F.col("acc_nav") - past, past)).alias(f"ret_{h}d"))
    for q, lag in schemas.QUARTER_LAGS:
        then, before = F.col(f"_a{lag}"), F.col(f"_a{lag + 90}")
        out.append(F.when(i >= lag + 90, _ratio(then - before, before)).alias(f"ret_{q}"))
    for h in schemas.HORIZONS:
        out.append(F.when(i >= h, _variance(F.col("_sums"), F.col(f"_sums_{h + 1}"), h + 1)).alias(f"var_{h}d"))
    for q, lag in schemas.QUARTER_LAGS:
        out.append(F.when(i >= lag + 90, _variance(F.col(f"_sums_{lag}"), F.col(f"_sums_{lag + 91}"), 91)).alias(f"var_{q}"))
    for h in schemas.HORIZONS:
        losing = F.col("_lose") - F.coalesce(F.col(f"_l{h + 1}"), F.lit(0).cast("long"))
        out.append(F.when(i >= h, (F.lit(h + 1) - losing) / F.lit(float(h + 1))).alias(f"pos_{h}d"))

    keep = (i >= 7) & (F.col("date") > lit_date(start))
    if active_only:
        keep = keep & (last == day_number(F.col("latest")))
    if "watermark" in nav.columns:
        keep = keep & (F.col("date") > F.col("watermark"))
    return looked.where(keep).select(*FUND, "date", *out)


def over_horizons(nav: DataFrame, horizons: Sequence[int], task_rows: int = TASK_ROWS) -> DataFrame:
    """category, fund, date, horizon, ``ret``, ``var`` and ``pos``: the metrics of :func:`compute` over any horizons.

    One row per observed date of an active fund and horizon that its history
    covers.  All horizons share one sort of each fund's rows.  ``nav`` is read
    once more to size tasks for about ``task_rows`` result rows, so it should be a stored table.
    """
    days = sorted(set(horizons))
    if not days or days[0] < 1:
        raise ValueError("horizons are whole numbers of days from 1 on")
    # rows multiply only after the shuffle, so tasks are sized by what they will hold, not by what they read
    tasks = 1 + nav.count() * len(days) // task_rows
    rows = nav.join(F.broadcast(category_latest(nav)), "category").repartition(tasks, *FUND)
    looked = _with_running_sums(rows).where(F.col("_last_day") == day_number(F.col("latest")))
    looked = looked.select(
        "*",
        *[_asof("acc_nav", h).alias(f"_a{h}") for h in days],
        *[_asof("_sums", h + 1).alias(f"_sums_{h}") for h in days],
        *[_asof("_lose", h + 1).alias(f"_l{h}") for h in days],
    )
    found = []
    for h in days:
        past = F.col(f"_a{h}")
        losing = F.col("_lose") - F.coalesce(F.col(f"_l{h}"), F.lit(0).cast("long"))
        found.append(
            F.struct(
                F.lit(h).alias("horizon"),
                _ratio(F.col("acc_nav") - past, past).alias("ret"),
                _variance(F.col("_sums"), F.col(f"_sums_{h}"), h + 1).alias("var"),
                ((F.lit(h + 1) - losing) / F.lit(float(h + 1))).alias("pos"),
            )
        )
    age = F.col("_day") - F.col("_first_day")
    return looked.select(*FUND, "date", age.alias("_age"), F.inline(F.array(*found))).where(F.col("_age") >= F.col("horizon")).drop("_age")


def active_funds(nav: DataFrame) -> DataFrame:
    """(category, fund, latest_date) of funds with a row on their category's latest date."""
    latest = category_latest(nav)
    on_latest = nav.join(F.broadcast(latest), "category").where(F.col("date") == F.col("latest"))
    return on_latest.select("category", "fund", F.col("latest").alias("latest_date")).distinct()


def fund_bounds(nav: DataFrame) -> DataFrame:
    """First and last stored date of each (category, fund)."""
    return nav.groupBy(*FUND).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def dense_daily(nav: DataFrame) -> DataFrame:
    """Active funds' NAV spread onto a gap-free daily calendar ending at the category's latest date.

    Each observed row expands to the days until the next observation, so the
    carry-forward needs no calendar table and no join.
    """
    latest = category_latest(nav)
    w = Window.partitionBy(*FUND).orderBy("date")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = nav.join(F.broadcast(latest), "category").select(
        *FUND,
        "date",
        "acc_nav",
        "growth",
        "latest",
        F.lead("date").over(w).alias("_next"),
        F.max("date").over(whole).alias("_last"),
    )
    active = rows.where(F.col("_last") == F.col("latest"))
    until = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("latest"))
    spread = active.select(*FUND, "date", "acc_nav", "growth", F.explode(F.sequence(F.col("date"), until)).alias("day"))
    observed = F.col("day") == F.col("date")
    return spread.select(
        *FUND,
        F.col("day").alias("date"),
        "acc_nav",
        F.when(observed, F.coalesce(F.col("growth"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("growth"),
        observed.alias("observed"),
    )


def project(metrics: DataFrame, columns: Iterable[str]) -> DataFrame:
    return metrics.select(*schemas.KEY, *columns)
