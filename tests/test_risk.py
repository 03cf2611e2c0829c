"""Variances of extreme growths, drawdowns and ranks of large cross-sections against plain recomputations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundlake import schemas
from fundlake.operators import metrics, ranks
from fundlake.plans import rank_jobs

NAV_SCHEMA = "category string, fund string, date date, unit_nav double, acc_nav double, growth double"


def nav_table(spark, funds: dict[str, list[tuple[int, float, float]]]):
    """A table of made-up funds, each a list of (day, acc_nav, growth)."""
    first = dt.date(2020, 1, 1)
    rows = [("bond", fund, first + dt.timedelta(day), acc, acc, growth) for fund, days in funds.items() for day, acc, growth in days]
    return spark.createDataFrame(rows, NAV_SCHEMA)


def test_variances_hold_for_any_growth(spark):
    calm = [(day, 1.0, 0.001 * (day % 3)) for day in range(40)]
    with_one = lambda growth: [(day, 1.0, growth if day == 20 else 0.0) for day in range(40)]
    funds = {"calm": calm, "500": with_one(500.0), "1e6": with_one(1e6), "loss": with_one(-3.25), "flat": [(day, 1.0, 1234.5) for day in range(40)]}
    nav = nav_table(spark, funds)
    found = {(row.fund, (row.date - dt.date(2020, 1, 1)).days): row for row in metrics.compute(nav).collect()}
    assert found["500", 20].var_7d == found["500", 27].var_7d == 3_125_000
    for fund, days in funds.items():
        for day in range(7, 40):
            growths = [growth for _, _, growth in days[day - 7 : day + 1]]
            assert found[fund, day].var_7d == pytest.approx(100 * np.var(growths, ddof=1), rel=1e-9, abs=1e-18)
    assert all(found["flat", day].var_7d == 0 for day in range(7, 40))


def plain_drawdowns(nav: pd.DataFrame, horizons: list[int]) -> dict:
    out = {}
    for (category, fund), rows in nav.groupby(["category", "fund"]):
        daily = pd.Series(rows.acc_nav.to_numpy(), pd.to_datetime(rows.date)).sort_index().asfreq("D", method="ffill")
        for date in rows.date:
            at, values = daily.index.get_loc(pd.Timestamp(date)), []
            for horizon in horizons:
                window = daily.to_numpy()[max(0, at - horizon) : at + 1]
                peaks = np.maximum.accumulate(window)
                with np.errstate(all="ignore"):
                    values.append(((peaks - window) / peaks).max() if at >= horizon and window[0] > 0 else None)
            out[category, fund, date] = values
    return out


def test_drawdown_job_has_a_row_for_each_metric_row(spark, sf001):
    found = rank_jobs.fund_drawdowns(spark, sf001)
    risks = [f"mdd_{h}d" for h in schemas.HORIZONS]
    assert found.columns == [*schemas.KEY, *risks, *(f"{risk}_{kind}" for risk in risks for kind in ("rank", "pct"))]
    assert found.count() == rank_jobs.FundTables(spark, sf001).metrics.count() > 0
    rows = found.toPandas()
    again = rows.groupby(["category", "date"])["mdd_90d"].rank(method="max", ascending=False)
    assert rows["mdd_90d_rank"].astype(float).equals(again.rename("mdd_90d_rank"))


def test_large_cross_sections_are_ranked_in_ranges(spark):
    """One category holds nearly all rows, a third of them with the same value."""
    rng = np.random.default_rng(1)
    n = 3000
    rows = pd.DataFrame({"category": np.where(np.arange(n) < 20, "bond", "index"), "fund": [f"{i:06}" for i in range(n)], "date": dt.date(2024, 1, 2)})
    rows["ret_7d"] = np.where(rng.random(n) < 0.33, 0.5, rng.normal(size=n).round(3))
    rows["var_7d"] = rng.random(n)
    rows.loc[::7, "var_7d"] = None
    table = spark.createDataFrame(rows.astype({"var_7d": object}).where(rows.notna(), None), "category string, fund string, date date, ret_7d double, var_7d double")
    columns = ["ret_7d", "var_7d"]
    at_once, split = (
        {row.fund: tuple(row) for row in ranks.peer_ranks(table, columns, section_rows=size).collect()} for size in (10_000, 100)
    )
    assert split == at_once and len(split) == n
    stacked = table.where("category = 'index'").select("category", "date", F.lit(0).alias("_m"), F.col("ret_7d").alias("_v"))
    ranges = ranks.value_ranges(stacked, ["category", "date"], ranges=16).groupBy("_range").count().toPandas()["count"]
    assert len(ranges) == 16 and ranges.max() < 0.15 * ranges.sum()


def test_variances_with_whole_units_are_right_to_the_last_digit(spark):
    growths = [round(0.37 * (day % 7) * (-1) ** day, 4) + (day % 11 == 0) * 3.2516 for day in range(60)]
    found = metrics.compute(nav_table(spark, {"units": [(day, 1.0, growth) for day, growth in enumerate(growths)]})).collect()
    assert len(found) == 53
    for row in found:
        day = (row.date - dt.date(2020, 1, 1)).days
        window = [round(growth * 1e12) for growth in growths[day - 7 : day + 1]]
        spread = 8 * sum(value * value for value in window) - sum(window) ** 2
        assert row.var_7d == float(spread) / 56.0 / 1e22
