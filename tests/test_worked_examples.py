"""Hand-computed examples of repair, growth, metrics, ranks and dates."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fundlake import schemas
from fundlake.functions.dates import lit_date, trade_date_from_epoch_ms
from fundlake.operators import metrics as met
from fundlake.operators import nav as navop
from fundlake.operators import ranks as rk

D = dt.date

# (date, unit_nav, published acc_nav) of one fund; values invented for the example.
SERIES = [
    (D(2015, 1, 5), 1.00, None),
    (D(2015, 1, 6), 1.10, 1.10),
    (D(2015, 1, 7), 1.00, 1.20),
    (D(2015, 1, 8), 1.05, None),
    (D(2015, 1, 9), 1.02, None),
    (D(2015, 1, 12), 1.08, 1.28),
    (D(2015, 1, 13), 1.08, 1.28),
]


def points(spark, series, fund="000001", category="hybrid"):
    rows = [(category, fund, i, d, u, a) for i, (d, u, a) in enumerate(series)]
    return spark.createDataFrame(rows, "category string, fund string, pos int, date date, unit_nav double, acc_nav double")


def test_repair_and_growth(spark):
    out = navop.derive_nav(points(spark, SERIES), lit_date("2015-01-01")).orderBy("date").collect()
    acc = [r.acc_nav for r in out]
    growth = [r.growth for r in out]
    assert acc == pytest.approx([1.00, 1.10, 1.20, 1.25, 1.22, 1.28, 1.28])
    assert growth == pytest.approx([0, 0.1, 0.090909, 0.05, -0.028571, 0.058824, 0], abs=1e-6)
    assert growth[-1] == 0.0


def test_growth_anchored_on_the_watermark_row(spark):
    pts = points(spark, SERIES).withColumn("watermark", lit_date("2015-01-09"))
    out = navop.derive_nav(pts, F.col("watermark")).orderBy("date").collect()
    assert [r.date for r in out] == [D(2015, 1, 12), D(2015, 1, 13)]
    assert [r.growth for r in out] == pytest.approx([0.058824, 0], abs=1e-6)


def test_repair_keeps_an_unchanged_nav_exactly_flat(spark):
    series = [(D(2016, 3, 1), 1.01, 3.02), (D(2016, 3, 2), 1.01, None)]
    out = navop.derive_nav(points(spark, series), lit_date("2015-01-01")).orderBy("date").collect()
    assert out[1].acc_nav == 3.02
    assert out[1].growth == 0.0


def test_zero_previous_nav_gives_null_growth(spark):
    series = [(D(2016, 3, 1), 0.0, 0.0), (D(2016, 3, 2), 1.0, 1.0)]
    out = navop.derive_nav(points(spark, series), lit_date("2015-01-01")).orderBy("date").collect()
    assert out[1].growth is None


def test_last_position_wins_on_a_repeated_date(spark):
    series = [(D(2016, 3, 1), 1.0, 1.0), (D(2016, 3, 2), 1.1, 1.1), (D(2016, 3, 2), 1.2, 1.2)]
    out = navop.derive_nav(points(spark, series), lit_date("2015-01-01")).orderBy("date").collect()
    assert [r.unit_nav for r in out] == [1.0, 1.2]


def nav_rows(spark, series):
    return navop.derive_nav(points(spark, series), lit_date("2015-01-01"))


def test_metrics_example(spark):
    out = met.compute(nav_rows(spark, SERIES)).orderBy("date").collect()
    assert [r.date for r in out] == [D(2015, 1, 12), D(2015, 1, 13)]
    assert [r.ret_7d for r in out] == pytest.approx([0.28, 0.163636], abs=1e-6)
    assert [r.var_7d for r in out] == pytest.approx([0.226428, 0.226428], abs=1e-6)
    assert [r.pos_7d for r in out] == [0.875, 0.875]
    for r in out:
        assert r.ret_30d is None and r.var_30d is None and r.ret_q2 is None and r.var_q4 is None


def test_constant_nav(spark):
    start = D(2016, 1, 4)
    series = [(start + dt.timedelta(days=i), 1.5, 1.5) for i in range(400)]
    out = met.compute(nav_rows(spark, series)).orderBy("date").collect()
    last = out[-1]
    for h in schemas.HORIZONS:
        assert last[f"ret_{h}d"] == 0.0
        assert last[f"var_{h}d"] == 0.0
        assert last[f"pos_{h}d"] == 1.0


def test_variance_matches_sample_variance_on_the_daily_calendar(spark):
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(7)
    start = D(2016, 1, 4)
    days = sorted(set(int(x) for x in rng.choice(900, size=500, replace=False)))
    unit = 1.0 + np.cumsum(rng.normal(0, 0.01, size=len(days)))
    series = [(start + dt.timedelta(days=d), float(u), float(u)) for d, u in zip(days, unit)]
    nav = nav_rows(spark, series)
    out = met.compute(nav).toPandas().set_index("date")
    observed = nav.toPandas().set_index("date")["growth"]
    calendar = pd.date_range(observed.index.min(), observed.index.max()).date
    g = pd.Series(0.0, index=calendar)
    g.loc[observed.index] = observed.fillna(0.0).values
    for h in (7, 90, 366):
        expected = (g.rolling(h + 1).var() * 100).loc[out.index]
        got = out[f"var_{h}d"]
        both = expected.notna() & got.notna()
        assert (expected.isna() == got.isna()).all()
        assert np.allclose(got[both], expected[both], rtol=1e-6, atol=1e-13)


def test_rank_ties_and_nulls(spark):
    values = [0.1, 0.2, 0.2, None, 0.3]
    rows = [("bond", f"00000{i}", D(2020, 1, 2), v, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "category string, fund string, date date, ret_7d double, var_7d double")
    out = {r.fund: r for r in rk.peer_ranks(df, ("ret_7d", "var_7d")).collect()}
    got = [(out[f"00000{i}"].ret_7d_rank, out[f"00000{i}"].ret_7d_pct) for i in range(5)]
    assert got == [(1, 0.25), (3, 0.75), (3, 0.75), (None, None), (4, 1.0)]
    got = [(out[f"00000{i}"].var_7d_rank, out[f"00000{i}"].var_7d_pct) for i in range(5)]
    assert got == [(4, 1.0), (3, 0.75), (3, 0.75), (None, None), (1, 0.25)]


def test_lone_fund_ranks_first_with_full_percentile(spark):
    df = spark.createDataFrame([("qdii", "000009", D(2020, 1, 2), -0.5)], "category string, fund string, date date, ret_7d double")
    r = rk.peer_ranks(df, ("ret_7d",)).first()
    assert (r.ret_7d_rank, r.ret_7d_pct) == (1, 1.0)


def test_epoch_to_trade_date_ignores_the_session_time_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    df = spark.createDataFrame([(1420387200000,), (1420387200000 - 1,), (1420441200000,)], "x bigint")
    got = [r.d for r in df.select(trade_date_from_epoch_ms(F.col("x")).alias("d")).collect()]
    assert got == [D(2015, 1, 5), D(2015, 1, 4), D(2015, 1, 5)]


def test_quarter_lags_are_taken_on_the_calendar(spark):
    start = D(2016, 1, 4)
    series = [(start + dt.timedelta(days=i), 1.0 + i / 1000, 1.0 + i / 1000) for i in range(0, 420, 3)]
    out = met.compute(nav_rows(spark, series)).orderBy("date").toPandas().set_index("date")
    checked = 0
    for day, row in out.iterrows():
        back = day - dt.timedelta(days=90)
        if back in out.index and not math.isnan(row["ret_q2"]):
            assert row["ret_q2"] == pytest.approx(out.loc[back, "ret_90d"], rel=1e-12)
            checked += 1
    assert checked > 0
