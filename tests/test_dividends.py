"""Dividend events against a pandas recomputation from the NAV table."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from fundlake.plans import nav_jobs
from fundlake.plans.stages import FundTables


def test_dividend_events_match_a_recomputation(spark, sf01):
    nav = FundTables(spark, sf01).nav.toPandas().sort_values(["category", "fund", "date"])
    expected = {}
    for (category, fund), g in nav.groupby(["category", "fund"]):
        rows = list(g.itertuples(index=False))
        for prev, cur in zip(rows, rows[1:]):
            raw = (cur.acc_nav - prev.acc_nav) - (cur.unit_nav - prev.unit_nav)
            payout = float(Decimal(repr(raw)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
            if payout != 0:
                expected[(category, fund, cur.date)] = (prev.date, payout)
    actual = {(r.category, r.fund, r.date): (r.prev_date, r.payout) for r in nav_jobs.dividend_events(spark, sf01).collect()}
    assert actual.keys() == expected.keys()
    for k, (prev_date, payout) in actual.items():
        assert prev_date == expected[k][0]
        assert abs(payout - expected[k][1]) < 1e-9
