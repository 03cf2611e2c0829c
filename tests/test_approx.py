"""Approximate percentiles and quartiles stay within their stated bounds of the exact answers."""

from __future__ import annotations

import numpy as np

from fundlake import schemas
from fundlake.plans import rank_jobs
from fundlake.plans.stages import FundTables


def test_approx_peer_percentile_is_close_and_monotone(spark, sf01):
    approx = rank_jobs.approx_peer_percentile(spark, sf01).toPandas()
    exact = FundTables(spark, sf01).ranks.select("category", "fund", "date", "ret_366d_pct").toPandas()
    both = approx.merge(exact, on=["category", "fund", "date"], how="outer", indicator=True)
    assert (both["_merge"] == "both").all()
    assert (both["pct_approx"].isna() == both["value"].isna()).all()
    assert (both["pct_approx"].isna() == both["ret_366d_pct"].isna()).all()
    present = both.dropna(subset=["value"])
    assert (present["pct_approx"] - present["ret_366d_pct"]).abs().max() <= 0.01
    for _, group in present.groupby(["category", "date"]):
        ordered = group.sort_values("value")
        assert ordered["pct_approx"].is_monotonic_increasing
        assert (ordered.groupby("value")["pct_approx"].nunique() == 1).all()


def test_approx_quartiles_sit_near_their_ranks(spark, sf01):
    quartiles = rank_jobs.approx_category_quantiles(spark, sf01).toPandas()
    metrics = FundTables(spark, sf01).metrics.toPandas()
    long = metrics.melt(id_vars=["category", "date"], value_vars=list(schemas.RETURN_COLUMNS), var_name="metric").dropna()
    values = {k: np.sort(g["value"].to_numpy()) for k, g in long.groupby(["category", "date", "metric"])}
    assert len(values) == len(quartiles)
    for row in quartiles.itertuples(index=False):
        sorted_values = values[(row.category, row.date, row.metric)]
        n = len(sorted_values)
        assert row.n == n
        assert row.q25 <= row.q50 <= row.q75
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            first = np.searchsorted(sorted_values, q, "left") + 1
            last = np.searchsorted(sorted_values, q, "right")
            assert first <= last, "a quartile must be one of the values"
            distance = max(0.0, first - p * n, p * n - last)
            assert distance <= 0.01 * n + 1
