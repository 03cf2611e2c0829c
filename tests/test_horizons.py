"""Metrics over horizons that the caller chooses."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundlake import schemas
from fundlake.operators import metrics
from fundlake.plans import metric_jobs
from fundlake.plans.stages import FundTables
from tests.compare import assert_same_rows, rows_of_spark


def test_usual_horizons_give_the_stored_metrics_and_ranks(spark, sf001):
    found = metric_jobs.horizon_metrics(spark, sf001, schemas.HORIZONS)
    t = FundTables(spark, sf001)
    wide = t.metrics.join(t.ranks, list(schemas.KEY))
    for horizon in schemas.HORIZONS:
        ret, var = f"ret_{horizon}d", f"var_{horizon}d"
        names = [ret, var, f"pos_{horizon}d", f"{ret}_rank", f"{ret}_pct", f"{var}_rank", f"{var}_pct"]
        stored = wide.where(F.col(var).isNotNull()).select(*schemas.KEY, *names)
        mine = found.where(F.col("horizon") == horizon).drop("horizon")
        assert mine.columns[3:] == ["ret", "var", "pos", "ret_rank", "ret_pct", "var_rank", "var_pct"]
        assert_same_rows(rows_of_spark(mine), rows_of_spark(stored))


def test_horizons_of_years_begin_when_the_history_covers_them(spark, sf001):
    found = metric_jobs.horizon_metrics(spark, sf001)
    assert {row.horizon for row in found.select("horizon").distinct().collect()} == set(metric_jobs.LONG_HORIZONS)
    first = FundTables(spark, sf001).nav.groupBy("category", "fund").agg(F.min("date").alias("first"))
    early = found.join(first, ["category", "fund"]).where(F.datediff("date", "first") < F.col("horizon"))
    assert early.isEmpty()


@pytest.mark.parametrize("horizons", [[], [0, 7]])
def test_horizons_are_positive(spark, horizons):
    with pytest.raises(ValueError, match="from 1 on"):
        metrics.over_horizons(spark.createDataFrame([], schemas.NAV), horizons)
