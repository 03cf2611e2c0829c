"""Physical plan shape: no Python in the batch hot path, no cartesian products, pruned scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from fundlake.operators import metrics as met
from fundlake.operators import ranks as rk
from fundlake.plans import nav_jobs, payload_jobs, rank_jobs
from fundlake.plans.stages import FundTables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stage_plans_stay_in_the_jvm(spark, sf001):
    t = FundTables(spark, sf001)
    for df in (t.nav, met.compute(t.nav), rk.peer_ranks(met.compute(t.nav))):
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_metrics_shuffle_once_on_the_fund(spark, sf001):
    t = FundTables(spark, sf001)
    plan = met.compute(t.nav)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) <= 2, plan
    assert any("category" in s and "fund" in s for s in shuffles)


def test_fetch_reports_do_not_read_payload_text(spark, sf001):
    import re

    plan = plan_of(payload_jobs.orphan_payloads(spark, sf001))
    scans = [line for line in plan.splitlines() if "nav_payloads.parquet" in line]
    assert scans
    for line in scans:
        read = re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
        assert "payload:" not in read and "fetch_id" in read


def test_rank_tasks_are_sized_by_the_values_they_sort(spark, monkeypatch):
    monkeypatch.setattr(rk, "TASK_VALUES", 100)
    rows = spark.range(200).selectExpr("'bond' AS category", "cast(id AS string) AS fund", "date '2026-01-01' AS date", "id * 1.0D AS ret", "id * 2.0D AS var")
    plan = plan_of(rk.peer_ranks(rows, ["ret", "var"]))
    # 400 values make five tasks, which Spark may not merge
    assert any("Exchange hashpartitioning" in line and " 5), REPARTITION_BY_NUM" in line for line in plan.splitlines()), plan


def test_revisions_are_counted_without_repeating_points(spark, sf001):
    assert "Expand" not in plan_of(nav_jobs.nav_revision_report(spark, sf001))


def test_payloads_are_decoded_only_once_chosen(spark, sf001):
    t = FundTables(spark, sf001)
    lines = plan_of(t.points_of(t.choice.select("category", "fund", "fetch_id"))).splitlines()
    decoding = [i for i, line in enumerate(lines) if "from_json" in line]
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    # a plan lists later steps first
    assert decoding and max(decoding) < join


def test_ranks_never_sort_stacked_rows(spark, sf001):
    assert "Window" not in plan_of(rk.peer_ranks(FundTables(spark, sf001).metrics))


def test_horizon_tasks_are_sized_by_the_rows_they_yield(spark, sf001):
    nav = FundTables(spark, sf001).nav
    rows = nav.count()
    plan = plan_of(met.over_horizons(nav, [30, 60], task_rows=rows))
    # two horizons make three tasks, which Spark may not merge
    assert any("Exchange hashpartitioning(category" in line and " 3), REPARTITION_BY_NUM" in line for line in plan.splitlines()), plan


def test_growth_is_rounded_without_decimal_text(spark, sf001):
    assert "round(" not in plan_of(met.compute(FundTables(spark, sf001).nav))
    values = [0.5, -0.5, 0.49999999999999994, 1.5, -2.5, 2.4999999999, 999999999999.5, -3.0, 0.0]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(met._rounded(F.col("v")), F.round("v").cast("long"))
    assert all(ours == theirs for ours, theirs in rows.collect())


def test_return_statistics_compute_no_variances(spark, sf001):
    for job in (rank_jobs.category_daily_stats, rank_jobs.approx_category_quantiles):
        plan = plan_of(job(spark, sf001))
        # reading stored metrics would mean that all of them had been computed
        assert "Window" in plan and "_high" not in plan and "_lose" not in plan


def test_latest_screens_store_only_the_latest_rows(spark, sf001):
    t = FundTables(spark, sf001)
    ranked = rank_jobs._latest_ranked(t, ("ret_90d",))
    stored = spark.read.parquet(t.store.path("_stage/latest_metrics"))
    assert set(stored.columns) == {"category", "fund", "date", "ret_90d"}
    assert stored.select("category", "date").distinct().count() == stored.select("category").distinct().count()
    assert ranked.count() == stored.count() > 0
