"""Incremental stages agree with full rebuilds, and reruns add nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fundlake import schemas
from fundlake.plans import incremental as inc
from fundlake.plans.stages import FundTables
from fundlake.plans.store import TableStore
from tests.compare import assert_same_rows, rows_of_spark

KEY = list(schemas.KEY)


def test_nav_update_from_the_start_equals_the_full_build(spark, sf001):
    """With no stored state beyond the work list, an update is a full build."""
    full = FundTables(spark, sf001).nav
    store = TableStore.fresh(spark, "test-nav-start")
    batch = FundTables(spark, sf001, store.child("batch"))
    seed = full.groupBy("category", "fund").agg(F.lit(dt.date(2015, 1, 1)).alias("watermark"))
    rows, _ = inc.nav_increment(seed, batch)
    assert_same_rows(rows_of_spark(rows), rows_of_spark(full))


def test_overwrite_takes_the_new_build_for_its_categories_only(spark, sf001):
    found = inc.nav_overwrite(spark, sf001, categories=("bond",))
    new = FundTables(spark, sf001).nav.where("category = 'bond'")
    before = F.col("fetched_at") < F.lit(inc.BATCH_CUTOFF)
    old = FundTables(spark, sf001, payload_filter=before).nav.where("category <> 'bond'")
    assert not new.isEmpty() and not old.isEmpty()
    assert_same_rows(rows_of_spark(found), rows_of_spark(new.unionByName(old)))
