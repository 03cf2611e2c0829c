"""Metric jobs: the metric tables, the daily calendar view and cross-section lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake import schemas
from fundlake.operators import metrics as met
from fundlake.operators import ranks as rk
from fundlake.plans.stages import FundTables
from fundlake.sources import sinks

# Default category of the cross-section lookup.
LOOKUP_CATEGORY = "index"
# Default horizons, in days, of metrics over several years.
LONG_HORIZONS = (365, 730, 1095, 1825)


def metrics_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Full rebuild of the returns, variances and positive_rates tables."""
    return FundTables(spark, landing_dir).metrics


def _one_table(spark: SparkSession, landing_dir: str, name: str, columns: list[str]) -> DataFrame:
    t = FundTables(spark, landing_dir)
    # Only the selected columns' window expressions survive column pruning.
    rows = met.compute(t.nav, start=t.start).select(*columns)
    path = t.store.path(name)
    sinks.overwrite(rows, path, partition_by=("category",), sort_by=("date", "fund"))
    return sinks.read(spark, path, schemas.sub_schema(schemas.METRICS, columns))


def trailing_returns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The returns table alone."""
    return _one_table(spark, landing_dir, "returns", schemas.returns_columns())


def rolling_variances(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The variances table alone."""
    return _one_table(spark, landing_dir, "variances", schemas.variances_columns())


def positive_rates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The positive-rates table alone."""
    return _one_table(spark, landing_dir, "positive_rates", schemas.positive_rates_columns())


def dense_daily_nav(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Active funds' NAV on a gap-free daily calendar."""
    return met.dense_daily(FundTables(spark, landing_dir).nav)


def cross_section_lookup(
    spark: SparkSession, landing_dir: str, category: str = LOOKUP_CATEGORY, date: str | None = None
) -> DataFrame:
    """All metric rows of one category on one date, by default its latest.

    The category is a partition of the stored table and its files hold few dates
    each, so Parquet statistics let the read skip most of them.
    """
    t = FundTables(spark, landing_dir)
    metrics = t.clustered(t.metrics, "metrics", schemas.METRICS)
    if date is None:
        day = F.lit(t.nav.where(F.col("category") == category).agg(F.max("date")).first()[0])
    else:
        day = F.to_date(F.lit(date))
    return metrics.where((F.col("category") == category) & (F.col("date") == day))


def horizon_metrics(spark: SparkSession, landing_dir: str, horizons: Sequence[int] = LONG_HORIZONS) -> DataFrame:
    """Trailing return, variance and non-losing rate of active funds over any horizons in days, with peer ranks."""
    t = FundTables(spark, landing_dir)
    rows = met.over_horizons(t.nav, horizons)
    rows = t.stage_table(rows, "horizon_metrics", rows.schema)
    key = [*schemas.KEY, "horizon"]
    return rows.join(rk.peer_ranks(rows, ["ret", "var"], ["category", "date", "horizon"], key), key)
