"""Payload jobs: scan, validate and explode landed NAV scripts, and audit fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions.dates import shanghai_date, trade_date_from_epoch_ms
from fundlake.plans.joins import spread
from fundlake.plans.stages import FundTables
from fundlake.sources import payloads as pl


def payload_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per distinct landed fetch, tagged with its fund code."""
    return pl.distinct_fetches(FundTables(spark, landing_dir).scanned)


def payload_validate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Publication date and first reject reason of every distinct fetch."""
    return FundTables(spark, landing_dir).validation


def _readable_rows(t: FundTables, reasons: tuple[str | None, ...]) -> DataFrame:
    """Landed rows (one copy per fetch) whose validation reason is in ``reasons``."""
    wanted = F.col("reason").isNull() if None in reasons else F.lit(False)
    named = [r for r in reasons if r is not None]
    if named:
        wanted = wanted | F.col("reason").isin(named)
    ids = t.validation.where(wanted).select("fetch_id")
    rows = t.scanned.join(ids, "fetch_id", "left_semi")
    return spread(pl.distinct_fetches(rows), t.landed)


def unit_nav_extract(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every unit-NAV point of payloads with a readable unit series."""
    t = FundTables(spark, landing_dir)
    return pl.unit_points(pl.parse(_readable_rows(t, (None, pl.BAD_ACC_SERIES))))


def acc_nav_extract(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every accumulated-NAV element of readable payloads."""
    t = FundTables(spark, landing_dir)
    return pl.acc_points(pl.parse(_readable_rows(t, (None,))))


def nav_align(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unit points paired by position with accumulated NAV and dated in Asia/Shanghai."""
    t = FundTables(spark, landing_dir)
    return pl.aligned_points(pl.parse(_readable_rows(t, (None,))))


def epoch_to_trade_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct publication instants with their Asia/Shanghai trade date."""
    points = unit_nav_extract(spark, landing_dir)
    return points.select("epoch_ms").distinct().select("epoch_ms", trade_date_from_epoch_ms(F.col("epoch_ms")).alias("date"))


def orphan_payloads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed funds that are not on the ingest work list."""
    t = FundTables(spark, landing_dir)
    fetches = t.scanned.select("fetch_id", "fund", "fetched_at").dropDuplicates(["fetch_id"])
    per_fund = fetches.groupBy("fund").agg(F.count("*").alias("n_fetches"), F.max("fetched_at").alias("last_fetched_at"))
    orphans = per_fund.join(t.worklist.select("fund").distinct(), "fund", "left_anti")
    listed = t.catalog.select("fund").distinct().withColumn("_listed", F.lit(True))
    return orphans.join(listed, "fund", "left").select(
        "fund", "n_fetches", F.coalesce(F.col("_listed"), F.lit(False)).alias("in_catalog"), "last_fetched_at"
    )


def stale_payloads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Readable payloads whose header lags the fetch date or that an earlier fetch already beat.

    "An earlier fetch had newer data" is a running maximum over a fund's
    fetches.  A single hot fund can own a large share of all fetches, so the
    maximum is built in two levels: per (fund, fetch day) maxima, whose
    per-fund prefix is a window over a few rows per day, plus a window inside
    each (fund, day).  No task ever holds a whole fund's fetches.
    """
    readable = FundTables(spark, landing_dir).validation.where(F.col("reason").isNull())
    micros = F.unix_micros("fetched_at")
    rows = readable.select("fetch_id", "fund", "fetched_at", "as_of", F.floor(micros / F.lit(86_400_000_000)).alias("_day"))
    per_day = rows.groupBy("fund", "_day").agg(F.max("as_of").alias("_day_max"))
    earlier_days = Window.partitionBy("fund").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_day.select("fund", "_day", F.max("_day_max").over(earlier_days).alias("_before_day"))
    same_day_earlier = Window.partitionBy("fund", "_day").orderBy(F.unix_micros("fetched_at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    tagged = rows.select("*", F.max("as_of").over(same_day_earlier).alias("_within_day")).join(prefix, ["fund", "_day"])
    newest_earlier = F.greatest(F.col("_before_day"), F.col("_within_day"))
    fetched_date = shanghai_date(F.col("fetched_at"))
    flagged = tagged.select(
        "fetch_id",
        "fund",
        fetched_date.alias("fetched_date"),
        "as_of",
        F.datediff(fetched_date, F.col("as_of")).alias("lag_days"),
        F.coalesce(newest_earlier > F.col("as_of"), F.lit(False)).alias("superseded"),
    )
    return flagged.where((F.col("lag_days") > 1) | F.col("superseded"))


def fetch_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per fund: fetches, usable fetches, fetch span and freshest readable data."""
    v = FundTables(spark, landing_dir).validation
    readable = F.col("reason").isNull()
    return v.groupBy("fund").agg(
        F.count("*").alias("n_fetches"),
        F.count(F.when(readable, 1)).alias("n_readable"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(readable, F.col("as_of"))).alias("max_as_of"),
    )
