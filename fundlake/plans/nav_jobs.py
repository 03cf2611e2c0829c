"""NAV jobs: the full NAV rebuild and the reports and lookups built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake import schemas
from fundlake.functions.dates import lit_date
from fundlake.operators import metrics as met
from fundlake.operators import nav as navop
from fundlake.plans.joins import bounds, spread
from fundlake.plans.stages import FundTables
from fundlake.sources import payloads as pl

FUND = ["category", "fund"]

# Default date up to which NAV counts as already stored.
STORED_UNTIL = "2026-11-30"
# Default silence, in days, beyond which a gap in published NAV is reported.
GAP_DAYS = 14
# Default fund for the history lookup.
LOOKUP_FUND = "008888"


def nav_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Full rebuild of repaired NAV with growth; also writes the rejects table."""
    return FundTables(spark, landing_dir).nav


def ingest_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Work-list funds without a usable payload, with the reason."""
    return FundTables(spark, landing_dir).rejects


def latest_payloads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The payload a full rebuild ingests for each work-list fund."""
    return FundTables(spark, landing_dir).choice


def _watermarks(t: FundTables, until: str) -> DataFrame:
    stored = t.nav.where(F.col("date") <= lit_date(until)).groupBy(*FUND).agg(F.max("date").alias("_w"))
    return t.worklist.join(stored, FUND, "left").select(
        *FUND, F.coalesce(F.col("_w"), lit_date(schemas.HISTORY_START)).alias("watermark")
    )


def fund_watermarks(spark: SparkSession, landing_dir: str, until: str = STORED_UNTIL) -> DataFrame:
    """Last stored NAV date of each work-list fund (NAV stored up to ``until``)."""
    return _watermarks(FundTables(spark, landing_dir), until)


def freshness_gate(spark: SparkSession, landing_dir: str, until: str = STORED_UNTIL) -> DataFrame:
    """Readable payloads new enough to ingest against each fund's stored watermark."""
    t = FundTables(spark, landing_dir)
    readable = t.validation.where(F.col("reason").isNull()).select("fund", "fetch_id", "as_of")
    candidates = _watermarks(t, until).join(readable, "fund")
    return navop.freshness_gate(candidates, F.col("watermark")).select("category", "fund", "fetch_id", "as_of", "watermark")


def _chosen_points(t: FundTables) -> DataFrame:
    return t.points_of(t.choice.select("category", "fund", "fetch_id"))


def duplicate_dates_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dates the ingested payload publishes more than once, and the value ingest keeps."""
    points = _chosen_points(FundTables(spark, landing_dir))
    grouped = points.groupBy("category", "fund", "date").agg(
        F.countDistinct("pos").alias("n_points"),
        F.countDistinct("unit_nav").alias("n_values"),
        F.max_by("unit_nav", "pos").alias("kept_unit_nav"),
    )
    return grouped.where(F.col("n_points") >= 2)


def acc_nav_repair(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Accumulated NAV over each ingested fund's whole published series, filled values flagged."""
    points = _chosen_points(FundTables(spark, landing_dir))
    repaired = navop.repair_acc_nav(navop.last_point_per_date(points.repartition(*FUND)))
    return repaired.select("category", "fund", "date", "unit_nav", "acc_nav_reported", "acc_nav", "repaired")


def acc_repair_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How much of each fund's accumulated NAV was filled in, and the longest filled run."""
    rows = acc_nav_repair(spark, landing_dir)
    w = Window.partitionBy(*FUND).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = rows.select(
        *FUND,
        "repaired",
        F.sum((~F.col("repaired")).cast("long")).over(w).alias("_reported_before"),
    )
    runs = (
        tagged.where(F.col("repaired"))
        .groupBy(*FUND, "_reported_before")
        .agg(F.count("*").alias("_run"))
        .groupBy(*FUND)
        .agg(
            F.max("_run").alias("longest_run"),
            F.sum(F.when(F.col("_reported_before") == 0, F.col("_run"))).alias("n_leading"),
        )
    )
    totals = rows.groupBy(*FUND).agg(F.count("*").alias("n_points"), F.count(F.when(F.col("repaired"), 1)).alias("n_repaired"))
    return totals.join(runs, FUND, "left").select(
        *FUND,
        "n_points",
        "n_repaired",
        F.coalesce(F.col("n_leading"), F.lit(0)).cast("long").alias("n_leading"),
        F.coalesce(F.col("longest_run"), F.lit(0)).cast("long").alias("longest_run"),
    )


def series_mismatch_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ingested payloads whose two series differ in length."""
    t = FundTables(spark, landing_dir)
    choice = t.choice.select("fetch_id", "category")
    lo, hi = bounds(choice, "fetch_id")
    landed = t.scanned if lo is None else t.scanned.where(F.col("fetch_id").between(lo, hi))
    rows = spread(landed.join(choice, "fetch_id"), t.landed)
    lengths = pl.series_lengths(pl.parse(rows, ("category",)), ("category",)).select("category", "fund", "fetch_id", "n_unit", "n_acc")
    diff = F.col("n_unit") - F.col("n_acc")
    return (
        lengths.dropDuplicates(["category", "fund"])
        .where(diff != 0)
        .select(
            "category",
            "fund",
            "fetch_id",
            "n_unit",
            "n_acc",
            F.greatest(diff, F.lit(0)).alias("filled"),
            F.greatest(-diff, F.lit(0)).alias("dropped"),
        )
    )


def nav_revision_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Past NAV values that the provider revised between fetches."""
    t = FundTables(spark, landing_dir)
    readable = t.validation.where(F.col("reason").isNull()).select("fetch_id", "fund", "as_of", "fetched_at")
    newer = Window.partitionBy(*FUND).orderBy("as_of", "fetched_at", "fetch_id")
    tagged = readable.join(t.worklist, "fund").select("fetch_id", "category", F.row_number().over(newer).alias("turn"))
    tagged = t.written(tagged, "readable_payloads")
    keep = ("category", "turn")
    rows = spread(t.scanned.join(tagged, "fetch_id"), t.landed)
    points = pl.aligned_points(pl.parse(rows, keep), keep)
    # Landed copies of one fetch repeat its points; the payload's turn in the key collapses them.
    per_payload = points.groupBy("category", "fund", "turn", "date").agg(F.max_by("unit_nav", "pos").alias("unit_nav"))
    # nearly all payloads agree on a date's value, so few rows are left per date
    per_value = per_payload.groupBy("category", "fund", "date", "unit_nav").agg(F.count("*").alias("_n"), F.max("turn").alias("_turn"))
    grouped = per_value.groupBy("category", "fund", "date").agg(
        F.sum("_n").alias("n_payloads"),
        F.count("*").alias("n_values"),
        F.min("unit_nav").alias("min_unit_nav"),
        F.max("unit_nav").alias("max_unit_nav"),
        F.max_by("unit_nav", "_turn").alias("latest_unit_nav"),
    )
    return grouped.where(F.col("n_values") >= 2)


def fund_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Span, row count, longest silence and activity of each fund's stored NAV."""
    nav = FundTables(spark, landing_dir).nav
    w = Window.partitionBy(*FUND).orderBy("date")
    gaps = nav.select(*FUND, "date", F.datediff(F.col("date"), F.lag("date").over(w)).alias("_gap"))
    per_fund = gaps.groupBy(*FUND).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("n_rows"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("max_gap_days"),
    )
    latest = F.broadcast(met.category_latest(nav))
    return per_fund.join(latest, "category").select(
        *FUND, "first_date", "last_date", "n_rows", "max_gap_days", (F.col("last_date") == F.col("latest")).alias("active")
    )


def nav_gaps(spark: SparkSession, landing_dir: str, min_days: int = GAP_DAYS) -> DataFrame:
    """Consecutive published dates more than ``min_days`` apart."""
    nav = FundTables(spark, landing_dir).nav
    w = Window.partitionBy(*FUND).orderBy("date")
    pairs = nav.select(*FUND, F.lag("date").over(w).alias("gap_start"), F.col("date").alias("gap_end"))
    gaps = pairs.select("*", F.datediff("gap_end", "gap_start").alias("gap_days"))
    return gaps.where(F.col("gap_days") > min_days)


def dividend_events(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per-share payouts: the part of the accumulated-NAV change the unit NAV does not show."""
    nav = FundTables(spark, landing_dir).nav
    w = Window.partitionBy(*FUND).orderBy("date")
    payout = (F.col("acc_nav") - F.lag("acc_nav").over(w)) - (F.col("unit_nav") - F.lag("unit_nav").over(w))
    events = nav.select(*FUND, "date", F.lag("date").over(w).alias("prev_date"), F.round(payout, 4).alias("payout"))
    return events.where(F.col("prev_date").isNotNull() & (F.col("payout") != 0))


def ordered_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """NAV rows sorted by category, fund and date, with each row's position in its fund's history."""
    nav = FundTables(spark, landing_dir).nav
    seq = F.row_number().over(Window.partitionBy(*FUND).orderBy("date")).cast("long")
    return nav.select(*nav.columns, seq.alias("seq")).orderBy("category", "fund", "date")


def fund_history_lookup(spark: SparkSession, landing_dir: str, fund: str = LOOKUP_FUND) -> DataFrame:
    """One fund's stored NAV history in every category it is filed under, read from files of few funds."""
    t = FundTables(spark, landing_dir)
    nav = t.clustered(t.nav, "nav", schemas.NAV)
    return nav.where(F.col("fund") == F.lit(fund)).orderBy("date", "category")


def active_funds(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Funds that published on their category's latest date."""
    return met.active_funds(FundTables(spark, landing_dir).nav)


def inactive_funds(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Funds left out of metrics, with how many days they trail their category."""
    nav = FundTables(spark, landing_dir).nav
    last = nav.groupBy(*FUND).agg(F.max("date").alias("last_date"))
    latest = F.broadcast(met.category_latest(nav))
    behind = last.join(latest, "category").where(F.col("last_date") < F.col("latest"))
    return behind.select(*FUND, "last_date", F.datediff("latest", "last_date").alias("days_behind"))


def category_watermarks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Latest NAV date of each category."""
    return met.category_latest(FundTables(spark, landing_dir).nav)
