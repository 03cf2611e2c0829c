"""NAV stage: choose a payload per fund, repair accumulated NAV, derive growth.

All per-fund work runs after one hash exchange on (category, fund); the repair
and the growth are two window passes over the same partitioning and sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.sources import payloads as pl

FUND = ("category", "fund")


def latest_choice(validation: DataFrame, worklist: DataFrame) -> DataFrame:
    """Per work-list fund, the readable payload with the latest as_of, fetched_at, fetch_id."""
    best = (
        validation.where(F.col("reason").isNull())
        .groupBy("fund")
        .agg(F.max(F.struct("as_of", "fetched_at", "fetch_id")).alias("best"))
        .select("fund", "best.fetch_id", "best.as_of", "best.fetched_at")
    )
    return worklist.join(best, "fund").select("category", "fund", "fetch_id", "as_of", "fetched_at")


def ingest_rejects(validation: DataFrame, worklist: DataFrame) -> DataFrame:
    """Work-list funds with no readable payload, with the reason of their latest row."""
    per_fund = validation.groupBy("fund").agg(
        F.max(F.col("reason").isNull()).alias("_readable"),
        F.max_by("reason", F.struct("fetched_at", "fetch_id")).alias("_latest_reason"),
    )
    joined = worklist.join(per_fund, "fund", "left")
    reason = F.when(F.col("_readable").isNull(), F.lit(pl.MISSING_PAYLOAD)).when(
        ~F.col("_readable"), F.col("_latest_reason")
    )
    return joined.select("category", "fund", reason.alias("reason")).where(F.col("reason").isNotNull())


def last_point_per_date(points: DataFrame, carry: tuple[str, ...] = (), key: tuple[str, ...] = FUND) -> DataFrame:
    """Keep the point at the largest array position of each (series key, date)."""
    return (
        points.groupBy(*key, *carry, "date")
        .agg(F.max_by(F.struct("unit_nav", "acc_nav"), F.col("pos")).alias("_pt"))
        .select(*key, *carry, "date", F.col("_pt.unit_nav").alias("unit_nav"), F.col("_pt.acc_nav").alias("acc_nav"))
    )


def _series_order(key: tuple[str, ...]) -> Window:
    return Window.partitionBy(*key).orderBy("date")


def repair_acc_nav(points: DataFrame, key: tuple[str, ...] = FUND) -> DataFrame:
    """Fill a missing accumulated NAV as A[k] + (U[t] - U[k]), k the last reported point, else U[t].

    Adds ``acc_nav_reported`` (the published value) and ``repaired``.
    """
    running = _series_order(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    anchor = F.last(F.when(F.col("acc_nav").isNotNull(), F.struct("acc_nav", "unit_nav")), ignorenulls=True).over(running)
    repaired = F.coalesce(F.col("acc_nav"), anchor["acc_nav"] + (F.col("unit_nav") - anchor["unit_nav"]), F.col("unit_nav"))
    return points.select(
        "*",
        F.col("acc_nav").alias("acc_nav_reported"),
        F.col("acc_nav").isNull().alias("repaired"),
    ).withColumn("acc_nav", repaired)


def growth_after(repaired: DataFrame, watermark: Column, key: tuple[str, ...] = FUND) -> DataFrame:
    """Growth over points dated on or after the watermark; rows dated after it are emitted.

    growth = (A[t] - A[t-1]) / U[t-1] against the previous such point, null when
    U[t-1] is 0, and 0 for a point without one.
    """
    w = _series_order(key)
    anchored = repaired.where(F.col("date") >= watermark)
    prev_acc = F.lag("acc_nav").over(w)
    prev_unit = F.lag("unit_nav").over(w)
    growth = F.when(prev_unit.isNull(), F.lit(0.0)).otherwise(F.try_divide(F.col("acc_nav") - prev_acc, prev_unit))
    return anchored.withColumn("growth", growth).where(F.col("date") > watermark)


def derive_nav(points: DataFrame, watermark: Column, key: tuple[str, ...] = FUND) -> DataFrame:
    """points (category, fund, pos, date, unit_nav, acc_nav [, watermark]) to NAV rows after the watermark.

    ``key`` names one series; it is (category, fund) for a build and adds the
    fetch_id when several payloads of a fund are derived side by side.  One
    hash exchange on (category, fund) serves the dedup and both window passes.
    """
    carry = ("watermark",) if "watermark" in points.columns else ()
    # a publication time outside the calendar gives no date, and so no row
    dated = points.where(F.col("date").isNotNull())
    deduped = last_point_per_date(dated.repartition(*FUND), carry, key)
    rows = growth_after(repair_acc_nav(deduped, key), watermark, key)
    return rows.select(*key, "date", "unit_nav", "acc_nav", "growth")


def chosen_points(scanned: DataFrame, choice: DataFrame, prepare=None) -> DataFrame:
    """Aligned points of the chosen payloads, tagged with the choice's category (and watermark).

    ``choice`` is one row per (category, fund) naming a fetch_id; it is joined
    to the landed rows before any text is decoded, so only chosen payloads are
    parsed and exploded.  Repeated landed copies of a fetch repeat its points,
    which ``last_point_per_date`` collapses.
    """
    keep = tuple(c for c in choice.columns if c not in ("fund", "fetch_id", "as_of", "fetched_at"))
    rows = scanned.join(choice.select("fetch_id", *keep), "fetch_id")
    if prepare is not None:
        rows = prepare(rows)
    return pl.aligned_points(pl.parse(rows, keep), keep)


def freshness_gate(choice: DataFrame, watermark: Column) -> DataFrame:
    """Keep a payload only when the stored watermark is before as_of minus one day."""
    return choice.where(watermark < F.date_sub(F.col("as_of"), 1))
