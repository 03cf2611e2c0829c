"""Incremental stages: append only what is new after each stored watermark.

A full run is an incremental run whose watermark is the start of history, so
both modes share the stage operators.  Every increment is staged (written and
read back) before it is appended, because the append target is also an input
of the plan, and every append skips keys already stored, so a job restarted
after a failure at any point converges to the same tables.  Each stage
appends to its watermark table last.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake import schemas
from fundlake.functions.dates import lit_date
from fundlake.operators import metrics as met
from fundlake.operators import nav as navop
from fundlake.operators import ranks as rk
from fundlake.plans import watermarks
from fundlake.plans.joins import bounds, spread
from fundlake.plans.stages import (
    METRIC_TABLES,
    RANK_TABLES,
    FundTables,
    write_metric_tables,
    write_rank_tables,
)
from fundlake.plans.store import TableStore
from fundlake.sources import sinks

FUND = ["category", "fund"]
KEY = list(schemas.KEY)

# Default cut-off between stored payloads and a newly landed batch.
BATCH_CUTOFF = datetime(2026, 12, 10, tzinfo=timezone.utc)
# Default date up to which metrics and ranks count as already stored.
STORED_UNTIL = "2026-11-30"
# Default first date re-ranked by a backfill.
RERANK_FROM = "2026-12-01"
# Default categories replaced by a partial NAV overwrite.
OVERWRITE_CATEGORIES = ("bond",)
# Look-back, in days, that every metric needs before the first new date.
METRIC_LOOKBACK_DAYS = 366
# Days before it in which nearly every fund has published.
LOOKBACK_SLACK_DAYS = 31


def stage(spark: SparkSession, df: DataFrame, path: str, schema) -> DataFrame:
    """Write ``df`` once and read it back, cutting its lineage."""
    sinks.overwrite(df.select(*schema.fieldNames()), path)
    return sinks.read(spark, path, schema)


# -- NAV ------------------------------------------------------------------------------------------
def nav_increment(marks: DataFrame, batch: FundTables, new_funds: bool = False) -> tuple[DataFrame, DataFrame]:
    """New NAV rows and rejects of a landed batch after each fund's watermark in ``marks``.

    The work list is the funds of ``marks``, or with ``new_funds`` those of the
    catalog; a fund without a watermark starts at the beginning of history.  Its
    batch payload is chosen as a full build chooses, gated on its watermark, and
    its rows after the watermark are derived with growth anchored on the point
    dated at the watermark.
    """
    worklist = batch.worklist if new_funds else marks.select(*FUND)
    choice = navop.latest_choice(batch.validation, worklist).join(marks, FUND, "left")
    choice = choice.withColumn("watermark", F.coalesce("watermark", lit_date(batch.start)))
    gated = navop.freshness_gate(choice, F.col("watermark")).select(*FUND, "fetch_id", "watermark")
    gated = batch.written(gated, "chosen_payloads")
    lo, hi = bounds(gated, "fetch_id")
    landed = batch.scanned if lo is None else batch.scanned.where(F.col("fetch_id").between(lo, hi))
    points = navop.chosen_points(landed, gated, prepare=lambda rows: spread(rows, batch.landed))
    rows = navop.derive_nav(points, F.col("watermark"))
    return rows, navop.ingest_rejects(batch.validation, worklist)


def append_nav(spark: SparkSession, store: TableStore, rows: DataFrame) -> None:
    sinks.append_new(spark, rows, store.path("nav"), schemas.NAV, KEY, partition_by=("category",), sort_by=("fund", "date"))


def refresh_nav(spark: SparkSession, store: TableStore, batch: FundTables, new_funds: bool = False) -> DataFrame:
    """Append a batch's new NAV rows to the stored table and return them.

    A stop at any point followed by the same call gives the table of one run.
    """
    rows, rejects = nav_increment(watermarks.read(spark, store, "nav"), batch, new_funds)
    staged = stage(spark, rows, store.path("nav_increment"), schemas.NAV)
    sinks.overwrite(rejects, store.path("batch_rejects"))
    append_nav(spark, store, staged)
    watermarks.record(store, "nav", staged)
    return staged


def _split(spark: SparkSession, landing_dir: str, store: TableStore, cutoff: datetime) -> tuple[FundTables, FundTables]:
    before = F.col("fetched_at") < F.lit(cutoff)
    stored = FundTables(spark, landing_dir, store, payload_filter=before)
    batch = FundTables(spark, landing_dir, store.child("batch"), payload_filter=~before)
    return stored, batch


def nav_update(spark: SparkSession, landing_dir: str, cutoff: datetime = BATCH_CUTOFF) -> DataFrame:
    """Append each stored fund's rows after its own watermark from payloads landed at or after ``cutoff``."""
    store = TableStore.fresh(spark, "nav-update")
    stored, batch = _split(spark, landing_dir, store, cutoff)
    watermarks.record(store, "nav", stored.nav)
    return refresh_nav(spark, store, batch)


def nav_append(spark: SparkSession, landing_dir: str, cutoff: datetime = BATCH_CUTOFF) -> DataFrame:
    """The stored NAV table after appending a batch's new rows; stored keys are never rewritten."""
    store = TableStore.fresh(spark, "nav-append")
    stored, batch = _split(spark, landing_dir, store, cutoff)
    watermarks.record(store, "nav", stored.nav)
    refresh_nav(spark, store, batch)
    return sinks.read(spark, store.path("nav"), schemas.NAV)


def nav_overwrite(
    spark: SparkSession,
    landing_dir: str,
    cutoff: datetime = BATCH_CUTOFF,
    categories: tuple[str, ...] = OVERWRITE_CATEGORIES,
) -> DataFrame:
    """Replace the stored NAV of ``categories`` with a fresh full build; other partitions keep their files.

    A category for which the build finds no rows becomes empty.
    """
    store = TableStore.fresh(spark, "nav-overwrite")
    stored = FundTables(spark, landing_dir, store, payload_filter=F.col("fetched_at") < F.lit(cutoff))
    _ = stored.nav
    rebuild = FundTables(spark, landing_dir, store.child("rebuild")).nav
    sinks.replace_categories(rebuild, store.path("nav"), categories, sort_by=("fund", "date"))
    return sinks.read(spark, store.path("nav"), schemas.NAV)


# -- metrics --------------------------------------------------------------------------------------
def metrics_increment(
    spark: SparkSession,
    nav: DataFrame,
    store: TableStore,
    start: str = schemas.HISTORY_START,
    active_only: bool = True,
) -> DataFrame:
    """Metric rows after each fund's last stored metric date, from a bounded NAV look-back.

    Per fund, only NAV dated from the last row at or before ``watermark - 366``
    on is read.  Running sums over that slice differ from those over the whole
    history by a constant, so every window difference, and so every metric, is
    exactly what a full rebuild gives.  The spans of funds come from the log of
    NAV appends, or from ``nav`` where the store has none.
    """
    stored = watermarks.read(spark, store, "metrics").withColumnRenamed("watermark", "_w")
    spans = watermarks.spans(spark, store, "nav")
    if spans.isEmpty():
        spans = met.fund_bounds(nav)
    spans = stage(spark, spans, store.path("fund_spans"), spans.schema)
    latest = spans.groupBy("category").agg(F.max("last_date").alias("latest"))
    if active_only:
        # funds that stopped publishing get no metrics, so their history is not read again
        spans = spans.join(latest, "category").where(F.col("last_date") == F.col("latest"))
    funds = spans.join(stored, FUND, "left").select(
        *FUND, "first_date", "last_date", F.coalesce(F.col("_w"), lit_date(start)).alias("watermark")
    )
    return met.compute(_look_back(spark, nav, funds, store), start=start, latest=latest, active_only=active_only)


def _look_back(spark: SparkSession, nav: DataFrame, funds: DataFrame, store: TableStore) -> DataFrame:
    """NAV rows that metrics after each fund's ``watermark`` need, with the columns of ``funds``.

    Nearly all funds are up to date and published shortly before the look-back
    begins, so dates from then on suffice, by a literal filter on the stored
    table.  Earlier dates are read only for funds that need them: those that join
    late, fell behind or were silent for long.
    """
    newest = funds.agg(F.max("watermark")).first()[0]
    if newest is None:
        return nav.join(funds, FUND)
    since = newest - timedelta(days=METRIC_LOOKBACK_DAYS + LOOKBACK_SLACK_DAYS)
    recent = nav.where(F.col("date") >= F.lit(since))

    def with_seeds(rows: DataFrame, of: DataFrame) -> DataFrame:
        cutoff = F.date_sub("watermark", METRIC_LOOKBACK_DAYS)
        before = rows.select(*FUND, "date").join(of.select(*FUND, "watermark"), FUND).where(F.col("date") <= cutoff)
        return of.join(before.groupBy(*FUND).agg(F.max("date").alias("_seed")), FUND, "left")

    state = with_seeds(recent, funds)
    state = stage(spark, state, store.path("fund_look_backs"), state.schema)
    reaches_back = F.col("_seed").isNull() & (F.col("first_date") < F.lit(since))
    parts = [(recent, state.where(~reaches_back))]
    early = state.where(reaches_back).drop("_seed")
    if not early.isEmpty():
        parts.append((nav, with_seeds(nav, early)))
    needed = [
        rows.join(of, FUND).where(F.col("date") >= F.coalesce("_seed", "first_date")).drop("_seed") for rows, of in parts
    ]
    return reduce(DataFrame.unionByName, needed)


def refresh_metrics(spark: SparkSession, store: TableStore, nav: DataFrame, active_only: bool = True) -> DataFrame:
    """Append the metric rows that the stored tables lack and return them; safe to call again after a stop."""
    rows = metrics_increment(spark, nav, store, active_only=active_only)
    staged = stage(spark, rows, store.path("metrics_increment"), schemas.METRICS)
    append_metrics(spark, store, staged)
    watermarks.record(store, "metrics", staged)
    return staged


def append_metrics(spark: SparkSession, store: TableStore, rows: DataFrame) -> None:
    """Append to positive_rates, variances and returns."""
    for name, columns in sorted(METRIC_TABLES, key=lambda t: t[0] == "returns"):
        sinks.append_new(
            spark,
            rows.select(*columns()),
            store.path(name),
            schemas.sub_schema(schemas.METRICS, columns()),
            KEY,
            partition_by=("category",),
            sort_by=("date", "fund"),
        )


def metrics_update(spark: SparkSession, landing_dir: str, until: str = STORED_UNTIL) -> DataFrame:
    """New metric rows after each fund's last metric date stored up to ``until``, appended to the tables."""
    store = TableStore.fresh(spark, "metrics-update")
    t = FundTables(spark, landing_dir, store)
    write_metric_tables(store, met.compute(t.nav).where(F.col("date") <= lit_date(until)))
    watermarks.record(store, "nav", t.nav)
    watermarks.record(store, "metrics", sinks.read(spark, store.path("returns"), schemas.KEY_SCHEMA))
    return refresh_metrics(spark, store, t.nav)


# -- ranks ----------------------------------------------------------------------------------------
def rank_watermarks(spark: SparkSession, store: TableStore, metrics: DataFrame, start: str = schemas.HISTORY_START) -> DataFrame:
    """Last ranked date per category of the metrics, or the start of history."""
    last = watermarks.read(spark, store, "ranks", ("category",)).withColumnRenamed("watermark", "_w")
    categories = metrics.select("category").distinct()
    return categories.join(last, "category", "left").select("category", F.coalesce("_w", lit_date(start)).alias("watermark"))


def ranks_increment(spark: SparkSession, metrics: DataFrame, store: TableStore) -> DataFrame:
    """Ranks of every (category, date) after the category's last ranked date."""
    # One row per category: bounded by the fixed set of categories.
    w = F.broadcast(rank_watermarks(spark, store, metrics))
    pending = metrics.join(w, "category").where(F.col("date") > F.col("watermark")).drop("watermark")
    return rk.peer_ranks(pending)


def refresh_ranks(spark: SparkSession, store: TableStore, metrics: DataFrame) -> DataFrame:
    """Append ranks of the dates not ranked yet and return them; safe to call again after a stop."""
    staged = stage(spark, ranks_increment(spark, metrics, store), store.path("ranks_increment"), schemas.RANKS)
    append_ranks(spark, store, staged)
    watermarks.record(store, "ranks", staged, ("category",))
    return staged


def append_ranks(spark: SparkSession, store: TableStore, rows: DataFrame) -> None:
    """Append to variance_ranks and return_ranks."""
    for name, columns in RANK_TABLES:
        sinks.append_new(
            spark,
            rows.select(*columns()),
            store.path(name),
            schemas.sub_schema(schemas.RANKS, columns()),
            KEY,
            partition_by=("category",),
            sort_by=("date", "fund"),
        )


def ranks_update(spark: SparkSession, landing_dir: str, until: str = STORED_UNTIL) -> DataFrame:
    """Rank only the dates after each category's last date ranked up to ``until``, and append them."""
    store = TableStore.fresh(spark, "ranks-update")
    t = FundTables(spark, landing_dir, store)
    write_rank_tables(store, rk.peer_ranks(t.metrics.where(F.col("date") <= lit_date(until))))
    watermarks.record(store, "ranks", sinks.read(spark, store.path("return_ranks"), schemas.KEY_SCHEMA), ("category",))
    return refresh_ranks(spark, store, t.metrics)


def pending_rank_dates(spark: SparkSession, landing_dir: str, until: str = STORED_UNTIL) -> DataFrame:
    """Category dates newer than the last date ranked up to ``until``."""
    metrics = FundTables(spark, landing_dir).metrics
    dates = metrics.select("category", "date").distinct()
    ranked_until = dates.where(F.col("date") <= lit_date(until)).groupBy("category").agg(F.max("date").alias("_w"))
    w = dates.select("category").distinct().join(ranked_until, "category", "left").select(
        "category", F.coalesce("_w", lit_date(schemas.HISTORY_START)).alias("_w")
    )
    return dates.join(F.broadcast(w), "category").where(F.col("date") > F.col("_w")).select("category", "date")


def ranks_rerank_range(spark: SparkSession, landing_dir: str, since: str = RERANK_FROM) -> DataFrame:
    """Re-rank every date from ``since`` on over the current metrics; earlier stored ranks stay as they are."""
    store = TableStore.fresh(spark, "ranks-rerank")
    t = FundTables(spark, landing_dir, store)
    _ = t.ranks
    day = lit_date(since)
    staged = stage(spark, rk.peer_ranks(t.metrics.where(F.col("date") >= day)), store.path("ranks_rerank"), schemas.RANKS)
    for name, columns in RANK_TABLES:
        stored = sinks.read(spark, store.path(name), schemas.sub_schema(schemas.RANKS, columns()))
        replace_table(spark, store.path(name), stored.where(F.col("date") < day).unionByName(staged.select(*columns())), ("date", "fund"))
    return staged


def replace_table(spark: SparkSession, path: str, rows: DataFrame, sort_by: tuple[str, ...]) -> None:
    """Put ``rows``, which may read the table at ``path``, in place of all its rows in one step."""
    stored = sinks.read(spark, path, schemas.KEY_SCHEMA).select("category")
    # a handful of categories, from the fixed type dictionary
    categories = [row.category for row in stored.union(rows.select("category")).distinct().collect()]
    sinks.replace_categories(rows, path, categories, sort_by)
