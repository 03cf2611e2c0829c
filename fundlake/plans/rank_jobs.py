"""Rank jobs: rank tables, the flagship latest-date ranking, screens and cross-section statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake import schemas
from fundlake.operators import drawdowns
from fundlake.operators import metrics as met
from fundlake.operators import ranks as rk
from fundlake.plans.stages import FundTables
from fundlake.sources import sinks

# Default return ranked market-wide and by the approximate percentile.
DEFAULT_RETURN = "ret_366d"
# Default number of leaders kept per category.
LEADERS = 10


def ranks_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Full rebuild of the return_ranks and variance_ranks tables."""
    return FundTables(spark, landing_dir).ranks


def _rank_table(spark: SparkSession, landing_dir: str, name: str, metrics: tuple[str, ...], columns: list[str]) -> DataFrame:
    t = FundTables(spark, landing_dir)
    rows = rk.peer_ranks(t.metrics, metrics)
    path = t.store.path(name)
    sinks.overwrite(rows, path, partition_by=("category",), sort_by=("date", "fund"))
    return sinks.read(spark, path, schemas.sub_schema(schemas.RANKS, columns))


def return_ranks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The return_ranks table alone."""
    return _rank_table(spark, landing_dir, "return_ranks", schemas.RETURN_COLUMNS, schemas.return_ranks_columns())


def variance_ranks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The variance_ranks table alone."""
    return _rank_table(spark, landing_dir, "variance_ranks", schemas.VARIANCE_COLUMNS, schemas.variance_ranks_columns())


def peer_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Peer-group size of every ranked metric per category and date."""
    return rk.peer_counts(FundTables(spark, landing_dir).metrics)


def latest_rows(metrics: DataFrame, nav: DataFrame) -> DataFrame:
    """Metric rows dated on their category's latest NAV date."""
    latest = F.broadcast(met.category_latest(nav))
    return metrics.join(latest, "category").where(F.col("date") == F.col("latest")).drop("latest")


def _latest_ranked(t: FundTables, columns: tuple[str, ...], others: tuple[str, ...] = ()) -> DataFrame:
    """Latest metric rows with the metrics ``columns``, their ranks, and the metrics ``others``."""
    # Ranks depend only on rows of the same category and date, so ranking just
    # the latest cross-section gives exactly the ranks of the full table.
    latest = latest_rows(t.metric_columns([*columns, *others]), t.nav)
    latest = t.stage_table(latest, "latest_metrics", latest.schema)
    ranked = rk.peer_ranks(latest, columns)
    return latest.join(ranked, list(schemas.KEY))


def latest_30d_return_rank(spark: SparkSession, landing_dir: str) -> DataFrame:
    """On each category's latest date, each active fund's 30-day return and its peer rank."""
    t = FundTables(spark, landing_dir)
    latest = latest_rows(met.compute(t.nav, start=t.start).select(*schemas.KEY, "ret_30d"), t.nav)
    ranked = rk.peer_ranks(latest.select(*schemas.KEY, "ret_30d"), ("ret_30d",), keys=(*schemas.KEY, "ret_30d"))
    return ranked.select("category", "fund", "date", "ret_30d", "ret_30d_rank", "ret_30d_pct")


def market_wide_return_rank(spark: SparkSession, landing_dir: str, metric: str = DEFAULT_RETURN) -> DataFrame:
    """One return ranked against all funds of every category on the same date."""
    return rk.market_wide(FundTables(spark, landing_dir).metrics, metric)


def rank_momentum(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Latest 90-day return percentile against the lagged one a quarter earlier."""
    rows = _latest_ranked(FundTables(spark, landing_dir), ("ret_90d", "ret_q2"))
    both = rows.where(F.col("ret_90d_pct").isNotNull() & F.col("ret_q2_pct").isNotNull())
    return both.select(
        "category",
        "fund",
        "date",
        F.col("ret_90d_pct").alias("pct_now"),
        F.col("ret_q2_pct").alias("pct_prev"),
        (F.col("ret_90d_pct") - F.col("ret_q2_pct")).alias("change"),
    )


def consistent_top_quartile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Funds in their category's top quartile of 90-day return in each of the last four quarters."""
    quarters = ("ret_90d", "ret_q2", "ret_q3", "ret_q4")
    rows = _latest_ranked(FundTables(spark, landing_dir), quarters)
    pcts = [F.col(f"{q}_pct") for q in quarters]
    keep = F.lit(True)
    for p in pcts:
        keep = keep & p.isNotNull() & (p >= 0.75)
    return rows.where(keep).select("category", "fund", "date", F.least(*pcts).alias("min_pct"))


def low_risk_high_return(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Funds in the better half of their category on both one-year return and one-year variance."""
    rows = _latest_ranked(FundTables(spark, landing_dir), ("ret_366d", "var_366d"))
    return rows.where((F.col("ret_366d_pct") >= 0.5) & (F.col("var_366d_pct") >= 0.5)).select(
        "category", "fund", "ret_366d", "var_366d", "ret_366d_pct", "var_366d_pct"
    )


def fund_scorecard(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Key returns, risk, non-losing rate and peer percentiles of every active fund on the latest date."""
    rows = _latest_ranked(FundTables(spark, landing_dir), ("ret_30d", "ret_366d", "var_366d"), ("pos_366d",))
    return rows.select(
        "category", "fund", "date", "ret_30d", "ret_366d", "var_366d", "pos_366d", "ret_30d_pct", "ret_366d_pct", "var_366d_pct"
    )


def category_leaders(spark: SparkSession, landing_dir: str, k: int = LEADERS) -> DataFrame:
    """Top ``k`` funds of each category by one-year return on the latest date."""
    rows = _latest_ranked(FundTables(spark, landing_dir), ("ret_366d",)).where(F.col("ret_366d").isNotNull())
    order = Window.partitionBy("category").orderBy(F.col("ret_366d").desc(), F.col("fund").asc())
    ranked = rows.select("category", "fund", "ret_366d", "ret_366d_pct", F.row_number().over(order).alias("position"))
    return ranked.where(F.col("position") <= k).select(
        "category", F.col("position").cast("int").alias("position"), "fund", "ret_366d", "ret_366d_pct"
    )


def category_daily_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily n, mean, min and max of each return within each category."""
    return rk.daily_stats(FundTables(spark, landing_dir).metric_columns(schemas.RETURN_COLUMNS))


def category_median_returns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact daily median of each return within each category."""
    return rk.exact_medians(FundTables(spark, landing_dir).metrics)


def approx_peer_percentile(spark: SparkSession, landing_dir: str, metric: str = DEFAULT_RETURN) -> DataFrame:
    """Sketch-based peer percentile of one return, within 0.01 of the exact one."""
    return rk.approx_peer_percentile(FundTables(spark, landing_dir).metrics, metric)


def approx_category_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate daily quartiles of each return within each category."""
    return rk.approx_quantiles(FundTables(spark, landing_dir).metric_columns(schemas.RETURN_COLUMNS))


def fund_drawdowns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Maximum drawdown of every active fund over each horizon, with its peer ranks."""
    t = FundTables(spark, landing_dir)
    falls = drawdowns.max_drawdowns(t.nav, start=t.start)
    falls = t.stage_table(falls, "drawdowns", falls.schema)
    return falls.join(rk.peer_ranks(falls, [drawdowns.column_name(h) for h in schemas.HORIZONS]), list(schemas.KEY))
