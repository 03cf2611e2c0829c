"""Rank stage: per-day peer ranks and percentiles inside each category.

A return ranks by how many peers have a value at or below it; a variance by
how many have a value at or above it, so a higher rank is better in both and
ties share the highest rank of their group.  Nulls are neither ranked nor
counted.  A cross-section's values are gathered into one sorted list per metric,
and a rank is found by halving that list.  Very large cross-sections are
ranked in ranges of values, each range on top of the counts of lower ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake import schemas


# Rows of one cross-section that one task holds in memory, and ranges that a larger one is split into.
SECTION_ROWS = 50_000
VALUE_RANGES = 64
# Values, of all metrics together, that one task ranks.
TASK_VALUES = 1_000_000
# Accuracy of quantile sketches.
APPROX_ACCURACY = 10_000


def is_risk(metric: str) -> bool:
    """Variances and drawdowns: the lower, the better."""
    return metric.split("_")[0] in ("var", "mdd")


def peer_ranks(
    metrics: DataFrame,
    columns: Sequence[str] = schemas.RANKED_COLUMNS,
    partition: Sequence[str] = ("category", "date"),
    keys: Sequence[str] = schemas.KEY,
    section_rows: int = SECTION_ROWS,
) -> DataFrame:
    """``<m>_rank`` and ``<m>_pct`` for each metric column, per partition.

    Rows are stacked into one (metric, value) row per metric, ranked, and pivoted
    back.  Variances and drawdowns are ranked on their negation: counting values
    at or above v is counting negated values at or below -v.

    Cross-sections of up to ``section_rows`` rows are shuffled once and ranked
    in memory.  Larger ones are split by value, so no task holds a whole one.
    ``metrics`` is read once more to count them, so it should be a stored table.
    """
    cols = list(columns)
    sizes = metrics.groupBy(*partition).agg(F.count("*").alias("_rows"))
    rows, largest = sizes.agg(F.sum("_rows"), F.max("_rows")).first()
    # rows multiply only after the shuffle, so tasks are sized by what they will hold, not by what they read
    tasks = 1 + (rows or 0) * len(cols) // TASK_VALUES
    if (largest or 0) <= section_rows:
        ranked = _ranked_at_once(metrics.repartition(tasks, *partition), cols, keys, partition, largest or 0)
    else:
        large = sizes.where(F.col("_rows") > section_rows).select(*partition)
        small = metrics.join(large, list(partition), "left_anti").repartition(tasks, *partition)
        ranked = _ranked_at_once(small, cols, keys, partition, section_rows)
        ranked = ranked.union(_ranked_by_ranges(_stacked(metrics.join(large, list(partition), "left_semi"), cols, keys), partition))
    out: list[Column] = []
    for i, c in enumerate(cols):
        mine = F.col("_m") == i
        out += [
            F.max(F.when(mine, F.col("_r"))).alias(f"{c}_rank"),
            F.max(F.when(mine, F.col("_r") / F.col("_n"))).alias(f"{c}_pct"),
        ]
    return ranked.groupBy(*keys).agg(*out)


def _upwards(metric: str) -> Column:
    """The value to rank upwards."""
    return -F.col(metric) if is_risk(metric) else F.col(metric)


def _stacked(metrics: DataFrame, columns: list[str], keys: Sequence[str]) -> DataFrame:
    """One row per metric: its number ``_m`` and the value ``_v`` to rank upwards."""
    values = [F.struct(F.lit(i).alias("_m"), _upwards(c).alias("_v")) for i, c in enumerate(columns)]
    return metrics.select(*keys, F.inline(F.array(*values)))


def _ranked_at_once(metrics: DataFrame, columns: list[str], keys: Sequence[str], partition: Sequence[str], largest: int) -> DataFrame:
    """Keys, metric number ``_m``, rank ``_r`` and peer count ``_n``, for cross-sections of up to ``largest`` rows."""
    names = [f"_v{i}" for i in range(len(columns))]
    rest = [key for key in keys if key not in partition]
    rows = metrics.select(*keys, *[_upwards(c).alias(name) for c, name in zip(columns, names)])
    # lists leave nulls out, so a list is as long as its metric has peers
    peers = [F.struct(F.lit(i).alias("_m"), F.sort_array(F.collect_list(name)).alias("_sorted")) for i, name in enumerate(names)]
    sections = rows.groupBy(*partition).agg(
        F.collect_list(F.struct(*rest, F.array(*names).alias("_values"))).alias("_rows"), F.array(*peers).alias("_peers")
    )
    long = sections.select(*partition, "_rows", F.inline("_peers")).select(*partition, "_m", "_sorted", F.inline("_rows"))
    long = long.select(*keys, "_m", "_sorted", F.get("_values", "_m").alias("_v"), F.lit(0).alias("_r"))
    # halves the list once per bit, each step a column of its own, which Spark compiles
    for bit in reversed(range(largest.bit_length())):
        middle = F.get("_sorted", F.col("_r") + (2**bit - 1))
        long = long.withColumn("_r", F.col("_r") + F.when(middle <= F.col("_v"), 2**bit).otherwise(0))
    rank = F.when(F.col("_v").isNotNull(), F.col("_r").cast("long"))
    return long.select(*keys, "_m", rank.alias("_r"), F.size("_sorted").cast("long").alias("_n"))


def value_ranges(long: DataFrame, partition: Sequence[str], ranges: int = VALUE_RANGES) -> DataFrame:
    """Each distinct value of each cross-section and metric once, with its count and the ``_range`` of values it lies in.

    The bounds come from a quantile sketch, so ranges hold about as many values each.
    """
    group = [*partition, "_m"]
    values = long.where(F.col("_v").isNotNull()).groupBy(*group, "_v").agg(F.count("*").alias("_count"))
    bounds = values.groupBy(*group).agg(F.percentile_approx("_v", [i / ranges for i in range(1, ranges)], APPROX_ACCURACY).alias("_bounds"))
    below = F.size(F.filter("_bounds", lambda bound: bound < F.col("_v")))
    return values.join(bounds, group).withColumn("_range", below).drop("_bounds")


def _ranked_by_ranges(long: DataFrame, partition: Sequence[str]) -> DataFrame:
    group = [*partition, "_m"]
    values = value_ranges(long, partition)
    totals = values.groupBy(*group, "_range").agg(F.sum("_count").alias("_in_range"))
    by_metric = Window.partitionBy(*group)
    lower = F.sum("_in_range").over(by_metric.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(*group, "_range", F.coalesce(lower, F.lit(0)).alias("_lower"), F.sum("_in_range").over(by_metric).alias("_n"))
    within = Window.partitionBy(*group, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = values.withColumn("_r", F.sum("_count").over(within)).join(totals, [*group, "_range"])
    ranks = ranks.select(*group, "_v", (F.col("_r") + F.col("_lower")).alias("_r"), "_n")
    # values that are null have neither rank nor count
    return long.join(ranks, [*group, "_v"], "left").select(*[c for c in long.columns if c != "_v"], "_r", "_n")


def peer_counts(metrics: DataFrame, columns: Sequence[str] = schemas.RANKED_COLUMNS) -> DataFrame:
    """Number of non-null values per (category, date, metric): the peer group size."""
    counts = metrics.groupBy("category", "date").agg(*[F.count(m).alias(m) for m in columns])
    return counts.unpivot(["category", "date"], list(columns), "metric", "n")


def market_wide(metrics: DataFrame, metric: str) -> DataFrame:
    """Rank one return against every fund of every category on the same date."""
    values = metrics.where(F.col(metric).isNotNull()).select("fund", "date", F.col(metric).alias("value")).dropDuplicates(
        ["fund", "date"]
    )
    w = Window.partitionBy("date").orderBy("value")
    rank = F.count("value").over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    n = F.count("value").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return values.select("fund", "date", "value", rank.alias("market_rank"), (rank / n).alias("market_pct"), n.alias("n"))


# Quantile grid of the approximate percentile: steps of 1/200 keep the error under 0.01.
APPROX_GRID_STEPS = 200


def approx_peer_percentile(metrics: DataFrame, metric: str) -> DataFrame:
    """Percentile of one return from a mergeable quantile sketch instead of a sort of each cross-section."""
    grid = [j / APPROX_GRID_STEPS for j in range(1, APPROX_GRID_STEPS + 1)]
    sketch = metrics.groupBy("category", "date").agg(
        F.percentile_approx(metric, grid, APPROX_ACCURACY).alias("_q")
    )
    joined = metrics.select("category", "fund", "date", F.col(metric).alias("value")).join(sketch, ["category", "date"], "left")
    below = F.size(F.filter(F.col("_q"), lambda q: q <= F.col("value")))
    pct = F.greatest(below, F.lit(1)) / F.lit(float(APPROX_GRID_STEPS))
    return joined.select("category", "fund", "date", "value", F.when(F.col("value").isNotNull(), pct).alias("pct_approx"))


def approx_quantiles(metrics: DataFrame, columns: Sequence[str] = schemas.RETURN_COLUMNS) -> DataFrame:
    """Approximate quartiles of each return per (category, date), from a bounded-memory sketch."""
    long = metrics.unpivot(["category", "date"], list(columns), "metric", "value").where(F.col("value").isNotNull())
    agg = long.groupBy("category", "date", "metric").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], APPROX_ACCURACY).alias("_q"),
    )
    return agg.select("category", "date", "metric", "n", *[F.col("_q")[i].alias(f"q{p}") for i, p in enumerate((25, 50, 75))])


def daily_stats(metrics: DataFrame, columns: Sequence[str] = schemas.RETURN_COLUMNS) -> DataFrame:
    """n, mean, min and max of each return per (category, date); one aggregation pass."""
    aggs = []
    for m in columns:
        aggs += [F.count(m).alias(f"{m}__n"), F.avg(m).alias(f"{m}__mean"), F.min(m).alias(f"{m}__min"), F.max(m).alias(f"{m}__max")]
    wide = metrics.groupBy("category", "date").agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("metric"),
                    F.col(f"{m}__n").alias("n"),
                    F.col(f"{m}__mean").alias("mean"),
                    F.col(f"{m}__min").alias("min_value"),
                    F.col(f"{m}__max").alias("max_value"),
                )
                for m in columns
            ]
        )
    )
    return wide.select("category", "date", stacked.alias("s")).select("category", "date", "s.*").where(F.col("n") >= 1)


def exact_medians(metrics: DataFrame, columns: Sequence[str] = schemas.RETURN_COLUMNS) -> DataFrame:
    """Exact median of each return per (category, date).

    Values are sorted inside each (category, date, metric) window, which spills
    to disk, instead of being gathered into an in-memory list per group.
    """
    long = metrics.unpivot(["category", "date"], list(columns), "metric", "value").where(F.col("value").isNotNull())
    w = Window.partitionBy("category", "date", "metric").orderBy("value")
    ranked = long.select(
        "*",
        F.row_number().over(w).alias("_r"),
        F.count("value").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"),
    )
    middle = (F.col("_r") == F.floor((F.col("_n") + 1) / 2)) | (F.col("_r") == F.floor(F.col("_n") / 2) + 1)
    return (
        ranked.where(middle)
        .groupBy("category", "date", "metric")
        .agg(F.first("_n").alias("n"), F.avg("value").alias("median"))
    )
