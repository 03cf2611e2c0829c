"""fundlake: a Spark-native analytics engine for mutual-fund NAV histories.

Landed catalog chunks and per-fund NAV scripts become clean tables: a fund
catalog, repaired daily NAV with dividend-adjusted growth, trailing returns,
rolling variances and non-losing-day rates over calendar horizons, and per-day
peer ranks inside each fund category.  Every stage is a DataFrame plan, so
Spark partitions, shuffles and optimises the work; full rebuilds, incremental
updates and streaming ingest share the same transforms.
"""

__all__ = ["schemas", "sources", "operators", "functions", "plans", "streaming"]
