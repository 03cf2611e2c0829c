"""Stage tables of one run, each built on first use, written once and read back.

The four stages run in order: catalog, NAV, metrics, ranks.  Each stage reads
what the previous one wrote, which keeps plans short and lets a failed job
resume from the last written table instead of from the landed payloads.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake import schemas
from fundlake.functions.dates import lit_date
from fundlake.operators import catalog as cat
from fundlake.operators import metrics as met
from fundlake.operators import nav as navop
from fundlake.operators import ranks as rk
from fundlake.plans.joins import bounds, spread
from fundlake.plans.store import TableStore
from fundlake.sources import catalog as catalog_src
from fundlake.sources import landing, sinks
from fundlake.sources import payloads as pl


class FundTables:
    """Lazily built stage tables over one landing folder.

    ``payload_filter`` / ``catalog_filter`` restrict the landed rows (for
    example to those fetched before a cut-off), so the same class builds both
    the stored state of an update and the full rebuild.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        store: TableStore | None = None,
        payload_filter: Column | None = None,
        catalog_filter: Column | None = None,
        start: str = schemas.HISTORY_START,
    ):
        self.spark = spark
        self.landing_dir = landing_dir
        self.store = store or TableStore.fresh(spark)
        self.payload_filter = payload_filter
        self.catalog_filter = catalog_filter
        self.start = start

    # -- catalog --------------------------------------------------------------------------------
    @cached_property
    def fund_types(self) -> DataFrame:
        return landing.read_fund_types(self.spark, self.landing_dir)

    @cached_property
    def catalog_chunks(self) -> DataFrame:
        chunks = landing.read_catalog_payloads(self.spark, self.landing_dir)
        return chunks.where(self.catalog_filter) if self.catalog_filter is not None else chunks

    @cached_property
    def catalog_records(self) -> DataFrame:
        return catalog_src.parse(self.catalog_chunks)

    @cached_property
    def catalog(self) -> DataFrame:
        path = self.store.path("catalog")
        sinks.overwrite(cat.build(self.catalog_records, self.fund_types), path)
        return sinks.read(self.spark, path, schemas.CATALOG)

    @cached_property
    def worklist(self) -> DataFrame:
        return cat.worklist(self.catalog)

    # -- payloads -------------------------------------------------------------------------------
    @cached_property
    def landed(self) -> DataFrame:
        raw = landing.read_nav_payloads(self.spark, self.landing_dir)
        return raw.where(self.payload_filter) if self.payload_filter is not None else raw

    @cached_property
    def scanned(self) -> DataFrame:
        return pl.scan(self.landed)

    @cached_property
    def validation(self) -> DataFrame:
        """One row per distinct fetch: fetch_id, fund, fetched_at, as_of, reason (written once)."""
        path = self.store.path("payload_validation")
        summary = pl.validation(pl.parse(spread(self.scanned, self.landed))).dropDuplicates(["fetch_id"])
        sinks.overwrite(summary, path)
        return sinks.read(self.spark, path, schemas.PAYLOAD_VALIDATION)

    @cached_property
    def choice(self) -> DataFrame:
        return navop.latest_choice(self.validation, self.worklist)

    def written(self, chosen: DataFrame, name: str) -> DataFrame:
        """A list of payloads as a table: Spark then knows how small it is and joins it without moving payload texts."""
        path = self.store.path(f"_stage/{name}")
        sinks.overwrite(chosen, path)
        return sinks.read(self.spark, path, chosen.schema)

    # -- NAV --------------------------------------------------------------------------------------
    def points_of(self, choice: DataFrame) -> DataFrame:
        """Aligned points of the chosen payloads; only landed rows in the chosen fetch_id range are scanned."""
        choice = self.written(choice, "chosen_payloads")
        lo, hi = bounds(choice, "fetch_id")
        landed = self.scanned if lo is None else self.scanned.where(F.col("fetch_id").between(lo, hi))
        return navop.chosen_points(landed, choice, prepare=lambda rows: spread(rows, self.landed))

    @cached_property
    def nav(self) -> DataFrame:
        path = self.store.path("nav")
        rows = navop.derive_nav(self.points_of(self.choice.select("category", "fund", "fetch_id")), lit_date(self.start))
        sinks.overwrite(rows, path, partition_by=("category",), sort_by=("fund", "date"))
        # The rejects table is part of the NAV stage's output: write it in the same run.
        _ = self.rejects
        return sinks.read(self.spark, path, schemas.NAV)

    @cached_property
    def rejects(self) -> DataFrame:
        path = self.store.path("rejects")
        sinks.overwrite(navop.ingest_rejects(self.validation, self.worklist), path)
        return sinks.read(self.spark, path, schemas.REJECTS)

    # -- metrics ---------------------------------------------------------------------------------
    def stage_table(self, df: DataFrame, name: str, schema) -> DataFrame:
        """Write ``df`` under the run's staging folder and read it back: a lineage cut held on disk."""
        path = self.store.path(f"_stage/{name}")
        sinks.overwrite(df, path, partition_by=("category",), sort_by=("date", "fund"))
        return sinks.read(self.spark, path, schema)

    def clustered(self, df: DataFrame, name: str, schema) -> DataFrame:
        """Write ``df`` so that a lookup by fund or by date reads few files, and read it back."""
        path = self.store.path(f"{name}_clustered")
        sinks.write_clustered(df, path)
        return sinks.read(self.spark, path, schema)

    def metric_columns(self, columns: Iterable[str]) -> DataFrame:
        """Some metrics of all rows, not stored: Spark leaves out the windows that only other metrics need."""
        return met.project(met.compute(self.nav, start=self.start), columns)

    @cached_property
    def metrics(self) -> DataFrame:
        wide = self.stage_table(met.compute(self.nav, start=self.start), "metrics", schemas.METRICS)
        write_metric_tables(self.store, wide)
        return wide

    # -- ranks -----------------------------------------------------------------------------------
    @cached_property
    def ranks(self) -> DataFrame:
        wide = self.stage_table(rk.peer_ranks(self.metrics), "ranks", schemas.RANKS)
        write_rank_tables(self.store, wide)
        return wide


METRIC_TABLES = (
    ("returns", schemas.returns_columns),
    ("variances", schemas.variances_columns),
    ("positive_rates", schemas.positive_rates_columns),
)
RANK_TABLES = (
    ("variance_ranks", schemas.variance_ranks_columns),
    ("return_ranks", schemas.return_ranks_columns),
)


def write_metric_tables(store: TableStore, wide: DataFrame) -> None:
    """Overwrite the three metric tables; returns, the watermark table, goes last."""
    for name, columns in sorted(METRIC_TABLES, key=lambda t: t[0] == "returns"):
        sinks.overwrite(wide.select(*columns()), store.path(name), partition_by=("category",), sort_by=("date", "fund"))


def write_rank_tables(store: TableStore, wide: DataFrame) -> None:
    """Overwrite both rank tables; return_ranks, the watermark table, goes last."""
    for name, columns in RANK_TABLES:
        sinks.overwrite(wide.select(*columns()), store.path(name), partition_by=("category",), sort_by=("date", "fund"))


def read_metrics(spark: SparkSession, store: TableStore, after: DataFrame | None = None) -> DataFrame:
    """Join the three stored metric tables back into the wide metric rows.

    With ``after`` (category, watermark), only dates after the earliest
    watermark are read, by a literal filter on each table.
    """
    key = list(schemas.KEY)
    parts = [
        sinks.read(spark, store.path(name), schemas.sub_schema(schemas.METRICS, columns()))
        for name, columns in METRIC_TABLES
    ]
    earliest, ranked = after.agg(F.min("watermark"), F.count("*")).first() if after is not None else (None, 0)
    # a category never ranked needs all its dates
    if ranked and parts[0].join(after, "category", "left_anti").isEmpty():
        parts = [part.where(F.col("date") > F.lit(earliest)) for part in parts]
    # rates repeat and take little room in files, so Spark would broadcast far more of them than it means to
    return parts[0].join(parts[1].hint("merge"), key).join(parts[2].hint("merge"), key).select(*schemas.METRICS.fieldNames())


def read_ranks(spark: SparkSession, store: TableStore) -> DataFrame:
    """Join the two stored rank tables back into the wide rank rows."""
    key = list(schemas.KEY)
    returns = sinks.read(spark, store.path("return_ranks"), schemas.sub_schema(schemas.RANKS, schemas.return_ranks_columns()))
    variances = sinks.read(spark, store.path("variance_ranks"), schemas.sub_schema(schemas.RANKS, schemas.variance_ranks_columns()))
    return returns.join(variances.hint("merge"), key).select(*schemas.RANKS.fieldNames())
