"""Catalog jobs: parse, encode, build, audit and merge the fund catalog."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake import schemas
from fundlake.operators import catalog as cat
from fundlake.plans.stages import FundTables
from fundlake.plans.store import TableStore
from fundlake.sources import sinks

# Default cut-off between the stored catalog and newly landed chunks.
UPSERT_CUTOFF = datetime(2026, 12, 31, 22, 30, tzinfo=timezone.utc)


def catalog_parse(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per record of every well-formed landed catalog chunk."""
    return FundTables(spark, landing_dir).catalog_records.select("chunk_id", "pos", "fund", "name", "label")


def type_encode(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each distinct catalog label with the numeric type code it maps to."""
    t = FundTables(spark, landing_dir)
    return cat.encode_types(t.catalog_records, t.fund_types)


def catalog_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The clean catalog, written as a whole and read back."""
    return FundTables(spark, landing_dir).catalog


def catalog_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Quarantine report of dropped catalog records, first reason first."""
    t = FundTables(spark, landing_dir)
    return cat.rejects(t.catalog_records, t.fund_types)


def catalog_name_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Funds listed under more than one name."""
    return cat.name_changes(FundTables(spark, landing_dir).catalog)


def catalog_category_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct catalogued funds per type code and category."""
    return cat.category_counts(FundTables(spark, landing_dir).catalog)


def catalog_upsert(spark: SparkSession, landing_dir: str, cutoff: datetime = UPSERT_CUTOFF) -> DataFrame:
    """Merge chunks landed at or after ``cutoff`` into the catalog built from earlier chunks."""
    store = TableStore.fresh(spark, "catalog-upsert")
    before = F.col("fetched_at") < F.lit(cutoff)
    stored = FundTables(spark, landing_dir, store.child("stored"), catalog_filter=before).catalog
    fresh = FundTables(spark, landing_dir, store.child("fresh"), catalog_filter=~before).catalog
    path = store.path("catalog")
    sinks.overwrite(cat.upsert(stored, fresh), path)
    return sinks.read(spark, path, schemas.CATALOG)


def fund_worklist(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Funds to ingest per category."""
    return FundTables(spark, landing_dir).worklist
