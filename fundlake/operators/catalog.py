"""Catalog stage: clean fund list with numeric type codes and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.text import unicode_trim

BACK_END_MARK = "后端"

MISSING_FIELD = "missing_field"
UNKNOWN_LABEL = "unknown_label"
BACK_END_SHARE = "back_end_share"
DUPLICATE = "duplicate"


def _label_lookup(fund_types: DataFrame) -> DataFrame:
    # fund_types is a fixed dictionary of 13 labels, so broadcasting it is bounded.
    return F.broadcast(fund_types.select(F.col("label").alias("_label"), "type_code", "category"))


def with_type_codes(parsed: DataFrame, fund_types: DataFrame) -> DataFrame:
    """Attach type_code and category by exact match of the trimmed label."""
    return parsed.join(
        _label_lookup(fund_types), unicode_trim(parsed["label"]) == F.col("_label"), "left"
    ).drop("_label")


def encode_types(parsed: DataFrame, fund_types: DataFrame) -> DataFrame:
    """One row per distinct non-null label with its type code (null when unknown)."""
    labels = parsed.where(F.col("label").isNotNull()).select("label").distinct()
    return with_type_codes(labels, fund_types).select("label", "type_code")


def _kept(coded: DataFrame) -> DataFrame:
    return coded.where(
        F.col("fund").isNotNull()
        & F.col("name").isNotNull()
        & F.col("label").isNotNull()
        & F.col("type_code").isNotNull()
        & ~F.col("name").contains(BACK_END_MARK)
    )


def build(parsed: DataFrame, fund_types: DataFrame) -> DataFrame:
    """Distinct (fund, name, type_code) records with a known label and no back-end load."""
    coded = with_type_codes(parsed, fund_types)
    return _kept(coded).select("fund", "name", "type_code", "category").dropDuplicates(["fund", "name", "type_code"])


def rejects(parsed: DataFrame, fund_types: DataFrame) -> DataFrame:
    """Every dropped record with the first reason that applies."""
    coded = with_type_codes(parsed, fund_types)
    first_copy = Window.partitionBy("fund", "name", "type_code").orderBy("chunk_id", "pos")
    reason = (
        F.when(F.col("fund").isNull() | F.col("name").isNull() | F.col("label").isNull(), F.lit(MISSING_FIELD))
        .when(F.col("type_code").isNull(), F.lit(UNKNOWN_LABEL))
        .when(F.col("name").contains(BACK_END_MARK), F.lit(BACK_END_SHARE))
    )
    flagged = coded.withColumn("reason", reason)
    dropped = flagged.where(F.col("reason").isNotNull()).select("chunk_id", "pos", "fund", "reason")
    kept = flagged.where(F.col("reason").isNull())
    duplicates = (
        kept.withColumn("_copy", F.row_number().over(first_copy))
        .where(F.col("_copy") > 1)
        .select("chunk_id", "pos", "fund", F.lit(DUPLICATE).alias("reason"))
    )
    return dropped.unionByName(duplicates)


def name_changes(catalog: DataFrame) -> DataFrame:
    """Funds listed under two or more distinct names, names sorted by code point."""
    grouped = catalog.groupBy("fund").agg(F.array_sort(F.collect_set("name")).alias("names"))
    return grouped.select("fund", F.size("names").cast("long").alias("n_names"), "names").where(F.col("n_names") >= 2)


def category_counts(catalog: DataFrame) -> DataFrame:
    """Distinct funds per type code, with the category the code routes to."""
    return catalog.groupBy("type_code", "category").agg(F.countDistinct("fund").alias("n_funds"))


def upsert(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh records replace every stored record of the funds they list."""
    untouched = stored.join(fresh.select("fund").distinct(), "fund", "left_anti")
    return fresh.unionByName(untouched.select(*fresh.columns))


def worklist(catalog: DataFrame) -> DataFrame:
    """Funds to ingest per category; money-market funds route to no category."""
    return catalog.where(F.col("category").isNotNull()).select("category", "fund").distinct()
