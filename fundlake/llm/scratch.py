"""Intermediate tables of a run, kept in the cluster's shared folder.

Writing a step as a table cuts its lineage: a lost executor costs a re-read,
never a recomputation of the steps before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundlake.plans.store import TableStore


def save(df: DataFrame, store: TableStore, name: str, *folders: str) -> DataFrame:
    """Write ``df`` under ``name``, with a folder for each value of the columns ``folders``, and return it as read back."""
    path = store.path(name)
    df.write.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_store(df: DataFrame, label: str) -> TableStore:
    return TableStore.fresh(df.sparkSession, label)
