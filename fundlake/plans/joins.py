"""Helpers for joins between landed payloads and small lists of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, scan: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when ``scan``, the plain table read it comes from, has fewer splits than cores.

    Landed payload files can hold hundreds of large scripts in one row group;
    decoding them is CPU-bound, so a scan with few splits would leave most
    cores idle.  Counting the splits of a plain read runs no job.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if scan.rdd.getNumPartitions() < target else df


def bounds(df: DataFrame, column: str) -> tuple[object, object]:
    """Smallest and largest ``column`` of a list to join.

    They become a literal range filter on the other side of the join, which
    Parquet statistics can use to skip files and row groups.
    """
    return tuple(df.agg(F.min(column), F.max(column)).first())
