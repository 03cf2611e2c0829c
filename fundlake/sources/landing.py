"""Read the landed tables with declared schemas.

``landing_dir`` holds one Parquet dataset per landed table.  Reading through a
declared schema keeps types stable across files and lets Catalyst prune the
wide ``payload`` column whenever a plan does not need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake import schemas


def _path(landing_dir: str, name: str) -> str:
    return f"{landing_dir.rstrip('/')}/{name}.parquet"


def read_nav_payloads(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.schema(schemas.NAV_PAYLOADS).parquet(_path(landing_dir, "nav_payloads"))


def read_catalog_payloads(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.schema(schemas.CATALOG_PAYLOADS).parquet(_path(landing_dir, "catalog_payloads"))


def read_fund_types(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FUND_TYPES).parquet(_path(landing_dir, "fund_types"))


def stream_nav_payloads(spark: SparkSession, landing_dir: str, bytes_per_trigger: int | None = None) -> DataFrame:
    """The landed NAV payload table as a file stream: each new landed file is new input.

    The table may be a single Parquet file or a folder of files; a single file
    is streamed through its parent folder with a file-name filter.  A micro-batch
    takes files up to ``bytes_per_trigger``, and at least one.
    """
    reader = spark.readStream.schema(schemas.NAV_PAYLOADS)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    path = _path(landing_dir, "nav_payloads")
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "nav_payloads.parquet").parquet(landing_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
