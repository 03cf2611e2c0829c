"""Table sinks over Parquet directories and JDBC.

* ``overwrite`` replaces a table as a whole.
* ``overwrite_partitions`` replaces only the partitions present in the new rows
  (dynamic partition overwrite); other partitions keep their files.
* ``replace_categories`` replaces the rows of some categories in one step;
  other categories keep their files, and a stop leaves the old rows whole.
* ``append_new`` appends only rows whose key is not stored yet, so a retried
  append after a failure never duplicates a key.
* ``write_clustered`` gives each file a narrow range of funds and of dates, so
  Parquet min/max statistics let a lookup by either skip most files.
* ``write_jdbc`` / ``read_jdbc`` move a table through a relational database,
  reading it back with parallel range predicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.sources import versions


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with its declared schema; a table never written reads as empty."""
    if not versions.exists(spark, path):
        return spark.createDataFrame([], schema)
    replaced = versions.replaced(spark, path)
    rows = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    if not replaced:
        return rows
    # filters on the partition column: no file of a replaced category is read
    stale = F.col("category").isin([category for held in replaced.values() for category in held])
    rows = rows.where(~F.coalesce(stale, F.lit(False)))
    for folder, held in sorted(replaced.items()):
        rows = rows.unionByName(spark.read.schema(schema).parquet(folder).select(*schema.fieldNames()).where(F.col("category").isin(held)))
    return rows


def overwrite(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    out = df.sortWithinPartitions(*partition_by, *sort_by) if sort_by else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()) -> None:
    """Replace only the partitions that ``df`` has rows of, in place."""
    out = df.sortWithinPartitions(*partition_by, *sort_by) if sort_by else df
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def replace_categories(df: DataFrame, path: str, categories: Sequence[str], sort_by: Sequence[str] = ()) -> None:
    """Put the rows of ``df`` in place of all stored rows of ``categories``; its other rows are left out.

    ``df`` may read the table at ``path``: its present files stay as they are.
    """
    folder = versions.new_folder(path)
    overwrite(df.where(F.col("category").isin(list(categories))), folder, ("category",), sort_by)
    versions.publish(df.sparkSession, path, folder, categories)


def append_new(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    schema: StructType,
    key: Sequence[str],
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Append the rows of ``df`` whose key is not stored yet.

    ``df`` must not be derived from the table at ``path`` itself: materialise it
    first, because the write changes what the plan would read.
    """
    fresh = df
    if versions.exists(spark, path):
        # sorted keys take little room in files, so Spark would broadcast far more of them than it means to
        stored = read(spark, path, schema).select(*key).hint("merge")
        fresh = df.join(stored, list(key), "left_anti")
    replaced = versions.replaced(spark, path)
    moved = [category for held in replaced.values() for category in held]
    parts = [(path, fresh.where(~F.coalesce(F.col("category").isin(moved), F.lit(False))) if moved else fresh)]
    parts += [(folder, fresh.where(F.col("category").isin(held))) for folder, held in replaced.items()]
    for folder, rows in parts:
        out = rows.sortWithinPartitions(*partition_by, *sort_by) if sort_by else rows
        writer = out.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)


def _text_position(column: str) -> Column:
    """A number that grows with the first six bytes of a text."""
    prefix = F.hex(F.substring(F.col(column).cast("binary"), 1, 6))
    return F.conv(F.rpad(prefix, 12, "0"), 16, 10).cast("long")


def _with_range(df: DataFrame, name: str, bounds: str, value: Column, bits: int) -> DataFrame:
    """Add how many of the 2**``bits`` - 1 ascending numbers in ``bounds`` are below ``value``; 0 without a list or value.

    Halves the list once per bit, each step a column of its own, which Spark
    compiles; going through the whole list for every row takes many times longer.
    """
    df = df.withColumns({"_value": value, name: F.lit(0)})
    for bit in reversed(range(bits)):
        middle = F.get(F.col(bounds), F.col(name) + (2**bit - 1))
        df = df.withColumn(name, F.col(name) + F.when(middle < F.col("_value"), 2**bit).otherwise(0))
    return df.drop("_value")


def write_clustered(df: DataFrame, path: str, sort_by: Sequence[str] = ("fund", "date"), bits: int = 6, files: int | None = None) -> None:
    """Write a table so that both one fund's rows and one date's rows lie in few files.

    Funds and dates of each category are cut into 2**``bits`` ranges of about as
    many rows each, and rows are dealt to files in the order of the two range
    numbers' interleaved bits.  Of n files of a category, a lookup by fund or by
    date then opens about the square root of n.  A fund with very many rows
    still spreads over files, by date.  ``files`` fixes the number of write
    tasks; by default Spark sizes them.  ``df`` is read twice.
    """
    positions = {"_fund_range": _text_position("fund"), "_date_range": F.unix_date("date")}
    cuts = [i / 2**bits for i in range(1, 2**bits)]
    # one row per category, each with two short lists
    bounds = df.groupBy(F.col("category").alias("_of")).agg(*(F.percentile_approx(at, cuts).alias(f"{name}s") for name, at in positions.items()))
    rows = df.join(F.broadcast(bounds), F.col("category").eqNullSafe(F.col("_of")), "left")
    for name, at in positions.items():
        rows = _with_range(rows, name, f"{name}s", at, bits)
    order = F.lit(0)
    for bit in range(bits):
        for offset, name in enumerate(positions):
            order = order + F.shiftleft(F.shiftright(name, bit).bitwiseAND(F.lit(1)), 2 * bit + 1 - offset)
    keys = [F.col("category"), order]
    dealt = rows.repartitionByRange(files, *keys) if files else rows.repartitionByRange(*keys)
    overwrite(dealt.select(*df.columns), path, ("category",), sort_by)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    column_types: str | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    writer = df.write.mode("overwrite").format("jdbc").option("url", url).option("dbtable", table)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    predicates: Sequence[str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props).load()


def category_predicates(categories: Sequence[str], column: str = "category") -> list[str]:
    """One JDBC read partition per category value, plus one for null."""
    quoted = [f"{column} = '{c}'" for c in categories]
    return [*quoted, f"{column} IS NULL"]
