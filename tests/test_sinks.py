"""Sinks: partial overwrite keeps other partitions' files; appends never duplicate a key."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fundlake import schemas
from fundlake.sources import sinks, versions

KEY = list(schemas.KEY)


def nav_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.NAV)


def files_under(path):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet"))


def test_partition_overwrite_keeps_other_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="fundlake-sink-"), "nav")
    day = dt.date(2020, 1, 2)
    sinks.overwrite(nav_rows(spark, [("bond", "000001", day, 1.0, 1.0, 0.0), ("index", "000002", day, 2.0, 2.0, 0.0)]), path, ("category",))
    index_files = [f for f in files_under(path) if "category=index" in f]
    sinks.replace_categories(nav_rows(spark, [("bond", "000003", day, 3.0, 3.0, 0.0)]), path, ["bond"])
    assert [f for f in files_under(path) if "category=index" in f] == index_files
    got = {(r.category, r.fund) for r in sinks.read(spark, path, schemas.NAV).collect()}
    assert got == {("bond", "000003"), ("index", "000002")}


def test_a_replaced_table_takes_appends_and_empty_categories(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="fundlake-sink-"), "nav")
    day = dt.date(2020, 1, 2)
    rows = [(category, fund, day, 1.0, 1.0, 0.0) for category, fund in (("bond", "1"), ("index", "2"), ("qdii", "3"), (None, "4"))]
    sinks.overwrite(nav_rows(spark, rows), path, ("category",))

    def funds():
        return sorted((row.category or "", row.fund) for row in sinks.read(spark, path, schemas.NAV).collect())

    # the new rows may come from the table itself
    stored = sinks.read(spark, path, schemas.NAV)
    sinks.replace_categories(stored.withColumn("fund", F.concat("fund", F.lit("0"))), path, ["bond", "index"])
    assert funds() == [("", "4"), ("bond", "10"), ("index", "20"), ("qdii", "3")]
    sinks.replace_categories(nav_rows(spark, []), path, ["index"])
    assert funds() == [("", "4"), ("bond", "10"), ("qdii", "3")]
    for _ in range(2):
        more = nav_rows(spark, [("bond", "10", day, 9.0, 9.0, 0.0), ("bond", "11", day, 1.0, 1.0, 0.0), ("index", "21", day, 1.0, 1.0, 0.0), ("qdii", "31", day, 1.0, 1.0, 0.0)])
        sinks.append_new(spark, more, path, schemas.NAV, KEY, ("category",))
        assert funds() == [("", "4"), ("bond", "10"), ("bond", "11"), ("index", "21"), ("qdii", "3"), ("qdii", "31")]
    sinks.overwrite(nav_rows(spark, rows[:1]), path, ("category",))
    assert funds() == [("bond", "1")]


def test_a_stopped_replacement_changes_nothing(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="fundlake-sink-"), "nav")
    row = ("bond", "000001", dt.date(2020, 1, 2), 1.0, 1.0, 0.0)
    sinks.overwrite(nav_rows(spark, [row]), path, ("category",))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(versions, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            sinks.replace_categories(nav_rows(spark, []), path, ["bond"])
    assert [tuple(found) for found in sinks.read(spark, path, schemas.NAV).collect()] == [row]


def test_clustered_files_hold_few_funds_and_few_dates(spark):
    """A third of all rows belongs to one fund."""
    path = os.path.join(tempfile.mkdtemp(prefix="fundlake-sink-"), "nav")
    first = dt.date(2020, 1, 1)
    usual = spark.range(64 * 250).select((F.col("id") % 64).alias("n"), (F.col("id") / 64).cast("int").alias("day"))
    hot = spark.range(8000).select(F.lit(30).alias("n"), (F.col("id") + 250).cast("int").alias("day"))
    nav = usual.union(hot).select(
        F.lit("index").alias("category"), F.format_string("%06d", "n").alias("fund"), F.date_add(F.lit(first), F.col("day")).alias("date"), *(F.lit(1.0).alias(c) for c in ("unit_nav", "acc_nav", "growth"))
    )
    sinks.write_clustered(nav, path, files=64)
    stored = sinks.read(spark, path, schemas.NAV)
    assert stored.count() == 24_000 and stored.exceptAll(nav).isEmpty()
    spans = stored.groupBy(F.input_file_name()).agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("fund", "date") for f in (F.min, F.max))).toPandas()
    assert len(spans) > 40
    by_fund = ((spans.min_fund <= "000007") & (spans.max_fund >= "000007")).sum()
    day = first + dt.timedelta(days=100)
    by_date = ((spans.min_date <= day) & (spans.max_date >= day)).sum()
    assert by_fund <= len(spans) / 3 and by_date <= len(spans) / 3
    for file in files_under(path):
        rows = pq.read_table(file, columns=["fund", "date"], partitioning=None).to_pandas()
        assert rows.equals(rows.sort_values(["fund", "date"]))


def test_append_new_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="fundlake-sink-"), "nav")
    day = dt.date(2020, 1, 2)
    first = nav_rows(spark, [("bond", "000001", day, 1.0, 1.0, 0.0)])
    sinks.append_new(spark, first, path, schemas.NAV, KEY, ("category",))
    more = nav_rows(spark, [("bond", "000001", day, 9.0, 9.0, 9.0), ("bond", "000001", day + dt.timedelta(days=1), 1.1, 1.1, 0.1)])
    sinks.append_new(spark, more, path, schemas.NAV, KEY, ("category",))
    sinks.append_new(spark, more, path, schemas.NAV, KEY, ("category",))
    sinks.append_new(spark, nav_rows(spark, []), path, schemas.NAV, KEY, ("category",))
    stored = sinks.read(spark, path, schemas.NAV).orderBy("date").collect()
    assert [(r.date, r.unit_nav) for r in stored] == [(day, 1.0), (day + dt.timedelta(days=1), 1.1)]


def test_reading_a_table_never_written_is_empty(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="fundlake-sink-"), "missing")
    assert sinks.read(spark, path, schemas.NAV).count() == 0


def test_ranges_are_found_without_going_through_the_list(spark):
    bounds = spark.createDataFrame([([3, 5, 5, 9, 12, 12, 40],), (None,)], "bounds array<long>")
    values = spark.createDataFrame([(value,) for value in (None, *range(-1, 45))], "value long")
    rows = sinks._with_range(bounds.crossJoin(values), "found", "bounds", F.col("value"), 3)
    assert "lambda" not in rows._jdf.queryExecution().executedPlan().toString()
    for row in rows.collect():
        assert row.found == sum(bound < row.value for bound in row.bounds or () if row.value is not None)
