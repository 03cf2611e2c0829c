"""Drop lines that an earlier document already holds.

Documents are taken in batches of rising ``doc_id``.  The hashes of all lines
met so far lie in a few sorted runs, bucketed by hash, so a new batch is merged
against them without moving them again.  Each batch adds its new hashes as a run
of its own; runs of one level are compacted into one of the next.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.scratch import fresh_store, save
from fundlake.plans.store import TableStore

MIN_CHARS = 10
BATCHES = 4
# Runs of one level that are compacted into one.
FAN_IN = 2

_BLANKS = " \t\n\x0b\x0c\r"
_HASH = ["hash_a", "hash_b"]


def text_lines(text: str = "text") -> Column:
    """Lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(doc_id, text_hash, line, hash_a, hash_b)`` of the lines long enough to be compared."""
    keys = F.transform(F.split(ascii_lower(F.col("text")), "\n", -1), lambda line: F.btrim(line, F.lit(_BLANKS)))
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(keys).alias("line", "key"))
    hashes = [F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b")]
    return lines.where(F.length("key") >= min_chars).select("doc_id", "text_hash", "line", *hashes)


class HashRuns:
    """Sorted runs of line hashes by level; no hash lies in two of them."""

    def __init__(self, spark: SparkSession, store: TableStore, buckets: int | None):
        # by default as many buckets as a shuffle has partitions: each task writes one file, and joins need no other split
        self.store, self.buckets = store, buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.label = "line_runs_" + store.root.rsplit("-", 1)[-1]
        self.levels: list[list[DataFrame]] = []
        self.names: list[str] = []

    def all(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _write(self, hashes: DataFrame) -> DataFrame:
        name = f"{self.label}_{len(self.names)}"
        dealt = hashes.select(*_HASH).repartition(self.buckets, *_HASH)
        dealt.write.bucketBy(self.buckets, *_HASH).sortBy(*_HASH).option("path", self.store.path(name)).saveAsTable(name)
        self.names.append(name)
        return hashes.sparkSession.table(name)

    def add(self, hashes: DataFrame) -> None:
        run, level = self._write(hashes), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < FAN_IN:
                return
            run = self._write(reduce(DataFrame.union, self.levels[level]))
            self.levels[level] = []
            level += 1

    def forget(self) -> None:
        """Take the runs out of the session's catalog; their files stay with the other tables of the run."""
        if self.names:
            spark = self.all()[0].sparkSession
            for name in self.names:
                spark.sql(f"DROP TABLE {name}")


def repeated_lines(docs: DataFrame, min_chars: int, batches: int, buckets: int | None, store: TableStore) -> DataFrame | None:
    """``(doc_id, text_hash, dropped)``: sorted positions of the lines each document loses."""
    shares = [i / batches for i in range(1, batches)]
    bounds = docs.approxQuantile("doc_id", shares, 0.01) if shares else []
    bounds = sorted({int(bound) for bound in bounds or [] if bound is not None})
    runs, dropped = HashRuns(docs.sparkSession, store, buckets), []
    # texts are read once; each batch then reads its own folder of hashes
    batch = reduce(Column.__add__, [(F.col("doc_id") >= bound).cast("int") for bound in bounds], F.lit(0))
    hashed = hashed_lines(docs.where("doc_id is not null and text is not null"), min_chars).withColumn("batch", batch)
    hashed = save(hashed, store, "lines", "batch")
    for number in range(len(bounds) + 1):
        lines = hashed.where(F.col("batch") == number).drop("batch")
        marks = lines.groupBy(*_HASH).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).withColumn("old", F.lit(False))
        for run in runs.all():
            marks = marks.join(run.withColumn("met", F.lit(True)), _HASH, "left")
            marks = marks.withColumn("old", F.col("old") | F.col("met").isNotNull()).drop("met")
        marks = save(marks, store, f"marks_{number}")
        if number < len(bounds):
            runs.add(marks.where("not old"))
        later = marks.where("old or first < last").select(*_HASH, F.when(~F.col("old"), F.col("first")).alias("holder"))
        found = lines.join(later, _HASH).where("holder is null or doc_id > holder")
        found = found.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("line")).alias("dropped"))
        dropped.append(save(found, store, f"dropped_{number}"))
    runs.forget()
    return reduce(DataFrame.union, dropped)


def without_lines(lines: Column, dropped: Column) -> Column:
    """``lines`` but for the sorted positions ``dropped``, as the stretches between them."""
    before = F.concat(F.array(F.lit(-1)), dropped)
    after = F.concat(dropped, F.array(F.size(lines)))
    return F.flatten(F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1)))


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, batches: int = BATCHES, buckets: int | None = None, store: TableStore | None = None
) -> DataFrame:
    """``docs`` without lines that a document with a smaller ``doc_id`` holds, plus ``n_lines`` and ``n_dropped``.

    Lines are compared without white space at their ends and with A-Z in lower
    case; those under ``min_chars`` characters always stay.  Rows sharing a
    ``doc_id`` count as one document and keep each other's lines.  Rows with a
    null ``doc_id`` or text stay as they are and hold no lines.  All columns of
    ``docs`` stay; an empty table gives no rows.  Columns named ``n_lines`` or
    ``n_dropped`` are replaced.
    """
    store = store or fresh_store(docs, "line-dedup")
    dropped = repeated_lines(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), min_chars, batches, buckets, store)
    gone = dropped.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("dropped").alias("_dropped"))
    joined = docs.join(gone, (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_hash")), "left")
    columns = [name for name in docs.columns if name not in ("n_lines", "n_dropped")]
    kept = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(
        F.array_join(without_lines(text_lines(), F.col("_dropped")), "\n")
    )
    return joined.select(
        *[kept.alias(name) if name == "text" else F.col(name) for name in columns],
        F.size(text_lines()).cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
