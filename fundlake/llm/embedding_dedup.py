"""Near-duplicate embeddings by quantised tile products with rigorous error bounds.

Unit vectors are rounded to 8-bit integers with one scale per vector.  The
length of what rounding lost is known exactly for each vector, so a product of
integers bounds the true cosine from above; only pairs that may reach the
threshold are computed again in double precision.  No true pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.components import connected_components
from fundlake.llm.scratch import fresh_store, save
from fundlake.llm.vectors import TILE_ROWS, column, matrix, tile_of, tiled, usable
from fundlake.plans.store import TableStore

MIN_COSINE = 0.95
# Rows of a tile whose products are held at once.
STRIP_ROWS = 512
# Above the rounding error of single-precision products and scales, relative to unit vectors.
FLOAT_SLACK = 1e-5


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, scale and length of the rounding error of each row of ``unit``."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None])
    lost = np.linalg.norm(unit - whole * scale[:, None], axis=1)
    return whole.astype(np.int8), scale, lost


def integer_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of 8-bit rows; single precision holds these sums exactly for blocks of 1,024 dimensions."""
    total = a[:, :1024].astype(np.float32) @ b[:, :1024].astype(np.float32).T
    for at in range(1024, a.shape[1], 1024):
        total += a[:, at : at + 1024].astype(np.float32) @ b[:, at : at + 1024].astype(np.float32).T
    return total


class _Links:
    """Counts links per vector and keeps only those that join clusters not yet joined in this pair of tiles."""

    def __init__(self, ids_a: np.ndarray, ids_b: np.ndarray, same: bool):
        self.ids = ids_a if same else np.concatenate([ids_a, ids_b])
        self.shift = 0 if same else len(ids_a)
        self.cluster = np.arange(len(self.ids))
        self.src: list[int] = []
        self.dst: list[int] = []

    def add(self, row: int, columns: np.ndarray) -> None:
        near = columns + self.shift
        others = self.cluster[near]
        own = self.cluster[row]
        apart = others != own
        if not apart.any():
            return
        joined, first = np.unique(others[apart], return_index=True)
        self.src += [self.ids[row]] * len(joined)
        self.dst += self.ids[near[apart][first]].tolist()
        self.cluster[np.isin(self.cluster, joined)] = own


def compare_tiles(
    a: np.ndarray, ids_a: np.ndarray, weight_a: np.ndarray, b: np.ndarray, ids_b: np.ndarray, weight_b: np.ndarray, same: bool, min_cosine: float
) -> tuple[np.ndarray, np.ndarray, _Links]:
    """Links of every vector of two tiles of unit vectors (or, with ``same``, within one), weighted by copies."""
    qa, scale_a, lost_a = quantise(a)
    qb, scale_b, lost_b = (qa, scale_a, lost_a) if same else quantise(b)
    # |x.y - x'.y'| <= lost_x + lost_y + lost_x * lost_y for unit x, y and their rounded x', y'
    worst = lost_b.max()
    least = ((min_cosine - FLOAT_SLACK - lost_a - worst - lost_a * worst) / scale_a).astype(np.float32)
    count_a, count_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    links = _Links(ids_a, ids_b, same)
    for at in range(0, len(a), STRIP_ROWS):
        strip = slice(at, at + STRIP_ROWS)
        product = integer_products(qa[strip], qb)
        product *= scale_b.astype(np.float32)
        maybe = product >= least[strip, None]
        rows = np.flatnonzero(maybe.any(axis=1))
        if not len(rows):
            continue
        cols = np.flatnonzero(maybe[rows].any(axis=0))
        exact = a[at + rows] @ b[cols].T >= min_cosine
        if same:
            exact &= (at + rows)[:, None] < cols[None, :]
        count_a[at + rows] += exact @ weight_b[cols]
        count_b[cols] += weight_a[at + rows] @ exact
        for row in np.flatnonzero(exact.any(axis=1)):
            links.add(at + rows[row], cols[exact[row]])
    return count_a, count_b, links


def _compare(min_cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows ``(vec_id, near_id, links)``: counts have no ``near_id``, links no count."""
        for batch in batches:
            for row in range(batch.num_rows):
                tile_a, tile_b = tile_of(batch, "tile_a", row), tile_of(batch, "tile_b", row)
                same = batch.column("a")[row].as_py() == batch.column("b")[row].as_py()
                a, b = matrix(tile_a), matrix(tile_b)
                a /= np.linalg.norm(a, axis=1, keepdims=True)
                b /= np.linalg.norm(b, axis=1, keepdims=True)
                ids_a, ids_b = column(tile_a, "vec_id"), column(tile_b, "vec_id")
                count_a, count_b, links = compare_tiles(
                    a, ids_a, column(tile_a, "copies"), b, ids_b, column(tile_b, "copies"), same, min_cosine
                )
                ids, counts = np.concatenate([ids_a, ids_b]), np.concatenate([count_a, count_b])
                some = counts > 0
                none = pa.nulls(len(links.src), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.concat_arrays([pa.array(ids[some], pa.int64()), pa.array(links.src, pa.int64())]),
                        pa.concat_arrays([pa.nulls(int(some.sum()), pa.int64()), pa.array(links.dst, pa.int64())]),
                        pa.concat_arrays([pa.array(counts[some], pa.int64()), none]),
                    ],
                    ["vec_id", "near_id", "links"],
                )

    return run


def tile_pairs(tiles: DataFrame, n_tiles: int) -> DataFrame:
    """Every pair of tiles once, each tile also with itself."""
    spark = tiles.sparkSession
    pairs = spark.range(n_tiles).select(F.col("id").alias("a"), F.explode(F.sequence("id", F.lit(n_tiles - 1).cast("long"))).alias("b"))
    left = tiles.select(F.col("tile").alias("a"), F.col("rows").alias("tile_a"))
    right = tiles.select(F.col("tile").alias("b"), F.col("rows").alias("tile_b"))
    return pairs.join(left, "a").join(right, "b").repartition(max(1, n_tiles * (n_tiles + 1) // 2), "a", "b")


def near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, tile_rows: int = TILE_ROWS, store: TableStore | None = None
) -> DataFrame:
    """One row per row of ``embeddings`` (``vec_id``, ``embedding``): ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts other vectors with a cosine of ``min_cosine`` or more;
    ``component_id`` is the smallest ``vec_id`` reached through such links.
    Identical vectors are compared once and counted as often as they occur.
    Null, empty, zero and non-finite vectors link with nothing; vectors of
    different lengths are never compared; other columns are ignored; an empty
    table gives no rows.
    """
    store = store or fresh_store(embeddings, "vector-dedup")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    found = save(
        rows.where(usable()).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), store, "distinct"
    )
    kinds = {size: n for size, n in found.groupBy(F.size("embedding")).count().collect()}
    links = None
    for size, n in kinds.items():
        n_tiles = -(-n // tile_rows)
        dealt = found.where(F.size("embedding") == size).withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(n_tiles)))
        tiles = save(tiled(dealt, ["tile"], ["vec_id", "copies", "embedding"], "rows"), store, f"tiles_{size}")
        part = tile_pairs(tiles, n_tiles).select("a", "b", "tile_a", "tile_b")
        part = part.mapInArrow(_compare(min_cosine), "vec_id long, near_id long, links long")
        links = part if links is None else links.union(part)
    if links is None:
        alone = F.col("vec_id").alias("component_id")
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone, F.lit(True).alias("kept"))
    links = save(links, store, "links")
    edges = links.where("near_id is not null").select(F.col("vec_id").alias("src"), F.col("near_id").alias("dst"))
    roots = connected_components(edges, store.child("components"))
    counts = links.where("links is not null").groupBy("vec_id").agg(F.sum("links").alias("links"))
    named = (
        found.join(counts, "vec_id", "left")
        .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("embedding", "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "vec_id").alias("root"))
    )
    named = save(named, store, "named")
    smallest = named.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    named = named.join(smallest, "root").select("embedding", "n_links", "component_id")
    all_rows = rows.join(named, "embedding", "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
    return all_rows.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        "component_id",
        F.expr("vec_id <=> component_id").alias("kept"),
    )
