"""Approximate nearest neighbours with an inverted multi-index.

Both halves of every vector are quantised on their own, so K centroids a half
give K x K fine cells.  A query walks cell pairs from the most promising on,
taking the next best sum of its two half products from a heap, until the cells
hold the wanted share of the table; their entries are reranked exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.scratch import fresh_store, save
from fundlake.llm.vectors import TILE_ROWS, column, matrix, tile_of, tiled, usable
from fundlake.plans.store import TableStore

NEIGHBOURS = 20
CENTROIDS = 64
# Codebooks are fitted on at most this many vectors, chosen by a hash of their id.
FIT_ROWS = 20_000
# Share of the table that a query's cells hold. Vectors without any cluster structure are the hardest
# case: among 51,282 of them the 20 nearest have a recall of 0.92 at a share of 0.4 and 0.96 at 0.5,
# among 2,000 of them 0.90 at 0.45. Clustered embeddings need far less.
VISIT_SHARE = 0.6


def fit_codebook(points: np.ndarray, centroids: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """K-means centroids of ``points``; fewer if there are fewer distinct points."""
    points = np.unique(points, axis=0)
    rng = np.random.default_rng(seed)
    book = points[rng.choice(len(points), min(centroids, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = assign(points, book)
        sizes = np.bincount(nearest, minlength=len(book))
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, points)
        book[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return book


def assign(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Index of the centroid nearest to each point."""
    return np.argmax(points @ book.T - 0.5 * (book * book).sum(axis=1), axis=1)


def walk_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> np.ndarray:
    """Mark cells in order of falling ``first[i] + second[j]`` until they hold ``wanted`` entries."""
    order_a, order_b = np.argsort(-first), np.argsort(-second)
    a, b = first[order_a].tolist(), second[order_b].tolist()
    size = sizes[np.ix_(order_a, order_b)].tolist()
    taken = np.zeros((len(a), len(b)), bool)
    # next_b[i] is the next column of row i, so each cell enters the heap once
    next_b = [0] * len(a)
    heap, seen, opened = [(-(a[0] + b[0]), 0, 0)], 0, 1
    while heap and seen < wanted:
        _, i, j = heapq.heappop(heap)
        taken[i, j] = True
        seen += size[i][j]
        next_b[i] = j + 1
        if j + 1 < len(b):
            heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
        if j == 0 and opened < len(a):
            heapq.heappush(heap, (-(a[opened] + b[0]), opened, 0))
            opened += 1
    cells = np.zeros_like(taken)
    cells[np.ix_(order_a, order_b)] = taken
    return cells


class MultiIndex:
    """Codebooks of the two vector halves and the number of entries in each cell."""

    def __init__(self, first: np.ndarray, second: np.ndarray):
        self.first, self.second = first, second
        self.sizes = np.zeros((len(first), len(second)), np.int64)

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return assign(vectors[:, :half], self.first), assign(vectors[:, half:], self.second)

    def visits(self, query: np.ndarray, wanted: int) -> np.ndarray:
        half = self.first.shape[1]
        return walk_cells(self.first @ query[:half], self.second @ query[half:], self.sizes, wanted)


def _place(index: MultiIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            if batch.num_rows:
                a, b = index.cells(vectors.reshape(batch.num_rows, -1))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32))], ["vec_id", "embedding", "list", "cell"]
                )

    return run


def _route(index: MultiIndex, wanted: int):
    """A row for each inverted list that a query visits, with the cells to look at there as a bit set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query = np.array(batch.column(1)[row].as_py(), np.float64)
                visits = index.visits(query, wanted)
                lists = np.flatnonzero((visits & (index.sizes > 0)).any(axis=1))
                sets = [np.packbits(visits[i]).tobytes() for i in lists]
                same = pa.array(np.zeros(len(lists), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1).take(same), batch.column(1).slice(row, 1).take(same), pa.array(lists.astype(np.int32)), pa.array(sets, pa.binary())],
                    ["vec_id", "embedding", "list", "cells"],
                )

    return run


def nearest_in_tile(
    queries: np.ndarray, query_ids: np.ndarray, entries: np.ndarray, entry_ids: np.ndarray, open_entries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query_id, vec_id, score)`` of the ``k`` largest inner products of each query, ties to smaller ids."""
    scores = queries @ entries.T
    scores[~open_entries | (query_ids[:, None] == entry_ids[None, :])] = -np.inf
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for row, score in enumerate(scores):
        bar = np.partition(score, -k)[-k] if len(score) > k else -np.inf
        # a matrix product may round equal sums differently: keep all near the bar, then sum each alike
        near = np.flatnonzero((score >= bar - 1e-9 * (1 + abs(bar)) if np.isfinite(bar) else score > -np.inf))
        exact = (entries[near] * queries[row]).sum(axis=1)
        best = np.lexsort((entry_ids[near], -exact))[:k]
        out.append((np.full(len(best), query_ids[row]), entry_ids[near][best], exact[best]))
    return tuple(np.concatenate(part) for part in zip(*out))


def _search(k: int, n_cells: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asked, held = tile_of(batch, "queries", row), tile_of(batch, "entries", row)
                sets = np.frombuffer(b"".join(asked.field("cells").to_pylist()), np.uint8).reshape(len(asked), -1)
                cells = np.unpackbits(sets, axis=1, count=n_cells).astype(bool)
                found = nearest_in_tile(
                    matrix(asked), column(asked, "vec_id"), matrix(held), column(held, "vec_id"), cells[:, column(held, "cell")], k
                )
                yield pa.RecordBatch.from_arrays([pa.array(part) for part in found], ["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    centroids: int = CENTROIDS,
    visit_share: float = VISIT_SHARE,
    store: TableStore | None = None,
) -> DataFrame:
    """The ``k`` entries of ``embeddings`` with the largest inner product found for each query.

    Both tables hold ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` in double
    precision, ties ranked by smaller ``vec_id``.  A query never finds its own
    ``vec_id``.  Null, empty, zero and non-finite vectors, and those of another
    length than most, neither ask nor answer.  An empty table gives no rows.
    """
    store = store or fresh_store(embeddings, "multi-index")
    spark = embeddings.sparkSession
    rows = embeddings.where(usable()).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    lengths = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("embedding") == lengths["size"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("embedding").toPandas()
    points = np.array(sample["embedding"].tolist(), np.float64)
    half = max(1, points.shape[1] // 2)
    index = MultiIndex(fit_codebook(points[:, :half], centroids), fit_codebook(points[:, half:], centroids))

    placed = save(rows.mapInArrow(_place(index), f"vec_id long, embedding {dict(rows.dtypes)['embedding']}, list int, cell int"), store, "placed")
    for i, j, n in placed.groupBy("list", "cell").count().collect():
        index.sizes[i, j] = n
    # in a short table the share alone can hold fewer than k others beside the query itself
    wanted = max(int(np.ceil(visit_share * index.sizes.sum())), k + 1)
    list_tiles = F.array(*[F.lit(int(max(1, -(-n // TILE_ROWS)))) for n in index.sizes.sum(axis=1)])
    entries = placed.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.get(list_tiles, F.col("list"))))
    entries = tiled(entries, ["list", "tile"], ["vec_id", "cell", "embedding"], "entries")

    asked = queries.where(usable() & (F.size("embedding") == lengths["size"])).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    # walking cells takes Python time for each query, so a few files of queries are dealt to all cores
    asked = asked.repartition(max(spark.sparkContext.defaultParallelism, 12), "vec_id")
    routed = save(
        asked.mapInArrow(_route(index, wanted), f"vec_id long, embedding {dict(asked.dtypes)['embedding']}, list int, cells binary"), store, "routed"
    )
    n_asked = routed.groupBy("list").count().agg(F.max("count")).first()[0] or 0
    groups = max(1, -(-n_asked // TILE_ROWS))
    asking = tiled(
        routed.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups))), ["list", "part"], ["vec_id", "cells", "embedding"], "queries"
    )
    # about one pair of tiles a task, as Python gets all rows of an Arrow batch at once
    pairs = groups * sum(max(1, -(-int(n) // TILE_ROWS)) for n in index.sizes.sum(axis=1))
    found = asking.join(entries, "list").repartition(pairs, "list", "part", "tile").select("queries", "entries")
    found = found.mapInArrow(_search(k, len(index.second)), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
