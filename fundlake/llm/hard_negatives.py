"""Hard negatives: rows of another label that score close to, but below, an anchor's positives.

Every vector's angles to a few reference directions are stored.  By the triangle
inequality they bound its angle to any anchor from both sides, and the lengths
turn that into bounds of the score.  Rows that point alike lie in windows of a
few dozen; an anchor's integer products are computed only for windows whose
bounds overlap the scores it still looks for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.multi_index import fit_codebook
from fundlake.llm.scratch import fresh_store, save
from fundlake.llm.vectors import TILE_ROWS, column, matrix, tile_of, tiled
from fundlake.plans.store import TableStore

POSITIVES, NEGATIVES = 5, 10
# A negative scores at least and at most these percentages of the positive.
LOW, HIGH = 30, 90
# Components times this, rounded down, are what scores are made of.
SCALE = 256
DIRECTIONS = 16
# Directions are fitted on at most this many vectors, chosen by a hash of their id.
FIT_ROWS = 20_000
WINDOW_ROWS = 64
ANCHOR_ROWS = 8192
# Tasks that pairs of anchors and tiles are dealt to, at most.
MAX_TASKS = 20_000
# Longer vectors take no part, as doubles would not hold their scores exactly.
MAX_LENGTH = 2.0**26
# Above the rounding error of stored angles.
ANGLE_SLACK = 1e-5


def angles_to(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each vector to each unit direction; vectors without length are at a right angle to all."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ directions.T / np.where(length > 0, length, 1), -1, 1))


def _place(directions: np.ndarray, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)
            whole = np.floor(vectors * scale)
            length = np.linalg.norm(whole, axis=1)
            some = length < MAX_LENGTH
            whole, length = whole[some], length[some]
            angles = angles_to(whole, directions)
            lists = [
                pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel(), kind))
                for rows, kind in ((whole.astype(np.int32), pa.int32()), (angles.astype(np.float32), pa.float32()))
            ]
            kept = [batch.column(i).filter(pa.array(some)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*kept, *lists, pa.array(length), pa.array(angles.argmin(axis=1), pa.int32())],
                ["vec_id", "label", "vector", "angles", "length", "nearest"],
            )

    return run


@dataclass
class Windows:
    """A tile's rows, and the ranges of label, length and angles in each window of neighbouring rows."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    lows: dict[str, np.ndarray]
    highs: dict[str, np.ndarray]

    @classmethod
    def of_tile(cls, tile: pa.StructArray) -> Windows:
        labels, lengths, ids = (column(tile, name) for name in ("label", "length", "vec_id"))
        angles = matrix(tile, "angles")
        own = angles[:, angles.mean(axis=0).argmin()]
        order = np.lexsort((ids, own, labels))
        starts = np.arange(0, len(ids), WINDOW_ROWS)
        ranged = {"label": labels[order], "length": lengths[order], "angles": angles[order]}
        lows, highs = ({name: fold.reduceat(rows, starts) for name, rows in ranged.items()} for fold in (np.minimum, np.maximum))
        return cls(ids[order], labels[order], matrix(tile, "vector")[order], starts, lows, highs)

    def score_bounds(self, lengths: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest score that any row of each window (a column) can have with each anchor (a row)."""
        nearest, farthest = np.zeros((len(lengths), len(self.starts))), np.full((len(lengths), len(self.starts)), np.pi)
        for to, low, high in zip(angles.T[:, :, None], self.lows["angles"].T, self.highs["angles"].T):
            np.maximum(nearest, np.maximum(to - high, low - to), out=nearest)
            np.minimum(farthest, np.minimum(to + high, 2 * np.pi - to - low), out=farthest)
        most, least = np.cos(np.maximum(nearest - ANGLE_SLACK, 0)), np.cos(np.minimum(farthest + ANGLE_SLACK, np.pi))
        short, long = lengths[:, None] * self.lows["length"], lengths[:, None] * self.highs["length"]
        slack = 1 + 1e-9 * long
        return least * np.where(least < 0, long, short) - slack, most * np.where(most < 0, short, long) + slack


class Search:
    """The best ``k`` partners of each anchor within each of its score ranges, as tiles come by."""

    def __init__(self, anchors: pa.StructArray, lows: np.ndarray, highs: np.ndarray, k: int, same_label: bool):
        self.ids, self.labels, self.lengths = (column(anchors, name) for name in ("vec_id", "label", "length"))
        self.vectors, self.angles = matrix(anchors, "vector"), matrix(anchors, "angles")
        # a partner must reach `bars`, which rise to the k-th best score found
        self.bars, self.highs, self.k, self.same_label = lows.astype(np.float64), highs.astype(np.float64), k, same_label
        self.found = np.empty((0, 3))
        self.pending: list[np.ndarray] = []
        self.scored = 0

    def add(self, tile: Windows) -> None:
        least, most = tile.score_bounds(self.lengths, self.angles)
        one_label = tile.lows["label"] == tile.highs["label"]
        labels = self.labels[:, None]
        among = (tile.lows["label"] <= labels) & (labels <= tile.highs["label"])
        among = among if self.same_label else ~(one_label & among)
        # each anchor's most promising window comes first and raises its bars for the others
        promising = np.where(among, most, -np.inf).argmax(axis=1)[:, None] == np.arange(len(tile.starts))
        for turn in (among & promising, among & ~promising):
            for at in range(len(tile.starts)):
                fits = turn[:, at] & ((most[:, at, None] >= self.bars) & (least[:, at, None] <= self.highs)).any(axis=1)
                self._score(np.flatnonzero(fits), tile, slice(tile.starts[at], tile.starts[at] + WINDOW_ROWS))
            self.keep_best()

    def _score(self, anchors: np.ndarray, tile: Windows, rows: slice) -> None:
        ids = tile.ids[rows]
        self.scored += len(anchors) * len(ids)
        scores = self.vectors[anchors] @ tile.vectors[rows].T
        fits = (tile.labels[rows] == self.labels[anchors, None]) == self.same_label
        fits &= ids != self.ids[anchors, None]
        for turn in range(self.bars.shape[1]):
            a, b = np.nonzero(fits & (scores >= self.bars[anchors, turn, None]) & (scores <= self.highs[anchors, turn, None]))
            self.pending.append(np.stack([anchors[a] * self.bars.shape[1] + turn, scores[a, b], ids[b]], axis=1))
        if sum(map(len, self.pending)) > 2 * self.k * self.bars.size:
            self.keep_best()

    def keep_best(self) -> None:
        """Cut what was found down to ``k`` a range, ties to smaller ids, and raise the bars."""
        found = np.concatenate([self.found, *self.pending])
        self.pending = []
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        starts = np.flatnonzero(np.append(True, found[1:, 0] != found[:-1, 0])[: len(found)])
        sizes = np.diff(np.append(starts, len(found)))
        rank = np.arange(len(found)) - np.repeat(starts, sizes)
        full = starts[sizes >= self.k]
        self.bars.ravel()[found[full, 0].astype(np.int64)] = found[full + self.k - 1, 1]
        self.found = found[rank < self.k]

    def result(self) -> pa.RecordBatch:
        key = self.found[:, 0].astype(np.int64)
        columns = [self.ids[key // self.bars.shape[1]], key % self.bars.shape[1], self.found[:, 2].astype(np.int64), self.found[:, 1].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int64()) for part in columns], ["anchor_id", "turn", "vec_id", "score"])


def _search(k: int, same_label: bool, low: int, high: int):
    """Each task's best partners. Tiles of one block of anchors come after each other and share its bars."""

    def ranges(anchors: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        if same_label:
            every = np.full((len(anchors), 1), np.inf)
            return -every, every
        scores = anchors.field("positives")
        sizes = scores.value_lengths().to_numpy()
        asked = np.zeros((len(anchors), sizes.max(initial=1)), np.int64)
        real = np.arange(asked.shape[1]) < sizes[:, None]
        asked[real] = scores.flatten().to_numpy()
        return np.where(real, -(-low * asked // 100), np.inf), np.where(real, high * asked // 100, -np.inf)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, search = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                if batch.column("block")[row].as_py() != block:
                    if search:
                        yield search.result()
                    block, anchors = batch.column("block")[row].as_py(), tile_of(batch, "anchors", row)
                    search = Search(anchors, *ranges(anchors), k, same_label)
                search.add(Windows.of_tile(tile_of(batch, "rows", row)))
        if search:
            yield search.result()

    return run


def _best(anchors: DataFrame, tiles: DataFrame, n_tiles: int, k: int, same_label: bool, low: int = 0, high: int = 0) -> DataFrame:
    """``anchor_id``, ``turn``, ``rank``, ``vec_id``, ``score``: the best ``k`` for each anchor and score range."""
    n_blocks = max(1, -(-anchors.count() // ANCHOR_ROWS))
    dealt = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)))
    blocks = tiled(dealt, ["block"], [name for name in anchors.columns if name != "nearest"], "anchors")
    pairs = tiles.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long")))).join(blocks, "block")
    pairs = pairs.repartition(min(n_blocks * n_tiles, MAX_TASKS), "block", "nearest", "part").sortWithinPartitions("block")
    found = pairs.select("block", "anchors", "rows").mapInArrow(
        _search(k, same_label, low, high), "anchor_id long, turn long, vec_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "turn").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low: int = LOW,
    high: int = HIGH,
    scale: int = SCALE,
    store: TableStore | None = None,
) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    ``embeddings`` holds ``vec_id``, ``label`` and ``embedding``; ``anchors`` is
    a condition on it.  Scores are inner products of the components times
    ``scale``, rounded down; higher ones come first, ties by smaller ``vec_id``.
    An anchor's positives are its first ``positives`` other rows of the same
    label.  For each of them the first ``negatives`` rows of another label with
    a score from ``low`` to ``high`` percent of the positive's are returned:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component, take
    no part; nor do vectors of another size than most, or longer than
    ``MAX_LENGTH``.  Of anchors with one ``vec_id`` the one with the smallest
    label and vector asks; other repeated rows count each.  Other columns are ignored; an
    empty table gives no rows.
    """
    store = store or fresh_store(embeddings, "hard-negatives")
    spark = embeddings.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", F.coalesce(anchors, F.lit(False)).alias("asks"))
    size = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if size is None or size["size"] == 0:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = rows.where(F.size("embedding") == size["size"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("embedding").toPandas()
    points = np.array(sample["embedding"].tolist(), np.float64)
    lengths = np.linalg.norm(points, axis=1, keepdims=True)
    directions = fit_codebook(points / np.where(lengths > 0, lengths, 1), DIRECTIONS)
    lengths = np.linalg.norm(directions, axis=1)
    directions = directions[lengths > 0] / lengths[lengths > 0, None] if lengths.any() else np.eye(1, points.shape[1])

    schema = "vec_id long, label long, vector array<int>, angles array<float>, length double, nearest int"
    placed = save(rows.drop("asks").mapInArrow(_place(directions, scale), schema), store, "placed")
    parts = {near: -(-n // TILE_ROWS) for near, n in placed.groupBy("nearest").count().collect()}
    shares = F.array(*(F.lit(parts.get(near, 1)) for near in range(len(directions))))
    tiles = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.get(shares, F.col("nearest"))))
    tiles = save(tiled(tiles, ["nearest", "part"], ["vec_id", "label", "vector", "angles", "length"], "rows"), store, "tiles")

    asking = rows.where("asks").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("first"))
    asking = asking.select("vec_id", "first.label", "first.embedding").mapInArrow(_place(directions, scale), schema)
    asking = save(asking, store, "anchors")
    first = save(_best(asking, tiles, sum(parts.values()), positives, same_label=True), store, "positives")
    # as many scores an anchor as it has positives, in their order
    scores = first.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).getField("score").alias("positives"))
    found = _best(asking.join(scores, "vec_id"), tiles, sum(parts.values()), negatives, False, low, high)
    named = first.select("anchor_id", (F.col("rank") - 1).cast("long").alias("turn"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(named, ["anchor_id", "turn"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
