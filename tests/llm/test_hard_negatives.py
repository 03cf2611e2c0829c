"""Hard negatives against brute force, and what the angle bounds save."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlake.llm import hard_negatives
from fundlake.llm.hard_negatives import Search, Windows, angles_to, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score int"
ODD = [None, [], [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("-inf")] + [1.0] * 7, [1.0] * 5, [1e30] * 8]


def expected(ids, labels, vectors, anchors):
    whole = np.floor(vectors.astype(float) * 256).astype(int)
    out = set()
    for at in np.flatnonzero(anchors):
        scores = whole @ whole[at]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[at] and i != at][:5]:
            fits = [i for i in order if labels[i] != labels[at] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out |= {(ids[at], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits[:10], 1)}
    return out


@pytest.mark.parametrize("tile_rows", [50, 4096])
def test_matches_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 40)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[100:200] = vectors[100]  # one vector very often, so that many scores tie
    vectors[300] = 0
    labels, ids = rng.integers(0, 3, 600), np.arange(600)
    labels[7] = 9  # alone with its label
    rows = [(i, int(labels[i]), vectors[i].tolist(), 0) for i in range(600)]
    rows += [(1000 + i, 1, vector, 0) for i, vector in enumerate(ODD)] + [(2000, None, [1.0] * 8, 0), (None, 1, [1.0] * 8, 0)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 7 == 0).collect()
    wanted = expected(ids, labels, vectors, ids % 7 == 0)
    assert len(found) == len(wanted) and {tuple(row) for row in found} == wanted


def struct(ids, labels, vectors, directions):
    lists = lambda rows, kind: pa.array([row.tolist() for row in rows], pa.list_(kind))
    return pa.StructArray.from_arrays(
        [pa.array(ids), pa.array(labels), lists(vectors, pa.float64()), lists(angles_to(vectors, directions), pa.float32()), pa.array(np.linalg.norm(vectors, axis=1))],
        ["vec_id", "label", "vector", "angles", "length"],
    )


def test_bounds_hold_and_skip_far_windows():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(8, 16))
    vectors = np.floor(256 * (np.repeat(centres, 200, axis=0) + 0.05 * rng.normal(size=(1600, 16))))
    directions = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    rows = struct(np.arange(1600), rng.integers(0, 2, 1600), vectors, directions)
    tile, anchors = Windows.of_tile(rows), rows.take(pa.array(np.arange(0, 1600, 50)))
    search = Search(anchors, np.full((32, 1), -np.inf), np.full((32, 1), np.inf), 5, same_label=True)
    least, most = tile.score_bounds(search.lengths, search.angles)
    scores = search.vectors @ tile.vectors.T
    assert (np.minimum.reduceat(scores, tile.starts, axis=1) >= least).all()
    assert (np.maximum.reduceat(scores, tile.starts, axis=1) <= most).all()
    search.add(tile)
    assert search.scored < 0.25 * scores.size


def test_empty_tables(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, 1, None, 0), (2, 1, [], 0)], SCHEMA), F.lit(True)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, 1, [1.0], 0), (2, 1, [0.0], 0)], SCHEMA), F.lit(False)).count() == 0
