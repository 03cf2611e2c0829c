"""Embedding search and near-duplicate detection against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from fundlake.llm.embedding_dedup import near_duplicate_vectors
from fundlake.llm.multi_index import nearest_neighbours, walk_cells

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"
UNUSABLE = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15]


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, a chain of close ones, near and exact copies of one vector."""
    rng = np.random.default_rng(1)
    base = rng.normal(size=(400, 16))
    chain = [np.concatenate([[np.cos(a), np.sin(a)], np.zeros(14)]) for a in np.arange(12) * 0.3]
    near = base[0] + 0.02 * rng.normal(size=(60, 16))
    return np.concatenate([base, chain, near, np.repeat(base[1:2], 40, axis=0)]).astype(np.float32)


def table(spark, vectors, unusable=UNUSABLE):
    rows = [(i, list(map(float, v)), 0, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(1000 + i, v, None, None) for i, v in enumerate(unusable)], SCHEMA)


def test_duplicates_match_brute_force(spark, vectors):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    component = np.arange(len(unit))
    for _ in range(len(unit)):
        component = np.where(linked, component[None, :], len(unit)).min(axis=1)
    # small tiles, so groups are spread over many pairs of them
    found = {row.vec_id: row for row in near_duplicate_vectors(table(spark, vectors), tile_rows=64).collect()}
    assert len(found) == len(vectors) + len(UNUSABLE)
    for i in range(len(vectors)):
        assert (found[i].n_links, found[i].component_id) == (linked[i].sum() - 1, component[i])
        assert found[i].kept == (component[i] == i)
    for i in range(len(UNUSABLE)):
        assert (found[1000 + i].n_links, found[1000 + i].component_id, found[1000 + i].kept) == (0, 1000 + i, True)


def test_search_finds_nearest_in_order(spark, vectors):
    rows = table(spark, vectors)
    exact = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    found = nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=20).toPandas()
    hits = 0
    for query, got in found.groupby("query_id"):
        got = got.sort_values("rank")
        assert got["rank"].tolist() == list(range(1, 21))
        assert query not in got.vec_id.values
        assert np.allclose(got.score, exact[query, got.vec_id])
        assert got.sort_values(["score", "vec_id"], ascending=[False, True]).vec_id.tolist() == got.vec_id.tolist()
        hits += len(set(got.vec_id) & set(np.lexsort((np.arange(len(vectors)), -exact[query]))[:20]))
    assert hits / len(found) >= 0.9
    assert set(found.query_id) == set(range(0, len(vectors), 20))


def test_search_with_all_cells_is_exact_and_short_tables_give_all(spark, vectors):
    rows = table(spark, vectors[:5])
    found = nearest_neighbours(rows, rows, visit_share=1.0).toPandas()
    assert found.groupby("query_id").size().tolist() == [4] * 5


def test_short_tables_give_all_neighbours_at_the_usual_share(spark, vectors):
    rows = table(spark, vectors[:10])
    assert nearest_neighbours(rows, rows).groupBy("query_id").count().where("count = 9").count() == 10


def test_empty_tables(spark):
    empty = table(spark, [], [])
    assert near_duplicate_vectors(empty).count() == 0
    assert nearest_neighbours(empty, empty).count() == 0
    assert nearest_neighbours(table(spark, []), empty).count() == 0


def test_cells_are_taken_in_order_of_their_sum():
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=7), rng.normal(size=9)
    taken = walk_cells(a, b, np.ones((7, 9), int), 20)
    total = a[:, None] + b[None, :]
    assert taken.sum() == 20
    assert total[taken].min() >= total[~taken].max()
