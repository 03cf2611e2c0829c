"""Subtree sums and the conversation trie against plain recomputation."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from fundlake.llm.prefix_trie import conversation_trie, end_digests
from fundlake.llm.scratch import fresh_store
from fundlake.llm.tree_totals import subtree_totals


def random_forest(n: int, chain: float) -> list[int | None]:
    """Parents of ``n`` nodes; a share ``chain`` of them hangs on the node just before."""
    rng = np.random.default_rng(n)
    return [None if i < 2 else i - 1 if rng.random() < chain else int(rng.integers(0, i)) for i in range(n)]


@pytest.mark.parametrize("parents", [[None], random_forest(300, 0.8), random_forest(200, 0.0), [None, *range(70)], [None, *[0] * 50]])
def test_subtree_totals(spark, parents):
    expected = [[1, i] for i in range(len(parents))]
    for i in range(len(parents) - 1, -1, -1):
        if parents[i] is not None:
            expected[parents[i]] = [a + b for a, b in zip(expected[parents[i]], expected[i])]
    rows = [(i, parent, 1, i) for i, parent in enumerate(parents)]
    tree = spark.createDataFrame(rows, "node long, parent long, one int, number long")
    found = {row.node: [row.one, row.number] for row in subtree_totals(tree, ["one", "number"], fresh_store(tree, "test")).collect()}
    assert found == dict(enumerate(expected))


# made up for the test: repeated and unnumbered turns, null roles and texts, a null id, one long conversation
TURNS = [
    (1, 0, "user", "hello there"), (1, 1, "bot", "hi"), (2, 0, "user", "hello there"), (2, 1, "bot", "hi"), (2, 2, "user", "bye now"),
    (3, None, None, None), (3, 0, "user", "hello there"), (4, 0, "", ""), (5, 0, "user", "hello there"), (5, 0, "user", "hello there"),
    (None, 0, "user", "lost"), (6, 0, "userhello", " there"), *((7, i, "user", f"step {i}") for i in range(90)), (8, 0, "user", "step 0"),
]


def table(spark, turns):
    return spark.createDataFrame([(*row, 0, "x") for row in turns], "conv_id long, turn int, role string, text string, depth int, node string")


def test_trie(spark):
    turns = table(spark, TURNS)
    nodes, ends = conversation_trie(turns, spark.createDataFrame([(9,), (1,), (None,)], "conv_id long"))
    digests = {row.node: row.digest for row in end_digests(ends).collect()}
    found = {(row.conv_id, row.depth): row for row in nodes.collect()}

    texts = defaultdict(list)
    for conv, turn, role, text in sorted((row for row in TURNS if row[0] is not None), key=lambda row: (row[0], -1 if row[1] is None else row[1])):
        texts[conv].append((role or "", text or ""))
    texts[9] = []
    members = defaultdict(list)
    for conv in sorted(texts):
        for depth in range(len(texts[conv]) + 1):
            members[tuple(texts[conv][:depth])].append(conv)
    assert set(found) == {(convs[0], len(node)) for node, convs in members.items()} and nodes.count() == len(members)
    for node, convs in members.items():
        row = found[convs[0], len(node)]
        under = [other for other in members if other[: len(node)] == node]
        children = [other for other in under if len(other) == len(node) + 1]
        assert (row.n_convs, row.n_children) == (len(convs), len(children))
        assert row.parent_conv_id == (members[node[:-1]][0] if node else None)
        assert row.n_leaves == sum(not any(o[:-1] == leaf for o in members if o) for leaf in under)
        assert row.saved_tokens == sum((len(members[o]) - 1) * len(o[-1][1].split()) for o in under if o)
        stop = ",".join(str(conv) for conv in convs if len(texts[conv]) == len(node))
        assert digests.get(row.node, sha256().hexdigest()) == sha256(stop.encode()).hexdigest()


def test_empty_tables(spark):
    nodes, ends = conversation_trie(table(spark, []))
    assert nodes.count() == ends.count() == end_digests(ends).count() == 0
