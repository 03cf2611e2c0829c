"""Connected components of a graph too large for one machine.

Randomised contraction: in every round each node points to the node with the
smallest pseudo-random priority at most two edges away, and the graph shrinks to
the nodes pointed at.  Two edges let a hub with all its neighbours shrink to one
node at once.  Priorities are drawn anew each round, so long chains shrink by a
constant share per round as well, and a node with very many neighbours is handled
by map-side aggregation and skew joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.scratch import save
from fundlake.plans.store import TableStore


def _smallest(links: DataFrame, end: str, turn: int) -> DataFrame:
    """``(node, root)``: of each ``node`` and its ``end`` values, the one that comes first in this turn's order."""
    ranked = [F.struct(F.xxhash64(name, F.lit(turn)).alias("priority"), F.col(name).alias("root")) for name in ("node", end)]
    best = links.groupBy("node").agg(F.min(ranked[1]).alias("best"))
    return best.select("node", F.least(ranked[0], "best")["root"].alias("root"))


def connected_components(edges: DataFrame, store: TableStore) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (``src``, ``dst``, both long).

    Nodes have the same ``root`` exactly if a chain of edges joins them.  Null
    ends and self-loops are ignored; repeated edges change nothing; no edges
    give no rows.
    """
    left = save(
        edges.where("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(),
        store,
        "edges_0",
    )
    pointers: list[DataFrame] = []
    while not left.isEmpty():
        turn = len(pointers)
        both = left.select(F.col("src").alias("node"), F.col("dst").alias("near")).union(
            left.select(F.col("dst").alias("node"), F.col("src").alias("near"))
        )
        one_edge = save(_smallest(both, "near", turn), store, f"one_edge_{turn}")
        further = both.join(one_edge.select(F.col("node").alias("near"), "root"), "near").select("node", "root")
        pointer = save(_smallest(further.union(one_edge), "root", turn), store, f"pointers_{turn}")
        pointers.append(pointer)
        a = pointer.select(F.col("node").alias("src"), F.col("root").alias("a"))
        b = pointer.select(F.col("node").alias("dst"), F.col("root").alias("b"))
        left = save(
            left.join(a, "src")
            .join(b, "dst")
            .where("a != b")
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct(),
            store,
            f"edges_{turn + 1}",
        )
    if not pointers:
        return left.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    roots = pointers[-1]
    for pointer in reversed(pointers[:-1]):
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("final"))
        roots = pointer.join(later, "root", "left").select("node", F.coalesce("final", "root").alias("root"))
    return roots
