"""Sums over every subtree of a forest, by parallel tree contraction.

Compress takes out all unary chains: each of their nodes finds the first node
below that is a leaf or branches, by pointers that double their reach in every
join.  Rake then takes out all leaves and adds them to their parents.  Each
such phase at least halves the leaves, whatever the depth.  Expansion walks the
phases backwards and gives each node taken out its whole subtree's sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.scratch import save
from fundlake.plans.store import TableStore


def _sums(values: list[str]) -> list[Column]:
    return [F.sum(value).alias(value) for value in values]


def _plus(values: list[str], more: str) -> list[Column]:
    """Each value plus its namesake from ``more``, where a join found one."""
    return [(F.col(value) + F.coalesce(f"{more}.{value}", F.lit(0))).alias(value) for value in values]


def _reach_heads(unary: DataFrame, values: list[str], store: TableStore) -> DataFrame:
    """``node``, the first node below it outside its chain as ``next``, and sums from ``node`` to just before that."""
    chain, turn, far = unary, 0, True
    while far:
        below = chain.select(F.col("node").alias("next"), F.col("next").alias("further"), F.struct(*values).alias("more"))
        joined = chain.select("node", "next", *values).join(below, "next", "left")
        chain = save(
            joined.select("node", F.coalesce("further", "next").alias("next"), *_plus(values, "more"), F.isnotnull("further").alias("far")),
            store,
            f"jump_{turn}",
        )
        far, turn = not chain.where("far").isEmpty(), turn + 1
    return chain.select("node", "next", *values)


def subtree_totals(tree: DataFrame, values: list[str], store: TableStore) -> DataFrame:
    """``node`` and, for each of ``values``, its sum over the node's subtree, the node included.

    ``tree`` holds one row per ``node`` (long) with its ``parent`` (null for a
    root) and whole-number ``values``.  Every parent must be a node, and no node
    its own ancestor.  No rows give no rows.
    """
    left = save(tree.select("node", "parent", *(F.col(value).cast("long").alias(value) for value in values)), store, "left_0")
    phases: list[tuple[DataFrame, DataFrame]] = []
    while not left.isEmpty():
        here = store.child(f"phase_{len(phases)}")
        children = left.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n"), F.min("node").alias("next"))
        marked = save(left.join(children.withColumnRenamed("parent", "node"), "node", "left"), here, "marked")

        unary = marked.where("n = 1")
        chains = _reach_heads(unary.select("node", "next", *values), values, here)
        # a chain hangs on the parent of its topmost node, the one that no chain node points to
        tops = unary.select("node", "parent").join(unary.select(F.col("next").alias("node")), "node", "left_anti").join(chains, "node")
        tops = save(tops.select("parent", F.col("next").alias("node"), *values), here, "tops")
        hung = tops.select("node", F.col("parent").alias("above"), F.lit(True).alias("moved"))
        rest = marked.where("n is null or n > 1").join(hung, "node", "left")
        rest = save(rest.select("node", F.when(F.col("moved"), F.col("above")).otherwise(F.col("parent")).alias("parent"), "n", *values), here, "rest")

        leaves = rest.where("n is null").select("node", "parent", *values)
        gained = leaves.select("parent", *values).union(tops.select("parent", *values)).where("parent is not null")
        gained = gained.groupBy(F.col("parent").alias("node")).agg(*_sums(values)).select("node", F.struct(*values).alias("more"))
        branching = rest.where("n > 1").join(gained, "node", "left")
        left = save(branching.select("node", "parent", *_plus(values, "more")), store, f"left_{len(phases) + 1}")
        phases.append((leaves.select("node", *values), chains))

    totals = left.select("node", *values)
    for turn in range(len(phases) - 1, -1, -1):
        leaves, chains = phases[turn]
        totals = totals.union(leaves)
        heads = totals.select(F.col("node").alias("next"), F.struct(*values).alias("more"))
        totals = totals.union(save(chains.join(heads, "next").select("node", *_plus(values, "more")), store, f"expanded_{turn}"))
    return totals
