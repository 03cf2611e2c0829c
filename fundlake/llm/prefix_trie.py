"""The trie of conversation openings: one node for each distinct sequence of first turns.

A node is known by a 128-bit checksum of its turns, built up in two levels:
turns are dealt in order to ranges of equal size, summed up within each range,
and a range's first conversation takes over what earlier ranges hold of it.  So
a conversation of any length is split over many tasks.  What is said about
whole subtrees comes from parallel tree contraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.scratch import fresh_store, save
from fundlake.llm.tree_totals import subtree_totals
from fundlake.plans.store import TableStore

WORD = r"[^\x20\x09-\x0D]+"


def turn_keys() -> list[Column]:
    """What the turns of a conversation are sorted by, nulls first; ties by role, the text's start and a checksum."""
    return [F.col("turn"), F.col("role"), F.left("text", F.lit(40)), F.xxhash64("role", "text")]


def _carried(turns: DataFrame, **sums: Column) -> DataFrame:
    """What earlier ranges hold of each conversation that goes on in a later one: at most one row for each range."""
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # the aggregate over ranges is the same as within one
    folded = {"n": F.sum, "a": F.bit_xor, "b": F.bit_xor}
    parts = turns.groupBy("conv_id", "part").agg(*(column.alias(name) for name, column in sums.items()))
    before = parts.select("conv_id", "part", *(folded[name](name).over(earlier).alias(f"{name}_before") for name in sums))
    return F.broadcast(before.where(F.isnotnull(f"{next(iter(sums))}_before")))


def _openings(turns: DataFrame, store: TableStore) -> DataFrame:
    """For each turn: ``conv_id``, ``depth`` from 1, ``words``, and checksums ``a``, ``b`` of the opening that ends
    with it and ``above_a``, ``above_b`` of the one before it."""
    texts = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    # repeated rows are alike, so their row number only serves to part them
    order = [f"order_{i}" for i in range(4)]
    keyed = texts.select(
        "conv_id",
        *(key.alias(name) for key, name in zip(turn_keys(), order)),
        F.monotonically_increasing_id().alias("id"),
        F.xxhash64("role", "text").alias("a"),
        F.xxhash64("text", "role").alias("b"),
        F.regexp_count("text", F.lit(WORD)).alias("words"),
    )
    ranges = keyed.repartitionByRange("conv_id", *order, "id").sortWithinPartitions("conv_id", *order, "id")
    ranges = ranges.select("conv_id", "a", "b", "words", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    ranges = save(ranges, store, "ranges")

    within = Window.partitionBy("conv_id", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranges.join(_carried(ranges, n=F.count("*")), ["conv_id", "part"], "left")
    placed = placed.withColumn("depth", F.count("*").over(within) + F.coalesce("n_before", F.lit(0)))
    placed = placed.select("conv_id", "part", "at", "words", "depth", F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b").alias("b"))
    placed = save(
        placed.select("*", F.bit_xor("a").over(within).alias("a_here"), F.bit_xor("b").over(within).alias("b_here")), store, "placed"
    )
    placed = placed.join(_carried(placed, a=F.bit_xor("a"), b=F.bit_xor("b")), ["conv_id", "part"], "left")
    whole = {name: F.col(f"{name}_here").bitwiseXOR(F.coalesce(f"{name}_before", F.lit(0).cast("long"))) for name in ("a", "b")}
    return placed.select(
        "conv_id",
        "depth",
        "words",
        *(column.alias(name) for name, column in whole.items()),
        *(column.bitwiseXOR(F.col(name)).alias(f"above_{name}") for name, column in whole.items()),
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, store: TableStore | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which every conversation ends.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken
    in the order of ``turn_keys``.  ``conversations`` may name more ``conv_id``s,
    such as those without turns, which end at the root.

    Nodes: ``node``, ``parent`` (null for the root), ``depth``, ``conv_id`` and
    ``parent_conv_id`` (the smallest of the conversations that begin with the
    node's, or its parent's, turns), ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes in the subtree) and ``saved_tokens`` (words of the subtree's
    last turns that need not be computed again, as other conversations share
    them).  Ends: ``conv_id`` and ``node``.

    Null roles and texts count as empty; rows without ``conv_id`` take no part;
    repeated rows are turns of their own; other columns are ignored; empty
    tables give no nodes.
    """
    store = store or fresh_store(turns, "prefix-trie")
    openings = save(_openings(turns, store), store, "openings")
    named = openings.select("conv_id")
    if conversations is not None:
        named = named.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    named = save(named.distinct(), store, "conversations")

    zero = F.lit(0).cast("long")
    root = named.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    root = root.select(zero.alias("a"), zero.alias("b"), "n_convs", "conv_id", zero.alias("depth"), F.lit(0).alias("words"), *(F.lit(None).cast("long").alias(f"above_{name}") for name in "ab"))
    nodes = openings.groupBy("a", "b").agg(
        F.count("*").alias("n_convs"), *(F.min(name).alias(name) for name in ("conv_id", "depth", "words", "above_a", "above_b"))
    )
    nodes = save(nodes.union(root).withColumn("node", F.monotonically_increasing_id()), store, "nodes")

    above = nodes.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = save(nodes.join(above, ["above_a", "above_b"], "left").drop("above_a", "above_b"), store, "tree")
    children = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = tree.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", zero))
    tree = save(
        tree.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}), store, "valued"
    )
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"], store.child("totals"))

    last = openings.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last"))
    last = named.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(f"last.{name}", zero).alias(name) for name in "ab"))
    ends = last.join(nodes.select("a", "b", "node"), ["a", "b"]).select("conv_id", "node")
    return tree.drop("a", "b", "words", "n_leaves", "saved_tokens").join(totals, "node"), ends


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined ids of each node within a batch, in order."""
    for batch in batches:
        if batch.num_rows:
            nodes, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            starts = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
            names = ids.astype(str).tolist()
            joined = [",".join(names[a:b]) for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)])]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[starts]), pa.array(ids[starts]), pa.array(joined)], ["node", "first", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node of a stream sorted by node and first id."""
    current, state = None, sha256()
    for batch in batches:
        nodes, digests = [], []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(2)):
            if node == current:
                state.update(b",")
            else:
                if current is not None:
                    nodes.append(current)
                    digests.append(state.hexdigest())
                current, state = node, sha256()
            state.update(ids.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(digests, pa.string())], ["node", "digest"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([state.hexdigest()])], ["node", "digest"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``digest``: SHA-256 of the ids of the conversations ending there, ascending and comma-joined.

    Ids are joined into pieces where they lie.  A digest is made in one go, so one
    task reads a node's pieces, as a stream.
    """
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").select("node", "conv_id")
    pieces = pieces.mapInArrow(_pieces, "node long, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digest, "node long, digest string")
