"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A 64-bit fingerprint is cut into more blocks than bits may differ, so two
close fingerprints agree on at least ``blocks - max_bits`` whole blocks.  Every
choice of that many blocks gives a join key; only fingerprints that share a
key are compared, and their Hamming distance is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.components import connected_components
from fundlake.llm.scratch import fresh_store, save
from fundlake.plans.store import TableStore

SHINGLE_WORDS = 4
MAX_BITS = 4
# With seven blocks and four differing bits, keys have 27 bits or more.
BLOCKS = 7
# Fingerprints of one shared key that a task compares at once.
TILE = 4096
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 ``text`` as an unsigned 64-bit number; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle_words].tolist()]
    stops = (ends[shingle_words - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(stops), 1 << 16):
        hashes = np.array(
            [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at : at + (1 << 16)], stops[at : at + (1 << 16)])], np.uint64
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(stops), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of whole texts; ``fingerprint`` is the signed long with those 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Bit masks, as signed longs, of every choice of blocks on which close fingerprints can agree."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def link_group(marks: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links from the smallest mark of every cluster of close ``marks`` to its others: not all pairs."""
    left, ends_a, ends_b = marks, [], []
    while len(left):
        queue, left, cluster = [left[0]], left[1:], [left[:1]]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= max_bits
            if near.any():
                cluster.append(left[near])
                queue.extend(cluster[-1])
                left = left[~near]
        members = np.sort(np.concatenate(cluster))
        ends_a.append(np.full(len(members) - 1, members[0]))
        ends_b.append(members[1:])
    return ends_a, ends_b


def _link_tiles(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by tile; a tile may go on in the next batch."""
        rest = np.empty((0, 5), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                rows = np.column_stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns])
                rest = np.concatenate([rest, rows])
                if not len(rest):
                    continue
                open_tile = (rest[:, :4] == rest[-1, :4]).all(axis=1)
                ready, rest = rest[~open_tile], rest[open_tile]
            else:
                ready = rest
            if not len(ready):
                continue
            starts = np.flatnonzero(np.r_[True, (ready[1:, :4] != ready[:-1, :4]).any(axis=1)])
            sizes = np.diff(np.r_[starts, len(ready)])
            marks = np.ascontiguousarray(ready[:, 4]).view(np.uint64)
            pairs = starts[sizes == 2]
            pairs = pairs[np.bitwise_count(marks[pairs] ^ marks[pairs + 1]) <= max_bits]
            ends_a, ends_b = [marks[pairs]], [marks[pairs + 1]]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                a, b = link_group(marks[start : start + size], max_bits)
                ends_a += a
                ends_b += b
            ends = [pa.array(np.concatenate(part).view(np.int64)) for part in (ends_a, ends_b)]
            yield pa.RecordBatch.from_arrays(ends, ["src", "dst"])

    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``(src, dst)`` that connect all ``distinct`` fingerprints chained by steps of at most ``max_bits`` bits.

    A key shared by more than ``TILE`` fingerprints is dealt out in pairs of
    tiles, so no task needs all fingerprints of a key.  Every fingerprint has a
    key for each choice of blocks, many times the rows that Spark estimates, so
    keys are joined by sorting: broadcast, they would all pass through the driver.
    """
    masks = F.array(*[F.lit(mask) for mask in block_masks(max_bits, blocks)])
    keyed = distinct.select("fingerprint", F.posexplode(masks).alias("choice", "mask")).select(
        "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("block"), "fingerprint"
    )
    shared = keyed.groupBy("choice", "block").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    members = (
        keyed.join(shared.hint("merge"), ["choice", "block"])
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), tiles).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .select("choice", "block", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    )
    tile = ["choice", "block", "low", "high"]
    dealt = members.repartition(*tile).sortWithinPartitions(*tile)
    return dealt.mapInArrow(_link_tiles(max_bits), "src long, dst long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, blocks: int = BLOCKS, store: TableStore | None = None
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (signed long) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reached through links of at most
    ``max_bits`` differing bits.  Null and empty texts have fingerprint 0 and link
    like any other; a null ``doc_id`` never names a component while another
    document is in it; repeated rows stay; an empty table gives no rows; other
    columns are ignored.
    """
    store = store or fresh_store(docs, "simhash")
    marks = save(fingerprints(docs, shingle_words), store, "fingerprints")
    distinct = save(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), store, "distinct")
    links = save(fingerprint_links(distinct, max_bits, blocks), store, "links")
    roots = connected_components(links, store.child("components")).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    labelled = save(labelled, store, "labelled")
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    named = labelled.join(smallest, "root").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``."""
    groups = near_duplicates(docs, shingle_words, max_bits, blocks)
    later = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
