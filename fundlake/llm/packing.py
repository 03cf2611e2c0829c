"""Best-fit packing of tokenised documents into fixed-length training sequences.

Every partition packs its pieces best-fit on its own and emits the sequences
that are nearly full.  The rest become items of their own, meet the underfull
sequences of other partitions in ever fewer tasks, and are packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.scratch import fresh_store, save
from fundlake.llm.tokens import task_coder
from fundlake.plans.store import TableStore

SEQUENCE_TOKENS = 2048
# Ends every document.
END_ID = 0
# Items that one task packs at once.
TASK_ITEMS = 50_000
# A sequence with at most this share of free places is not packed again.
SLACK = 0.005

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = f"{PIECE}, sequence_id long, offset long, open boolean"


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of every document's ids and end mark; only documents over ``capacity`` are cut.

    All pieces but the first are full.  Null and empty texts give one piece
    that holds the end mark.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_coder(shared.value) as own:
            for batch in batches:
                row, piece, start, length, crc = [], [], [], [], []
                for at, ids in enumerate(own.encode_texts(batch.column(1))):
                    data = ids.astype("<u4").tobytes() + END_ID.to_bytes(4, "little")
                    total = len(data) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        row.append(at)
                        piece.append(number)
                        start.append(a)
                        length.append(b - a)
                        crc.append(zlib.crc32(data[4 * a : 4 * b]))
                columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32())]
                columns += [pa.array(values, pa.int64()) for values in (start, length, crc)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECE)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place items, largest first, each into the fullest bin with room for it.

    Returns each item's bin and offset, and each bin's first item.  Bins are
    found by the lowest set bit of a number that has a bit for each amount of
    room some bin has left.
    """
    bins, offsets, firsts = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(firsts)
            firsts.append(item)
        bins[item], offsets[item] = chosen, capacity - room
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets, np.array(firsts, np.int64)


def _pack_partition(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Items are the rows of one ``sequence_id``; a new sequence takes the id of its first item."""
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        ids, item = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)
        length = table["length"].to_numpy()
        sizes = np.bincount(item, length).astype(np.int64)
        bins, offsets, firsts = best_fit(sizes, capacity)
        free = capacity - np.bincount(bins, sizes).astype(np.int64)
        table = table.set_column(5, "sequence_id", pa.array(ids[firsts][bins][item]))
        table = table.set_column(6, "offset", pa.array(table["offset"].to_numpy() + offsets[item]))
        yield from table.set_column(7, "open", pa.array((free > SLACK * capacity)[bins][item])).to_batches()

    return run


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, task_items: int = TASK_ITEMS, store: TableStore | None = None) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and gapless ``offset`` of their place, in few sequences of ``capacity``.

    ``pieces`` has the columns of :func:`cut_documents`, with lengths from 1 to
    ``capacity``; repeated rows are packed as often as they occur; an empty
    table gives no rows.
    """
    store = store or fresh_store(pieces, "packing")
    placed = pieces.withColumns(
        {"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"), "open": F.col("length") < capacity}
    )
    placed = save(placed, store, "pieces")
    done, before = placed.where("not open"), None
    while True:
        left = placed.where("open")
        items = left.where("offset = 0").count()
        # sequences that no longer combine are final: meeting again in other tasks would change nothing
        if not items or before is not None and (before[1] == 1 or items > 0.98 * before[0]):
            return done.union(left).drop("open")
        tasks = -(-items // task_items)
        before = (items, tasks)
        placed = left.repartition(tasks, "sequence_id").mapInArrow(_pack_partition(capacity), _PLACED)
        placed = save(placed, store, f"packed_{items}")
        done = done.union(placed.where("not open"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack whole documents (``doc_id``, ``text``); other columns are ignored."""
    return pack(cut_documents(docs, vocabulary, capacity), capacity)
