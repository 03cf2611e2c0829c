"""Token ids of whole documents, and back to text, over DataFrames."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.bpe import ByteBpe
from fundlake.llm.words import chunks

VOCABULARY = "byte_bpe_50k.json"
# Bytes of text that a worker encodes, and hands on, at once, unless one text is longer.
SLICE_BYTES = 1 << 20


def read_vocabulary(path: str | None = None) -> str:
    """Text of a vocabulary file; by default the byte-level one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def coder(vocabulary: str) -> ByteBpe:
    """One coder per worker process, so the vocabulary is parsed once."""
    return ByteBpe(vocabulary)


@contextmanager
def task_coder(vocabulary: str) -> Iterator[ByteBpe]:
    """The process's coder for one task.

    Words it met are forgotten at the end: a worker that waits for other work
    holds no more than the vocabulary.
    """
    own = coder(vocabulary)
    try:
        yield own
    finally:
        own.known = {}
        pa.default_memory_pool().release_unused()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """First and second column of ``batches`` in slices of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        at = 0
        for texts in chunks(batch.column(1), SLICE_BYTES):
            yield batch.column(0).slice(at, len(texts)), texts
            at += len(texts)


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every document: its tokens as little-endian unsigned 32-bit integers.

    Null and empty texts have empty ``ids``; texts of any length are encoded
    whole; repeated rows stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_coder(shared.value) as own:
            for rows, texts in _slices(batches):
                ids = [row.astype("<u4").tobytes() for row in own.encode_texts(texts)]
                yield pa.RecordBatch.from_arrays([rows, pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary")


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of every document's ``ids`` and of the text they decode to.

    The same as digests of ``encode`` and ``decode``, but neither ids nor texts
    leave the worker.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_coder(shared.value) as own:
            for rows, texts in _slices(batches):
                sizes, digests, decoded = [], [], []
                for ids in own.encode_texts(texts):
                    sizes.append(len(ids))
                    digests.append(sha256(ids.astype("<u4").tobytes()).hexdigest())
                    decoded.append(sha256(own.decode(ids).encode()).hexdigest())
                columns = [rows, pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the decoded ``text``; null ``ids`` count as none."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = coder(shared.value)
            texts = [own.decode(np.frombuffer(ids.as_py() or b"", "<u4")) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
