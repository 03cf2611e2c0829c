"""Embedding tables: which vectors can be compared, and bounded tiles of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors in one tile. Two tiles of 64 dimensions and their products take some 100 MB.
TILE_ROWS = 4096


def usable(embedding: str = "embedding") -> Column:
    """True for vectors that have a length and a direction.

    Null, empty and zero vectors, and vectors holding a null, NaN or infinite
    component, are not usable.
    """
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def tiled(rows: DataFrame, keys: list[str], columns: list[str], name: str) -> DataFrame:
    """One row per distinct ``keys`` with the array ``name`` of its rows' ``columns``.

    The caller deals rows to keys so that each holds about ``TILE_ROWS`` rows,
    however the input is distributed.
    """
    return rows.groupBy(*keys).agg(F.collect_list(F.struct(*columns)).alias(name))


def matrix(tile: pa.StructArray, field: str = "embedding") -> np.ndarray:
    """The vectors of one tile as a matrix of doubles, a row for each."""
    vectors = tile.field(field)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def column(tile: pa.StructArray, field: str) -> np.ndarray:
    return tile.field(field).to_numpy(zero_copy_only=False)


def tile_of(batch: pa.RecordBatch, name: str, row: int) -> pa.StructArray:
    """The rows of the tile in column ``name`` at ``row``."""
    return batch.column(batch.schema.get_field_index(name))[row].values
