"""Words of many texts at once, as codes into the distinct words of the batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of text looked at together, unless one text is longer.
CHUNK_BYTES = 8 << 20
# The same for scoring, which holds some twenty numbers a word.
SCORE_BYTES = 2 << 20


@dataclass
class Words:
    """``codes[offsets[i]:offsets[i + 1]]`` are the words of text ``i``, in order, as indices of ``distinct``."""

    codes: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text of one value per word."""
        running = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        return running[self.offsets[1:]] - running[self.offsets[:-1]]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def fresh(self) -> np.ndarray:
        """False for words equal to the one before them in the same text."""
        fresh = np.ones(len(self.codes), bool)
        fresh[1:] = self.codes[1:] != self.codes[:-1]
        fresh[self.offsets[:-1][self.counts > 0]] = True
        return fresh


def split_words(texts: pa.Array, split: Callable[[pa.Array], pa.Array] = pc.utf8_split_whitespace) -> Words:
    """Cut texts at white space, as ``split`` knows it; null and empty texts have no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    cut = split(texts)
    offsets = cut.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    words = cut.flatten()
    # white space at the ends of a text leaves empty words there
    real = pc.not_equal(words, "")
    if not pc.all(real, min_count=0).as_py():
        kept = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
        words, offsets = words.filter(real), kept[offsets]
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), offsets, coded.dictionary)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """``texts`` in order, in slices of about ``chunk_bytes``."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(size // chunk_bytes)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield texts.slice(a, b - a)


def score_column(model: Broadcast, text: str = "text") -> Column:
    """The score that the shared ``model`` gives each whole text, as a column."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.value.score(part) for part in chunks(texts, SCORE_BYTES)]
        return pa.array(np.concatenate(parts) if parts else np.empty(0), pa.float64())

    return score(F.coalesce(text, F.lit("")))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, chars: int) -> tuple[pa.Array, np.ndarray]:
    """Whole texts and 0/1 labels of at most ``rows`` labelled documents, chosen by a hash of ``doc_id``.

    Documents of at most ``chars`` characters come first.  Longer ones fill the
    places left, as long as all texts together stay within ``rows * chars``
    characters, so the sample has a known largest size.  Null labels and ids are
    left out.
    """
    size = F.length(F.coalesce("text", F.lit("")))
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("_label"))
    # repeated rows of one document count together
    sizes = docs.groupBy("doc_id").agg(F.max(size).alias("_longest"), F.sum(size).alias("_size"))
    chosen = chosen.join(sizes, "doc_id").orderBy(F.col("_longest") > chars, F.xxhash64("doc_id"), "doc_id").limit(rows)
    picked, room = [], rows * chars
    for row in chosen.collect():
        if row["_size"] <= room:
            picked.append((row["doc_id"], row["_label"]))
            room -= row["_size"]
    chosen = docs.sparkSession.createDataFrame(picked, chosen.select("doc_id", "_label").schema)
    table = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "_label").toArrow().sort_by("doc_id")
    return table["text"].combine_chunks(), table["_label"].to_numpy().astype(np.float64)
