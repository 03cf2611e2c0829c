"""Text quality by a factorisation machine over hashed words and structure statistics.

Every pair of features interacts through the product of two short vectors.  The
sum over all pairs equals half the difference between the square of a sum and a
sum of squares, so a text is scored in time linear in its features.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundlake.llm.words import Words, labelled_sample, score_column, split_words

WORD_BUCKETS = 1 << 15
FACTORS = 4
# Sum of a text's word values, beside statistics scaled to unit variance.
WORD_WEIGHT = 4.0
# Labelled documents used for training, and the longest of them in characters.
FIT_ROWS = 3_000
FIT_CHARS = 5_000

STATISTICS = (
    "words, log",
    "characters, log",
    "letters in a word",
    "words in capitals",
    "words with digits",
    "words ending in a symbol",
    "words ending in repeated signs",
    "words without letters",
    "words equal to the one before",
    "distinct words",
)


def _share(words: Words, flags: pa.Array) -> np.ndarray:
    """Share of each text's words that have a property of the distinct word."""
    return words.totals(flags.to_numpy(zero_copy_only=False)[words.codes]) / np.maximum(words.counts, 1)


def statistics(texts: pa.Array, words: Words) -> np.ndarray:
    """``STATISTICS`` of each text; all zero for a text without words."""
    distinct, counts = words.distinct, words.counts
    text = np.repeat(np.arange(len(counts)), counts)
    again = np.zeros(len(words.codes))
    again[1:] = (words.codes[1:] == words.codes[:-1]) & (text[1:] == text[:-1])
    pairs = np.unique(text * (len(distinct) + 1) + words.codes)
    kinds = np.bincount(pairs // (len(distinct) + 1), minlength=len(counts))
    sized = np.maximum(counts, 1)
    columns = [
        np.log1p(counts),
        np.log1p(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)),
        words.totals(pc.utf8_length(distinct).to_numpy(zero_copy_only=False)[words.codes]) / sized / 10,
        _share(words, pc.match_substring_regex(distinct, r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$")),
        _share(words, pc.match_substring_regex(distinct, r"[0-9]")),
        _share(words, pc.match_substring_regex(distinct, r"[^\p{L}\p{N}.,;:!?\"')\]]$")),
        _share(words, pc.match_substring_regex(distinct, r"[^\p{L}\p{N}]{2}$")),
        _share(words, pc.match_substring_regex(distinct, r"^\P{L}*$")),
        words.totals(again) / sized,
        kinds / sized,
    ]
    return np.column_stack(columns) * (counts > 0)[:, None]


def word_buckets(distinct: pa.Array) -> np.ndarray:
    """Hash bucket of each distinct word, in lower case."""
    lower = pc.utf8_lower(distinct)
    letters = np.frombuffer("".join(lower.to_pylist()).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    sizes = pc.utf8_length(lower).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    place = (np.arange(len(letters)) - np.repeat(starts, sizes)).astype(np.uint64)
    mixed = (letters + np.uint64(0x9E37)) * (place * np.uint64(2) + np.uint64(0x9E3779B97F4A7C15))
    mixed ^= mixed >> np.uint64(29)
    codes = np.add.reduceat(mixed * np.uint64(0xBF58476D1CE4E5B9), starts) if len(starts) else np.empty(0, np.uint64)
    return (codes >> np.uint64(32)).astype(np.int64) % WORD_BUCKETS


class QualityModel:
    """Weights and factors of word buckets, followed by those of the structure statistics."""

    def __init__(self, seed: int = 5):
        size = WORD_BUCKETS + len(STATISTICS)
        self.bias = 0.0
        self.weights = np.zeros(size)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (size, FACTORS))
        self.centre, self.scale = np.zeros(len(STATISTICS)), np.ones(len(STATISTICS))

    def features(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Words of the texts, their buckets and values, and the scaled statistics.

        A text's word values are equal and add up to ``WORD_WEIGHT``, so long and
        short texts weigh alike.
        """
        words = split_words(texts)
        buckets = word_buckets(words.distinct)[words.codes]
        values = np.repeat(WORD_WEIGHT / np.maximum(words.counts, 1), words.counts)
        return words, buckets, values, np.clip((statistics(texts, words) - self.centre) / self.scale, -5, 5)

    def raw(self, words: Words, buckets: np.ndarray, values: np.ndarray, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of good quality, and each text's sums of factors times values."""
        of_words, of_stats = self.factors[:WORD_BUCKETS], self.factors[WORD_BUCKETS:]
        linear = words.totals(self.weights[buckets] * values) + stats @ self.weights[WORD_BUCKETS:]
        sums, squares = stats @ of_stats, (stats**2) @ (of_stats**2)
        for f in range(FACTORS):
            part = of_words[:, f][buckets] * values
            sums[:, f] += words.totals(part)
            squares[:, f] += words.totals(part * part)
        return self.bias + linear + 0.5 * (sums**2 - squares).sum(axis=1), sums

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is of good quality."""
        value, _ = self.raw(*self.features(texts))
        return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def fit(texts: pa.Array, labels: np.ndarray, rounds: int = 40, rate: float = 0.1, decay: float = 1e-4) -> QualityModel:
    """Train all weights and factors by AdaGrad on the log loss of all texts.

    Labels of one kind, or none, tell nothing apart: the model then accepts every text.
    """
    model = QualityModel()
    if len(np.unique(labels)) < 2:
        model.factors[:], model.bias = 0, np.inf
        return model
    share = (labels.sum() + 1) / (len(labels) + 2)
    model.bias = float(np.log(share / (1 - share)))
    plain = statistics(texts, split_words(texts))
    model.centre, model.scale = plain.mean(axis=0), plain.std(axis=0) + 1e-6
    words, buckets, values, stats = model.features(texts)
    text = np.repeat(np.arange(len(labels)), words.counts)
    seen_weights, seen_factors, seen_bias = np.full(len(model.weights), 1e-8), np.full(model.factors.shape, 1e-8), 1e-8
    for _ in range(rounds):
        value, sums = model.raw(words, buckets, values, stats)
        miss = (1 / (1 + np.exp(-np.clip(value, -30, 30))) - labels) / len(labels)
        pull = miss[text] * values
        to_weights = np.concatenate([np.bincount(buckets, pull, WORD_BUCKETS), miss @ stats]) + decay * model.weights
        own = np.concatenate([np.bincount(buckets, pull * values, WORD_BUCKETS), miss @ stats**2])
        to_factors = decay * model.factors - own[:, None] * model.factors
        for f in range(FACTORS):
            to_factors[:WORD_BUCKETS, f] += np.bincount(buckets, pull * sums[text, f], WORD_BUCKETS)
        to_factors[WORD_BUCKETS:] += stats.T @ (miss[:, None] * sums)
        seen_weights += to_weights**2
        seen_factors += to_factors**2
        seen_bias += float(miss.sum()) ** 2
        model.weights -= rate * to_weights / np.sqrt(seen_weights)
        model.factors -= 0.2 * rate * to_factors / np.sqrt(seen_factors)
        model.bias -= rate * float(miss.sum()) / np.sqrt(seen_bias)
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = FIT_ROWS, chars: int = FIT_CHARS) -> QualityModel:
    """A model fitted on a bounded sample of the documents in ``labels`` (``doc_id`` and a 0/1 ``label``)."""
    texts, marks = labelled_sample(docs, labels, label, rows, chars)
    return fit(texts, marks)


def with_score(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with the quality of every whole text, from 0 to 1, in column ``name``, which it may replace.

    Null and empty texts get the score of a text without words; all rows and
    other columns stay.
    """
    return docs.withColumn(name, score_column(docs.sparkSession.sparkContext.broadcast(model)))
