"""Toxicity from subword-bag embeddings and a linear softmax, trained jointly.

A word is the mean of the vectors of its character n-grams, so misspellings
that training never saw still share most of their vectors with known words.
The embeddings of a few neighbouring words are averaged and classified, a word
said twice in a row counting once; a text is as toxic as its most toxic
stretch, however long the rest is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundlake.llm.words import Words, labelled_sample, score_column, split_words

BUCKETS = 1 << 17
SIZE = 8
NGRAMS = (3, 4, 5)
STRETCH_WORDS = 8
# Distinct words cut into n-grams at once.
SLICE_WORDS = 50_000
# Labelled documents used for training, and the longest of them in characters.
FIT_ROWS = 6_000
FIT_CHARS = 5_000

_SIGNS = ".,;:!?\"'()[]{}<>*#%&$|…«»„“”‘’-_"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of every word, marked at both ends, and where each word's begin.

    Case and signs around a word do not count.
    """
    grams, sizes = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    for at in range(0, len(words), SLICE_WORDS):
        found, counts = _subwords(words.slice(at, SLICE_WORDS))
        grams.append(found)
        sizes.append(counts)
    counts = np.concatenate(sizes)
    return np.concatenate(grams), np.cumsum(counts) - counts


def _subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a slice of words, in order of the words, and how many each has."""
    plain = pc.utf8_trim(pc.utf8_lower(words), characters=_SIGNS)
    opening, closing, nothing = (pa.scalar(text, plain.type) for text in ("<", ">", ""))
    marked = pc.binary_join_element_wise(opening, plain, closing, nothing)
    letters = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    sizes = pc.utf8_length(marked).to_numpy(zero_copy_only=False).astype(np.int64)
    number, ends = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), np.repeat(np.cumsum(sizes), sizes)
    # words of one letter or none have no n-gram of their own: all words share the last bucket
    grams, owners = [np.full(len(sizes), BUCKETS - 1, np.int32)], [np.arange(len(sizes), dtype=np.int32)]
    code = np.zeros(len(letters), np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        code[: len(letters) - n + 1] = (code[: len(letters) - n + 1] + letters[n - 1 :] + np.uint64(1)) * _STEP
        if n in NGRAMS:
            whole = np.arange(len(letters)) + n <= ends
            grams.append((code[whole] >> np.uint64(40)).astype(np.int32) % BUCKETS)
            owners.append(number[whole])
    owner = np.concatenate(owners)
    return np.concatenate(grams)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))


class ToxicityModel:
    """N-gram vectors and the softmax over "toxic" and "clean".

    Two classes depend only on the difference of their weights, so one weight
    vector and one bias are held.
    """

    def __init__(self, seed: int = 3):
        # small at first, so n-grams that training never meets stay neutral
        self.vectors = np.random.default_rng(seed).normal(0, 0.003, (BUCKETS, SIZE)).astype(np.float32)
        self.weights = np.full(SIZE, 4, np.float32)
        self.bias = -2.0

    def word_scores(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Weight vector times word embedding, for each distinct word."""
        if not len(starts):
            return np.empty(0)
        return np.add.reduceat((self.vectors @ self.weights)[grams], starts) / np.diff(np.append(starts, len(grams)))

    def stretches(self, words: Words, word_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of each text's most toxic stretch, and the index of its first word (-1 in texts without words)."""
        running = np.concatenate([[0.0], np.cumsum(word_scores[words.codes] * words.fresh, dtype=np.float64)])
        stops = np.minimum(np.arange(len(words.codes)) + STRETCH_WORDS, np.repeat(words.offsets[1:], words.counts))
        means = (running[stops] - running[:-1]) / STRETCH_WORDS
        best, first = np.zeros(len(words.counts)), np.full(len(words.counts), -1)
        some = words.counts > 0
        if some.any():
            best[some] = np.maximum.reduceat(means, words.offsets[:-1][some])
            hits = np.flatnonzero(means == np.repeat(best, words.counts))
            text = np.repeat(np.arange(len(words.counts)), words.counts)[hits]
            text, at = np.unique(text, return_index=True)
            first[text] = hits[at]
        return best, first

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        words = split_words(texts)
        best, _ = self.stretches(words, self.word_scores(*subwords(words.distinct)))
        return 1 / (1 + np.exp(-np.clip(best + self.bias, -30, 30)))


def fit(texts: pa.Array, labels: np.ndarray, rounds: int = 70, warm_up: int = 10, rate: float = 0.3) -> ToxicityModel:
    """Train vectors and softmax together by AdaGrad on the log loss of all texts.

    The first rounds average whole texts, which finds words that mark toxic
    ones; the others train on each text's most toxic stretch.
    """
    model, words = ToxicityModel(), split_words(texts)
    grams, starts = subwords(words.distinct)
    if not len(words.codes) or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        model.weights[:] = 0
        model.bias = float(np.log(share / (1 - share)))
        return model
    n_grams = np.diff(np.append(starts, len(grams)))
    gram_word = np.repeat(np.arange(len(starts), dtype=np.int32), n_grams)
    text_of = np.repeat(np.arange(len(labels)), words.counts)
    # the start value keeps n-grams that only a few texts hold from moving as far as common ones
    seen_vectors, seen_weights, seen_bias = np.full((BUCKETS, 1), 0.1), 1e-8, 1e-8
    for turn in range(rounds):
        scores = model.word_scores(grams, starts)
        if turn < warm_up:
            # common words cancel out, so the mean is scaled up to the reach of a stretch
            size = np.maximum(words.counts, 1) / 20
            value = words.totals(scores[words.codes]) / size
            chosen, owner, share = words.codes, text_of, 1 / size
        else:
            value, first = model.stretches(words, scores)
            place = first[:, None] + np.arange(STRETCH_WORDS)
            real = (first >= 0)[:, None] & (place < words.offsets[1:, None])
            real[real] = words.fresh[place[real]]
            chosen, owner, share = words.codes[place[real]], np.nonzero(real)[0], np.full(len(labels), 1 / STRETCH_WORDS)
        miss = 1 / (1 + np.exp(-np.clip(value + model.bias, -30, 30))) - labels
        per_word = np.bincount(chosen, (miss * share)[owner], len(starts)) / n_grams
        per_gram = np.zeros((BUCKETS, 1))
        for at in range(0, len(grams), 1 << 20):
            part = slice(at, at + (1 << 20))
            per_gram[:, 0] += np.bincount(grams[part], per_word[gram_word[part]], BUCKETS)
        to_weights = (per_gram * model.vectors).sum(axis=0)
        seen_vectors += per_gram**2
        seen_weights += float(to_weights @ to_weights)
        seen_bias += float(miss.sum()) ** 2
        model.vectors -= (rate * per_gram / np.sqrt(seen_vectors) * model.weights).astype(np.float32)
        model.weights -= (0.1 * rate * to_weights / np.sqrt(seen_weights)).astype(np.float32)
        model.bias -= rate * float(miss.sum()) / np.sqrt(seen_bias)
    settle(model, model.stretches(words, model.word_scores(grams, starts))[0], labels)
    return model


def settle(model: ToxicityModel, value: np.ndarray, labels: np.ndarray, rounds: int = 2000) -> None:
    """Finish the softmax alone, its scale and bias, with the embeddings held: rounds that cost next to nothing."""
    at, seen = np.array([1.0, model.bias]), np.full(2, 1e-8)
    for _ in range(rounds):
        miss = 1 / (1 + np.exp(-np.clip(at[0] * value + at[1], -30, 30))) - labels
        slope = np.array([miss @ value, miss.sum()]) / len(labels) + 1e-5 * at
        seen += slope**2
        at -= 0.3 * slope / np.sqrt(seen)
    model.weights *= np.float32(at[0])
    model.bias = float(at[1])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = FIT_ROWS, chars: int = FIT_CHARS) -> ToxicityModel:
    """A model fitted on a bounded sample of the documents in ``labels`` (``doc_id`` and a 0/1 ``label``)."""
    texts, marks = labelled_sample(docs, labels, label, rows, chars)
    return fit(texts, marks) if len(marks) else fit(pa.array([""]), np.zeros(1))


def with_score(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the toxicity of every whole text, from 0 to 1, in column ``name``, which it may replace.

    Null and empty texts get the score of a text without words; all rows and
    other columns stay.
    """
    return docs.withColumn(name, score_column(docs.sparkSession.sparkContext.broadcast(model)))
