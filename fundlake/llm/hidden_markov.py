"""How likely texts are under a hidden Markov model of the corpus.

Latent states follow each other as a Markov chain and each state draws words
from its own distribution, so languages, boilerplate and word classes separate
without labels.  Every pass of Baum-Welch adds up expected counts inside the
tasks and then across them.  The most frequent words have an emission of their
own in every state; all others share one with the words of the same ending and
are told apart by how often the corpus has them, which a join looks up.  So no
table that grows with the vocabulary is ever held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.scratch import fresh_store, save
from fundlake.llm.words import Words, chunks, split_words
from fundlake.plans.store import TableStore

STATES = 12
# Passes of Baum-Welch over all training texts.
PASSES = 3
# Words with an emission of their own, and groups of endings that the others share. Symbols have 16 bits.
FREQUENT_WORDS, ENDINGS = 60_000, 512
# Baum-Welch takes texts in stretches of this many tokens, each a sequence of its own; scores never cut a text.
STRETCH = 128
# Stretches looked at together.
STRIP = 4096
# The first guess comes from this many passes over the stretches of at most so many texts, chosen by a hash.
FIRST_PASSES, FIRST_TEXTS = 12, 2000
# Corpus-wide shares count this much in each state's emissions, and each transition once, so nothing is impossible.
PRIOR_WEIGHT = 50.0
# Stands for the end of a text among words; no word holds a space.
END = " "


@dataclass
class Vocabulary:
    """The symbols: frequent words, then the end of a text, then groups of endings."""

    words: pa.Array
    counts: np.ndarray
    tokens: np.ndarray
    types: np.ndarray
    total: int
    distinct: int

    @property
    def size(self) -> int:
        return len(self.words) + 1 + len(self.tokens)

    @property
    def shares(self) -> np.ndarray:
        """Share of each symbol in the corpus, with one more occurrence of every word and one new word a group."""
        seen = np.concatenate([self.counts + 1.0, self.tokens + self.types + 1.0])
        return seen / seen.sum()

    def symbols(self, words: Words) -> np.ndarray:
        """The symbol of every distinct word."""
        known = pc.index_in(words.distinct, value_set=self.words)
        endings = pc.utf8_slice_codeunits(words.distinct, -2).dictionary_encode()
        groups = np.array([crc32(ending.encode()) % len(self.tokens) for ending in endings.dictionary.to_pylist()], np.int64)
        groups = groups[endings.indices.to_numpy(zero_copy_only=False)] if len(groups) else groups
        known = pc.fill_null(known, -1).to_numpy(zero_copy_only=False)
        return np.where(known < 0, len(self.words) + 1 + groups, known)


def ending_group(word: str, groups: int) -> Column:
    """The same group of endings as ``Vocabulary.symbols`` gives, as a column."""
    return F.crc32(F.right(word, F.lit(2)).cast("binary")) % groups


def lower_words(texts: pa.Array) -> Words:
    """Words between ASCII white space with A-Z in lower case."""
    # pyarrow lower-cases slices of an array wrongly, so it gets a copy
    own = texts.cast(pa.large_string()).take(pa.array(np.arange(len(texts))))
    return split_words(pc.ascii_lower(own), pc.ascii_split_whitespace)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in chunks(batch.column(0)):
            words = lower_words(texts)
            n = np.append(np.bincount(words.codes, minlength=len(words.distinct)), len(texts))
            names = pa.concat_arrays([words.distinct.cast(pa.string()), pa.array([END])])
            yield pa.RecordBatch.from_arrays([names, pa.array(n, pa.int64())], ["word", "n"])


def learn_vocabulary(counts: DataFrame, frequent: int, endings: int) -> Vocabulary:
    """Symbols for a table of ``word`` and ``n``; what comes to the driver has a fixed largest size."""
    top = counts.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    words, n = top["word"].combine_chunks(), top["n"].to_numpy()
    tokens, types = np.zeros(endings), np.zeros(endings)
    groups = counts.where(F.col("word") != END).groupBy(ending_group("word", endings).alias("ending"))
    for ending, total, distinct in groups.agg(F.sum("n"), F.count("*")).collect():
        tokens[ending], types[ending] = total, distinct
    total, distinct = int(tokens.sum()), int(types.sum())
    # the frequent words count on their own
    own = np.array([crc32(word[-2:].encode()) % endings for word in words.to_pylist()], np.int64)
    tokens -= np.bincount(own, n, endings)
    types -= np.bincount(own, minlength=endings)
    ends = counts.where(F.col("word") == END).agg(F.sum("n")).first()[0] or 0
    return Vocabulary(words, np.append(n, ends), tokens, types, total + ends, distinct + (ends > 0))


def _encode(vocabulary):
    """Rows ``(row, doc_id, train, symbols, known, seen, rest, rare)``.

    ``known`` and ``seen`` hold the frequent tokens' number and summed log counts,
    ``rest`` what the groups of endings take off, ``rare`` the other words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: Vocabulary = vocabulary.value
        end = len(own.words)
        seen = np.append(np.log10(own.counts + 1.0), np.zeros(len(own.tokens)))
        rest = np.append(np.zeros(end + 1), -np.log10(own.tokens + own.types + 1.0))
        for batch in batches:
            at = 0
            for texts in chunks(batch.column(3)):
                rows = [column.slice(at, len(texts)) for column in batch.columns[:3]]
                at += len(texts)
                words = lower_words(texts)
                coded = own.symbols(words)[words.codes] if len(words.codes) else np.empty(0, np.int64)
                rare = coded > end
                stops = words.offsets[1:] + np.arange(1, len(texts) + 1)
                symbols = np.insert(coded, words.offsets[1:], end)
                starts = np.append(0, stops)
                running = [np.append(0.0, np.cumsum(values)) for values in (symbols <= end, seen[symbols], rest[symbols])]
                running = [total[starts[1:]] - total[starts[:-1]] for total in running]
                running[0] -= own.counts[-1] == 0
                listed = np.append(0, np.cumsum(rare))[words.offsets]
                names = words.distinct.take(pa.array(words.codes[rare])).cast(pa.string())
                data = symbols.astype("<u2").tobytes()
                packed = pa.Array.from_buffers(
                    pa.binary(), len(texts), [None, pa.py_buffer((starts * 2).astype(np.int32).tobytes()), pa.py_buffer(data)]
                )
                yield pa.RecordBatch.from_arrays(
                    [*rows, packed, *map(pa.array, running), pa.ListArray.from_arrays(pa.array(listed, pa.int32()), names)],
                    ["row", "doc_id", "train", "symbols", "known", "seen", "rest", "rare"],
                )

    return run


@dataclass
class HiddenMarkov:
    """Probabilities of the first state, of the next state, and of each symbol (a row) in every state."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    @classmethod
    def guess(cls, shares: np.ndarray, states: int) -> HiddenMarkov:
        """Slow changes of state, and corpus-wide shares with some noise."""
        noisy = shares[:, None] * np.random.default_rng(11).uniform(0.5, 1.5, (len(shares), states))
        step = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), step, noisy / noisy.sum(axis=0))

    @classmethod
    def of_counts(cls, counts: np.ndarray, shares: np.ndarray) -> HiddenMarkov:
        """From expected counts: a row for each symbol, then one for each state before, then one for first states."""
        states = counts.shape[1]
        emit = counts[: len(shares)] + PRIOR_WEIGHT * shares[:, None]
        step, start = counts[len(shares) : -1] + 1.0, counts[-1] + 1.0
        assert step.shape == (states, states)
        return cls(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    def expected_counts(self, texts: list[np.ndarray]) -> np.ndarray:
        """What ``of_counts`` takes, from the forward and backward recursions over all stretches of ``texts``."""
        states, size = self.emit.shape[1], len(self.emit)
        total = np.zeros((size + states + 1, states))
        parts = [(text[at : at + STRETCH], at == 0) for text in texts for at in range(0, len(text), STRETCH)]
        parts.sort(key=lambda part: -len(part[0]))
        for at in range(0, len(parts), STRIP):
            self._add_counts(parts[at : at + STRIP], total)
        return total

    def _add_counts(self, parts: list[tuple[np.ndarray, bool]], total: np.ndarray) -> None:
        states, size = self.emit.shape[1], len(self.emit)
        lengths = np.array([len(part) for part, _ in parts])
        first = np.array([opens for _, opens in parts])
        flat = np.concatenate([part for part, _ in parts]).astype(np.int64)
        begin = np.cumsum(lengths) - lengths
        # parts fall in length, so those that reach time t are the first `active[t]` ones
        active = len(parts) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        emit = self.emit.astype(np.float32) / self.emit.mean(axis=1, keepdims=True).astype(np.float32)
        step = self.step.astype(np.float32)
        times = [flat[begin[:n] + t] for t, n in enumerate(active)]
        drawn = [emit[symbols] for symbols in times]
        # a stretch inside a text begins anywhere
        forward = [np.where(first[:, None], self.start, 1 / states).astype(np.float32) * drawn[0]]
        forward[0] /= forward[0].sum(axis=1, keepdims=True)
        for n, now in zip(active[1:], drawn[1:]):
            now = (forward[-1][:n] @ step) * now
            forward.append(now / now.sum(axis=1, keepdims=True))
        steps = np.zeros((states, states))
        backward = np.ones((active[-1], states), np.float32)
        held = [forward[-1]]
        for t in range(len(active) - 2, -1, -1):
            after = drawn[t + 1] * backward
            before = np.ones((active[t], states), np.float32)
            before[: len(after)] = after @ step.T
            weight = (forward[t] * before).sum(axis=1, keepdims=True)
            steps += (forward[t][: len(after)] / weight[: len(after)]).T @ after
            before /= weight
            held.append(forward[t] * before)
            backward = before
        at, posterior = np.concatenate(times), np.concatenate(held[::-1])
        for state in range(states):
            total[:size, state] += np.bincount(at, posterior[:, state], size)
        total[size:-1] += steps * self.step
        total[-1] += held[-1][first].sum(axis=0)

    def log10_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each non-empty symbol sequence, by the scaled forward recursion."""
        lengths = np.array([len(text) for text in texts])
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        flat = np.concatenate([texts[row] for row in order])
        begin = np.cumsum(lengths) - lengths
        active = len(texts) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        logs = np.zeros(len(texts))
        forward = self.start * self.emit[flat[begin]]
        for t, n in enumerate(active):
            if t:
                forward = (forward[:n] @ self.step) * self.emit[flat[begin[:n] + t]]
            scale = forward.sum(axis=1)
            forward /= scale[:, None]
            logs[:n] += np.log10(scale)
        out = np.empty(len(texts))
        out[order] = logs
        return out


def _sequences(symbols: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(text.as_buffer(), "<u2") for text in symbols]


def _expect(model):
    """Each task's expected counts as rows ``(at, counts)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                counts = model.value.expected_counts(_sequences(batch.column(0)))
                total = counts if total is None else total + counts
        if total is not None:
            some = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int32()), *(pa.array(column) for column in total[some].T)], ["at", *(f"s{i}" for i in range(total.shape[1]))]
            )

    return run


def train(coded: DataFrame, vocabulary: Vocabulary, states: int = STATES, passes: int = PASSES) -> HiddenMarkov:
    """The model after ``passes`` of Baum-Welch over the training rows of ``coded``."""
    context, shares = coded.sparkSession.sparkContext, vocabulary.shares
    texts = coded.where("train").select("symbols")
    first = texts.orderBy(F.xxhash64("symbols")).select(F.substring("symbols", 1, 8 * STRETCH).alias("symbols")).limit(FIRST_TEXTS).toArrow()
    model, first = HiddenMarkov.guess(shares, states), _sequences(first["symbols"].combine_chunks())
    for _ in range(FIRST_PASSES if first else 0):
        model = HiddenMarkov.of_counts(model.expected_counts(first), shares)
    names = [f"s{i}" for i in range(states)]
    schema = "at int, " + ", ".join(f"{name} double" for name in names)
    for _ in range(passes):
        shared = context.broadcast(model)
        sums = texts.mapInArrow(_expect(shared), schema).groupBy("at").agg(*(F.sum(name).alias(name) for name in names)).toPandas()
        counts = np.zeros((len(shares) + states + 1, states))
        counts[sums["at"].to_numpy(np.int64)] = sums[names].to_numpy()
        model = HiddenMarkov.of_counts(counts, shares)
        shared.unpersist()
    return model


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = _sequences(batch.column("symbols"))
                likely = model.value.log10_likelihood(texts) + batch.column("rest").to_numpy()
                sizes = pa.array([len(text) for text in texts], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("doc_id"), sizes, batch.column("known"), batch.column("seen"), pa.array(likely)],
                    ["row", "doc_id", "n_tokens", "known", "seen", "likely"],
                )

    return run


def text_likelihoods(
    docs: DataFrame,
    training: Column,
    states: int = STATES,
    passes: int = PASSES,
    frequent: int = FREQUENT_WORDS,
    endings: int = ENDINGS,
    store: TableStore | None = None,
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): how likely its text is.

    Tokens are the words between ASCII white space with A-Z in lower case, and
    one end.  The model learns from all rows where ``training``, a condition on
    ``docs``, holds; null counts as false.  Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens that training rows have), ``train_tokens``,
    ``base_score`` (log10 probability by word counts alone, one added to each)
    and ``score`` (log10 probability by the model; a word that training lacks
    counts as one more word among those of like ending).

    Null texts are empty: an end alone.  Texts of any length are scored whole;
    repeated rows are scored and learnt from each time; null ids and other columns do no
    harm.  Without training rows every token is unknown.  An empty table gives
    no rows.
    """
    if frequent + 1 + endings > 1 << 16:
        raise ValueError("at most 65,536 symbols: frequent words, one end and groups of endings")
    store = store or fresh_store(docs, "hidden-markov")
    context = docs.sparkSession.sparkContext
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(training, F.lit(False)).alias("train"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    counts = rows.where("train").select("text").mapInArrow(_count, "word string, n long")
    counts = save(counts.groupBy("word").agg(F.sum("n").alias("n")), store, "word_counts")
    vocabulary = learn_vocabulary(counts, frequent, endings)
    schema = "row long, doc_id long, train boolean, symbols binary, known double, seen double, rest double, rare array<string>"
    coded = save(rows.mapInArrow(_encode(context.broadcast(vocabulary)), schema), store, "coded")
    model = context.broadcast(train(coded, vocabulary, states, passes))

    rare = coded.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_seen"))
    schema = "row long, doc_id long, n_tokens long, known double, seen double, likely double"
    scored = coded.select("row", "doc_id", "symbols", "known", "seen", "rest").mapInArrow(_score(model), schema).join(rare, "row", "left")
    more_seen = F.coalesce("more_seen", F.lit(0.0))
    norm = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    return scored.select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).cast("long").alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("seen") + more_seen - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("likely") + more_seen).alias("score"),
    )
