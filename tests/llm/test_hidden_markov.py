"""The language model against plain counts and sums over all state paths."""

from __future__ import annotations

from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlake.llm import hidden_markov
from fundlake.llm.hidden_markov import HiddenMarkov, text_likelihoods

# made up for the test: two "languages" whose words never mix, and odd rows
TEXTS = ["ba bo BA bi", "bo bi\tba\n", "ka ko ku ka", "ku  ka", "ba ko", None, "", " \r\n ", "bi　bo unseen", "ba bo ba bi", "ka " * 700]


def random_model(states: int, symbols: int) -> HiddenMarkov:
    rng = np.random.default_rng(3)
    draw = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[:-1])
    return HiddenMarkov(draw(states), draw(states, states), draw(states, symbols).T)


def path_sums(model: HiddenMarkov, text: list[int]) -> tuple[float, np.ndarray]:
    """Probability of ``text`` and its expected counts, by going through every state path."""
    states, size = model.emit.shape[1], len(model.emit)
    total, counts = 0.0, np.zeros((size + states + 1, states))
    for path in product(range(states), repeat=len(text)):
        weight = model.start[path[0]] * np.prod([model.emit[s, k] for s, k in zip(text, path)])
        weight *= np.prod([model.step[a, b] for a, b in zip(path, path[1:])])
        total += weight
        counts[-1, path[0]] += weight
        for symbol, state in zip(text, path):
            counts[symbol, state] += weight
        for a, b in zip(path, path[1:]):
            counts[size + a, b] += weight
    return total, counts / total


def test_recursions_match_sums_over_all_paths():
    model = random_model(3, 5)
    texts = [[0, 1, 4, 2, 2], [3], [1, 1, 0]]
    sums = [path_sums(model, text) for text in texts]
    arrays = [np.array(text, np.uint16) for text in texts]
    assert np.allclose(model.log10_likelihood(arrays), [log10(total) for total, _ in sums])
    assert np.allclose(model.expected_counts(arrays), sum(counts for _, counts in sums), rtol=1e-4, atol=1e-5)


def test_training_raises_the_likelihood():
    rng = np.random.default_rng(5)
    texts = [(rng.integers(0, 4, 30) + 4 * (i % 2)).astype(np.uint16) for i in range(60)]
    shares = np.full(8, 1 / 8)
    model, before = HiddenMarkov.guess(shares, 2), -np.inf
    for _ in range(25):
        now = model.log10_likelihood(texts).sum()
        assert now >= before - 1e-6 * abs(now)
        model, before = HiddenMarkov.of_counts(model.expected_counts(texts), shares), now
    # each state has taken one half of the symbols
    assert sorted(model.emit[:4].sum(axis=0).round(1)) == [0, 1] or sorted(model.emit[:4].sum(axis=0)) == pytest.approx([0, 1], abs=0.3)


@pytest.mark.parametrize("frequent", [3, 1000])
def test_scores(spark, frequent):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "ba", "x"), (0, TEXTS[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = text_likelihoods(docs, F.col("doc_id") != 8, states=2, frequent=frequent, endings=4).collect()
    assert len(found) == len(rows)
    split = lambda text: [*(text or "").translate({i: i + 32 for i in range(65, 91)}).encode().split(), None]
    counts = Counter(token for i, text, _ in rows if i is not None and i != 8 for token in split(text))
    total = sum(counts.values())
    for row in found:
        tokens = split(TEXTS[row.doc_id] if row.doc_id is not None else "ba")
        assert row.n_tokens == len(tokens)
        assert row.n_known == sum(counts[token] > 0 for token in tokens)
        assert row.train_tokens == total
        assert row.base_score == pytest.approx(sum(log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens))
        assert -np.inf < row.score < 0


def test_symbols_and_their_words_add_up_to_one(spark):
    """The model's chances of all one-token texts, known words and one unknown word for each group of endings."""
    counts = spark.createDataFrame([("ab", 4), ("bb", 3), ("cc", 1), ("dd", 1), (hidden_markov.END, 3)], "word string, n long")
    words = hidden_markov.learn_vocabulary(counts, 2, 3)
    assert words.words.to_pylist() == ["ab", "bb"]
    assert (words.total, words.distinct) == (12, 5)
    assert words.shares.sum() == pytest.approx(1)
    assert words.tokens.sum() == words.types.sum() == 2


def test_held_out_texts_score_above_word_counts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = text_likelihoods(docs, F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0")
    sums = found.agg(*(F.sum(name).alias(name) for name in ("score", "base_score", "n_tokens"))).first()
    assert (sums.score - sums.base_score) / sums.n_tokens > 0.2


def test_no_training_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = text_likelihoods(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert text_likelihoods(docs.limit(0), F.lit(True)).count() == 0
