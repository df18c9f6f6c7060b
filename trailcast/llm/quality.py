"""Quality classifier: logistic regression on hashed word n-grams.

A document's features are the shares of its words and of its pairs of
neighbouring words, hashed into one weight table.  A word that repeats the one
before it counts as one common pair, whatever the word, so that stuttering text is
recognised in any vocabulary.  Weights are learned with follow-the-regularised-
leader updates, which leave features without evidence at exactly zero.  A score is a
sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcast.llm.words import hashed_words, mix, row_sums
from trailcast.session import ship_package

BUCKETS = 1 << 20
SCALE = 20.0  # shares are small numbers; scaled, the usual learning rates suit them
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _ngrams(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight slots of each word and of the pair it forms with the word before it.

    Slot 0 belongs to repeats; a row's first word has no pair and gets its own slot twice.
    """
    slots = (hashes % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    pairs = slots.copy()
    if len(hashes) > 1:
        pairs[1:] = (mix(hashes[:-1] * _PAIR + hashes[1:]) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
        pairs[1:][hashes[1:] == hashes[:-1]] = 0
        first = bounds[:-1][bounds[:-1] < bounds[1:]]
        pairs[first] = slots[first]
    return slots, pairs


def _margins(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    out = [np.zeros(0)]
    for hashes, bounds in hashed_words(texts):
        slots, pairs = _ngrams(hashes, bounds)
        total = row_sums(weights[slots] + weights[pairs], bounds)
        out.append(bias + SCALE * total / np.maximum(1, 2 * np.diff(bounds)))
    return np.concatenate(out)


def _examples(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct slots and scaled shares of each text."""
    for hashes, bounds in hashed_words(texts):
        slots, pairs = _ngrams(hashes, bounds)
        for a, b in zip(bounds[:-1], bounds[1:]):
            used, counts = np.unique(np.concatenate([slots[a:b], pairs[a:b]]), return_counts=True)
            yield used.astype(np.int32), (SCALE * counts / max(1, 2 * (b - a))).astype(np.float32)


def ftrl(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rate: float = 0.5,
         smooth: float = 1.0, l1: float = 0.02, l2: float = 0.1,
         passes: int = 4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression after ``passes`` over sparse examples."""
    lead, squares = np.zeros(BUCKETS), np.zeros(BUCKETS)
    bias, bias_squares = 0.0, 0.0
    order = np.random.default_rng(1)

    def solve(z, n):
        return np.where(np.abs(z) <= l1, 0.0,
                        -(z - np.sign(z) * l1) / ((smooth + np.sqrt(n)) / rate + l2))

    for _ in range(passes):
        for i in order.permutation(len(examples)):
            slots, x = examples[i]
            z, n = lead[slots], squares[slots]
            w = solve(z, n)
            error = 1 / (1 + np.exp(-np.clip(bias + w @ x, -30, 30))) - labels[i]
            g = error * x
            grown = n + g * g
            lead[slots] = z + g - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[slots] = grown
            bias_squares += error * error
            bias -= rate * error / (smooth + np.sqrt(bias_squares))
    return solve(lead, squares), bias


class QualityModel:
    """Learned weights; ``score`` gives a column with the chance that a text is good."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), float(bias)

    def score(self, df: DataFrame, text: str = "text") -> Column:
        """Column of scores in [0, 1]; a null text scores as an empty one."""
        ship_package(df.sparkSession)
        shared = df.sparkSession.sparkContext.broadcast((self.weights, self.bias))

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            margin = _margins(texts, *shared.value)
            return pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

        return score(F.col(text))


def fit_quality(sample: DataFrame) -> QualityModel:
    """Learn from a bounded sample with columns ``text`` and ``label`` (0 or 1).

    The sample is gathered in one task, so the caller bounds it.  Without rows the model
    scores every text 0.5.
    """
    ship_package(sample.sparkSession)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, labels = [], []
        for batch in batches:
            examples += _examples(batch.column("text"))
            labels += batch.column("label").to_pylist()
        # rows arrive in any order; sorted by content, every run learns the same
        keys = [(len(s), int(s[:8].sum()), float(x.sum()), y) for (s, x), y in zip(examples, labels)]
        order = sorted(range(len(keys)), key=keys.__getitem__)
        weights, bias = ftrl([examples[i] for i in order], np.array([labels[i] for i in order]))
        yield pa.record_batch({"weights": [weights.astype(np.float32).tobytes()], "bias": [bias]})

    row = sample.select("text", "label").coalesce(1).mapInArrow(fit, "weights binary, bias double").first()
    if row is None:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    return QualityModel(np.frombuffer(bytes(row.weights), np.float32), row.bias)
