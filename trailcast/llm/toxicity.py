"""Toxicity classifier: a convolutional network over hashed word embeddings.

Words are hashed to slots; slots seen in too few training texts share one zero
embedding, so that chance words carry no weight.  Filters of several widths slide
over the whole text, each keeps its largest response, and a logistic unit combines
them.  Training is plain numpy: only the windows that won the maximum receive
gradients.

Thresholds differ by language.  The language is read from the text's own function
words, never from a column; the cut that fits best on texts set aside during
training is moved to a score of 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcast.llm.words import hashed_words, row_sums
from trailcast.session import ship_package

SLOTS = 1 << 20
WIDTHS = (1, 2, 3)
FILTERS = 8  # per width
DIMENSIONS = 8
GAP = max(WIDTHS)  # empty words behind each text, so that no window spans two

# Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": ["the", "of", "and", "to", "is", "that", "with", "was", "for", "are"],
    "de": ["der", "die", "und", "das", "ist", "nicht", "mit", "sich", "von", "den"],
    "fr": ["les", "des", "est", "une", "dans", "pour", "qui", "pas", "avec", "sur"],
    "es": ["los", "las", "del", "que", "una", "por", "para", "con", "como", "el"],
}


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SLOTS)).astype(np.int64)


def _language_of_slot() -> np.ndarray:
    """1 + index of the language whose function word has the slot, else 0."""
    table = np.zeros(SLOTS, np.int8)
    for i, words in enumerate(FUNCTION_WORDS.values()):
        for hashes, _ in hashed_words(pa.array(words), fold_case=True, marks=False):
            table[_slots(hashes)] = i + 1
    return table


def _languages(slots: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Index of each text's language by most function words; the number of languages if none."""
    hits = table[slots]
    counts = np.stack([row_sums(hits == i + 1, bounds) for i in range(len(FUNCTION_WORDS))])
    return np.where(counts.max(0) > 0, counts.argmax(0), len(FUNCTION_WORDS))


def _padded(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words with ``GAP`` empty words after each text, and where each text starts."""
    rows = len(bounds) - 1
    starts = bounds[:-1] - bounds[0] + GAP * np.arange(rows)
    out = np.zeros(len(words) + GAP * rows, words.dtype)
    out[np.arange(len(words)) + GAP * np.repeat(np.arange(rows), np.diff(bounds))] = words
    return out, starts


@dataclass
class _Network:
    """Parameters; ``kernels[k][j]`` maps the embedding of a window's word j to filter inputs."""

    words: np.ndarray
    kernels: list[np.ndarray]
    shifts: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [self.words, *self.kernels, self.shifts, self.out, self.bias]

    @classmethod
    def start(cls, n_words: int) -> "_Network":
        rng = np.random.default_rng(3)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return cls(np.zeros((n_words, DIMENSIONS), np.float32), [draw(w, DIMENSIONS, FILTERS) for w in WIDTHS],
                   np.full((len(WIDTHS), FILTERS), 0.1, np.float32), draw(len(WIDTHS), FILTERS),
                   np.zeros(1, np.float32))


def _fit_batch(net: _Network, texts: list[np.ndarray],
               labels: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Gradients of the logistic loss over a few texts: the words that won a maximum, and
    the gradients of their embeddings and of the other parameters in the order of ``arrays()``."""
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    words, starts = _padded(np.concatenate(texts), bounds)
    ends = np.append(starts[1:], len(words))
    vectors = net.words[words]
    columns = np.arange(FILTERS)
    best, peaks = [], np.zeros((len(WIDTHS), len(texts), FILTERS))
    for k, width in enumerate(WIDTHS):
        n = len(words) - width + 1
        inputs = sum(net.kernels[k][j].T @ vectors[j:j + n].T for j in range(width))
        at = np.stack([s + inputs[:, s:min(e, n)].argmax(1) for s, e in zip(starts, ends)])
        best.append(at)
        peaks[k] = inputs[columns, at] + net.shifts[k]
    active = np.maximum(peaks, 0)
    margin = np.einsum("kif,kf->i", active, net.out) + net.bias
    error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(texts)
    back = error[None, :, None] * net.out[:, None, :] * (peaks > 0)
    d_kernels = [np.zeros_like(k) for k in net.kernels]
    winners, d_winners = [], []
    for k, width in enumerate(WIDTHS):
        for j in range(width):
            seen = words[best[k] + j]
            d_kernels[k][j] = np.einsum("if,ifd->df", back[k], net.words[seen])
            winners.append(seen.ravel())
            d_winners.append((back[k][..., None] * net.kernels[k][j].T).reshape(-1, DIMENSIONS))
    touched, place = np.unique(np.concatenate(winners), return_inverse=True)
    d_winners = np.concatenate(d_winners)
    d_words = np.stack([np.bincount(place, d_winners[:, i]) for i in range(DIMENSIONS)], axis=1)
    d_words[touched == 0] = 0
    return touched, [d_words, *d_kernels, back.sum(1), np.einsum("i,kif->kf", error, active),
                     error.sum(keepdims=True)]


def _train(texts: list[np.ndarray], labels: np.ndarray, n_words: int, steps: int = 1500,
           batch: int = 32, rate: float = 0.01, word_rate: float = 6.0, decay: float = 1e-4) -> _Network:
    """Train on ``steps`` small batches, the learning rates falling to zero.

    Embeddings start at zero and take plain gradient steps, so a word moves only as far as
    the texts that it decides push it; the few other parameters are trained with Adam.
    """
    net = _Network.start(n_words)
    means = [np.zeros_like(a) for a in net.arrays()[1:]]
    squares = [np.zeros_like(a) for a in net.arrays()[1:]]
    rng = np.random.default_rng(5)
    queue: list[int] = []
    for step in range(1, steps + 1):
        while len(queue) < batch:
            queue += rng.permutation(len(texts)).tolist()
        picked, queue = queue[:batch], queue[batch:]
        touched, (d_words, *grads) = _fit_batch(net, [texts[i] for i in picked], labels[picked])
        left = 1 - step / (steps + 1)
        net.words[touched] -= word_rate * left * d_words
        for a, g, m, s in zip(net.arrays()[1:], grads, means, squares):
            g = g + decay * a
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            a -= rate * left * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net


@dataclass
class _Scorer:
    """What scoring needs: each known word's contribution to every filter, by place in the window."""

    slots: np.ndarray
    tables: list[list[np.ndarray]]
    shifts: np.ndarray
    out: np.ndarray
    bias: float
    cuts: np.ndarray

    def prepare(self) -> "_Scorer":
        self.word_of_slot = np.zeros(SLOTS, np.int32)
        self.word_of_slot[self.slots] = np.arange(1, len(self.slots) + 1)
        self.language_of_slot = _language_of_slot()
        return self

    def margins(self, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log odds of every text before calibration."""
        words, starts = _padded(self.word_of_slot[slots], bounds)
        total = np.full(len(starts), self.bias)
        for k, width in enumerate(WIDTHS):
            n = len(words) - width + 1
            inputs = self.tables[k][0][words[:n]]
            for j in range(1, width):
                inputs += self.tables[k][j][words[j:j + n]]
            peaks = np.maximum.reduceat(inputs, starts) + self.shifts[k]
            total += np.maximum(peaks, 0) @ self.out[k]
        return total

    def score(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for hashes, bounds in hashed_words(texts, fold_case=True, marks=False):
            slots = _slots(hashes)
            cut = self.cuts[_languages(slots, bounds, self.language_of_slot)]
            out.append(1 / (1 + np.exp(-np.clip(self.margins(slots, bounds) - cut, -30, 30))))
        return np.concatenate(out)


def best_cut(margins: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the fewest wrong texts, in the middle of the widest gap that reaches it."""
    order = np.argsort(margins)
    m, y = margins[order], labels[order]
    wrong = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
    edges = np.concatenate([[m[0] - 2], m, [m[-1] + 2]])
    gaps = np.where(wrong == wrong.min(), np.diff(edges), -1)
    i = int(gaps.argmax())
    return float((edges[i] + edges[i + 1]) / 2)


def _learn(texts: list[np.ndarray], labels: np.ndarray, min_texts: int) -> _Scorer:
    """Fit on most texts, calibrate on the rest.  ``texts`` holds slots, one array per text."""
    unique = {t.tobytes(): i for i, t in enumerate(texts)}
    order = [i for _, i in sorted(unique.items())]  # copies count once; any arrival order learns the same
    texts, labels = [texts[i] for i in order], labels[order].astype(float)
    seen = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=SLOTS)
    known = np.flatnonzero(seen >= min_texts)
    word_of_slot = np.zeros(SLOTS, np.int32)
    word_of_slot[known] = np.arange(1, len(known) + 1)
    aside = np.random.default_rng(11).random(len(texts)) < 0.2
    if not (0 < labels[aside].sum() < aside.sum()) or len(set(labels[~aside])) < 2:
        aside[:] = False
    kept = np.flatnonzero(~aside)
    net = _train([word_of_slot[texts[i]] for i in kept], labels[kept], len(known) + 1)
    scorer = _Scorer(known, [[(net.words @ k[j]).astype(np.float32) for j in range(len(k))] for k in net.kernels],
                     net.shifts, net.out, float(net.bias[0]), np.zeros(len(FUNCTION_WORDS) + 1)).prepare()
    check = np.flatnonzero(aside)
    if len(check):
        held = [texts[i] for i in check]
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in held])])
        slots = np.concatenate(held)
        margins = scorer.margins(slots, bounds)
        scorer.cuts[:] = best_cut(margins, labels[check])
        spoken = _languages(slots, bounds, scorer.language_of_slot)
        for i in range(len(FUNCTION_WORDS)):
            own = spoken == i
            if min(labels[check][own].sum(), (1 - labels[check][own]).sum()) >= 10:
                scorer.cuts[i] = best_cut(margins[own], labels[check][own])
    return scorer


class ToxicityModel:
    """A trained network; ``score`` gives a column with the chance that a text is toxic."""

    def __init__(self, parts: bytes | None):
        self.parts = parts

    def score(self, df: DataFrame, text: str = "text") -> Column:
        """Column of scores in [0, 1], cut at 0.5; a null text scores as an empty one."""
        if self.parts is None:
            return F.lit(0.5)
        ship_package(df.sparkSession)
        shared = df.sparkSession.sparkContext.broadcast(self.parts)

        @F.arrow_udf("double")
        def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = _unpack(shared.value).prepare()
            for batch in texts:
                yield pa.array(scorer.score(batch))

        return score(F.col(text))


def _pack(s: _Scorer) -> bytes:
    import io
    out = io.BytesIO()
    tables = {f"t{k}_{j}": t for k, row in enumerate(s.tables) for j, t in enumerate(row)}
    np.savez(out, slots=s.slots, shifts=s.shifts, out=s.out, bias=s.bias, cuts=s.cuts, **tables)
    return out.getvalue()


def _unpack(parts: bytes) -> _Scorer:
    import io
    z = np.load(io.BytesIO(parts))
    tables = [[z[f"t{k}_{j}"] for j in range(w)] for k, w in enumerate(WIDTHS)]
    return _Scorer(z["slots"], tables, z["shifts"], z["out"], float(z["bias"]), z["cuts"])


def fit_toxicity(sample: DataFrame, min_texts: int = 3) -> ToxicityModel:
    """Learn from a bounded sample with columns ``text`` and ``label`` (1: toxic).

    ``min_texts``: training texts a word must occur in to count.  The sample is gathered
    in one task, so the caller bounds it.  With fewer than two classes every score is 0.5.
    """
    ship_package(sample.sparkSession)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            labels += batch.column("label").to_pylist()
            for hashes, bounds in hashed_words(batch.column("text"), fold_case=True, marks=False):
                texts += np.split(_slots(hashes).astype(np.int32), bounds[1:-1])
        if len(set(labels)) == 2:
            yield pa.record_batch({"parts": [_pack(_learn(texts, np.array(labels), min_texts))]})

    row = sample.select("text", "label").coalesce(1).mapInArrow(fit, "parts binary").first()
    return ToxicityModel(bytes(row.parts) if row else None)
