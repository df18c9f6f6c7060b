"""Hashing the words of many texts at once.

The classifiers need one number per word of a corpus.  ``hashed_words`` works
on the UTF-8 bytes of an Arrow string column: runs of word bytes and runs of
punctuation are found by comparing neighbouring byte classes, and every run's
polynomial hash is the difference of two running sums.  No Python object is
made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20  # bytes hashed at a time; a longer unbroken run counts as several words
SLICE = 4 << 20  # bytes of text per yielded group of rows (a longer row comes alone)

_SPACE, _WORD, _MARK = 0, 1, 2
_MULTIPLIER = 0x9E3779B97F4A7C15


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, _MARK, np.uint8)
    kinds[:33] = _SPACE
    for lo, hi in ((48, 58), (65, 91), (97, 123), (128, 256)):
        kinds[lo:hi] = _WORD
    return kinds


def _byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value per byte.

    With ``fold_case`` A-Z share the values of a-z, and continuation bytes 0x80-0x9F
    those of 0xA0-0xBF, which folds the case of accented Latin letters (a few other
    letters fall together; harmless for hashed features).
    """
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
        values[0x80:0xA0] = values[0xA0:0xC0]
    return values


_CLASSES = _byte_classes()
_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_POWERS: list[np.ndarray] = []


def _powers() -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, made on first use."""
    if not _POWERS:
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
            steps = np.full(BLOCK + 1, base, np.uint64)
            steps[0] = 1
            _POWERS.append(np.cumprod(steps))
    return _POWERS


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _hash_block(data: np.ndarray, row_starts: np.ndarray, values: np.ndarray,
                marks: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run in ``data``; runs never cross ``row_starts``."""
    powers, inverses = _powers()
    kinds = _CLASSES[data]
    edge = np.ones(len(data), bool)
    edge[1:] = kinds[1:] != kinds[:-1]
    edge[row_starts] = True
    starts = np.flatnonzero(edge)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[:len(data)], out=sums[1:])
    ends = np.append(starts[1:], len(data))
    keep = kinds[starts] != _SPACE if marks else kinds[starts] == _WORD
    starts, ends = starts[keep], ends[keep]
    return starts, mix((sums[ends] - sums[starts]) * inverses[starts])


def hashed_words(texts: pa.Array, fold_case: bool = False,
                 marks: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of the rows of a string column, in row order and in groups of rows.

    Yields ``(hashes, bounds)``: row ``i`` of the group has ``hashes[bounds[i]:bounds[i + 1]]``.
    Null and empty texts have none.  ``marks`` keeps runs of punctuation as words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    values = _VALUES[fold_case]
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(at, at[row] + SLICE, "right")) - 1)
        bounds = at[row:last + 1]
        found, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        start, end = int(bounds[0]), int(bounds[-1])
        while start < end:
            stop = min(end, start + BLOCK)
            if stop < end:
                spaces = np.flatnonzero(_CLASSES[data[start:stop]] == _SPACE)
                stop = start + int(spaces[-1]) + 1 if len(spaces) else stop
            inside = bounds[(bounds >= start) & (bounds < stop)] - start
            s, h = _hash_block(data[start:stop], inside, values, marks)
            found.append(s + start)
            hashes.append(h)
            start = stop
        yield np.concatenate(hashes), np.searchsorted(np.concatenate(found), bounds)
        row = last


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` per row; 0 for an empty row."""
    sums = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
