"""Periodic runs of words: stretches that repeat themselves several times over.

Runs are read off a dictionary of basic factors.  For each power of two it names the
stretches of that many words, equal ones alike, by joining two names of the half length.
Where a run has a period no longer than the stretch, each of its stretches occurs again
exactly one period later.  So neighbouring places whose next occurrence is equally far form
an arithmetic progression that spans the whole run and goes no further.  Each period is
looked for at one length only, the shortest power of two not below it, so no run is found twice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcast.session import ship_package

GROUP = 1 << 18  # words named together; a longer text comes alone
_RUN = "struct<start: long, length: long, period: long>"


def _renamed(place: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places whose key occurs more than once, sorted by key and place; names for equal keys; and how
    far the next place with the same key is (0: none)."""
    order = np.argsort(key, kind="stable")
    place, key = place[order], key[order]
    same = key[1:] == key[:-1]
    name = np.cumsum(np.append(False, ~same)) if len(key) else key
    ahead = np.append(np.where(same, np.diff(place), 0), 0)[:len(key)]
    repeated = np.append(same, False) | np.append(False, same) if len(key) else same
    return place[repeated], name[repeated], ahead[repeated]


def find_runs(words: np.ndarray, text: np.ndarray, least: int = 6, times: int = 4) -> np.ndarray:
    """Rows ``start, length, period`` of all runs of at least ``least`` words and ``times`` periods.

    ``words`` numbers the words of several texts in a row, and ``text`` the text of each word;
    no run crosses texts.  A run has its smallest period and can't be longer at either end.
    Rows are in order of start, then period.
    """
    size = len(words)
    longest = int(np.bincount(text).max()) if size else 0
    found = [np.zeros((0, 3), np.int64)]
    place, name, ahead = _renamed(np.arange(size), text.astype(np.int64) * (int(words.max(initial=0)) + 1) + words)
    span = 1
    # periods above half the span belong to this length
    while len(place) and (span // 2 + 1) * times <= longest:
        step = np.zeros(size + 1, np.int64)
        step[place] = np.where((ahead > span // 2) & (ahead <= span), ahead, 0)
        edges = np.flatnonzero(np.diff(step, prepend=0))
        firsts = edges[step[edges] > 0]
        lasts = edges[np.searchsorted(edges, firsts, "right")]
        period = step[firsts]
        length = lasts - firsts + span + period - 1
        enough = length >= np.maximum(least, times * period)
        found.append(np.stack([firsts, length, period], axis=1)[enough])
        names = np.full(size, -1)
        names[place] = name
        place = np.sort(place[place + span < size])
        place = place[names[place + span] >= 0]
        place, name, ahead = _renamed(place, names[place] * size + names[place + span])
        span *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _described(texts: list[str | None], least: int, times: int) -> list[dict]:
    number: dict[bytes, int] = defaultdict(count().__next__)
    cut = [(text or "").encode().split() for text in texts]
    words = np.fromiter((number[word] for some in cut for word in some), np.int64)
    bounds = np.cumsum([0, *map(len, cut)])
    runs = find_runs(words, np.repeat(np.arange(len(cut)), np.diff(bounds)), least, times)
    owner = np.searchsorted(bounds, runs[:, 0], "right") - 1
    runs[:, 0] -= bounds[owner]
    own = np.searchsorted(owner, np.arange(len(cut) + 1))
    out = []
    for some, a, b in zip(cut, own[:-1], own[1:]):
        rows, kept = runs[a:b].tolist(), some
        if rows:
            keep = np.ones(len(some), bool)
            for start, length, period in rows:
                keep[start + period:start + length] = False
            kept = [word for word, stays in zip(some, keep) if stays]
        named = [dict(zip(("start", "length", "period"), row)) for row in rows]
        strongest = max(named, key=lambda run: Fraction(run["length"], run["period"]), default=None)
        out.append({"n_words": len(some), "runs": named, "strongest": strongest, "collapsed": b" ".join(kept).decode()})
    return out


def _groups(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in lists of about ``GROUP`` words."""
    group, size = [], 0
    for text in texts:
        text = text.as_py()
        group.append(text)
        size += len(text or "") // 6
        if size >= GROUP:
            yield group
            group, size = [], 0
    yield group


def word_runs(df: DataFrame, text: str = "text", least: int = 6, times: int = 4) -> Column:
    """Column with ``n_words``, the ``runs``, the ``strongest`` and the ``collapsed`` text of each whole text.

    Words are cut at ASCII white space and numbered from 0.  A run is a stretch of at least
    ``least`` words and ``times`` periods; periods are the smallest, and runs reach as far as
    they can.  The strongest run holds its period most often, by exact length over period; ties
    go to the smallest start, then period.  The collapsed text keeps the first period of each run and the words outside,
    joined by one space.  Null and empty texts have no words, no runs and an empty text.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf(f"struct<n_words: long, runs: array<{_RUN}>, strongest: {_RUN}, collapsed: string>")
    def described(texts: pa.Array) -> pa.Array:
        run = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
        kind = pa.struct({"n_words": pa.int64(), "runs": pa.list_(run), "strongest": run,
                          "collapsed": pa.string()})
        return pa.array([row for group in _groups(texts) for row in _described(group, least, times)], kind)

    return described(F.col(text))
