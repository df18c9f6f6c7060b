"""Spelling variants: words one letter apart, grouped under the far more frequent one.

Every word is arranged in a trie by how often it holds each group of letters, one group per
level.  Inserting, deleting or replacing a letter raises at most one of these counts by one
and lowers at most one other by one.  So a search for a word goes down the trie with one
surplus and one deficit to spend, and only the words it reaches are compared letter by letter.

The trie is dealt over tasks by its first levels.  Each word searches the branches within
its budget.  Branches that hold, or are searched by, very many words are dealt out further, so
that no task gets more than a bounded part of either side.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.session import ship_package

LEVELS = 16  # letter groups, that is, levels of the trie
BRANCH = 1 << 16  # words of a branch that one task holds, and that search it
BLOCK = 1 << 13  # words that go down the trie together
PAIRS = 1 << 18  # words compared letter by letter at a time
WIDE = 64  # letters of a word compared as numbers; longer words are compared as texts
COUNTED = 1 << 18  # distinct words counted before they are passed on
LONG = 1 << 20  # characters of a text from which its words are not listed at once
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def word_counts(df: DataFrame, text: str = "text", word: str = "[a-z\u00C0-\u00FF]+") -> DataFrame:
    """``word`` and ``n``: how often each word occurs in all texts, whose A-Z are lower-cased first.

    Words are the longest stretches that match the pattern ``word``.  Null texts have none.
    """
    found = re.compile(word)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                lowered = (value.as_py() or "").encode().translate(_LOWER).decode()
                seen.update(found.findall(lowered) if len(lowered) < LONG else (m[0] for m in found.finditer(lowered)))
                if len(seen) > COUNTED:
                    yield pa.record_batch({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pa.record_batch({"word": pa.array(list(seen), pa.string()), "n": pa.array(list(seen.values()), pa.int64())})

    ship_package(df.sparkSession)
    return df.select(text).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_groups(words: DataFrame, levels: int = LEVELS) -> list[str]:
    """The letters of all words in groups that are about equally frequent.

    The driver gets one row for each letter of the alphabet.
    """
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    groups, load = [""] * levels, [0] * levels
    for letter, n in sorted(letters.where("letter != ''").collect(), key=lambda row: (-row[1], row[0])):
        lightest = load.index(min(load))
        groups[lightest] += letter
        load[lightest] += n
    return [group for group in groups if group]


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and the length of each word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), sizes


class FrequencyTrie:
    """Words by how often they hold the letters of each group."""

    def __init__(self, words: list[str], groups: list[str]):
        self.groups = groups
        counts = self.frequencies(words)
        order = np.lexsort(counts.T[::-1])
        counts = counts[order]
        self.width = int(counts.max(initial=0)) + 3
        self.children = []  # per level, node times width plus count, in order; a child's place is its node
        node = np.zeros(len(words), np.int64)
        for level in counts.T:
            key = node * self.width + level + 1
            first = np.diff(key, prepend=-1) != 0
            self.children.append(key[first])
            node = np.cumsum(first) - 1
        self.order = order  # places of the words, leaf by leaf
        self.leaves = np.searchsorted(node, np.arange(len(self.children[-1]) + 1))

    def frequencies(self, words: list[str]) -> np.ndarray:
        points, sizes = _letters(words)
        known = np.array(sorted((ord(letter), g) for g, group in enumerate(self.groups) for letter in group))
        group = known[np.searchsorted(known[:, 0], points), 1]
        cells = np.repeat(np.arange(len(words)), sizes) * len(self.groups) + group
        return np.bincount(cells, minlength=len(words) * len(self.groups)).reshape(len(words), -1)

    def search(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a searching word and a word in a leaf that it can reach, by their places."""
        for begin in range(0, len(words), BLOCK):
            wanted = np.minimum(self.frequencies(words[begin:begin + BLOCK]), self.width)
            who = np.arange(len(wanted))
            node = np.zeros(len(who), np.int64)
            more = fewer = np.zeros(len(who), bool)  # whether the surplus or the deficit is spent
            for level, children in enumerate(self.children):
                steps = []
                for change, free in ((0, np.full(len(who), True)), (1, ~more), (-1, ~fewer)):
                    count = wanted[who, level] + change
                    free &= count < self.width - 1
                    key = node[free] * self.width + count[free] + 1
                    at = np.minimum(np.searchsorted(children, key), len(children) - 1)
                    hit = children[at] == key
                    steps.append((who[free][hit], at[hit], more[free][hit] | (change > 0), fewer[free][hit] | (change < 0)))
                who, node, more, fewer = map(np.concatenate, zip(*steps))
            sizes = np.diff(self.leaves)[node]
            part = np.cumsum(sizes) // PAIRS
            for rows in np.split(np.arange(len(who)), np.flatnonzero(np.diff(part)) + 1):
                size = sizes[rows]
                inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                yield begin + np.repeat(who[rows], size), self.order[np.repeat(self.leaves[node[rows]], size) + inside]


def one_letter_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[at + (len(a) == len(b)):] == b[at + 1:]


def _matrix(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The first ``WIDE`` code points of each word, then zeros; and the length of each word."""
    points, sizes = _letters(words)
    inside = np.arange(len(points)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(words), min(int(sizes.max(initial=0)), WIDE) + 1), np.uint32)
    short = inside < out.shape[1] - 1
    out[np.repeat(np.arange(len(words)), sizes)[short], inside[short]] = points[short]
    return out, sizes


def _inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the words in the rows of ``long`` are those of ``short`` with one more letter."""
    first = (short != long).argmax(1)
    shifted = short[:, :-1] != long[:, 1:]
    last = shifted.shape[1] - shifted[:, ::-1].argmax(1)  # after the last difference
    return (last <= first) | ~shifted.any(1)


def _ends(words: list[str], size: int) -> np.ndarray:
    """Hashes of the first and of the last ``size`` letters of each word."""
    return np.array([(hash(word[:size]), hash(word[len(word) - size:])) for word in words], np.int64).reshape(-1, 2)


def near_words(searching: list[str], words: list[str], groups: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of each searching word and of the words one letter apart from it."""
    trie = FrequencyTrie(words, groups)
    (left, left_size), (right, right_size) = _matrix(searching), _matrix(words)
    width = max(left.shape[1], right.shape[1])
    left, right = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))
    # one letter can't change both ends of a word
    end = min(3, int(min(left_size.min(), right_size.min())) // 2)
    left_ends, right_ends = _ends(searching, end), _ends(words, end)
    for a, b in trie.search(searching):
        alike = (left_ends[a, 0] == right_ends[b, 0]) | (left_ends[a, 1] == right_ends[b, 1])
        a, b = a[alike], b[alike]
        more = right_size[b] - left_size[a]
        wide = np.maximum(left_size[a], right_size[b]) > WIDE
        same, longer, shorter = (~wide & (more == by) for by in (0, 1, -1))
        near = np.zeros(len(a), bool)
        near[same] = (left[a[same]] != right[b[same]]).sum(1) == 1
        near[longer] = _inserted(left[a[longer]], right[b[longer]])
        near[shorter] = _inserted(right[b[shorter]], left[a[shorter]])
        for i in np.flatnonzero(wide):
            near[i] = one_letter_apart(searching[a[i]], words[b[i]])
        yield a[near], b[near]


def _searched(groups: list[str]):
    def search(table: pa.Table) -> pa.Table:
        held = table.filter(table["held"]).sort_by([("n", "descending"), ("word", "ascending")])
        searching = table.filter(pc.invert(table["held"]))["word"].to_pylist()
        words, n = held["word"].to_pylist(), held["n"].to_numpy()
        near, best = np.zeros(len(searching), np.int64), np.full(len(searching), len(words))
        if words and searching:
            for a, b in near_words(searching, words, groups):
                near += np.bincount(a, minlength=len(searching))
                np.minimum.at(best, a, b)
        found = np.flatnonzero(near)
        return pa.table({"word": pa.array([searching[i] for i in found], pa.string()), "n_near": near[found],
                         "form_n": n[best[found]], "form": pa.array([words[i] for i in best[found]], pa.string())})
    return search


def _shifts(depth: int) -> list[list[int]]:
    """Changes of ``depth`` counts with at most one surplus and one deficit."""
    unit = lambda up, down: [(g == up) - (g == down) for g in range(depth)]
    return [unit(up, down) for up in range(-1, depth) for down in range(-1, depth) if up != down or up < 0]


def nearest_forms(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n`` of every word that has words one letter apart: their
    number and the most frequent one of them (ties: the smallest in code-point order)."""
    ship_package(words.sparkSession)
    groups, total = letter_groups(words), words.count()
    # a level parts the words about three ways
    depth = min(len(groups), max(1, ceil(log(max(total, 1) / (BRANCH / 4), 3)))) if groups else 0
    counts = [F.length("word") - F.length(F.translate("word", group, "")) for group in groups[:depth]]
    counted = words.select("word", "n", *[count.alias(f"count_{g}") for g, count in enumerate(counts)])
    branch = lambda shift: F.xxhash64(F.lit(depth), *[F.col(f"count_{g}") + F.lit(by) for g, by in enumerate(shift)])
    held = counted.select("word", "n", branch([0] * depth).alias("branch"), F.lit(True).alias("held"))
    searching = counted.select("word", "n", F.explode(F.array(*map(branch, _shifts(depth)))).alias("branch"),
                             F.lit(False).alias("held"))
    both = held.unionAll(searching)
    pieces = lambda side: F.ceil(F.count_if(side) / BRANCH).cast("int")
    sizes = both.groupBy("branch").agg(pieces(F.col("held")).alias("parts"), pieces(~F.col("held")).alias("turns"))
    own = lambda n: F.array(F.pmod(F.hash("word"), F.col(n)))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    dealt = (both.join(sizes.where("parts > 0 and turns > 0"), "branch")
             .withColumn("part", F.explode(F.when(F.col("held"), own("parts")).otherwise(every("parts"))))
             .withColumn("turn", F.explode(F.when(F.col("held"), every("turns")).otherwise(own("turns")))))
    # words are small for the work they make, so their size says nothing about the number of tasks
    spark = words.sparkSession
    tasks = max(8 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = dealt.select("branch", "part", "turn", "word", "n", "held").repartition(tasks, "branch", "part", "turn")
    found = dealt.groupBy("branch", "part", "turn").applyInArrow(
        _searched(groups), "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n"))


def roots(forms: DataFrame, most: int) -> DataFrame:
    """``word`` and ``root``: the last word reached from ``word`` by following ``form``, in at most ``most`` steps.

    Every round doubles the distance.
    """
    up = forms.select("word", F.col("form").alias("root")).checkpoint()
    for _ in range(ceil(log(max(most, 1), 2))):
        onward = up.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        up = up.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")).checkpoint()
    return up


def spelling_variants(counts: DataFrame, letters: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """The words of ``counts`` (``word``, ``n``) with the words that they are variants of.

    Words count if they have at least ``letters`` letters and occur at least ``least`` times.
    ``n_near`` others are one inserted, deleted or replaced letter apart.  The most frequent of
    them is the ``form`` of the word if it occurs ``times`` as often, else the word has none.
    ``root`` is where the forms lead, or the word itself.  Null words are left out; a word that
    comes in several rows counts with their sum.
    """
    words = (counts.where(F.length("word") >= letters).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
             .where(F.col("n") >= least).checkpoint())
    near = words.join(nearest_forms(words), "word", "left")
    related = F.col("form_n") >= times * F.col("n")
    near = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(related, F.col("form")).alias("form"),
                       F.when(related, F.col("form_n")).alias("form_n")).checkpoint()
    low, high = near.agg(F.min("n"), F.max("n")).first()
    steps = ceil(log(high / low, times)) + 1 if low else 1  # each form occurs ``times`` as often as the last
    up = roots(near.where("form is not null"), steps)
    return near.join(up, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
