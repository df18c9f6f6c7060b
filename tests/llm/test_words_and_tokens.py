"""Token counts, periodic runs and spelling variants, against the library and plain versions."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from trailcast.llm import counting, runs, spelling

ODD_TEXTS = [None, "", " ", "\n\t ", "a", "x" * 5000, "word " * 3000, "naïve 漢字 😀 ́", "\x00\x1c\x85", "a  b   c \n d", "a"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def counter():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return counting.TokenCounter(counting.piece_ranks(path))


def made_up_texts(n, seed):
    rng = random.Random(seed)
    bits = [" ", "  ", "    ", "\n", "the", "ing", "ab", "é", "漢字", "😀", "\xa0", "==", "<s>", "▁", "12", "\x00", "tion", "s"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 20))) for _ in range(n)]
    return texts + ["".join(rng.choices("abeinrst ", k=60)) for _ in range(n)]


def test_counts_agree_with_the_library(counter, library):
    for text in made_up_texts(1500, 1) + ODD_TEXTS:
        assert counter.count(text) == len(library.encode(text or "")), repr(text)


def test_maps_of_chunks_compose_to_the_whole_text(counter, library):
    rng = random.Random(2)
    for text in made_up_texts(400, 3):
        spaced = "▁" + text.replace(" ", "▁")
        size = rng.choice([1, 3, 17, 25])
        maps = [counter.chunk_map(spaced, at, min(at + size, len(spaced))) for at in range(0, len(spaced), size)]
        assert list(counting.scan(maps)[0, 0].values()) == [len(library.encode(text))], repr(text)


def test_token_counts_of_a_table(spark, library):
    rows = [(i % 7 if i % 5 else None, text, "x", 1) for i, text in enumerate(ODD_TEXTS + made_up_texts(20, 4))]
    df = spark.createDataFrame(rows, "row long, text string, part string, n_tokens int")
    want = sorted((str(r[0]), len(library.encode(r[1] or ""))) for r in rows)
    for chunk in (64, 1 << 18):  # the long texts in chunks, and all at once
        found = counting.with_token_counts(df, chunk=chunk)
        assert found.columns == ["row", "text", "part", "n_tokens"]
        assert sorted((str(r.row), r.n_tokens) for r in found.collect()) == want
        assert counting.with_token_counts(df.limit(0), chunk=chunk).collect() == []


def plain_runs(words, least=6, times=4):
    """All runs, from a scan over every period."""
    found, n = [], len(words)
    for period in range(1, n // times + 1):
        at = 0
        while at + period < n:
            start = at
            while at + period < n and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            inside = words[start:start + length]
            smaller = any(inside[p:] == inside[:-p] for p in range(1, period))
            if length >= max(least, times * period) and not smaller:
                found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_against_a_plain_scan(spark):
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(300):
        words = []
        while len(words) < rng.randint(0, 120):
            some = rng.choices("abc"[:rng.randint(1, 3)], k=rng.randint(1, 9))
            words += (some * 9)[:rng.randint(1, len(some) * 9)]
        texts.append(" ".join(words))
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id long, text string, runs int")
    for row in df.select("id", "text", runs.word_runs(df).alias("found")).collect():
        words = (row.text or "").encode().split()
        want = plain_runs(words) if len(set(words)) > 1 else [(0, len(words), 1)] if len(words) > 5 else []
        assert [tuple(run) for run in row.found.runs] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.found.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        best = min(want, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=None)
        assert row.found.n_words == len(words) and (row.found.strongest and tuple(row.found.strongest)) == best
    assert df.limit(0).select(runs.word_runs(df)).collect() == []


def plain_variants(counts):
    """Every word compared with every other."""
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in known if spelling.one_letter_apart(w, v)] for w in known}
    best = {w: min(near[w], key=lambda v: (-known[v], v), default=None) for w in known}
    form = {w: v if v and known[v] >= 5 * known[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}


def test_one_letter_apart():
    pairs = [("abc", "abd"), ("abc", "ab"), ("abc", "xabc"), ("aab", "ab"), ("", "a")]
    assert all(spelling.one_letter_apart(a, b) and spelling.one_letter_apart(b, a) for a, b in pairs)
    others = [("abc", "abc"), ("abc", "acb"), ("abc", "a"), ("ab", "ba"), ("abcd", "bcde")]
    assert not any(spelling.one_letter_apart(a, b) for a, b in others)


def test_variants_against_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcé", k=rng.randint(5, 8))) for _ in range(1000)]
    words += ["ab" * 40 + "".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(40)]
    counts = {w: int(5 ** rng.uniform(0, 6)) for w in words}
    rows = [(w, n, None) for w, n in counts.items()] + [(None, 9, None)]
    df = spark.createDataFrame(rows, "word string, n long, form int")
    want = plain_variants(counts)
    assert any(root not in (word, form) for word, form, root, *_ in want if form)
    for most in (spelling.BRANCH, 100):  # also with every branch dealt to several tasks
        monkeypatch.setattr(spelling, "BRANCH", most)
        assert {tuple(row) for row in spelling.spelling_variants(df).collect()} == want
    assert spelling.spelling_variants(df.limit(0)).collect() == []


def test_word_counts_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 2)
    texts = ODD_TEXTS + ["Été été ÉTÉ don't", "WORD"]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    counts = {r.word: r.n for r in spelling.word_counts(df).collect()}
    assert counts == {"a": 3, "x" * 5000: 1, "word": 3001, "naïve": 1, "b": 1, "c": 1, "d": 1,
                      "Été": 1, "été": 1, "ÉtÉ": 1, "don": 1, "t": 1}
