"""Operators on texts, against plain versions of themselves and on odd rows."""

import base64
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer as Library

import corpus_pipeline
from trailcast.llm import bpe, mixing, quality, secrets, simhash, toxicity
from trailcast.llm.components import connected_components
from trailcast.llm.words import hashed_words

ODD_TEXTS = [None, "", " ", "\n\t ", "a", "x" * 5000, "word " * 3000, "naïve 漢字 😀 ́", "\x00\x1c\x85", "a  b   c \n d"]


@pytest.fixture(scope="module")
def codec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        content = f.read()
    return bpe.BytePairCodec(content, bpe.piece_patterns()), Library.from_str(content)


def docs(spark, texts, **more):
    rows = [(i, t, *[c[i] for c in more.values()]) for i, t in enumerate(texts)]
    types = "".join(f", {k} {'int' if k != 'source' else 'string'}" for k in more)
    return spark.createDataFrame(rows, f"doc_id long, text string{types}")


def test_codec_agrees_with_the_library(codec):
    own, library = codec
    rng = random.Random(3)
    bits = [" ", "  ", "\n", "the", "ing", "'s", "'LL", "12", "½", "é", "漢字", "😀", "\x85", "\xa0", "\x1c", "=", "<|endoftext|>"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 14))) for _ in range(3000)]
    texts += [t or "" for t in ODD_TEXTS] + ["=" * 3001, " " * 4000 + "x", "".join(rng.choices("abeinrst", k=6000))]
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert own.decode(ids) == text


def test_broken_characters_are_replaced(codec):
    own, library = codec
    ids = library.encode("漢", add_special_tokens=False).ids[:1]
    assert own.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_token_columns(spark):
    df = docs(spark, ODD_TEXTS).withColumnRenamed("doc_id", "ids_of")
    codec = bpe.Tokenizer(df)
    rows = df.withColumn("ids", codec.encode()).select("text", codec.decode().alias("back"), bpe.token_count().alias("n")).collect()
    assert all(r.back == (r.text or "") and (r.n > 0) == bool(r.text) for r in rows)
    assert df.limit(0).select(codec.encode()).collect() == []


def test_word_hashes_depend_on_the_word_alone():
    (one, bounds), = hashed_words(pa.array(["the cat, the dog", None, "the", "dog"]))
    assert bounds.tolist() == [0, 5, 5, 6, 7]
    assert one[0] == one[3] == one[5] and one[4] == one[6] and len(set(one.tolist())) == 4
    long = "alpha beta " * 200_000
    (many, _), = hashed_words(pa.array([long]))
    assert len(many) == 400_000 and len(set(many.tolist())) == 2


def test_quality_learns_held_out_junk(spark):
    # invented good and stuttering texts
    rng = random.Random(5)
    words = ["".join(rng.choices("aeiounrst", k=5)) for _ in range(300)]
    text = lambda junk: " ".join(w for w in rng.choices(words, k=60) for _ in range(4 if junk else 1))
    labels = [i % 2 for i in range(300)]
    rows = docs(spark, [text(not y) for y in labels], label=labels)
    model = quality.fit_quality(rows.where("doc_id < 200"))
    out = rows.where("doc_id >= 200").select("label", model.score(rows).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == r.label for r in out]) > 0.97
    odd = docs(spark, ODD_TEXTS)
    assert all(0 <= r[0] <= 1 for r in odd.select(model.score(odd)).collect())
    assert quality.fit_quality(rows.limit(0)).bias == 0


def test_toxicity_learns_held_out_insults(spark):
    # invented words stand for insults
    rng = random.Random(6)
    words = ["".join(rng.choices("aeiounrst", k=5)) for _ in range(300)]
    labels = [i % 2 for i in range(500)]
    texts = [" ".join(rng.sample(rng.choices(words, k=60) + ["zugk", "vrobb", "qlix"] * y, 60 + 3 * y)) for y in labels]
    rows = docs(spark, texts, label=labels)
    model = toxicity.fit_toxicity(rows.where("doc_id < 350"))
    out = rows.where("doc_id >= 350").select("label", model.score(rows).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == r.label for r in out]) > 0.95
    odd = docs(spark, ODD_TEXTS)
    assert all(0 <= r[0] <= 1 for r in odd.select(model.score(odd)).collect())
    assert toxicity.fit_toxicity(rows.limit(0)).parts is None


def plain_groups(codes, distance):
    group = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if ((codes[i] ^ codes[j]) & (1 << 64) - 1).bit_count() <= distance:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    return group


@pytest.mark.parametrize("distance,crowded", [(2, 512), (2, 2), (3, 2), (1, 512)])
def test_near_codes_are_linked_exactly(spark, monkeypatch, distance, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(distance)
    codes = set()
    for _ in range(12):
        center = rng.getrandbits(64)
        codes |= {center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(12)}
    codes = sorted(codes)
    df = spark.createDataFrame([(i, simhash._signed(c)) for i, c in enumerate(codes)], "node long, code long")
    found = connected_components(simhash.near_links(df, distance)).collect()
    got = list(range(len(codes)))
    for r in found:
        got[r.node] = r.component
    assert got == plain_groups(codes, distance)


def test_simhash_groups_copies_and_odd_texts(spark):
    out = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, ODD_TEXTS + ["One two three", "one  TWO\nthree"])).collect()}
    assert [out[i].component_id for i in range(4)] == [0] * 4 and out[0].fingerprint == 0
    assert out[11].component_id == 10
    assert simhash.near_duplicates(docs(spark, ["a"]).limit(0)).count() == 0


def der(tag, content):
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + content


def test_secrets_are_confirmed_by_structure():
    # made-up keys and tokens with the right structure and random content
    number = lambda n: der(2, b"\x01" + random.Random(n).randbytes(n))
    key = der(0x30, der(2, b"\0") + b"".join(number(n) for n in (128, 2, 128, 64, 64, 64, 64, 64)))
    text = base64.b64encode(key).decode()
    url = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    token = f"{url({'alg': 'HS256'})}.{url({'sub': 'x'})}.c2ln"
    field = lambda b: len(b).to_bytes(4, "big") + b
    ssh = base64.b64encode(b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + (1).to_bytes(4, "big") + field(b"p" * 40) * 2).decode()
    lines = "\n".join(text[i:i + 64] for i in range(0, len(text), 64))
    for secret, kind in ((text, "der"), (lines, "der"), (key.hex(), "der"), (token, "jwt"), (ssh, "openssh")):
        assert (kind, 2, 2 + len(secret)) in secrets.find_secrets(f"é {secret} and more")
    for secret, kind in ((text, "der"), (ssh, "openssh")):
        for line_break in ("\n    ", "\r\n\t", "\\n", "\\r\\n", "\\\\n"):  # indented, or written out in a string
            lines = line_break.join(secret[i:i + 64] for i in range(0, len(secret), 64))
            before = f"é -----BEGIN KEY-----{line_break}"
            whole = f"{before}{lines}{line_break}-----END KEY-----"
            assert (kind, len(before), len(before + lines)) in secrets.find_secrets(whole)
            assert lines[-20:] not in secrets.redact(whole)
    assert ("der", 43, 43 + len(text)) in secrets.find_secrets("M" + "A" * 39 + "\n  " + text)
    for plain in ("M" + "abcd" * 40, "eyJhbGci.eyJzdWI.x", text[:60] + text[80:], "3082" + "ab" * 60):
        assert not [s for s in secrets.find_secrets(plain) if s[0] in secrets.CONFIRMED_KINDS]


def test_secret_patterns_and_redaction(spark):
    text = 'é Api_Key: "abc-123" token=ab AKIA' + "A1" * 8 + " " + "0f" * 12  # made-up credentials
    assert secrets.find_secrets(text) == [("assign", 2, 19), ("access", 30, 50), ("hex", 51, 75)]
    assert secrets.redact("password=hunter22 x " + "a" * 24) == "[SECRET] x [SECRET]"
    df = docs(spark, ODD_TEXTS)
    assert [r[0] for r in df.select(secrets.redacted(df)).collect()] == ODD_TEXTS
    assert all(r[0] == [] for r in df.select(secrets.secrets(df)).collect())


def test_mix_meets_targets(spark):
    rng = random.Random(8)
    n = 3000
    sizes = [rng.choice([0, 1, 20, 300, 301]) for _ in range(n)]
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(n)]
    df = spark.createDataFrame(list(zip(range(n), sources, sizes)), "doc_id long, source string, size long").withColumn("target", mixing.F.lit("x"))
    plan = mixing.plan_mix(df)
    rows = mixing.with_copies(df, plan).collect()
    assert len(rows) == n and rows == mixing.with_copies(df.repartition(7), plan).orderBy("doc_id").collect() or \
        sorted(rows) == sorted(mixing.with_copies(df.repartition(7), plan).collect())
    total = sum(sizes)
    size = {s: sum(z for z, t in zip(sizes, sources) if t == s) for s in set(sources)}
    weight, target = {"a": 5, "b": 2, "c": 1, None: 5}, {}
    while True:  # fill sources one by one
        open_ = [s for s in size if s not in target]
        level = (1.5 * total - sum(target.values())) / sum(weight[s] for s in open_)
        over = [s for s in open_ if level * weight[s] > 2 * size[s]]
        if not over:
            target |= {s: level * weight[s] for s in open_}
            break
        target |= {s: 2.0 * size[s] for s in over}
    for s in size:
        own = [r for r in rows if r.source == s]
        assert all(abs(r.target - target[s]) < 1e-6 and r.source_size == size[s] and r.copies <= 2 for r in own)
        assert abs(sum(r.copies * r.size for r in own) - target[s]) <= 150
    assert mixing.with_copies(df.limit(0), mixing.plan_mix(df.limit(0))).count() == 0


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 150)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in [*range(100, 160), 200]}


def test_near_duplicate_stage_keeps_texts_without_or_with_shared_ids(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a), (1, a), (1, b), (2, b), (3, a), (None, a), (None, c), (None, c), (None, d), (4, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, df, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (1, b), (None, c), (None, d), (4, None)], key=str)
