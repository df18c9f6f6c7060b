"""Near duplicates by SimHash: 64-bit fingerprints within a few differing bits.

Fingerprints within ``distance`` bits are found by the general pigeonhole principle.
Bits that tend to agree are put in the same partition of the fingerprint, and each
partition gets its own threshold: two fingerprints at most ``distance`` bits apart stay
within the threshold of at least one partition as long as the thresholds plus one add
up to ``distance + 1``.  Dynamic programming picks the thresholds with the fewest
expected candidates, from counts over all fingerprints.  Each fingerprint then probes
the values of every partition within its threshold, and candidates are verified on the
full fingerprint inside the join.

Crowded values, which would pair too many fingerprints with each other, are resolved
without pairs: there, fingerprints meet at the codes halfway between them, and each
links to the smallest it meets.  That keeps every component whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trailcast.llm.components import connected_components
from trailcast.session import ship_package

BITS = 64
BLOCK = 8  # bits whose joint distribution is counted
SEED = 42
CROWDED = 512  # fingerprints per partition value that are still compared in pairs
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_PIECE = 1 << 16  # shingles whose bits are unpacked at a time


def _set_bits(codes: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per code, bit 0 first."""
    return np.unpackbits(codes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    runs = zip(*(words[i:] for i in range(shingle)))
    hashes = np.fromiter((xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    ones = sum(_set_bits(hashes[i:i + _PIECE]).sum(0, dtype=np.int64) for i in range(0, len(hashes), _PIECE))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(df: DataFrame, text: str = "text", shingle: int = 3) -> Column:
    """Column with the fingerprint of each text (A-Z lower-cased, words cut at ASCII white space)."""
    ship_package(df.sparkSession)

    @F.arrow_udf("long")
    def codes(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return codes(F.col(text))


@dataclass(frozen=True)
class Partition:
    """Bits of the fingerprint that are looked up together, and how many may differ."""

    bits: tuple[int, ...]
    threshold: int

    def flips(self) -> list[int]:
        """Masks of at most ``threshold`` of the bits; none if the partition is not used."""
        return [_signed(sum(1 << b for b in some)) for n in range(self.threshold + 1)
                for some in combinations(self.bits, n)]

    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _long(x: int) -> Column:
    return F.lit(x).cast("long")


def _counted(codes: DataFrame, size: int, count) -> np.ndarray:
    """Sum over all codes of the ``size`` numbers that ``count`` gives for a batch of them."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += count(_set_bits(batch.column(0).to_numpy().view(np.uint64)))
        used = np.flatnonzero(total)
        yield pa.record_batch({"cell": used.astype(np.int32), "n": total[used]})

    out = np.zeros(size)
    for row in codes.select("code").mapInArrow(partial, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def correlated_blocks(together: np.ndarray, n: float) -> list[list[int]]:
    """The bits in blocks of ``BLOCK``; each block gathers the bits most correlated with it.

    ``together[i, j]``: codes, of ``n``, in which bits i and j are both set.
    """
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    left, blocks = list(range(BITS)), []
    while left:
        block = [max(left, key=lambda b: related[b, left].sum())]
        left.remove(block[0])
        while left and len(block) < BLOCK:
            block.append(max(left, key=lambda b: related[b, block].sum()))
            left.remove(block[-1])
        blocks.append(block)
    return blocks


def _difference_odds(counts: np.ndarray, most: int) -> np.ndarray:
    """Chance that two random codes differ in 0, 1, ... ``most`` bits of a block."""
    share = counts / counts.sum()
    values = np.arange(len(share))
    apart = np.array([share @ share[values ^ d] for d in values])
    ones = np.array([int(d).bit_count() for d in values])
    return np.array([apart[ones == e].sum() for e in range(most + 1)])


def allocate(odds: list[np.ndarray], widths: list[int], n: float, distance: int) -> tuple[float, list[int]]:
    """Least expected work and the thresholds that reach it.

    ``odds[i][e]``: chance that two codes differ in e bits of partition i.  A threshold of
    -1 leaves a partition out.  Work counts probes and candidate pairs.
    """
    best = {0: (0.0, [])}
    for chance, width in zip(odds, widths):
        grown: dict[int, tuple[float, list[int]]] = {}
        for used, (work, chosen) in best.items():
            for t in range(-1, distance - used + 1):
                cost = 0.0 if t < 0 else n * sum(comb(width, e) for e in range(t + 1)) + n * n / 2 * chance[:t + 1].sum()
                if used + t + 1 not in grown or work + cost < grown[used + t + 1][0]:
                    grown[used + t + 1] = (work + cost, chosen + [t])
        best = grown
    return best[distance + 1]


def plan_partitions(codes: DataFrame, distance: int) -> list[Partition]:
    """Partitions and thresholds for the distinct codes in column ``code``."""

    def pairs_of_bits(bits: np.ndarray) -> np.ndarray:
        ones = bits.astype(np.float32)
        return np.append((ones.T @ ones).astype(np.int64).ravel(), len(bits))

    *together, n = _counted(codes, BITS * BITS + 1, pairs_of_bits)
    if not n:
        return []
    blocks = correlated_blocks(np.array(together).reshape(BITS, BITS), n)

    def block_values(bits: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(BLOCK)
        return np.concatenate([np.bincount(bits[:, b] @ weights, minlength=1 << BLOCK) for b in blocks])

    counts = _counted(codes, len(blocks) << BLOCK, block_values).reshape(len(blocks), -1)
    odds = [_difference_odds(c, distance) for c in counts]
    plans = []
    for parts in range(1, min(distance + 1, len(blocks)) + 1):
        groups = np.array_split(np.arange(len(blocks)), parts)
        joint = []
        for group in groups:
            total = np.ones(1)
            for b in group:
                total = np.convolve(total, odds[b])[:distance + 1]
            joint.append(total)
        bits = [sum((blocks[b] for b in group), []) for group in groups]
        work, thresholds = allocate(joint, [len(b) for b in bits], n, distance)
        plans.append((work, [Partition(tuple(b), t) for b, t in zip(bits, thresholds) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _halfway_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links that connect all codes within ``distance`` bits, a constant number of rows per code.

    Two codes are that close exactly if some code lies within half the distance (rounded
    down) of one and the rest of the distance of the other.
    """
    near, far = distance // 2, distance - distance // 2
    flips = [(_signed(sum(1 << b for b in some)), n) for n in range(far + 1) for some in combinations(range(BITS), n)]
    steps = F.array(*[F.struct(_long(m).alias("flip"), F.lit(n).alias("away")) for m, n in flips])
    met = codes.select("node", "code", F.explode(steps).alias("s")).select(
        "node", F.col("code").bitwiseXOR(F.col("s.flip")).alias("place"), (F.col("s.away") <= near).alias("near"))
    first = met.where("near").groupBy("place").agg(F.min("node").alias("first"))
    return met.join(first, "place").where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))


def near_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between nodes whose codes differ in at most ``distance`` bits.

    ``codes`` holds distinct ``code`` values with their ``node``.  Every component under
    that relation is connected by the links, and none reaches beyond it.
    """
    partitions = plan_partitions(codes, distance)
    if not partitions:
        return codes.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)

    def looked_up(flipped: bool) -> DataFrame:
        steps = F.array(*[
            F.struct(F.lit(i).alias("part"), _long(p.mask()).alias("mask"), _long(flip).alias("flip"))
            for i, p in enumerate(partitions) for flip in (p.flips() if flipped else [0])])
        return codes.select("node", "code", F.explode(steps).alias("s")).select(
            "node", "code", "s.part",
            F.col("code").bitwiseAND(F.col("s.mask")).bitwiseXOR(F.col("s.flip")).alias("value"))

    index, probes = looked_up(False), looked_up(True)
    crowds = index.groupBy("part", "value").count().where(F.col("count") > CROWDED).select("part", "value").checkpoint()
    pairs = probes.alias("p").join(index.alias("i"), ["part", "value"]).where(
        (F.col("p.code") < F.col("i.code"))
        & (F.bit_count(F.col("p.code").bitwiseXOR(F.col("i.code"))) <= distance))
    links = pairs.select(F.col("p.node").alias("a"), F.col("i.node").alias("b"))
    if crowds.isEmpty():
        return links
    index = index.join(crowds.withColumn("crowded", F.lit(True)), ["part", "value"], "left")
    crowded = index.where("crowded").select("part", "node").distinct()
    probes = probes.join(crowded.withColumn("crowded", F.lit(True)), ["part", "node"], "left")
    pairs = probes.alias("p").join(index.alias("i"), ["part", "value"]).where(
        F.expr("not (coalesce(p.crowded, false) and coalesce(i.crowded, false))")
        & (F.col("p.code") < F.col("i.code"))
        & (F.bit_count(F.col("p.code").bitwiseXOR(F.col("i.code"))) <= distance))
    links = pairs.select(F.col("p.node").alias("a"), F.col("i.node").alias("b"))
    return links.unionAll(_halfway_links(codes.join(crowded.select("node").distinct(), "node"), distance))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id``, the smallest key reachable by links.

    Rows with the same fingerprint are linked, also texts without words (fingerprint 0).
    Rows whose key is null are left out.  One row per input row.
    """
    prints = (df.where(F.col(key).isNotNull())
              .select(F.col(key).alias("_id"), fingerprints(df, text, shingle).alias("code")).checkpoint())
    codes = prints.groupBy("code").agg(F.min("_id").alias("node")).checkpoint()
    found = connected_components(near_links(codes, distance))
    grouped = codes.join(found, "node", "left").select(
        "code", F.coalesce("component", "node").alias("component_id")).checkpoint()
    return prints.join(grouped, "code").select(
        F.col("_id").alias(key), F.col("code").alias("fingerprint"), "component_id")
