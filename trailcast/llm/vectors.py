"""Near-duplicate vectors by randomly rotated binary codes.

A random rotation turns a unit vector into signs and one stored factor, how well the
signs stand for it.  From one vector's signs and factor and the other vector itself the
inner product can be estimated without bias and with a bound on its error; only pairs
whose bound reaches the threshold are recomputed exactly.

Vectors meet when the signs of several rotated components agree, in one of several
bands.  The number of signs follows from the number of vectors and the number of bands
from the wanted recall, so buckets stay small at any size.  Larger buckets are split
into pieces that meet in pairs.  Links are counted where they are found, each pair in
the first band that both share, and never written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.llm.components import connected_components
from trailcast.session import ship_package

PIECE = 512  # vectors of a bucket that are compared in one place
SURENESS = 4.0  # standard deviations in the error bound of an estimate
_KEYS = ["group", "band", "key", "lo", "hi"]


def rotation(size: int, columns: int, seed: int = 23) -> np.ndarray:
    """``columns`` directions; each ``size`` in turn are orthogonal."""
    rng = np.random.default_rng([seed, size])
    return np.hstack([np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-columns // size))])[:, :max(columns, size)]


def band_shape(n: int, threshold: float, recall: float) -> tuple[int, int]:
    """Signs per band and bands, so that vectors at the threshold meet with chance ``recall``."""
    signs = min(24, max(8, ceil(log2(max(n, 2)))))
    agree = (1 - acos(threshold) / pi) ** signs
    return signs, ceil(log(1 - recall) / log(1 - agree))


def estimates(units: np.ndarray, others: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased estimates of the rows' inner products, and the bounds of their errors.

    Only the signs and the factor of ``units`` are used, and ``others`` in full.
    """
    size = units.shape[1]
    rotated = units @ turn
    signs = np.where(rotated >= 0, 1.0, -1.0) / np.sqrt(size)
    factor = (signs * rotated).sum(1)
    spread = np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor
    return (signs * (others @ turn)).sum(1) / factor, SURENESS * spread / np.sqrt(max(size - 1, 1))


def _pairs(group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs within runs of equal ``group`` values, a few at a time."""
    for step in range(1, len(group)):
        first = np.flatnonzero(group[:-step] == group[step:])
        if not len(first):
            return
        yield first, first + step


def _linked(table: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links counted per vector of whole buckets, and a vector of the same component."""
    column = lambda name: table.column(name).to_numpy()
    ids, copies, band, part, lo, hi = map(column, ["id", "copies", "band", "part", "lo", "hi"])
    keys = np.stack(table.column("keys").to_pylist())
    raw = table.column("vector").to_pylist()
    group = np.unique(np.stack([table.column(k).to_numpy() for k in _KEYS], 1), axis=0, return_inverse=True)[1].ravel()
    order = np.argsort(group, kind="stable")
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    found = []
    sizes = np.array([len(v) for v in raw])
    for size in np.unique(sizes[order]):
        own = order[sizes[order] == size]
        units = np.stack([np.frombuffer(raw[i]) for i in own])
        turn = rotation(size // 8, size // 8)
        for a, b in _pairs(group[own]):
            i, j = own[a], own[b]
            ok = (lo[i] == hi[i]) | (part[i] != part[j])
            ok &= (keys[i] == keys[j]).argmax(1) == band[i]
            a, b, i, j = a[ok], b[ok], i[ok], j[ok]
            about, error = estimates(units[a], units[b], turn)
            check = about + error >= threshold
            a, b, i, j = a[check], b[check], i[check], j[check]
            near = (units[a] * units[b]).sum(1) >= threshold
            found.append(np.stack([i[near], j[near]]))
    i, j = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    np.add.at(links, i, copies[j])
    np.add.at(links, j, copies[i])
    while len(i) and (root[i] != root[j]).any():
        least = np.minimum(root[i], root[j])
        np.minimum.at(root, i, least)
        np.minimum.at(root, j, least)
        root = root[root]
    some = links > 0
    return pa.record_batch({"id": ids[some], "links": links[some], "root": ids[root[some]]})


def near_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label",
                 threshold: float = 0.98, recall: float = 0.9999) -> DataFrame:
    """``key``, ``n_links`` and ``component_id`` (smallest key reachable) of every row.

    Rows of the same group link if their cosine, in double precision, is at least
    ``threshold``.  Vectors that are null, zero or hold null or non-finite components, and rows
    without a group, link with nothing, as do vectors of different lengths.
    """
    ship_package(df.sparkSession)
    rows = df.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.hash(group).alias("group"), F.col(group).alias("_group"),
        F.col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where("_group is not null and v is not null").where(finite).where(F.exists("v", lambda x: x != 0))

    # equal vectors are compared once
    classes = usable.groupBy("_group", "group", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    signs, bands = band_shape(classes.count(), threshold, recall)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(v) for v in batch.column("v").to_pylist()]
            units, keys = [], []
            for v in vectors:
                v = v / np.abs(v).max()
                units.append(v / np.sqrt(v @ v))
            turns = {n: rotation(n, signs * bands) for n in {len(v) for v in units}}
            for v in units:
                on = (v @ turns[len(v)][:, :signs * bands] >= 0).reshape(bands, signs)
                keys.append((on @ (1 << np.arange(signs))).astype(np.int64))
            yield pa.record_batch({"id": batch.column("id"), "group": batch.column("group"), "copies": batch.column("copies"),
                                   "vector": pa.array([v.tobytes() for v in units], pa.binary()),
                                   "keys": pa.array(keys, pa.list_(pa.int64()))})

    coded = classes.select("id", "group", "copies", "v").mapInArrow(
        deal, "id long, group int, copies long, vector binary, keys array<long>").checkpoint()
    placed = coded.select("*", F.posexplode("keys").alias("band", "key"))
    counts = placed.groupBy("group", "band", "key").count().where("count > 1").withColumn(
        "parts", F.ceil(F.col("count") / PIECE).cast("int")).drop("count").checkpoint()
    dealt = (placed.join(counts, ["group", "band", "key"])
             .withColumn("part", F.pmod(F.hash("id"), F.col("parts")))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumns({"lo": F.least("part", "with"), "hi": F.greatest("part", "with")}).drop("parts", "with")
             .repartition(*_KEYS).sortWithinPartitions(*_KEYS))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            last = table.slice(len(table) - 1).select(_KEYS).to_pylist()[0]
            same = np.logical_and.reduce([table.column(k).to_numpy() == last[k] for k in _KEYS])
            whole = int(same.argmax())  # the last bucket may go on in the next batch
            if whole:
                yield _linked(table.slice(0, whole), threshold)
            rest = table.slice(whole)
        if rest is not None:
            yield _linked(rest, threshold)

    links = dealt.mapInArrow(compare, "id long, links long, root long").checkpoint()
    found = connected_components(links.where("id != root"), "id", "root")
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    of_class = (classes.join(counted, "id", "left").join(found.withColumnRenamed("node", "id"), "id", "left")
                .select("_group", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "id").alias("component_id")))
    linked = usable.join(of_class, ["_group", "v"]).select("id", "n_links", "component_id")
    alone = rows.join(usable.select("id"), "id", "left_anti").select("id", F.lit(0).alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionAll(alone).select(F.col("id").alias(key), F.col("n_links").cast("long").alias("n_links"), "component_id")
