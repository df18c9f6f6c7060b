"""Exact top-k search by inner product, term at a time.

Vectors are kept as postings: for each term, the rows that have it and their weights.
A block of queries meets a block of rows; every term that both have adds its weighted
postings to a dense array of scores.  The k best of each block are selected by
partition and merged over all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailcast.session import ship_package

BLOCK = 4096  # rows scored together
QUERIES = 512  # about so many queries meet a block at once
_NEVER = np.iinfo(np.int64).min
_PACKED = "ids binary, rows binary, terms binary, weights binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows (``id``, ``vector``) as ids in order and their postings by term."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK).sort_by("id")
            vectors = part.column("vector")
            values = vectors.flatten().to_numpy(zero_copy_only=False)
            sizes = np.diff(vectors.offsets.to_numpy())
            rows = np.repeat(np.arange(len(sizes)), sizes)
            terms = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            used = np.flatnonzero(values)
            used = used[np.argsort(terms[used], kind="stable")]
            yield pa.record_batch({"ids": [part.column("id").to_numpy().tobytes()],
                                   "rows": [rows[used].tobytes()], "terms": [terms[used].tobytes()],
                                   "weights": [values[used].astype(np.int64).tobytes()]})


def _scores(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Inner products of the packed rows of ``a`` (queries) with those of ``b``."""
    scores = np.zeros((len(a[0]), len(b[0])), np.int64)
    for term in np.intersect1d(a[2], b[2]):
        of_a, of_b = (slice(*np.searchsorted(x[2], [term, term + 1])) for x in (a, b))
        scores[np.ix_(a[1][of_a], b[1][of_b])] += np.multiply.outer(a[3][of_a], b[3][of_b])
    scores[a[0][:, None] == b[0]] = _NEVER  # a row doesn't find itself
    return scores


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, of equal ones the first."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        above = np.flatnonzero(scores > least)
        return np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])
    return np.arange(len(scores))


def top_k(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's k best rows.

    Both tables have ``id`` and ``vector`` (whole numbers; scores must fit 64 bits).  Vectors
    of different lengths are compared over the terms they share.  Rows with the query's own
    id are left out; ties go to smaller ids; fewer than k rows are all returned.
    """
    ship_package(rows.sparkSession)
    columns = [F.col("id").cast("long").alias("id"), "vector"]
    usable = lambda df: df.where("id is not null and vector is not null").select(*columns)
    groups = max(1, -(-queries.count() // QUERIES))
    dealt = usable(queries).repartition(groups, "id").mapInArrow(_pack, _PACKED)
    dealt = dealt.select(F.struct("*").alias("q"), F.pmod(F.xxhash64("ids"), F.lit(groups)).alias("group"))
    blocks = usable(rows).mapInArrow(_pack, _PACKED).select(
        F.struct("*").alias("r"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q, r in zip(batch.column("q"), batch.column("r")):
                a, b = ([np.frombuffer(x[n].as_py(), np.int64) for n in ("ids", "rows", "terms", "weights")] for x in (q, r))
                scores = _scores(a, b)
                places = [_best(row, k) for row in scores]
                own = np.repeat(np.arange(len(places)), [len(p) for p in places])
                places = np.concatenate(places)
                found = scores[own, places]
                real = found != _NEVER
                yield pa.record_batch({"query_id": a[0][own][real], "id": b[0][places][real], "score": found[real]})

    met = blocks.join(dealt, "group").select("q", "r").mapInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
