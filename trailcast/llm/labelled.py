"""Bounded, reproducible samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_checksum(key: str) -> Column:
    """CRC-32 of a key written as text; splits labelled rows into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary"))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    balanced: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts (``text``) and labels (``label``, 0 or 1) of at most ``max_rows`` labelled keys.

    The keys are those with the smallest hashes, so every run draws the same ones;
    ``balanced`` draws half from each class.  Keys without a label are ignored; a key
    labelled twice counts once, with its larger label.  Only the drawn keys are
    broadcast, never more than ``max_rows`` of them.
    """
    known = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
             .groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("label")))

    def draw(rows: DataFrame, n: int) -> DataFrame:
        return rows.orderBy(F.xxhash64("_key"), "_key").limit(n)

    if balanced:
        drawn = draw(known.where("label = 0"), max_rows // 2).unionAll(
            draw(known.where("label = 1"), max_rows // 2))
    else:
        drawn = draw(known, max_rows)
    texts = documents.select(F.col(key).alias("_key"), F.col(text).alias("text"))
    return texts.join(F.broadcast(drawn), "_key").select("text", "label")
