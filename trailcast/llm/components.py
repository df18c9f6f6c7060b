"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 8  # pieces into which the links of one node are dealt


def _with_least(links: DataFrame, key: str, other: str, least: DataFrame) -> DataFrame:
    """``links`` with the column ``least`` of their ``key``; a node's many links go to several tasks."""
    dealt = links.withColumn("_salt", F.pmod(F.hash(other), F.lit(SALTS)))
    spread = least.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return dealt.join(spread, [key, "_salt"]).drop("_salt")


def _shape(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.hash("hi", "lo").cast("long"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every linked node.

    Alternates two steps until nothing changes: every node points its larger neighbours
    to the smallest node it knows, then its smaller ones.  Both keep components intact
    and turn each into a star around its smallest node in a few rounds.  Each round is
    checkpointed, so a lost executor costs one round at most.  Nulls link nothing.
    """
    pairs = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct().checkpoint()
    shape = _shape(pairs)
    while shape[0]:
        both = pairs.unionAll(pairs.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        known = both.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("_near"))
        known = known.select("lo", F.least("lo", "_near").alias("least"))
        large = _with_least(pairs, "lo", "hi", known).select("hi", F.col("least").alias("lo")).distinct()
        down = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = _with_least(large, "hi", "lo", down).select(
            F.explode(F.array(F.struct(F.col("hi"), F.col("least").alias("lo")),
                              F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("p"))
        pairs = small.select("p.*").where("hi != lo").distinct().checkpoint()
        before, shape = shape, _shape(pairs)
        if shape == before:
            break
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(
        pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
