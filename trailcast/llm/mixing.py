"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words.  A document's expected number of copies is its
source's target over the source's size.  The whole part of it is certain; the
remaining fraction is its chance of one copy more.  Each document is ranked by random
odds divided by the odds of that chance, and the documents with the lowest ranks are
taken until the source's remaining words are used up, so a sample has a fixed size
in words whatever its documents' lengths.  One last document, the one that fits the
gap best, closes it.

No source is sorted in one place.  Sums over ranges of ranks show in which range a
source's words run out, and only the documents of that range are put in order.  What
the mix takes then follows from a small table of sources, without a join on documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcast.operators.relational import sized_broadcast

RANGES = 1 << 16  # ranges of ranks per source whose words are summed
MOST_SOURCES = 100_000  # up to so many sources their table is broadcast, beyond that joined
_DRAWS = 1 << 52


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, source: str, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """``sources`` (one row each, with ``source_size``) with their ``target`` in words.

    ``weights`` hold in turn for the sources by code point, null last.  ``share`` times all
    words are dealt by weight, but no source gets over ``most`` times its size; what it can't
    take goes to the others by weight.  In the end all share one level: a source gets its
    weight times the level, or its limit if that is less.  Sources reach their limits in the
    order of limit over weight, so running sums give the level.
    """
    order = Window.orderBy(F.col(source).isNull(), F.col(source))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    fills = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col(source))
    before, everything = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    left = lambda column, total: total - F.coalesce(F.sum(column).over(before), F.lit(0.0))
    dealt = F.least(F.sum("source_size").over(everything) * F.lit(float(share)), F.sum("_limit").over(everything))
    level = left("_limit", dealt) / left("_weight", F.sum("_weight").over(everything))
    open_ = F.when(F.col("_level") * F.col("_weight") < F.col("_limit"), F.col("_level"))
    return (sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("_level", level)
            .withColumn("_level", F.first(open_, ignorenulls=True).over(everything))
            .withColumn("target", F.coalesce(F.least("_limit", F.col("_level") * F.col("_weight")), F.col("_limit")))
            .drop("_weight", "_limit", "_level"))


def _place(key: str, seed: int) -> Column:
    """The document's Pareto rank r as r / (1 + r), which spreads ranks evenly over 0 to 1."""
    draw = (F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_DRAWS)) + 0.5) / _DRAWS
    rank = draw / (1 - draw) / (F.col("_chance") / (1 - F.col("_chance")))
    return F.when(F.col("_chance") > 0, rank / (1 + rank))


def _with_source(df: DataFrame, source: str, plan: DataFrame, how: str = "inner") -> DataFrame:
    plan = plan.withColumnRenamed("_source", "_from")
    return df.join(sized_broadcast(plan, MOST_SOURCES), F.col(source).eqNullSafe(F.col("_from")), how).drop("_from")


def plan_mix(sizes: DataFrame, key: str = "doc_id", source: str = "source",
             weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
             seed: int = 17) -> DataFrame:
    """What the mix takes from each source, for ``with_copies``; ``sizes`` has a ``size`` in words."""
    sizes = sizes.select(F.col(key).alias("_key"), F.col(source).alias("_source"), "size")
    totals = sizes.groupBy("_source").agg(F.sum("size").alias("source_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (source_targets(totals, "_source", weights, share, most)
               .withColumn("_certain", F.floor(ratio + 1e-9))
               .withColumn("_chance", F.greatest(ratio - F.col("_certain"), F.lit(0.0)))
               .withColumn("_left", F.col("target") - F.col("_certain") * F.col("source_size")).checkpoint())
    ranked = (_with_source(sizes.where("size > 0"), "_source", targets.where("_chance > 0"))
              .select("_key", "_source", "size", "_left", _place("_key", seed).alias("_place"))
              .withColumn("_range", F.floor(F.col("_place") * RANGES)))

    # the first range that a source's remaining words don't cover, and the words left for it
    in_order = Window.partitionBy("_source").orderBy("_range")
    edges = (ranked.groupBy("_source", "_left", "_range").agg(F.sum("size").alias("_words"))
             .withColumn("_rest", F.col("_left") - F.sum("_words").over(in_order) + F.col("_words"))
             .where("_rest < _words")
             .groupBy("_source").agg(F.min_by(F.struct("_range", "_rest"), "_range").alias("_edge")).checkpoint())
    by_rank = Window.partitionBy("_source").orderBy("_place", "_key", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    fits = F.when(F.col("_gap") >= 0, F.struct("_place", "_gap"))
    ends = (_with_source(ranked, "_source", edges).where("_range = _edge._range")
            .withColumn("_gap", F.col("_edge._rest") - F.sum("size").over(by_rank))
            .groupBy("_source").agg(F.coalesce(F.max(fits), F.first(F.struct(
                (F.col("_range") / F.lit(float(RANGES))).alias("_place"), F.col("_edge._rest").alias("_gap")))).alias("_end"))
            .select("_source", F.col("_end._place").alias("_last"), F.col("_end._gap").alias("_gap")).checkpoint())

    miss = F.abs(F.col("size") - F.col("_gap"))
    closing = (_with_source(ranked, "_source", ends).where(F.col("_place") > F.col("_last")).where(miss < F.col("_gap"))
               .groupBy("_source").agg(F.min_by("_key", F.struct(miss, "_place", "_key")).alias("_closing")))
    return (_with_source(_with_source(targets, "_source", ends, "left"), "_source", closing, "left")
            .select("_source", "source_size", "target", "_certain", "_chance", "_last", "_closing").checkpoint())


def with_copies(df: DataFrame, plan: DataFrame, key: str = "doc_id", source: str = "source",
                seed: int = 17) -> DataFrame:
    """``df`` with ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    ``plan`` comes from ``plan_mix`` over the same rows with the same ``seed``.  The same rows
    give the same mix.  A null source is a source of its own; equal keys share their fate.
    Existing columns of these names are replaced.
    """
    more = (_place(key, seed) <= F.col("_last")) | F.col(key).eqNullSafe(F.col("_closing")) & F.col("_closing").isNotNull()
    df = df.drop("source_size", "target", "copies")
    return (_with_source(df, source, plan)
            .withColumn("copies", (F.col("_certain") + F.coalesce(more, F.lit(False)).cast("int")).cast("int"))
            .drop("_certain", "_chance", "_last", "_closing"))
