"""From raw documents to training tokens, in five stages.

Each stage is ``(spark, docs, folder) -> DataFrame`` and works on what the one before it
kept; between stages the documents are stored and read again, so a failed stage is
repeated by itself.  All but the last return documents with their columns.

1. quality: documents that the quality classifier rejects are dropped.
2. near duplicates: of each SimHash group the document with the smallest id stays.
3. secrets: credentials are replaced by a mark in the text.
4. mixing: documents are dropped or repeated so that sources reach their target weights.
5. tokens: texts are encoded; the result has ``doc_id``, ``n_tokens`` and packed ``ids``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.llm.bpe import Tokenizer, token_count
from trailcast.llm.labelled import labelled_sample
from trailcast.llm.mixing import plan_mix, with_copies, word_count
from trailcast.llm.quality import fit_quality
from trailcast.llm.queries import LABELLED_ROWS, read
from trailcast.llm.secrets import redacted
from trailcast.llm.simhash import near_duplicates
from trailcast.sources.sinks import write_run_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score 0.5 or more, with a classifier fitted on the labelled ones."""
    sample = labelled_sample(docs, read(spark, folder, "labels"), "quality", LABELLED_ROWS)
    return docs.where(fit_quality(sample).score(docs) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Documents without an id take part and come last, so one stays only if its group has no id.
    Different texts with the same id are documents of their own: both stay unless they are
    near duplicates.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    rows = docs.withColumn("_row", row)
    first = near_duplicates(rows, "_row", shingle=3, distance=2).where("component_id = _row").select("_row")
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts with a mark in place of each credential; ``n_chars`` follows."""
    clean = docs.withColumn("text", redacted(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    sizes = docs.select("doc_id", "source", word_count().alias("size")).checkpoint()
    taken = with_copies(docs, plan_mix(sizes)).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    ids = docs.select("doc_id", Tokenizer(docs).encode().alias("ids"))
    return ids.select("doc_id", token_count().alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_by_source),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        _, docs = write_run_table(spark, stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
