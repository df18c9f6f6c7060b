"""Corpus jobs over the stored tables: ``job(spark, folder)``.

Each reads the whole table ``<folder>/<name>.parquet`` and applies one operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.llm.bpe import Tokenizer, token_count
from trailcast.llm.counting import with_token_counts
from trailcast.llm.labelled import labelled_sample, text_checksum
from trailcast.llm.mixing import plan_mix, with_copies, word_count
from trailcast.llm.quality import fit_quality
from trailcast.llm.search import top_k
from trailcast.llm.secrets import PATTERN_KINDS, secrets
from trailcast.llm.simhash import near_duplicates
from trailcast.llm.toxicity import fit_toxicity
from trailcast.llm.urls import judge
from trailcast.llm.vectors import near_vectors
from trailcast.llm.wrappers import extract
from trailcast.session import prepare
from trailcast.sources.tables import table_path

LABELLED_ROWS = 12_000  # labelled texts a classifier learns from, at most


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name``."""
    prepare(spark)
    return spark.read.parquet(table_path(folder, name))


def _scored(documents: DataFrame, score, held_out) -> DataFrame:
    return (documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted.

    One document in five is held out of learning, by the checksum of its id.
    """
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = text_checksum("doc_id") % 5 == 0
    sample = labelled_sample(documents, labels.where(~held_out), "toxic", LABELLED_ROWS, balanced=True)
    return _scored(documents, fit_toxicity(sample).score(documents), held_out)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted.

    One document in three is held out of learning, by the checksum of its id.
    """
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = text_checksum("doc_id") % 3 == 1
    sample = labelled_sample(documents, labels.where(~held_out), "quality", LABELLED_ROWS)
    return _scored(documents, fit_quality(sample).score(documents), held_out)


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint (hex), component_id.

    Three-word shingles; fingerprints at two or fewer differing bits are linked.
    """
    found = near_duplicates(read(spark, folder, "documents"), shingle=3, distance=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all documents by source: doc_id, size, source_size, target, taken (words).

    Sources weigh 5, 2, 1 in turn and share one and a half times all words; none is used
    more than twice.
    """
    sizes = read(spark, folder, "documents").select("doc_id", "source", word_count().alias("size")).checkpoint()
    taken = with_copies(sizes, plan_mix(sizes))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents: counts by pattern, a digest of those, and all spans.

    Spans read kind:start:end in code points, by start, joined by commas.
    """
    documents = read(spark, folder, "documents")
    found = documents.select("doc_id", secrets(documents).alias("found"))
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    base = F.filter("found", lambda s: s.kind.isin(PATTERN_KINDS))
    return found.select("doc_id", *[of_kind(k).alias(f"n_{k}") for k in PATTERN_KINDS],
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def encode_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: doc_id, n_tokens and digests of ids and text."""
    documents = read(spark, folder, "documents")
    codec = Tokenizer(documents, tokenizer)
    encoded = documents.select("doc_id", codec.encode().alias("ids"))
    return encoded.select("doc_id", token_count().alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(codec.decode(), 256).alias("decoded_sha256"))


TOKEN_LIMIT = 4096  # tokens a model reads at once


def count_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Length of every document in bytes and in tokens, and whether it is over the limit of a model."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return with_token_counts(documents, tokenizer).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


# Hosts with their subdomains and starts of paths, and what becomes of their pages.
URL_RULES = """
    SELECT * FROM VALUES
        ('org', '/', 'allow'),
        ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'),
        ('com', '/de/', 'block')
    AS rules(host, path, verdict)
"""


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed: page_id, host, path, rule, verdict."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return judge(pages, spark.sql(URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of equal label: vec_id, n_links, component_id, kept."""
    found = near_vectors(read(spark, folder, "embeddings"), threshold=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, folder: str, every: int = 50, k: int = 5) -> DataFrame:
    """The k best matches of every ``every``-th vector among all others: query_id, rank, vec_id, score.

    Components count as whole 256ths, rounded down; a score is the inner product of those.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = read(spark, folder, "embeddings").where("embedding is not null").where(finite).select(
        F.col("vec_id").alias("id"), whole.alias("vector"))
    found = top_k(rows, rows.where(F.col("id") % every == 0), k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
