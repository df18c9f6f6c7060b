"""Allowing or blocking URLs by host and path rules.

A rule fits a host with all its subdomains, and paths that start with its own.  Each URL
is expanded into the host suffixes and path prefixes that could be a rule, of the
numbers of labels and the lengths that occur among the rules.  Expansions and rules meet
on a short prefix of their digests; the full digest confirms a match, and the longest
matching rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = 8  # hexadecimal digits of the digest that are joined on
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _part(url: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def url_host(url: str = "url") -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty if there is none."""
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def url_path(url: str = "url") -> Column:
    """The path up to ``?`` or ``#``; empty if there is none."""
    return _part(url, 2)


def judge(df: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    ``rules`` has ``host`` (lower case), ``path`` and ``verdict``.  ``rule`` is the winner's
    host and path, null if none fits; the verdict is then ``default``.  Of rules of equal
    length the longer host wins, then ``block``.  Null and malformed URLs have an empty host
    and path, which no rule fits.  Existing columns of these names are replaced.
    """
    rules = rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("rule"), F.col("verdict").alias("ruling"), F.length("host").alias("host_size"),
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("letters"),
        F.sha2(F.concat("host", "path"), 256).alias("rule_digest"))
    shapes = rules.agg(F.collect_set(F.struct("labels", "letters"))).scalar()
    parted = df.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(url), "path": url_path(url)})

    # every distinct address is judged once, however many rows have it
    expanded = (parted.where("host != ''").select("host", "path").distinct()
                .select("host", "path", F.explode(shapes).alias("s"))
                .where(F.size(F.split("host", r"\.")) >= F.col("s.labels"))
                .where(F.length("path") >= F.col("s.letters"))
                .withColumn("digest", F.sha2(F.concat(F.expr("substring_index(host, '.', -s.labels)"),
                                                      F.expr("left(path, s.letters)")), 256)))
    rules = rules.withColumn("short", F.left("rule_digest", F.lit(SHORT))).drop("labels", "letters")
    met = expanded.withColumn("short", F.left("digest", F.lit(SHORT))).join(rules, "short").where("digest = rule_digest")
    order = F.struct(F.length("rule"), F.col("host_size"), (F.col("ruling") == "block").cast("int"))
    best = met.groupBy("host", "path").agg(F.max_by(F.struct("rule", "ruling"), order).alias("best"))
    return (parted.join(best, ["host", "path"], "left")
            .withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.ruling", F.lit(default))}).drop("best"))
