"""A stored table keyed by columns, kept current by merging changed rows.

Without a table format that supports MERGE, the table is an append-only
log: every merge appends the new version of each changed key, tagged with a
``batch`` number, and removals append a tombstone.  Reading takes, per key,
the row of the highest batch and drops tombstones.  Appends never delete
files, and replaying a batch after a failure re-appends identical rows,
which the read collapses, so merges are safe to retry.  ``compact`` writes
the current rows to a new folder when the log grows long.

A table with a day among its keys may also be stored by month, in order of days.  Then a reader that names
the first day it needs opens only the months from there on, and in them only the blocks of its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.sources.sinks import children, read_if_stored

BATCH = "batch"
DELETED = "_deleted"
MONTH = "month"


class KeyedTable:
    """Keyed table stored as a log of row versions at ``path``."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], day: str | None = None):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.day = day  # the date column by whose month rows are stored, if any
        self.skipped: list[int] = []  # batches to leave out when reading

    def _log(self) -> DataFrame | None:
        log = read_if_stored(self.spark, self.path)
        return log.where(~F.col(BATCH).isin(self.skipped)) if log is not None and self.skipped else log

    def exists(self) -> bool:
        return self._log() is not None

    def merge(self, rows: DataFrame, batch: int, deletes: DataFrame | None = None) -> None:
        """Upsert ``rows`` (full new versions of their keys) and remove the keys in ``deletes``."""
        out = rows.withColumn(DELETED, F.lit(False))
        if deletes is not None:
            gone = deletes.select(*self.keys).withColumn(DELETED, F.lit(True))
            out = out.unionByName(gone, allowMissingColumns=True)
        out = out.withColumn(BATCH, F.lit(int(batch)).cast("long"))
        if self.day:
            out = out.withColumn(MONTH, F.trunc(self.day, "month"))
            # few files for each month, none too large, each in order of days
            out = out.hint("rebalance", MONTH).sortWithinPartitions(MONTH, self.day)
        out.write.mode("append").partitionBy(BATCH, *([MONTH] if self.day else [])).parquet(self.path)

    def log(self, before: int | None = None, since: dt.date | None = None) -> DataFrame | None:
        """All stored row versions (of batches before ``before``, of days from ``since`` on), None if empty."""
        log = self._log()
        if log is not None and before is not None:
            log = log.where(F.col(BATCH) < before)
        if log is not None and self.day:
            if since is not None:
                log = log.where((F.col(MONTH) >= F.lit(since.replace(day=1))) & (F.col(self.day) >= F.lit(since)))
            log = log.drop(MONTH)
        return log

    def current(self, before: int | None = None, where=None, since: dt.date | None = None) -> DataFrame | None:
        """The current rows: per key the highest batch's version, tombstones dropped.

        With ``before``, the table as it stood before that batch (None if
        empty).  ``since`` leaves out earlier days.  ``where`` (a function of the log) may narrow the log by key
        columns before versions are compared, so only the keys of interest
        are aggregated.
        """
        log = self.log(before, since)
        if log is None:
            return None
        if where is not None:
            log = where(log)
        cols = [c for c in log.columns if c not in self.keys + [BATCH]]
        best = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(BATCH)).alias("_r"))
        live = best.where(~F.col(f"_r.{DELETED}"))
        return live.select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in cols if c != DELETED])

    def current_or_empty(self, schema: str) -> DataFrame:
        """The current rows in the columns of ``schema``; no rows if nothing is stored."""
        empty = self.spark.createDataFrame([], schema)
        rows = self.current()
        return empty if rows is None else rows.select(empty.columns)

    def batches(self) -> set[int]:
        """The numbers of the stored batches, from the folder names."""
        return {int(path.rpartition("=")[2]) for path in children(self.spark, self.path)}

    def compact(self, new_path: str) -> "KeyedTable":
        """Write the current rows as batch 0 of a new table at ``new_path``."""
        table = KeyedTable(self.spark, new_path, self.keys, self.day)
        table.merge(self.current(), 0)
        return table
