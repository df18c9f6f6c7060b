"""Writing tables.

Writers never delete: a job's output goes to a folder that does not exist
yet (by default a fresh run folder below the shared tables root), and the
history is only ever appended to.  A job that dies half-way leaves an
uncommitted folder that no reader picks up; rerunning writes a new one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.session import new_run_name, run_dir


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new ``path`` (fails if it exists) and return the path."""
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_run_table(spark: SparkSession, df: DataFrame, name: str,
                    partition_by: list[str] | None = None) -> tuple[str, DataFrame]:
    """Write ``df`` as this run's table ``name``; return its path and the table read back.

    Reading back cuts the lineage, so later steps start from the stored rows.
    """
    path = write_table(df, run_dir(spark, name), partition_by=partition_by)
    return path, spark.read.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def children(spark: SparkSession, path: str, having: str | None = None) -> list[str]:
    """Visible files and folders below ``path`` in name order, none if there is no ``path``;
    with ``having``, only the folders that hold a file of that name."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(place):
        return []
    found = [status.getPath() for status in files.listStatus(place)]
    found = [p for p in found if not p.getName().startswith(("_", "."))]
    if having:
        found = [p for p in found if files.exists(jvm.org.apache.hadoop.fs.Path(p, having))]
    return sorted(p.toString() for p in found)


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been stored there yet."""
    return spark.read.parquet(path) if children(spark, path) else None


def stored_once(spark: SparkSession, root: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The newest finished table below ``root``, built and written first if there is none.

    Every attempt writes to a folder of its own, so one that stopped half-way or runs at the
    same time does no harm.
    """
    if not children(spark, root, having="_SUCCESS"):
        write_table(build(), f"{root}/{new_run_name()}")
    return spark.read.parquet(children(spark, root, having="_SUCCESS")[-1])


def fingerprint(*tables: DataFrame, **method) -> str:
    """A short name for the rows of ``tables`` and the settings in ``method``: it changes when any
    row or setting does, and not with row order.  One aggregate over each table."""
    seen = [tuple(t.select(F.count(F.lit(1)), F.sum(F.xxhash64(*t.columns).cast("decimal(20,0)"))).first())
            for t in tables]
    return hashlib.sha1(repr((seen, sorted(method.items()))).encode()).hexdigest()[:16]
