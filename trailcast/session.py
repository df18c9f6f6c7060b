"""Session helpers: building a session and finding where jobs write tables.

Jobs that must persist a table (the panel, the training table, models, the
prediction history) write below one shared root.  The root is the folder the
cluster names in ``spark.checkpoint.dir`` (or ``trailcast.tables.dir`` when
set); a local session without either gets a fresh folder under the system
temporary directory.  Every run writes into a new sub-folder, so no job ever
deletes files it did not create.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_TABLES_CONF = "trailcast.tables.dir"
_CHECKPOINT_CONF = "spark.checkpoint.dir"


def get_spark(master: str = "local[*]", shuffle_partitions: int | None = None,
              app: str = "trailcast") -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE, no UI).

    Without ``shuffle_partitions`` a local session gets 8 and a cluster keeps its setting.
    """
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    counts = {"spark.sql.shuffle.partitions": str(shuffle_partitions)} if shuffle_partitions else {}
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config(map=counts)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs rely on: UTC wall clock and a checkpoint folder."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    checkpoint_root(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session.  Only a local session that names none gets its own
    fresh temporary folder; a cluster session must configure one.
    """
    root = spark.conf.get(_CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="trailcast-")
        spark.conf.set(_CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def tables_root(spark: SparkSession) -> str:
    """Root below which jobs write their tables."""
    root = spark.conf.get(_TABLES_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/trailcast-tables"


def new_run_name() -> str:
    """A unique folder name; later runs sort after earlier ones."""
    return f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name``."""
    return f"{tables_root(spark)}/{name}/{new_run_name()}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Jobs that run Python on executors (``applyInPandas``) call this first.
    The package is zipped once per application into a new temporary folder
    on the driver and handed to ``addPyFile``, which copies it to every
    executor.  Deployments that already ship the package lose nothing.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="trailcast-pkg-"), "trailcast.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(key)
