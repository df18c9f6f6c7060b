"""Declared-schema readers for the raw tables.

Each table lives at ``<folder>/<name>.parquet`` or else ``<folder>/<name>.csv`` (a file or a
folder of files).  Doubles are read with NaN turned into SQL NULL where a job asks for
it, so "missing" has one meaning downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailcast.schemas import RAW_TABLES
from trailcast.session import prepare
from trailcast.sources.sinks import exists

BOM = "\ufeff"  # UTF-8 byte-order mark as decoded text


def table_path(folder: str, name: str) -> str:
    """Location of the table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``name`` from ``folder`` with its declared schema, columns in declared order.

    Also pins the session settings the jobs rely on (UTC session time zone,
    a checkpoint folder), since every job starts from a raw table.
    """
    prepare(spark)
    schema = schema or RAW_TABLES[name]
    path = table_path(folder, name)
    as_csv = path.removesuffix("parquet") + "csv"
    if not exists(spark, path) and exists(spark, as_csv):
        return read_csv(spark, as_csv, schema)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def with_nan_as_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the given (default: all double) columns."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    cols = doubles if cols is None else [c for c in cols if c in doubles]
    return df.withColumns({c: nan_to_null(c) for c in cols}) if cols else df


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV, bound to ``schema`` by column name.

    A leading unnamed index column (pandas' ``_c0``) is dropped and a UTF-8
    byte-order mark on the first header is removed before binding.
    """
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    renamed = {c: c.lstrip(BOM) for c in raw.columns if c.startswith(BOM)}
    if renamed:
        raw = raw.withColumnsRenamed(renamed)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
