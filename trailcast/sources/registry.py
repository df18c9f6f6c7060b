"""The models in use, named by a pointer that is replaced in one step.

Models are published as a new table, then a new pointer names it.  Readers take the newest
finished pointer, so they see the old models or the new ones, never a mixture, and a run that
stops half-way changes nothing.  Nothing else moves the pointer: new training rows alone
never change the models in use.  Older pointers stay, as the record of what was used when.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.session import new_run_name
from trailcast.sources.sinks import children, write_table


class ModelRegistry:
    """Models and pointers below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def publish(self, models: DataFrame, reason: str) -> DataFrame:
        """Store ``models`` and use them from now on; return them read back."""
        return self.use(write_table(models, f"{self.root}/models/{new_run_name()}"), reason)

    def use(self, path: str, reason: str) -> DataFrame:
        """Use the models stored at ``path`` from now on, for instance earlier ones again."""
        pointer = self.spark.range(1).select(F.lit(path).alias("path"), F.lit(reason).alias("reason"),
                                             F.current_timestamp().alias("since"))
        write_table(pointer, f"{self.root}/pointers/{new_run_name()}")
        return self.spark.read.parquet(path)

    def current(self) -> DataFrame | None:
        """The models in use, None before the first were published."""
        pointers = children(self.spark, f"{self.root}/pointers", having="_SUCCESS")
        return self.spark.read.parquet(self.spark.read.parquet(pointers[-1]).first()["path"]) if pointers else None

    def record(self) -> DataFrame:
        """``path``, ``reason`` and ``since`` of everything that was ever in use."""
        pointers = children(self.spark, f"{self.root}/pointers", having="_SUCCESS")
        empty = self.spark.createDataFrame([], "path string, reason string, since timestamp")
        return self.spark.read.parquet(*pointers) if pointers else empty
