"""Fetching weather responses and keeping one snapshot per run day.

``fetch_json`` spreads requests over tasks and calls a fetcher supplied by
the caller (an HTTP client in production, a stub in tests), so the library
holds no vendor client.  ``daily_snapshot`` stores a day's responses once
and reuses them on later calls that day, since refetching repeats requests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from trailcast.session import ship_package
from trailcast.sources.sinks import stored_once

RESPONSE_SCHEMA = ("trail string, kind string, day date, latitude double, longitude double, "
                   "payload string")


def fetch_json(requests: DataFrame, fetcher: Callable[[dict], str | None],
               partitions: int | None = None) -> DataFrame:
    """One response per request row (``trail, kind, day, latitude, longitude``).

    Requests are spread over ``partitions`` tasks; each task calls
    ``fetcher(request_dict)`` per request and returns the JSON text (or None).
    Write the result before reusing it: recomputing it would fetch again.
    """
    ship_package(requests.sparkSession)
    cols = ["trail", "kind", "day", "latitude", "longitude"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pdf[cols].copy()
            out["payload"] = [fetcher(r) for r in pdf[cols].to_dict("records")]
            yield out

    src = requests.select(*cols)
    if partitions:
        src = src.repartition(partitions)
    return src.mapInPandas(run, RESPONSE_SCHEMA)


def daily_snapshot(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The responses stored below ``path`` (one folder per run day), built and stored first if no
    finished copy is there yet."""
    return stored_once(spark, path, build)
