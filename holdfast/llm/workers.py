"""Lookup structures that are built once per Python worker and cached across tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

D = TypeVar("D")
T = TypeVar("T")


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[[D], T], data: D
) -> Callable[[], T]:
    """Broadcast ``data`` and return a function that tasks call to get ``factory(data)``, built once per worker.

    The caller must bound the size of ``data``. The result is cached inside the broadcast value, so a worker
    releases it as soon as it moves on to other work.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_build
