"""Broadcast code and lookup tables that each Python worker deserialises once and caches across tasks."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import SparkContext, cloudpickle

T = TypeVar("T")


def once_per_worker(sc: SparkContext, factory: Callable[[], T]) -> Callable[[], T]:
    """Broadcast ``factory`` and return a function that tasks call to get its result. The caller must bound its size.

    The result is cached in the broadcast value, so a worker releases it once it runs a task that does not use it.
    """
    broadcast = sc.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def freeze_worker_gc() -> None:
    """Exclude a worker's loaded modules from the garbage collection that runs after each task.

    Otherwise, that collection takes longer than a short task itself.
    """
    gc.unfreeze()
    gc.collect()
    gc.freeze()
