"""Spark session setup and utilities."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

# Static settings, which can only be set at session startup.
_STARTUP_SETTINGS = {
    # Recording a Python call site per column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lets micro-batches reuse generated code; otherwise each cloned session compiles its own.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}
# Defaults that the cluster or the caller can override.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streaming queries never evict keys, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Results do not depend on these settings, so any other session also works."""
    builder = SparkSession.builder.appName("selvedge").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in _DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to a small number of items in a thread pool, so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor() as pool:
        # Each thread needs its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
