"""Helpers for creating and configuring a Spark session and running concurrent actions."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_THREADS = 8

# By default, Spark does not split a skewed join partition if that would require an extra shuffle.
SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    **SKEW_JOIN_CONF,
    # At the default 4 MB open cost, many small partitions cause a table's large files to be packed into one task.
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`.

    The library's defaults affect only performance, not results. Both `settings` and the cluster
    configuration take precedence over them. Outside `spark-submit`, the Spark UI is disabled
    unless `settings` enables it.
    """
    defaults = (
        {} if "PYSPARK_GATEWAY_PORT" in os.environ else {"spark.ui.enabled": "false"}
    )
    builder = SparkSession.builder.appName("deedhouse").config(
        map={**defaults, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_conf(spark, _DEFAULT_CONF)
    if is_local_mode(spark):
        # In local mode, the default of 200 shuffle partitions is mostly overhead.
        apply_default_conf(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_default_conf(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the `settings` that are not already set, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session without overriding values that are already set."""
    applied_keys = apply_default_conf(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on each item in a thread pool, since one small action at a time would underuse the cluster."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
