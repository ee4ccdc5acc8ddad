"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Makes Spark delete a query's shuffle files when it finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SESSION_CONF_LOCK = threading.RLock()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently, so a small report does not leave the cluster idle, and return their results.

    Actions inherit the caller's job group and tags. All of them finish before the first failure is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def borrowed_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys unset in the session, so that a plan can capture them.

    A lock prevents one thread from mistaking another's temporary values for the session's own configuration.
    """
    with _SESSION_CONF_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Return a DataFrame for use in a single action, whose shuffle files are deleted when that action finishes."""
    with borrowed_settings(rows.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}):
        return rows.select("*")
