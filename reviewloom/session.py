"""SparkSession defaults and job execution helpers."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cached_property
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of the setting's previous values, one per active ``discarding_shuffles`` block.
_previous_cleanup_settings: dict[SparkSession, list[str | None]] = {}
_cleanup_lock = Lock()


def session_builder(app_name: str = "reviewloom") -> SparkSession.Builder:
    """Return a builder tuned for these jobs. The caller configures the master and sizing."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        # Optimize skewed joins even if that requires an extra shuffle.
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Capturing the call site of every column expression slows down plan construction.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Iterative and streaming jobs rerun the same plans, so they can reuse the generated code.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
    )


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a step that is compute-heavy relative to its input size.

    Adaptive query execution coalesces small shuffle partitions unless the count is explicit.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Concurrently run independent steps that submit Spark jobs, and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        # Each step gets its own copy of the caller's job group and other local properties.
        thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, step) for step in thread_targets]
    return [future.result() for future in futures]


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each query ends instead of waiting for garbage collection.

    Blocks may overlap across threads. The last one to exit restores the session's setting.
    """
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_SETTING, None)
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            previous_value = _previous_cleanup_settings[spark].pop()
            if not _previous_cleanup_settings[spark]:
                del _previous_cleanup_settings[spark]
            if previous_value is None:
                spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
            else:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


class locked_cached_property(cached_property):
    """A thread-safe ``cached_property`` that is computed only once under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)


@contextmanager
def logged_failure(job: str) -> Iterator[None]:
    """Log any exception with the job name, then re-raise it."""
    try:
        yield
    except Exception:
        log.exception("%s failed", job)
        raise
