"""Materialize intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewloom.session import discarding_shuffles
from reviewloom.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_folder = TemporaryFolder(
        spark, Path(tempfile.gettempdir()).as_uri(), "reviewloom"
    )
    sc.setCheckpointDir(temp_folder.location)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, valid until the enclosing scope (or else the application) exits."""
    return f"{_get_current_folder(spark).location}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Streams need this for every micro-batch."""
    with TemporaryFolder(
        spark, get_checkpoint_root(spark), "reviewloom"
    ) as folder, _use_folder(folder):
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet in the checkpoint directory and read them back.

    Unlike caching, this survives executor loss and truncates the lineage. Downstream steps also
    get column pruning and accurate size statistics for choosing a broadcast or shuffle join.
    """
    return write_and_reopen(rows, new_scratch_path(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and also return the aggregate ``metrics`` observed during the write."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_cols), label), observation.get


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return the row count, without running an extra job."""
    materialized, metrics = materialize_with_metrics(rows, label, count=F.count("*"))
    return materialized, metrics["count"]


def write_and_reopen(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory, clean up shuffle files and read the data back."""
    with discarding_shuffles(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class LoopState:
    """Materialized state of an iterative job. Only the latest iteration is kept in storage."""

    def __init__(self, label: str):
        self._label = label
        self._folder: TemporaryFolder | None = None
        self.count = 0

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state and update ``count``. The old state becomes unreadable."""
        spark = rows.sparkSession
        previous_folder = self._folder
        observation = Observation()
        self._folder = TemporaryFolder(
            spark, _get_current_folder(spark).location, self._label
        )
        observed = rows.observe(observation, F.count("*").alias("count"))
        materialized = write_and_reopen(observed, f"{self._folder.location}/rows")
        self.count = observation.get["count"]
        if previous_folder:
            previous_folder.remove()
        return materialized


class ResultCache:
    """Cache of lazily computed results whose tables outlive any scratch scope."""

    def __init__(self, spark: SparkSession):
        self._spark, self._results = spark, {}
        self._folder: TemporaryFolder | None = None

    def get(self, key: Hashable, compute: Callable):
        """Return the cached result for ``key``, calling ``compute`` on a cache miss."""
        if key not in self._results:
            root = get_checkpoint_root(self._spark)
            self._folder = self._folder or TemporaryFolder(
                self._spark, root, "reviewloom"
            )
            with _use_folder(self._folder):
                self._results[key] = compute()
        return self._results[key]

    def discard(self) -> None:
        """Clear the cache and delete its tables."""
        if self._folder:
            self._folder.remove()
        self._folder, self._results = None, {}


def get_or_compute(cache: ResultCache | None, key: Hashable, compute: Callable):
    """Return the result of ``compute``, using ``cache`` if provided."""
    return cache.get(key, compute) if cache else compute()


@contextmanager
def _use_folder(folder: TemporaryFolder) -> Iterator[None]:
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    if folder := _scoped_folder.get():
        return folder
    root = get_checkpoint_root(spark)
    run_key = (spark.sparkContext.applicationId, root)
    if run_key not in _run_folders:
        _run_folders[run_key] = TemporaryFolder(spark, root, "reviewloom")
    return _run_folders[run_key]
