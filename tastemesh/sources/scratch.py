"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Results that are read more than once or feed the next iteration of a loop are written as Parquet
under ``spark.checkpoint.dir``. They then survive executor loss, and the optimizer has accurate
size statistics when choosing between a broadcast and a shuffle.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tastemesh.session import is_local
from tastemesh.sources.folders import ScratchFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_roots: dict[str, str] = {}
_roots_lock = threading.Lock()
_scoped_root: ContextVar[str | None] = ContextVar("scoped_root", default=None)


def resolve_shared_folder(configured_dir: str | None, master: str) -> str:
    """Return a folder accessible to all executors. Only local sessions fall back to the system temp folder."""
    if configured_dir:
        return configured_dir
    if not is_local(master):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def _root(spark: SparkSession) -> str:
    if scoped_dir := _scoped_root.get():
        return scoped_dir
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    parent = resolve_shared_folder(configured_dir, spark.sparkContext.master)
    with _roots_lock:
        if parent not in _roots:
            _roots[parent] = ScratchFolder(spark, parent, "tastemesh").path
        return _roots[parent]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, cleaned up when the enclosing scratch scope or the application ends."""
    return f"{_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def _use_scratch_root(folder: ScratchFolder) -> Iterator[None]:
    token = _scoped_root.set(folder.path)
    try:
        yield
    finally:
        _scoped_root.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that long-running jobs do not leak storage."""
    folder = ScratchFolder(spark, _root(spark), "scope")
    try:
        with _use_scratch_root(folder):
            yield
    finally:
        folder.discard()


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to scratch storage and read it back, using ``spark`` if given or else its own session."""
    spark = spark or frame.sparkSession
    path = new_scratch_path(spark, "step")
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def materialize_measured(
    frame: DataFrame, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and return it with the aggregate metrics observed in the same pass."""
    observation = Observation()
    observed = frame.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
    )
    return materialize(observed), observation.get


class IterationState:
    """Materialized state of an iterative algorithm. Storing a new state deletes the previous one."""

    def __init__(self, spark: SparkSession):
        self._spark, self._parent = spark, _root(spark)
        self._held: ScratchFolder | None = None

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize the next state."""
        with self._replacing():
            return materialize(frame)

    def store_measured(
        self, frame: DataFrame, **measures: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize the next state and return it with its observed metrics."""
        with self._replacing():
            return materialize_measured(frame, **measures)

    @contextmanager
    def _replacing(self) -> Iterator[None]:
        folder = ScratchFolder(self._spark, self._parent, "pass")
        with _use_scratch_root(folder):
            yield
        if self._held:
            self._held.discard()
        self._held = folder


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    state = IterationState(spark)
    with scratch_scope(spark):
        return state.store(compute())
