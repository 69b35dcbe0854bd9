"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives the
planner accurate size statistics. Each application uses its own folder, which is deleted on exit.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundsift.session import is_local
from fundsift.sources.files import resolve_hadoop_path

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fundsift-"))
    return context.getCheckpointDir()


@cache
def _get_application_folder(context: SparkContext, checkpoint_folder: str) -> str:
    folder = f"{checkpoint_folder.rstrip('/')}/fundsift-{uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(context, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, valid until the active scope or application ends."""
    folder = _scope.get() or _get_application_folder(
        spark.sparkContext, _get_checkpoint_folder(spark)
    )
    return f"{folder}/{prefix}-{uuid4().hex}"


def _delete_scratch_path(spark: SparkSession, scratch_path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_path)
    file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block."""
    folder = new_scratch_path(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        _delete_scratch_path(spark, folder)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to avoid recomputation downstream."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "table"))


def _write_and_count(rows: DataFrame, path: str) -> tuple[DataFrame, int]:
    observation = Observation()
    stored_df = _write_and_read(
        rows.observe(observation, F.count("*").alias("rows")), path
    )
    return stored_df, observation.get["rows"]


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count without running an extra job."""
    return _write_and_count(rows, new_scratch_path(rows.sparkSession, "table"))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve row order and support arbitrary column names."""
    spark = rows.sparkSession
    folder = _get_checkpoint_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


class IterationState:
    """The state table of an iterative job. Only the latest state is kept in storage."""

    def __init__(self) -> None:
        self._latest: str | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        """Materialize the next state and delete the previous one, which must not be read again."""
        spark = state.sparkSession
        path = new_scratch_path(spark, "state")
        stored_df = _write_and_read(state, path)
        if self._latest:
            _delete_scratch_path(spark, self._latest)
        self._latest = path
        return stored_df


class AppendOnlyTable:
    """A table that an iterative job appends to without rewriting existing rows."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "ledger")
        self._schema = None
        self.row_count = 0

    def append(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Append ``rows`` and return the newly stored rows and their count."""
        stored_df, count = _write_and_count(rows, f"{self._folder}/{uuid4().hex}")
        self._schema, self.row_count = rows.schema, self.row_count + count
        return stored_df, count

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self._spark.read.schema(self._schema).parquet(
            self._folder, recursiveFileLookup=True
        )
