"""Materialize intermediate results as Parquet in the cluster's shared checkpoint folder.

A staged table is computed once, survives executor loss, truncates the lineage of iterative jobs and gives Spark an
accurate size, so it is only broadcast if it really is small. Each application uses its own subfolder, which is deleted
when the application exits. Scratch scopes, iteration stagers and self-contained steps delete their files earlier.
The shuffle files behind a staged table are never read again, so Spark is configured to remove them after the write.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial, wraps
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmatch.filesystem import OwnedFolder

# Staged tables are only read after their write returns, so no _SUCCESS marker is needed.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = threading.Lock()
_application_folders: dict[tuple[str, str], OwnedFolder] = {}
_application_folders_lock = threading.Lock()
_scope_folder: ContextVar[OwnedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to the temp folder."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str, lasting: bool = False) -> str:
    """Return a unique path that is cleaned up with the current scratch scope or, if ``lasting``, on application exit."""
    scope = None if lasting else _scope_folder.get()
    return f"{scope or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """On exit, delete all data staged in this scope, except what the DataFrames added to the yielded list read."""
    folder = OwnedFolder(spark, new_scratch_path(spark, "scope"))
    results = []
    token = _scope_folder.set(folder)
    try:
        yield results
    finally:
        _scope_folder.reset(token)
        referenced_dirs = {
            name
            for df in results
            for file in df.inputFiles()
            for name in file.split("/")[:-1]
        }
        entries = set(folder.names() if referenced_dirs else ())
        if entries & referenced_dirs:
            for name in entries - referenced_dirs:
                folder.remove_entry(name)
        else:
            folder.remove()


def stage(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and return a scan of the files, using the ``reader`` session if given."""
    return _write(rows, new_scratch_path(rows.sparkSession, "stage"), reader)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate tables it staged."""
    path = new_scratch_path(spark, "stage")
    with scratch_scope(spark):
        return _write(compute(), path)


def self_contained(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to stage its result and delete its other scratch data."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        return stage_result(rows.sparkSession, lambda: step(rows, *args, **kwargs))

    return wrapper


def releasing(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job that takes a session so that, on return, it deletes the staged data its result does not read."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with scratch_scope(spark) as results:
            results.append(job(spark, *args, **kwargs))
        return results[0]

    return wrapper


def deferred[T](step: Callable[[], T]) -> Callable[[], T]:
    """Return a lazy, memoized ``step``. Anything it stages belongs to the scope active when it was deferred."""
    return cache(partial(copy_context().run, step))


class IterationStager:
    """Stages each iteration's state and deletes the previous one. Bound to the scope in which it is first used."""

    def __init__(self) -> None:
        self._folder: OwnedFolder | None = None
        self._count = 0

    def stage(self, rows: DataFrame) -> DataFrame:
        self._folder = self._folder or OwnedFolder(
            rows.sparkSession, new_scratch_path(rows.sparkSession, "relay")
        )
        staged_df = _write(rows, f"{self._folder}/{self._count + 1}")
        self._folder.remove_entry(str(self._count))
        self._count += 1
        return staged_df


def stage_all(*tables: DataFrame) -> list[DataFrame]:
    """Stage independent tables concurrently."""
    return concurrently(
        tables[0].sparkSession, *(lambda rows=rows: stage(rows) for rows in tables)
    )


def concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads, so each can use the cores the others leave idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a local relation from a few Python rows, which Spark can read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def _write(rows: DataFrame, path: str, reader: SparkSession | None = None) -> DataFrame:
    with _shuffle_cleanup(rows.sparkSession):
        rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable per-query shuffle file cleanup unless the session configures it. The last active write unsets it."""
    with _active_writes_lock:
        manages_conf = (
            spark in _active_writes or spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        )
        if manages_conf:
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if manages_conf:
            with _active_writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP)


def _get_application_folder(spark: SparkSession) -> OwnedFolder:
    parent = get_shared_folder(spark).rstrip("/")
    key = (spark.sparkContext.applicationId, parent)
    with _application_folders_lock:
        if key not in _application_folders:
            _application_folders[key] = OwnedFolder(
                spark, f"{parent}/starmatch-{uuid.uuid4().hex}"
            )
            _application_folders[key].remove_on_exit()
        return _application_folders[key]
