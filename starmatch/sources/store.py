"""Versioned outputs that are replaced or updated atomically, without deleting any files.

Each write goes to a new subfolder and is committed by creating an empty marker of the same name in ``_commits``.
An interrupted job leaves no marker, so readers never see a partial write. The protocol does not rely on atomic
renames, so it also works on object stores. Each output supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmatch.filesystem import StoragePath
from starmatch.plans.staging import literal_table

# A FOLDED version is a minor compaction: it supersedes all deltas (appends or merges) since the last full snapshot.
FULL = "full"
APPEND = "append"
MERGE = "merge"
FOLDED = "folded"
# Compact a table when its live version count exceeds this limit. Merges are more expensive to read than appends.
COMPACT_AFTER = {APPEND: 1_024, MERGE: 16}
# Rewrite the whole table once deltas reach this fraction of its size in bytes. Below that, compact only the deltas.
REWRITE_THRESHOLD_RATIO = 0.25


@dataclass(frozen=True)
class Version:
    """A committed write named ``<number>-<kind>-<batch>-<random>``. Non-streaming writes omit the batch id."""

    name: str

    @property
    def number(self) -> int:
        return int(self.name.split("-")[0])

    @property
    def kind(self) -> str:
        return self.name.split("-")[1]

    @property
    def batch(self) -> int | None:
        parts = self.name.split("-")
        return int(parts[2]) if len(parts) == 4 else None


class VersionedFolder:
    """Manages the committed versions of one output, independent of file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._commits = StoragePath(spark, f"{self.path}/_commits")

    def versions(self) -> list[Version]:
        return [Version(name) for name in self._commits.names()]

    def exists(self) -> bool:
        return bool(self.versions())

    def live_versions(self, before_batch: int | None = None) -> list[Version]:
        """Return the latest full snapshot and its deltas, optionally as of just before ``before_batch``."""
        versions = self.versions()
        if before_batch is not None:
            versions = [
                version
                for version in versions
                if version.batch is None or version.batch < before_batch
            ]
        live = []
        for version in versions:
            if version.kind in (FULL, FOLDED):
                live = [
                    previous
                    for previous in live
                    if previous.kind == FULL != version.kind
                ]
            live.append(version)
        return live

    def folder_of(self, version: Version) -> str:
        return f"{self.path}/{version.name}"

    def current(self) -> str:
        """Return the folder of the latest version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        return self.folder_of(versions[-1])

    def superseded(self) -> list[str]:
        """Return the folders that new readers no longer need, which a retention policy can expire."""
        live = self.live_versions()
        return [
            self.folder_of(version)
            for version in self.versions()
            if version not in live
        ]

    def commit(
        self,
        write_fn: Callable[[str, int], None],
        kind: str = FULL,
        batch: int | None = None,
    ) -> str:
        """Call ``write_fn(folder, version_number)``, then commit that folder as the latest version and return it."""
        version_number = (
            max((version.number for version in self.versions()), default=0) + 1
        )
        parts = (f"{version_number:010d}", kind, batch, uuid.uuid4().hex[:8])
        version = Version("-".join(str(part) for part in parts if part is not None))
        write_fn(self.folder_of(version), version_number)
        (self._commits / version.name).create()
        return self.folder_of(version)


class StoredTable:
    """A versioned Parquet table that supports overwrite, append and, if ``keys`` are set, merge.

    Appends and merges write only deltas. Writes tagged with a streaming ``batch`` id are idempotent across
    replays. If a ``schema`` is provided, a table that has never been written reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: str | None = None,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.folder = VersionedFolder(spark, path)
        self._schema = StructType.fromDDL(schema) if schema else None

    def exists(self) -> bool:
        return self.folder.exists()

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the current rows, or the rows prior to ``before_batch`` so that a replayed batch sees the same state."""
        versions = self.folder.live_versions(before_batch)
        schema = self._read_schema()
        merge_versions = [
            version for version in versions if self.keys and version.kind != FULL
        ]
        base_df = self._scan(
            [version for version in versions if version not in merge_versions], schema
        )
        if not merge_versions:
            return base_df
        latest_changes = self._changes(merge_versions)
        unchanged_df = base_df.join(latest_changes, self.keys, "left_anti").select(
            *schema.names
        )
        return unchanged_df.union(
            latest_changes.filter("NOT _deleted").select(*schema.names)
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored copy."""
        self._schema = df.schema.toNullable()
        self.folder.commit(lambda path, _: df.write.parquet(path))
        return self.read()

    def read_or_create(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first creating it from ``build_fn()`` if it does not exist."""
        return self.read() if self.exists() else self.replace(build_fn())

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows to a table without keys."""
        if self.keys:
            raise ValueError("A table with keys takes new rows through merge")
        aligned_df = df.to(self._schema) if self._schema else df
        self._update(lambda path, _: aligned_df.write.parquet(path), APPEND, batch)

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        batch: int | None = None,
    ) -> None:
        """Insert or update ``upserts`` and delete the keys in ``deletes``. Keys must be unique across both inputs."""
        if not self.keys:
            raise ValueError("Only a table with keys can be merged into")
        changes = upserts.to(self._read_schema()).withColumn("_deleted", F.lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)

        def write_changes(path: str, version_number: int) -> None:
            changes.withColumn(
                "_version", F.lit(version_number).cast("long")
            ).write.parquet(path)

        self._update(write_changes, MERGE, batch)

    def _update(
        self, write_fn: Callable[[str, int], None], kind: str, batch: int | None
    ) -> None:
        if batch is not None and any(
            version.batch == batch for version in self.folder.versions()
        ):
            return
        self.folder.commit(write_fn, kind, batch)
        if len(live := self.folder.live_versions()) > COMPACT_AFTER[kind]:
            delta_versions = [version for version in live if version.kind != FULL]
            if self._bytes(delta_versions) >= REWRITE_THRESHOLD_RATIO * self._bytes(
                live
            ):
                self.folder.commit(
                    lambda path, _: self.read().write.parquet(path), FULL, batch
                )
            else:
                self.folder.commit(
                    lambda path, _: self._changes(delta_versions).write.parquet(path),
                    FOLDED,
                    batch,
                )

    def _changes(self, versions: Sequence[Version]) -> DataFrame:
        """Read the given deltas, returning all rows for appends or the latest row per key for merges."""
        if not self.keys:
            return self._scan(versions, self._read_schema())
        schema = (
            StructType(list(self._read_schema()))
            .add("_deleted", "boolean")
            .add("_version", "long")
        )
        agg_exprs = (
            F.max_by(name, "_version").alias(name)
            for name in schema.names
            if name not in self.keys
        )
        changes = self._scan(versions, schema)
        return (
            changes.groupBy(*self.keys).agg(*agg_exprs).select(*schema.names)
            if len(versions) > 1
            else changes
        )

    def _bytes(self, versions: Sequence[Version]) -> int:
        return sum(
            StoragePath(self.spark, self.folder.folder_of(version)).size()
            for version in versions
        )

    def _read_schema(self) -> StructType:
        if self._schema is None:
            self._schema = (
                self.spark.read.parquet(self.folder.current())
                .drop("_deleted", "_version")
                .schema
            )
        return self._schema

    def _scan(self, versions: Sequence[Version], schema: StructType) -> DataFrame:
        if not versions:
            return literal_table(self.spark, [], schema.toDDL())
        return self.spark.read.schema(schema).parquet(
            *(self.folder.folder_of(version) for version in versions)
        )
