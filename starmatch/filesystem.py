"""File system utilities for HDFS, object store and local paths.

All operations use the Hadoop FileSystem API, so they use the same credentials and see the same files as Spark's readers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory path. ``path / "name"`` returns a child path, and ``str(path)`` the path string."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists or, for a glob pattern, whether it has any matches."""
        return bool(self._files.globStatus(self._path))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        statuses = (
            self._files.listStatus(self._path)
            if self._files.exists(self._path)
            else None
        )
        if not statuses:
            return []
        # Fetch all paths as a single "{a,b}" string, since one JVM call per entry is slow for large directories.
        apache = self.spark._jvm.org.apache
        listing = apache.commons.lang3.ArrayUtils.toString(
            apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        parent_prefix = f"{statuses[0].getPath().getParent().toString()}/"
        return sorted(
            listing[1:-1].removeprefix(parent_prefix).split(f",{parent_prefix}")
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def create(self, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: StoragePath) -> None:
        """Rename the file to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot rename {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class OwnedFolder(StoragePath):
    """A directory created by the current run, and therefore the only kind of path the run may delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._files.exists(self._path):
            raise FileExistsError(path)
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_entry(self, name: str) -> None:
        self._files.delete((self / name)._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)
