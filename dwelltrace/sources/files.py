"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedPath:
    """A path on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def move_to(self, target: SharedPath) -> None:
        """Rename this file to `target`."""
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def set_modified(self, mtime_ms: int) -> None:
        """Set the modification time, if the file system supports it."""
        self._system.setTimes(self._path, mtime_ms, -1)

    def write_text(self, text: str) -> None:
        """Write a small file atomically, by renaming a temporary file."""
        temp_file = SharedPath(self._spark, f"{self}.draft")
        stream = self._system.create(temp_file._path)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def new_work_folder(self, name: str) -> WorkFolder:
        """Create a subdirectory that this run owns and can therefore safely delete."""
        folder = WorkFolder(self._spark, f"{self}/{name}")
        if folder.exists():
            raise FileExistsError(str(folder))
        folder.make_folder()
        return folder


class WorkFolder(SharedPath):
    """A directory created by `SharedPath.new_work_folder`. No other path is ever deleted."""

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._path)
