"""Small-file I/O on any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._file_system = self._entry("").getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def absolute_path(self) -> str:
        """Return the folder's absolute path, without scheme or host."""
        return (
            self._file_system.makeQualified(self._entry(""))
            .toUri()
            .getPath()
            .rstrip("/")
        )

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._entry(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in the folder or a subfolder, without recursing."""
        if not self.has(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._entry(subfolder))
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, without fetching the others from the JVM."""
        matches = self._file_system.globStatus(self._entry(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def create(self, subfolder: str = "") -> None:
        self._file_system.mkdirs(self._entry(subfolder))

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._file_system.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination exists."""
        if self.has(new_name):
            raise FileExistsError(self.path_of(new_name))
        if not self._file_system.rename(self._entry(name), self._entry(new_name)):
            raise OSError(
                f"could not move {self.path_of(name)} to {self.path_of(new_name)}"
            )

    def _entry(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self.path_of(name))


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted by :meth:`discard` or on application exit.

    This is the only kind of path that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/stallwatch-{label}-{uuid.uuid4().hex}"
        )
        self.create()
        self._file_system.deleteOnExit(self._entry(""))

    def discard(self) -> None:
        self._file_system.delete(self._entry(""), True)
        self._file_system.cancelDeleteOnExit(self._entry(""))
