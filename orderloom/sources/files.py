"""Helpers for folders and small metadata files on any file system that Spark supports."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed via the Hadoop FileSystem API on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(self.path, name)

    def full_path(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._fs.exists(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self.exists():
            return []
        entries = self._fs.listStatus(self._hadoop_path(self.path))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read the full contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a hidden temporary file and renaming it."""
        temp_path = self._child(f"_{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} exists already")

    def publish_folder(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Create a subfolder atomically if it doesn't exist, and return its path.

        ``write_fn`` writes to a hidden temporary folder, which is then renamed. An interrupted
        write leaves nothing at the target path.
        """
        if not self.has(name):
            temp_name = f"_{name}.{uuid.uuid4().hex}"
            write_fn(f"{self.path}/{temp_name}")
            if self.has(name) or not self._fs.rename(
                self._child(temp_name), self._child(name)
            ):
                raise FileExistsError(f"{self.path}/{name} exists already")
        return f"{self.path}/{name}"


class SubfolderManager(HadoopFolder):
    """A folder that allocates unique subfolders and only deletes those it allocated."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._made: set[str] = set()

    def new_name(self) -> str:
        """Allocate a subfolder name that is unique across runs."""
        self._made.add(name := uuid.uuid4().hex)
        return name

    def remove_own(self, keep: set[str]) -> None:
        """Delete the subfolders allocated by this instance, except those in ``keep``."""
        for name in self._made - keep:
            self._fs.delete(self._child(name), True)
        self._made &= keep
