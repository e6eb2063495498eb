"""Manage directories and small metadata files through the Hadoop FileSystem API."""

from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._to_path(path).getFileSystem(hadoop_conf)
        self.path: str = self._files.makeQualified(self._to_path(path)).toString()

    def child(self, name: str) -> "Folder":
        """Return the subdirectory `name`."""
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def make(self) -> "Folder":
        """Create the directory if it doesn't exist."""
        self._files.mkdirs(self._to_path(self.path))
        return self

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by this run."""
        self._files.delete(self._to_path(self.path), True)

    def size(self) -> int:
        """Return the number of entries."""
        return len(self._entries())

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding dotfiles."""
        names = (entry.getPath().getName() for entry in self._entries())
        return sorted(name for name in names if not name.startswith("."))

    def read_text(self, name: str) -> str:
        """Return the contents of the file `name`."""
        stream = self._files.open(self._to_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create or overwrite the file `name`."""
        temp_path = self._to_path(self.path, f".{uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._to_path(self.path, name)
        if not self._files.rename(temp_path, target_path):
            # Most file systems only support renaming over an existing file through FileContext.
            hadoop_fs = self._gateway.jvm.org.apache.hadoop.fs
            options = self._gateway.new_array(hadoop_fs.Options.Rename, 1)
            options[0] = hadoop_fs.Options.Rename.OVERWRITE
            file_context = hadoop_fs.FileContext.getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            file_context.rename(temp_path, target_path, options)

    def _entries(self) -> list:
        path = self._to_path(self.path)
        return self._files.listStatus(path) if self._files.exists(path) else []
