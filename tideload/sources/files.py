"""Directory and small-file operations on the Spark session's Hadoop file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Names are paths relative to it.

    Deleting and overwriting are deliberately unsupported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path_class(self / name))

    def make(self) -> Folder:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path_class(self.path))
        return self

    def names(self, name: str = "") -> list[str]:
        """List the entries of a subdirectory, excluding those that Spark treats as hidden."""
        statuses = self._system.listStatus(self._path_class(self / name))
        names = (statuses[i].getPath().getName() for i in range(len(statuses)))
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def read(self, name: str) -> bytes:
        stream = self._system.open(self._path_class(self / name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> bool:
        """Write a temporary file and rename it to ``name``; return False if ``name`` exists."""
        temp_name = f"_unfinished/{uuid.uuid4().hex}"
        stream = self._system.create(self._path_class(self / temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> bool:
        """Rename a file or directory; return False if ``new_name`` already exists."""
        target = self._path_class(self / new_name)
        if self._system.exists(target):
            return False
        self._system.mkdirs(target.getParent())
        if self._system.rename(self._path_class(self / name), target):
            return True
        if self._system.exists(target):
            return False
        raise OSError(f"could not rename {self / name} to {self / new_name}")
