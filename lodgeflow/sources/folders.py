"""Hadoop FileSystem operations that Spark's DataFrame API does not provide."""

import os
import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, accessed with session credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified, escaped URI, in the format used by ``DataFrame.inputFiles``."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of directory entries that match the regex ``pattern``."""
        if not self._fs.exists(self._path):
            return []
        return self._matches(self._fs.listStatus(self._path), pattern)

    def find(self, glob: str, pattern: str) -> list[str]:
        """Expand a relative glob and return the sorted path suffixes that match a regex."""
        return self._matches(self._fs.globStatus(self._child(glob)), pattern)

    def read(self, name: str) -> bytes:
        """Read a small file from the directory."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
        finally:
            stream.close()

    def write(self, name: str, content: bytes, overwrite: bool = False) -> None:
        """Write a small file to the directory."""
        stream = self._fs.create(self._child(name), overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a small file atomically. All concurrent writers but one get FileExistsError."""
        temp_name = f".{name}-{uuid.uuid4().hex}"
        self.write(temp_name, content)
        try:
            if self._fs.getUri().getScheme() == "file":
                # Use a hard link because a local rename would overwrite another writer's file.
                local_dir = self._fs.makeQualified(self._path).toUri().getPath()
                os.link(f"{local_dir}/{temp_name}", f"{local_dir}/{name}")
            elif not self._fs.rename(self._child(temp_name), self._child(name)):
                raise FileExistsError(f"{self.uri}/{name}")
        finally:
            self._fs.delete(self._child(temp_name), False)

    def create_for_this_run(self) -> None:
        """Create the directory, which must not exist, and delete it on application exit."""
        if self._fs.exists(self._path):
            raise FileExistsError(self.uri)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def _matches(self, statuses, pattern: str) -> list[str]:
        # Convert the listing to a string in the JVM to avoid one Py4J call per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(re.findall(rf"/({pattern})[,}}]", listing))
