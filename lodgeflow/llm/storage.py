"""Filesystem helpers for direct file I/O from tasks to a shared disk, HDFS or an object store."""

import os
from urllib.parse import urlsplit

from pyarrow import fs


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and a path within it."""
    scheme = urlsplit(location).scheme
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    if not scheme:
        return fs.LocalFileSystem(), os.path.abspath(location)
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def to_absolute_location(location: str) -> str:
    """Return an absolute path or URI that does not depend on a process's working directory."""
    location = str(location).rstrip("/")
    return location if urlsplit(location).scheme else os.path.abspath(location)
