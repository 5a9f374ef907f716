"""Distribute this library to the executors so that Python workers can import it."""

import io
import uuid
import zipfile
from collections.abc import Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import SparkSession

from lodgeflow.sources.folders import Folder
from lodgeflow.sources.scratch import new_scratch_path


def ship_library(spark: SparkSession) -> None:
    """Ship the library's modules to the executors, once per application.

    Jobs call this before running library functions in tasks, so that they also work from a
    notebook or script on a cluster where the library is not installed.
    """
    _add_package_archive(spark.sparkContext)


@cache
def _add_package_archive(context: SparkContext) -> None:
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_module_sources(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source)
    spark = SparkSession.active()
    archive_dir = new_scratch_path(spark, "code")
    name = f"{__package__}-{uuid.uuid4().hex}.zip"
    Folder(spark, archive_dir).write(name, zip_buffer.getvalue())
    context.addPyFile(f"{archive_dir}/{name}")


def _iter_module_sources(
    package: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
