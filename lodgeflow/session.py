"""SparkSession creation, recommended configuration and concurrent step execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Streaming state has one entry per listing or review, which is too large to keep on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Applied unless overridden by the cluster or the caller.
RUNTIME_DEFAULTS = {"spark.sql.session.timeZone": "UTC", **ROCKSDB_STATE_SETTINGS}

# Local mode: disable the Spark UI and fixed overheads that only pay off on a shared cluster.
LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def get_session() -> SparkSession:
    """Get or create a session. The cluster configures master, memory and shuffle partitions."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        builder = SparkSession.builder.appName("lodgeflow").config(
            "spark.ui.enabled", "false"
        )
        spark = builder.getOrCreate()
        conf = spark.sparkContext.getConf()
        defaults = dict(RUNTIME_DEFAULTS)
        if spark.sparkContext.master.startswith("local"):
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        for key, value in defaults.items():
            spark.conf.set(key, conf.get(key, value))
    return spark


def local_session(
    cores: str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    conf = {**LOCAL_SETTINGS, "spark.sql.shuffle.partitions": "8", **(settings or {})}
    return SparkSession.builder.master(f"local[{cores}]").config(map=conf).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently to make use of idle cores.

    Waits for all steps, then returns their results in argument order or raises the first
    exception in that order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
