"""Scratch space on shared storage, where intermediate results survive executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.errors import LodgeflowError
from lodgeflow.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    Local mode falls back to a temporary directory. On a cluster the setting is required, because
    a temporary directory would resolve to a different disk on each executor.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise LodgeflowError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lodgeflow-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path whose contents are deleted on application exit."""
    return f"{_get_app_scratch_dir(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage like a checkpoint. Using Parquet also enables column pruning
    downstream and gives Spark an accurate size when it chooses a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _get_app_scratch_dir(spark: SparkSession, parent: str) -> str:
    path = f"{parent.rstrip('/')}/lodgeflow-{spark.sparkContext.applicationId}-{uuid.uuid4().hex}"
    Folder(spark, path).create_for_this_run()
    return path
