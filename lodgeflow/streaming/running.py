"""Base class and helpers for starting, resuming and backfilling streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lodgeflow.operators.ranking import build_range_filters
from lodgeflow.session import setting
from lodgeflow.sources.outputs import VersionedOutput
from lodgeflow.sources.scratch import new_scratch_path


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch to tables under ``target``.

    The checkpoint is stored in the same directory. Spark replays the last batch after a crash;
    commit versions are derived from the batch ID, which makes the replay idempotent.
    """

    output_mode = "append"

    # Default Spark settings for the query. Values already set on the session take precedence.
    defaults: Mapping[str, str] = {}

    def __init__(self, target: str, last_written: VersionedOutput):
        self.target = target
        self._last_written = last_written

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to :meth:`apply`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Write one micro-batch, committing ``last_written`` after all other outputs."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger at ``interval`` (e.g. ``5 minutes``); if unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.target}/_progress")
            .foreachBatch(self._apply_once)
            .trigger(**trigger)
        )
        spark = stream.sparkSession
        with ExitStack() as stack:
            for key, value in self.defaults.items():
                stack.enter_context(setting(spark, key, spark.conf.get(key, value)))
            return writer.start()

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        if self._last_written.version() <= batch_id:
            self.apply(batch, batch_id + 1)
        else:
            # Spark commits a batch's state only after the batch is fully consumed.
            batch.write.format("noop").mode("append").save()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path``, reading at most ``max_bytes`` per micro-batch."""
    options = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def backfill(
    job: StreamJob, feed: DataFrame, order_col: str, num_ranges: int = 3
) -> DataFrame:
    """Replay a stored feed through ``job`` in ``order_col`` order and return the result.

    The feed is written in ``num_ranges`` ranges of that numeric column. The query stops after
    each range and resumes from its checkpoint for the next.
    """
    spark = feed.sparkSession
    landing_dir = new_scratch_path(spark, "landing")
    for range_filter in build_range_filters(feed, order_col, num_ranges) or [
        F.lit(True)
    ]:
        feed.filter(range_filter).write.mode("append").parquet(landing_dir)
        job.start(
            read_parquet_stream(spark, landing_dir, feed.schema)
        ).awaitTermination()
    return job.result()
