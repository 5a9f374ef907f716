"""Data skew detection: find hot keys that have too many rows for one task.

Detection uses a small sample, which affects only how work is partitioned, never the results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config for the minimum row count at which a key is worth splitting.
MIN_ROWS_SETTING = "spark.lodgeflow.hotKeyRows"
DEFAULT_MIN_ROWS = 20_000

SAMPLES_PER_PIECE = 40
SEED = 17


@dataclass(frozen=True)
class HotKeys:
    """Hot keys and their split counts, targeting about ``piece_rows`` rows per split.

    Keys are identified by hash. A collision only causes a key to be split unnecessarily.
    """

    columns: tuple[str, ...]
    pieces: dict[int, int]
    piece_rows: float

    @classmethod
    def find(cls, df: DataFrame, columns: Sequence[str]) -> "HotKeys":
        """Detect keys that would fill more than half of an average shuffle partition.

        The number of hot keys is at most twice the partition count, whatever the size of ``df``.
        """
        spark = df.sparkSession
        min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        max_hot_keys = 2 * max(num_partitions, spark.sparkContext.defaultParallelism)
        fraction = min(1.0, SAMPLES_PER_PIECE / min_rows)
        top_key_counts = (
            df.select(F.xxhash64(*columns).alias("key"))
            .sample(fraction, SEED)
            .rollup("key")
            .count()
            .filter(F.col("count") > fraction * min_rows)
            .orderBy(F.desc("count"), "key")
            .take(max_hot_keys + 1)
        )
        estimates = {
            key: sample_count / fraction for key, sample_count in top_key_counts
        }
        split_size = max(min_rows, estimates.pop(None, 0) / max_hot_keys)
        split_counts = {
            key: math.ceil(n / split_size)
            for key, n in estimates.items()
            if n > split_size
        }
        return cls(tuple(columns), split_counts, split_size)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def on(self, *columns: str) -> "HotKeys":
        """Return a copy that applies the same hot keys to different columns."""
        return replace(self, columns=columns)

    @property
    def key(self) -> Column:
        """The hash of a row's key."""
        return F.xxhash64(*self.columns)

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is hot."""
        return self.key.isin(list(self.pieces))

    @property
    def piece_count(self) -> Column:
        """The number of splits for a row's key, or 1 if the key is not hot."""
        entries = ", ".join(
            f"{key}L, {num_splits}" for key, num_splits in self.pieces.items()
        )
        return F.when(self.is_hot, F.expr(f"map({entries})")[self.key]).otherwise(1)
