"""Helpers for reshaping, repartitioning and caching DataFrames."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def flatten(rows: DataFrame) -> DataFrame:
    """Expand top-level structs into columns. A null struct produces null values.

    Nested column pruning still applies, so Spark reads only the fields a query uses.
    """
    select_exprs, name_counts = [], Counter()
    for field in rows.schema:
        is_struct = isinstance(field.dataType, StructType)
        select_exprs.append(f"`{field.name}`.*" if is_struct else f"`{field.name}`")
        name_counts.update(field.dataType.names if is_struct else [field.name])
    duplicates = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicates:
        raise ValueError(f"flattening would repeat these column names: {duplicates}")
    return rows.selectExpr(*select_exprs)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` for use in a ``select`` so that it is evaluated once per row.

    Spark inlines an expression into every filter that references it, which would parse a document
    several times. Wrapping it in a generator acts as an optimization barrier.
    """
    return F.explode_outer(F.array(expr))


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that would leave cores idle during expensive per-row work.

    Spark creates enough splits for any input larger than a few megabytes per core, regardless of
    file count. Those scans are returned unchanged, so only very small inputs are shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, key)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
