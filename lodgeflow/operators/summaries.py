"""Grouped counts, means, percentages and exact ranks, all using map-side aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.amounts import percent, rounded_mean
from lodgeflow.operators.windows import GroupWindows, least, total
from lodgeflow.sources.scratch import materialize


def grouped_count(df: DataFrame, keys: Sequence[str], min_count: int = 1) -> DataFrame:
    """Return the ``listing_count`` of each group with at least ``min_count`` rows."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("listing_count"))
    return counts.filter(F.col("listing_count") >= min_count)


def grouped_mean(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    min_count: int = 1,
) -> DataFrame:
    """Return the ``listing_count`` and exact rounded mean of each group, ignoring null values."""
    return (
        df.groupBy(*keys)
        .agg(
            F.count(value_col).alias("listing_count"),
            rounded_mean(value_col).alias(output_col),
        )
        .filter(F.col("listing_count") >= max(min_count, 1))
    )


def share_of_total(groups: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add each group's percentage of the sum of ``count_col`` over all groups.

    The sum is a scalar subquery because a window would move every group to a single partition.
    """
    grand_total = groups.agg(F.sum(count_col)).scalar()
    return groups.withColumn("_whole", grand_total).select(
        *groups.columns, percent(count_col, "_whole").alias(output_col)
    )


def conditional_counts(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Compute a ``listing_count`` per named condition in one pass; ``row_no`` keeps their order."""
    counts = [
        F.struct(
            F.lit(row_no).alias("row_no"),
            F.lit(category).alias("category"),
            F.count_if(condition).alias("listing_count"),
        )
        for row_no, (category, condition) in enumerate(conditions.items(), start=1)
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Return one row of rank statistics for each distinct value in each group.

    ``below`` counts rows with a smaller value, ``equal`` counts rows with this value, and ``size``
    is the group's row count. Equal values are aggregated before sorting. Each keyword argument
    adds a column with that exact percentile of the group.
    """
    counts = materialize(df.groupBy(*keys, value_col).agg(F.count("*").alias("equal")))
    windows = GroupWindows(counts, keys, [value_col])
    ranks = windows.add(
        counts, below=total("equal").before(), size=total("equal").overall()
    )
    percentile_aggs = {
        name: least(at_percentile(value_col, p)).overall()
        for name, p in percentiles.items()
    }
    return windows.add(ranks, **percentile_aggs) if percentile_aggs else ranks


def at_percentile(value_col: str, percentile: int) -> Column:
    """Return the value from rank ``ceil(percentile * size / 100)`` onwards, otherwise null.

    Applies to the output of :func:`value_ranks`. Its minimum over a group is the exact percentile.
    """
    return F.expr(
        f"IF(100 * (below + equal) >= {percentile} * size, {value_col}, NULL)"
    )
