"""Top-k selection, row numbering and deduplication. Deterministic results require a total order."""

from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.sources.scratch import materialize

Order = Sequence[Column | str]

# Number of low bits that monotonically_increasing_id() uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows with a 1-based ``row_no``. Each task keeps only ``k`` rows."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("row_no"), "*"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``row_no``.

    Spark applies the limit before and after the shuffle, so each task shuffles at most ``k`` rows
    of a skewed group. This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("row_no", row_no).filter(F.col("row_no") <= k)


def number_rows(df: DataFrame, order: Order) -> DataFrame:
    """Add a global 1-based ``row_no`` (long) without moving all rows to a single partition.

    Rows are sorted in parallel and numbered within each partition. Only the partition sizes are
    collected to the driver, to compute each partition's starting offset.
    """
    indexed = materialize(
        df.orderBy(*order).withColumns(
            {
                "_part": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id().bitwiseAND(
                    (1 << _ROW_OFFSET_BITS) - 1
                ),
            }
        )
    )
    sizes = dict(indexed.groupBy("_part").count().collect())
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=1,
    )
    row_no = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_part] + _place"
    )
    return indexed.select(row_no.alias("row_no"), *df.columns)


def build_range_filters(df: DataFrame, column: str, num_ranges: int) -> list[Column]:
    """Build filters that split an integer column into up to ``num_ranges`` ascending ranges.

    The ranges have similar row counts. The filters are pushed down to the scan, so applying each
    in turn rereads little data. Returns an empty list for empty input.
    """
    quantiles = F.percentile_approx(column, [i / num_ranges for i in range(num_ranges)])
    min_value, max_value, starts = df.agg(
        F.min(column), F.max(column), quantiles
    ).first()
    if min_value is None:
        return []
    bounds = sorted(
        {
            min_value,
            max_value + 1,
            *(start for start in starts[1:] if min_value < start <= max_value),
        }
    )
    return [F.col(column).between(start, end - 1) for start, end in pairwise(bounds)]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order``. Uses map-side aggregation."""
    return _pick_per_key(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order``. Uses map-side aggregation."""
    return _pick_per_key(df, keys, order, F.max_by)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")
