"""Skew-aware window aggregates for groups that may be too large for one task.

A standard window sends an entire group to one task. Here, each hot group is range-partitioned by
its sort order into slices of similar size. Each slice is windowed independently, then combined with
the other slices' partial aggregates (one row per slice). Other groups use a standard window::

    windows = GroupWindows(reviews, ["listing_id"], ["review_id"])
    windows.add(reviews, earlier=row_count().before(), longest=greatest("length").overall())
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lodgeflow.operators.joins import null_safe_join
from lodgeflow.operators.skew import SAMPLES_PER_PIECE, SEED, HotKeys

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Fold:
    """A running aggregate with mergeable partial results, ending at the current row by default."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    empty: int | None = None
    end: int = Window.currentRow

    def before(self) -> "Fold":
        """Return the same aggregate over preceding rows only."""
        return replace(self, end=-1)

    def overall(self) -> "Fold":
        """Return the same aggregate over the entire group."""
        return replace(
            self, end=Window.unboundedFollowing, combine=lambda carry, _: carry
        )

    def over(self, keys: Sequence[str], order: Sequence[Column | str]) -> Column:
        """Return the aggregate as a standard window expression."""
        window = Window.partitionBy(*keys).orderBy(*order)
        frame = window.rowsBetween(Window.unboundedPreceding, self.end)
        result = self.aggregate(self.value).over(frame)
        return result if self.empty is None else F.coalesce(result, F.lit(self.empty))

    def carried(self, partial_col: str) -> "Fold":
        """Return the fold that computes a slice's carry-in from its group's partial aggregates."""
        cross_slice = replace(self, value=partial_col)
        return (
            cross_slice
            if self.end == Window.unboundedFollowing
            else cross_slice.before()
        )


def total(value: Column | str) -> Fold:
    """Return a running sum of ``value``, which is 0 for an empty frame."""
    return Fold(value, F.sum, operator.add, empty=0)


def row_count() -> Fold:
    """Return a running row count."""
    return total(F.lit(1))


def greatest(value: Column | str) -> Fold:
    """Return a running maximum of ``value``, ignoring nulls.

    For a struct whose leading fields are the sort columns, this is the latest value.
    """
    return Fold(value, F.max, F.greatest)


def least(value: Column | str) -> Fold:
    """Return a running minimum of ``value``, ignoring nulls."""
    return Fold(value, F.min, F.least)


class GroupWindows:
    """Skew-aware windows partitioned by ``keys`` and sorted by ascending ``order``.

    Slice boundaries are sampled from ``reference_df``. A row's slice depends only on its keys and
    sort values, so ``reference_df`` can be a cheaper upstream DataFrame, and the boundaries can be
    reused across steps. Rows that tie on ``order`` stay in the same slice, so end it with a unique
    column and drop exact duplicates first.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
    ):
        self._keys = list(keys)
        self._order = list(order)
        self.hot = HotKeys.find(reference_df, keys)
        self._slice = self._plan_slices(reference_df) if self.hot else None

    def add(self, rows: DataFrame, **folds: Fold) -> DataFrame:
        """Add a column for each fold. The rows of hot groups are read twice."""

        def build_window_columns(keys: list[str]) -> dict[str, Column]:
            return {name: fold.over(keys, self._order) for name, fold in folds.items()}

        if self._slice is None:
            return rows.withColumns(build_window_columns(self._keys))

        partition_keys = [*self._keys, "_slice"]
        sliced = rows.withColumn("_slice", self._slice)
        # Safe to broadcast at any input size: one row per slice, a few per shuffle partition at most.
        carries = F.broadcast(self._carries(sliced, folds))
        joined = null_safe_join(
            sliced.withColumns(build_window_columns(partition_keys)),
            carries,
            partition_keys,
            "left",
        )
        merged = {
            name: F.coalesce(fold.combine(F.col("_carry")[name], F.col(name)), name)
            for name, fold in folds.items()
        }
        return joined.withColumns(merged).drop("_slice", "_carry")

    def _carries(self, sliced: DataFrame, folds: dict[str, Fold]) -> DataFrame:
        carries = [
            fold.carried(name).over(self._keys, ["_slice"]).alias(name)
            for name, fold in folds.items()
        ]
        return (
            sliced.filter(self.hot.is_hot)
            .groupBy(*self._keys, "_slice")
            .agg(
                *(
                    fold.aggregate(fold.value).alias(name)
                    for name, fold in folds.items()
                )
            )
            .select(*self._keys, "_slice", F.struct(*carries).alias("_carry"))
        )

    def _plan_slices(self, reference_df: DataFrame) -> Column:
        """Build the slice ID expression, using evenly spaced sample rows as boundaries.

        The sample size scales with the number of partitions.
        """
        sort_key = F.struct(self.hot.key, *self._order)
        sample = (
            reference_df.filter(self.hot.is_hot)
            .sample(min(1.0, SAMPLES_PER_PIECE / self.hot.piece_rows), SEED)
            .select(self.hot.key.alias("key"), sort_key.alias("place"))
        )
        step = min(SAMPLES_PER_PIECE, int(self.hot.piece_rows))
        rank = F.row_number().over(Window.partitionBy("key").orderBy("place"))
        num_bounds, bounds_json = (
            sample.withColumn("rank", rank)
            .filter(F.col("rank") % step == 0)
            .agg(
                F.count("*"),
                F.to_json(F.collect_list("place"), _MICROSECOND_TIMESTAMP_OPTIONS),
            )
            .first()
        )
        bounds_schema = ArrayType(sample.schema["place"].dataType)
        bounds = F.sort_array(
            F.from_json(
                F.lit(bounds_json), bounds_schema, _MICROSECOND_TIMESTAMP_OPTIONS
            )
        )
        return F.when(
            self.hot.is_hot, _count_at_most(bounds, num_bounds, sort_key)
        ).otherwise(0)


def _count_at_most(bounds: Column, length: int, value: Column) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``value``, using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(max(1, length.bit_length())))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.try_element_at(bounds, acc + step) <= value, acc + step
        ).otherwise(acc),
    )
