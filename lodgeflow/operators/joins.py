"""Equi-joins without broadcast hints: Spark broadcasts a side when it is small enough."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.skew import HotKeys


def join_datasets(datasets: Sequence[DataFrame], key: str = "_id") -> DataFrame:
    """Inner join datasets that are unique on ``key``, dropping keys missing from any of them."""
    return reduce(lambda acc, df: acc.join(df, key), datasets)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``left``, which may have skewed join keys, to ``right``.

    Rows with a hot key are salted across several tasks, and only the rows of ``right`` with that
    key are replicated. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    Detecting hot keys scans ``left`` once; pass ``hot`` when they are known or cheaper to find.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    hot = HotKeys.find(left, on) if hot is None else hot
    if not hot:
        return left.join(right, list(on), how)
    # The partition ID spreads out duplicate rows and, unlike a random salt, is stable on retry.
    hashable_columns = [
        name for name, dtype in left.dtypes if not re.search(r"map<|\bvariant\b", dtype)
    ]
    row_hash = F.hash(
        *(f"`{name.replace('`', '``')}`" for name in hashable_columns),
        F.spark_partition_id(),
    )
    salted = left.withColumn("_piece", F.pmod(row_hash, hot.piece_count))
    replicated = right.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), hot.piece_count - 1))
    )
    return salted.join(replicated, [*on, "_piece"], how).drop("_piece")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on the named columns using null-safe equality."""
    key_aliases = {name: f"_other_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
