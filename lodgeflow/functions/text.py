"""String predicates and label helpers. Values are not trimmed, and null never matches."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_non_empty(*col_names: str) -> Column:
    """Check that every named column is non-null and non-empty. Whitespace counts as non-empty."""
    return reduce(operator.and_, (F.col(name) != "" for name in col_names))


def sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def contains_any(text: str, terms: Iterable[str]) -> Column:
    """Check whether the SQL expression contains any term as a literal substring; false for null."""
    predicate = " OR ".join(f"contains({text}, {sql_literal(term)})" for term in terms)
    return F.expr(f"({predicate}) IS TRUE")


def sorted_join(values: Column, separator: str) -> Column:
    """Sort an array of strings by code point and join it with ``separator``."""
    return F.array_join(F.sort_array(values), separator)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def words(text: Column) -> Column:
    """Tokenize the full text into lowercase runs of letters in any Unicode script."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)
