"""Column expressions for a listing's amenities: keyword family flags and a normalized set."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeflow.functions.text import contains_any

Families = Mapping[str, Sequence[str]]

# Lowercase keywords for each amenity family. Keywords match as substrings of a label,
# so "CCTV" counts as television and "Wi-Fi" does not count as wifi.
FAMILIES: Families = {
    "wifi": ("wifi", "internet"),
    "breakfast": ("breakfast",),
    "cable_tv": ("tv", "television", "cable"),
}


def family_flags(families: Families = FAMILIES) -> dict[str, Column]:
    """Return a non-null flag per family, true if a label in ``amenities`` contains a keyword.

    The labels are joined with newlines and lowercased once. Unlike a lambda over the array, this
    supports codegen, and the separator prevents a keyword from matching across two labels.
    """
    labels_sql = "lower(array_join(amenities, char(10)))"
    return {
        family: contains_any(labels_sql, keywords)
        for family, keywords in families.items()
    }


def amenity_set() -> Column:
    """Return ``amenities`` lowercased, trimmed, deduplicated and sorted, with blanks removed."""
    labels = F.transform(
        "amenities", lambda label: F.coalesce(F.lower(F.trim(label)), F.lit(""))
    )
    return F.sort_array(F.array_distinct(F.array_remove(labels, "")))


def has_amenity() -> Column:
    """Check that :func:`amenity_set` is non-empty without building the set."""
    return F.trim(F.array_join("amenities", "")) != ""
