"""Helpers for array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted numeric array, or null if it is empty."""
    count = F.size(values)
    return (
        F.get(values, F.shiftright(count - 1, 1))
        + F.get(values, F.shiftright(count, 1))
    ) / 2


def resize_array(values: Column, length: int) -> Column:
    """Truncate or null-pad an array to exactly `length` elements."""
    padding = F.array_repeat(F.lit(None).cast("string"), length)
    return F.slice(F.concat(values, padding), 1, length)


def names_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving their order."""
    return F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in conditions.items()])
    )
