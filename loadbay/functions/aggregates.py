"""Aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching `condition`; other rows contribute 0."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def unordered_fingerprint(column: str) -> Column:
    """Return an order-independent 128-bit fingerprint of the multiset of values, as a string."""
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), column).cast("decimal(20,0)")) for seed in (1, 2)
    ]
    return F.concat_ws(" ", *hash_sums)
