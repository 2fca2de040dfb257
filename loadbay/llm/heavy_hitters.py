"""The Misra-Gries summary of frequent keys, with built-in functions only.

Blocks of rows are summarised apart and the summaries are merged in a tree (Agarwal et al.,
"Mergeable Summaries", 2012). Both steps do the same: add the counts of equal keys, take the
(k + 1)-th largest count off all of them, and keep what stays positive.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A block holds about this many times k entries, at every level of the tree.
FAN_IN = 32


def _summarise(counts: DataFrame, k: int) -> DataFrame:
    by_count = (
        Window.partitionBy("block")
        .orderBy(F.desc("count"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = F.coalesce(F.nth_value("count", k + 1).over(by_count), F.lit(0))
    return (
        counts.repartition("block")
        .groupBy("block", "key")
        .agg(F.sum("count").alias("count"))
        .withColumn("count", F.col("count") - decrement)
        .filter(F.col("count") > 0)
    )


def misra_gries(keys: DataFrame, rows: int, k: int) -> DataFrame:
    """At most k rows (key, count), which include every key of more than rows / (k + 1) rows.

    `keys` has that many `rows` of a `key` and a `spread`, which differs between the rows of a key
    and deals them into even blocks. A count falls short of the truth by rows / (k + 1) at most.
    """
    blocks = max(1, -(-rows // (FAN_IN * k)))
    block = F.pmod(F.xxhash64("spread"), F.lit(blocks))
    summary = _summarise(
        keys.select(block.alias("block"), "key", F.lit(1).alias("count")), k
    )
    while blocks > 1:
        blocks = -(-blocks // FAN_IN)
        summary = _summarise(summary.withColumn("block", F.col("block") % blocks), k)
    return summary.drop("block")
