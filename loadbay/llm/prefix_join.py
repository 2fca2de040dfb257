"""A sort-merge range join of keys with all their prefixes.

Keys that share a prefix form a contiguous interval in sort order, and any two such intervals are
nested or disjoint. The join therefore takes a single pass over both sides with a stack of active
prefixes. Both sides can be arbitrarily large, since the stack is the only state a task keeps.
"""

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from loadbay.llm.rows import materialize_with_metrics

RANGES_PER_PARTITION = 8
PROBES_PER_RANGE = 8
MAX_RANGES = 100_000
BOUND_BYTES = 128

# A prefix sorts before points with the same key, whose `tie` is never negative.
_PREFIX_TIE = -1
# This byte never occurs in UTF-8, so appending it to a prefix gives the interval's upper bound.
_MAX_KEY_SENTINEL = b"\xff"


def _range_bounds(entries: DataFrame, n_rows: int) -> list[tuple[bytes, int]]:
    """Sample boundaries for balanced ranges. Including the tiebreaker lets hot keys be split."""
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = PROBES_PER_RANGE * min(
        RANGES_PER_PARTITION * n_partitions, MAX_RANGES
    )
    samples = (
        entries.select(F.substring("key", 1, BOUND_BYTES), "tie")
        .sample(min(1.0, sample_size / max(n_rows, 1)), seed=0)
        .collect()
    )
    return sorted((bytes(key), tie) for key, tie in samples)[
        PROBES_PER_RANGE::PROBES_PER_RANGE
    ]


def _partition_by_range(
    entries: DataFrame, bounds: list[tuple[bytes, int]]
) -> DataFrame:
    """Partition and sort by range, replicating each prefix to every range its interval overlaps."""
    bounds_bc = entries.sparkSession.sparkContext.broadcast(bounds)

    @F.arrow_udf("int")
    def find_range(keys: pa.Array, ties: pa.Array) -> pa.Array:
        sort_keys = zip(keys.to_pylist(), ties.to_pylist(), strict=True)
        return pa.array(
            [bisect_right(bounds_bc.value, sort_key) for sort_key in sort_keys],
            pa.int32(),
        )

    key = F.col("key")
    end = F.when(
        F.col("tie") == _PREFIX_TIE, F.concat(key, F.lit(_MAX_KEY_SENTINEL))
    ).otherwise(key)
    return (
        entries.withColumn(
            "ranges", F.sequence(find_range(key, "tie"), find_range(end, "tie"))
        )
        .withColumn("range", F.explode_outer("ranges"))
        .drop("ranges")
        .repartition("range")
        .sortWithinPartitions("range", "key", "tie")
    )


def _match_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_range, prefix_stack = None, []
    for batch in batches:
        matches = []
        columns = (batch[name].to_pylist() for name in ("range", "key", "tie", "value"))
        for range_id, key, tie, value in zip(*columns, strict=True):
            if range_id != current_range:
                current_range, prefix_stack = range_id, []
            while prefix_stack and not key.startswith(prefix_stack[-1][0]):
                prefix_stack.pop()
            if tie == _PREFIX_TIE:
                prefix_stack.append((key, value))
            else:
                matches.append([value for _, value in prefix_stack])
        yield pa.record_batch(
            {
                "point": batch["point"].filter(pc.not_equal(batch["tie"], _PREFIX_TIE)),
                "values": pa.array(matches, pa.list_(batch["value"].type)),
            }
        )


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """For each (key, point) row, return the point and the `values` of all prefixes of its key.

    `prefixes` contains (key, value) rows with unique keys. Keys must be non-null strings. Values
    are ordered from the shortest prefix to the longest.
    """
    entries, metrics = materialize_with_metrics(
        points.withColumn("tie", F.monotonically_increasing_id())
        .unionByName(
            prefixes.withColumn("tie", F.lit(_PREFIX_TIE)), allowMissingColumns=True
        )
        .withColumn("key", F.col("key").cast("binary")),
        rows=F.count("*"),
    )
    values_field = StructField("values", ArrayType(entries.schema["value"].dataType))
    sorted_entries = _partition_by_range(
        entries, _range_bounds(entries, metrics["rows"])
    )
    return sorted_entries.mapInArrow(
        _match_prefixes, StructType([entries.schema["point"], values_field])
    )
