"""Running totals, ranks and lag values over arbitrarily large groups.

A window over a whole file would sort that file in a single task. Instead, positions are bucketed
into blocks by their high bits, each block is summed independently, and block offsets are computed
recursively. No window partition holds more than 2**23 positions, regardless of data skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.operators.joins import lookup_join
from loadbay.operators.scratch import materialize

# Bits of a 64-bit position used by each lower level. The top level sorts by the remaining 23.
LEVEL_BITS = (18, 23)


def _accumulate(
    df: DataFrame, weighted: DataFrame, keys: Sequence[str], level_bits: Sequence[int]
) -> DataFrame:
    """Add the running sum `_total` to `df`. `weighted` holds the rows that may have a `_weight`."""
    if not level_bits:
        running_window = Window.partitionBy(*keys).orderBy("_position")
        return df.withColumn("_total", F.sum("_weight").over(running_window))
    block_id = F.shiftright("_position", level_bits[0])
    block_totals = weighted.groupBy(*keys, block_id.alias("_position")).agg(
        F.sum("_weight").alias("_weight")
    )
    block_offsets = _accumulate(
        block_totals, block_totals, keys, level_bits[1:]
    ).select(
        *keys,
        F.col("_position").alias("_block"),
        (F.col("_total") - F.col("_weight")).alias("_before"),
    )
    bucketed = df.withColumn("_block", block_id)
    return (
        _accumulate(bucketed, bucketed, [*keys, "_block"], ())
        .join(block_offsets, [*keys, "_block"])
        .withColumn("_total", F.col("_before") + F.col("_total"))
        .drop("_block", "_before")
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Add each group's inclusive running sum of `weight_col`, ordered by bigint `position_col`."""
    weighted = df.withColumns(
        {"_position": F.col(position_col), "_weight": F.col(weight_col)}
    )
    totals = _accumulate(weighted, weighted, keys, LEVEL_BITS)
    return totals.select(*df.columns, F.col("_total").alias(output_col))


def _record_numbers(
    selected: DataFrame, line_weights: DataFrame, lines: DataFrame
) -> DataFrame:
    """Rank `selected` rows, given the `_position` and `_weight` of every line in their blocks."""
    markers = selected.withColumns(
        {"_position": F.col("line_pos"), "_weight": F.lit(0)}
    )
    combined = markers.unionByName(line_weights, allowMissingColumns=True)
    return (
        _accumulate(combined, _positions(lines), ["file_id"], LEVEL_BITS)
        .filter(F.col("_weight") == 0)
        .select(*selected.columns, F.col("_total").alias("record_no"))
    )


def _positions(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("file_id", "line_pos AS _position", "1 AS _weight")


def with_record_numbers(selected: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `record_no`, the per-file rank among `lines`, to rows with file_id and line_pos.

    For unselected lines, only the positions are read and shuffled.
    """
    return _record_numbers(selected, _positions(lines), lines)


def with_sparse_record_numbers(selected: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `record_no` to sparse, materialized rows. Blocks without any are counted, not sorted."""
    block_id = F.shiftright("line_pos", LEVEL_BITS[0]).alias("_block")
    same_block_lines = lookup_join(
        lines.select("file_id", "line_pos", block_id),
        selected.select("file_id", block_id).distinct(),
        ["file_id", "_block"],
        "left_semi",
        spread_by=["line_pos"],
    )
    return _record_numbers(selected, _positions(same_block_lines), lines)


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add column `name` with the lag of a non-null `value`, using each group's unique `order`.

    Rows are range-partitioned evenly and the lag is first computed within each partition. Only the
    first and last row of each partition then enter a group-wide window.
    """
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partition_window = Window.partitionBy(*keys, "_range").orderBy(*order)
    previous = F.lag(value).over(partition_window)
    is_interior = (
        previous.isNotNull() & F.lead(value).over(partition_window).isNotNull()
    )
    boundary_window = Window.partitionBy(*keys, "_inner").orderBy(*order)
    return (
        materialize(partitioned)
        .withColumns({name: previous, "_inner": F.when(is_interior, F.col("_range"))})
        .withColumn(name, F.coalesce(name, F.lag(value).over(boundary_window)))
        .drop("_range", "_inner")
    )
