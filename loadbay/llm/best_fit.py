"""Best-fit decreasing bin packing in a few bulk-synchronous passes.

Each item larger than half the capacity opens a bin. Each pass then globally sorts the pending items
together with the gaps (free space in bins) by descending size. In that order, an item's best fit is
the nearest preceding gap not taken by a larger item, which reduces to parenthesis matching. The
running count of gaps minus items (the level) ranks items competing for the same gap: each takes the
last gap at its own level. The largest unmatched items open new bins, the gaps are updated, and the
pass repeats.

Every pass places all items in its largest size class, so the number of passes is bounded by the
capacity alone: at most 21 for 1024, and about five for web text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.llm.rows import materialize_with_metrics
from loadbay.operators.frames import union_all
from loadbay.operators.scratch import materialize


@dataclass(frozen=True)
class _PendingItems:
    """Summary statistics for items not yet assigned to a bin."""

    items: int
    largest: int | None
    smallest: int | None

    @staticmethod
    def totals(is_pending: Column) -> dict[str, Column]:
        size = F.when(is_pending, F.col("size"))
        return {"items": F.count(size), "largest": F.max(size), "smallest": F.min(size)}


def _split_gaps(gaps: DataFrame, width: int) -> DataFrame:
    """Split each gap into slots of `width`, so a bin can take many small items in one pass."""
    n_slots = F.greatest(F.expr(f"room DIV {width}"), F.lit(1))
    size = F.when(F.col("part") < n_slots, width).otherwise(
        F.col("room") - (n_slots - 1) * width
    )
    return gaps.withColumn("part", F.explode(F.sequence(F.lit(1), n_slots))).select(
        size.alias("size"), F.lit(False).alias("is_item"), F.col("bin").alias("id")
    )


def _with_levels(entries: DataFrame) -> DataFrame:
    """Add the sort `rank` and `level`, the running gap-item balance after a gap or before an item.

    Only the counts for runs of equal size are summed in a single partition and broadcast. The
    number of runs is at most twice the capacity plus the number of range partitions.
    """
    sort_keys = F.desc("size"), "is_item", "id"
    ranked = materialize(
        entries.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"range": F.spark_partition_id(), "rank": F.monotonically_increasing_id()}
        )
    )
    run_keys = ["range", "size", "is_item"]
    delta = F.when(F.col("is_item"), -F.col("entries")).otherwise(F.col("entries"))
    balances = (
        ranked.groupBy(run_keys)
        .agg(F.min("rank").alias("first"), F.count("*").alias("entries"))
        .withColumn("before", F.sum(delta).over(Window.orderBy("first")) - delta)
    )
    offset_in_run = F.col("rank") - F.col("first")
    level = F.col("before") + F.when(F.col("is_item"), -offset_in_run).otherwise(
        offset_in_run + 1
    )
    return ranked.join(F.broadcast(balances), run_keys).select(
        "size", "is_item", "id", "rank", level.alias("level")
    )


def _place_items(
    pending: DataFrame, slots: DataFrame, capacity: int, max_size: int
) -> DataFrame:
    """Run one pass, returning `item`, `size`, `bin` (null if unassigned) and the bin's `is_new`.

    A run of equal size crosses a level once, so a level has at most twice `capacity` entries.
    Items with no matching gap are the first to reach levels 0, -1, -2 and so on, largest first.
    """
    items = pending.select(
        "size", F.lit(True).alias("is_item"), F.col("item").alias("id")
    )
    previous_id = F.lag("id").over(Window.partitionBy("level").orderBy("rank"))
    min_per_bin = capacity // max_size
    opens_bin = F.col("per_bin") <= min_per_bin + min_per_bin // 4
    new_bin_id = F.expr(f"2 * ((-level DIV per_bin) * {capacity} + per_bin) + 1")
    return (
        _with_levels(items.unionByName(slots))
        .withColumns({"gap": previous_id, "per_bin": F.expr(f"{capacity} DIV size")})
        .filter("is_item")
        .select(
            F.col("id").alias("item"),
            "size",
            F.coalesce("gap", F.when(opens_bin, new_bin_id)).alias("bin"),
            F.isnull("gap").alias("is_new"),
        )
    )


def _update_gaps(gaps: DataFrame, placements: DataFrame, capacity: int) -> DataFrame:
    initial_space = F.when(F.col("is_new"), F.lit(capacity).cast("bigint")).alias(
        "room"
    )
    return (
        gaps.withColumn("size", F.lit(0))
        .unionByName(placements.select("bin", initial_space, "size"))
        .groupBy("bin")
        .agg((F.max("room") - F.sum("size")).alias("room"))
    )


def best_fit(items: DataFrame, capacity: int) -> DataFrame:
    """Assign items to bins without exceeding `capacity`, returning `item` and `bin` columns.

    `items` must be materialized, with a unique non-negative `item` and a `size` of at most
    `capacity`, both bigints.
    """
    is_large = 2 * F.col("size") > capacity
    large_items = items.filter(is_large).withColumn("bin", 2 * F.col("item"))
    placements = [large_items]
    gaps = large_items.select("bin", (capacity - F.col("size")).alias("room"))
    pending, pending_metrics = materialize_with_metrics(
        items.filter(~is_large), **_PendingItems.totals(F.lit(True))
    )
    while (stats := _PendingItems(**pending_metrics)).items:
        space = F.col("room")
        gaps, gap_metrics = materialize_with_metrics(
            gaps.filter(space >= stats.smallest),
            wide=F.sum(F.when(space >= stats.largest, space)),
        )
        # With ample free space, wider slots still fit every item and produce fewer rows.
        width = max(stats.largest, (gap_metrics["wide"] or 0) // (2 * stats.items))
        pass_result, pending_metrics = materialize_with_metrics(
            _place_items(pending, _split_gaps(gaps, width), capacity, stats.largest),
            **_PendingItems.totals(F.isnull("bin")),
        )
        placements.append(pass_result.filter(F.isnotnull("bin")))
        gaps = _update_gaps(gaps, placements[-1], capacity)
        pending = pass_result.filter(F.isnull("bin"))
    return union_all(df.select("item", "bin") for df in placements)
