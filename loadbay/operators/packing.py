"""Parallel greedy bin packing of consecutive records into groups.

A group accepts the next record as long as it isn't full and the record fits. Group boundaries
therefore depend on all preceding records, potentially across a whole file. To parallelize this,
files are split into blocks. Each block computes its end state for every possible initial state, a
sequential pass over these small summaries resolves the actual initial states, and then all blocks
are packed in parallel.
"""

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 12

_OUTCOMES = "array<array<bigint>>"
_ENTRIES = "file_id bigint, block bigint, open_start bigint, open_weight bigint"

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Block:
    """Prefix sums of a block's record weights, padded so no group spans a gap in record numbers."""

    def __init__(self, numbers: list[int], weights: list[int], capacity: int):
        self.numbers, self.capacity = numbers, capacity
        self.before, self.through = [], []
        total, expected_no = 0, numbers[0]
        for record_no, weight in zip(numbers, weights):
            total += 0 if record_no == expected_no else capacity
            self.before.append(total)
            total, expected_no = total + weight, record_no + 1
            self.through.append(total)

    def _first_left_out(self, origin: int) -> int:
        limit = origin + self.capacity
        return min(bisect_left(self.before, limit), bisect_right(self.through, limit))

    def group_starts(
        self, open_start: int | None, open_weight: int | None
    ) -> list[int]:
        """Return each record's group start, given any group left open by the previous block."""
        starts = (
            []
            if open_start is None
            else [open_start] * self._first_left_out(-open_weight)
        )
        while (index := len(starts)) < len(self.numbers):
            starts += [self.numbers[index]] * (
                self._first_left_out(self.before[index]) - index
            )
        return starts

    def outcomes(self) -> list[list[int]]:
        """For each record that could start the block's first new group, return its exclusive and
        inclusive prefix sums, and the start and weight of the group left open at the block's end.

        Only the first record with a given pair of sums qualifies, so capacity bounds the list size.
        """
        count = len(self.numbers)
        last_group_start = list(range(count))
        for index in reversed(range(count)):
            if (next_start := self._first_left_out(self.before[index])) < count:
                last_group_start[index] = last_group_start[next_start]
        end_states = {}
        candidates = last_group_start[: self._first_left_out(0) + 1]
        for exclusive_sum, inclusive_sum, last_start in zip(
            self.before, self.through, candidates
        ):
            open_group = (
                self.numbers[last_start],
                self.through[-1] - self.before[last_start],
            )
            end_states.setdefault((exclusive_sum, inclusive_sum), open_group)
        return [
            [*prefix_sums, *open_group]
            for prefix_sums, open_group in end_states.items()
        ]


def _iter_blocks(
    numbers: pa.Array, weights: pa.Array, capacities: pa.Array
) -> Iterator[_Block]:
    for values in zip(numbers, weights, capacities):
        yield _Block(*(value.as_py() for value in values))


def _block_outcomes(
    numbers: pa.Array, weights: pa.Array, capacities: pa.Array
) -> pa.Array:
    outcomes = [
        block.outcomes() for block in _iter_blocks(numbers, weights, capacities)
    ]
    return pa.array(outcomes, pa.list_(pa.list_(pa.int64())))


def _group_starts(
    numbers: pa.Array,
    weights: pa.Array,
    capacities: pa.Array,
    starts: pa.Array,
    held: pa.Array,
) -> pa.Array:
    inputs = zip(
        _iter_blocks(numbers, weights, capacities), starts.to_pylist(), held.to_pylist()
    )
    assignments = [block.group_starts(start, weight) for block, start, weight in inputs]
    return pa.array(assignments, pa.list_(pa.int64()))


def _open_group_after(block: dict, initial_state: dict | None) -> tuple[int, int]:
    capacity = block["capacity"]
    initial_weight = initial_state["open_weight"] if initial_state else capacity
    for exclusive_sum, inclusive_sum, open_start, open_weight in block["outcomes"]:
        if (
            initial_weight + exclusive_sum >= capacity
            or initial_weight + inclusive_sum > capacity
        ):
            return open_start, open_weight
    return initial_state["open_start"], initial_weight + inclusive_sum


def _propagate_open_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan block outcomes in file order and yield the group left open after each block."""
    state = None
    for batch in batches:
        states = []
        for block in batch.to_pylist():
            block_key = {"file_id": block["file_id"], "block": block["block"]}
            is_contiguous = (
                state and block["open_at_start"] and block_key.items() <= state.items()
            )
            start, weight = _open_group_after(block, state if is_contiguous else None)
            state = dict(
                block_key,
                block=block["block"] + 1,
                open_start=start,
                open_weight=weight,
            )
            states.append(state)
        if states:
            yield pa.RecordBatch.from_pylist(states)


def pack_consecutive(records: DataFrame) -> DataFrame:
    """Add `group_start`, the record_no of the first record in each record's group.

    `records` must have file_id, record_no, a per-file `capacity` and a `weight` below that
    capacity. Only consecutively numbered records can share a group.
    """
    last_offset = (1 << BLOCK_BITS) - 1
    offset = F.col("record_no").bitwiseAND(last_offset)
    payload_cols = [
        c for c in records.columns if c not in ("file_id", "capacity", "record_no")
    ]

    def group_into_blocks(*columns: str) -> DataFrame:
        block_id = F.shiftright("record_no", BLOCK_BITS).alias("block")
        return records.groupBy("file_id", block_id, "capacity").agg(
            F.sort_array(F.collect_list(F.struct("record_no", *columns))).alias(
                "records"
            ),
            (F.min(offset) == 0).alias("open_at_start"),
            (F.max(offset) == last_offset).alias("open_at_end"),
        )

    block_cols = ("records.record_no", "records.weight", "capacity")
    initial_states = (
        group_into_blocks("weight")
        .filter("open_at_end")
        .withColumn("outcomes", F.arrow_udf(_block_outcomes, _OUTCOMES)(*block_cols))
        .drop("records")
        .repartition("file_id")
        .sortWithinPartitions("file_id", "block")
        .mapInArrow(_propagate_open_groups, _ENTRIES)
    )
    state = F.when(F.col("open_at_start"), F.col("open_start")), "open_weight"
    return (
        group_into_blocks(*payload_cols)
        .join(initial_states, ["file_id", "block"], "left")
        .withColumn(
            "group_start",
            F.arrow_udf(_group_starts, "array<bigint>")(*block_cols, *state),
        )
        .select("file_id", "capacity", F.inline(F.arrays_zip("records", "group_start")))
        .select("file_id", "capacity", "records.*", "group_start")
    )
