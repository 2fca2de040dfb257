"""Match 64-bit fingerprints within a small Hamming distance, using pivot distance tables.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a
lower bound on their distance to each other. A pair is pruned if that bound exceeds the threshold
for any pivot, and the exact distance is computed only for the remaining candidates.

To distribute the search, fingerprints are partitioned into overlapping cells of bounded size. If at
most r bits differ, one of r + 1 bit groups is identical, so every matching pair shares a cell.
Oversized cells are split recursively on their remaining bits. No match is missed, and candidate
pairs are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.batches import split_by_size
from loadbay.operators.frames import create_local_df, union_all
from loadbay.operators.joins import collect_config, lookup_join
from loadbay.operators.scratch import materialize, materialize_with_size

BITS = 64
PIVOTS = 32
MAX_CELL = 2048
SEARCH_MEMBERS = 1 << 15

_CELL = ["mask", "bits"]


def _refine_masks(mask: int, n_groups: int) -> list[int]:
    """Split a signed mask's unset bits into `n_groups` and return the mask extended by each."""
    bit_values = [1 << bit for bit in range(BITS - 1)] + [-1 << (BITS - 1)]
    unset_bits = [value for value in bit_values if not mask & value]
    return [mask | sum(unset_bits[group::n_groups]) for group in range(n_groups)]


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, max_cell: int
) -> DataFrame:
    """Build cells of 2 to `max_cell` members. Terminates because fingerprints are distinct."""
    spark = fingerprints.sparkSession
    n_groups = max_distance + 1
    completed = []
    bits = F.expr("fingerprint & mask")
    initial_masks = F.explode(F.lit(_refine_masks(0, n_groups)).cast("array<bigint>"))
    members = fingerprints.withColumn("mask", initial_masks).withColumn("bits", bits)
    while (
        oversized := materialize_with_size(
            members.groupBy(_CELL).count().filter(F.col("count") > max_cell)
        )
    ).rows:
        completed.append(
            lookup_join(
                members, oversized, _CELL, "left_anti", spread_by=["fingerprint"]
            )
        )
        masks = collect_config(oversized.frame.select("mask").distinct())[
            "mask"
        ].to_pylist()
        splits = [
            (mask, refined)
            for mask in masks
            for refined in _refine_masks(mask, n_groups)
        ]
        members = materialize(
            lookup_join(
                members, oversized, _CELL, "left_semi", spread_by=["fingerprint"]
            )
            .join(
                F.broadcast(
                    create_local_df(spark, splits, "mask bigint, finer bigint")
                ),
                "mask",
            )
            .selectExpr("fingerprint", "finer AS mask")
            .distinct()
        ).withColumn("bits", bits)
    return (
        union_all([*completed, members])
        .repartition(*_CELL)
        .groupBy(_CELL)
        .agg(F.collect_set("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )


def find_close_pairs(
    members: np.ndarray, cell_ids: np.ndarray, pivots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for uint64 `members` in the same cell and within `max_distance`.

    Sorting by cell and distance to the first pivot limits each member's scan to nearby rows.
    """
    distances = np.bitwise_count(members[:, None] ^ pivots).astype(np.int8)
    sort_key = cell_ids * (2 * BITS + 1) + distances[:, 0]
    order = np.argsort(sort_key)
    distances = distances[order]
    sort_key = sort_key[order]
    scan_end = np.searchsorted(sort_key, sort_key + max_distance, "right")
    left, step = np.arange(len(members)), 1
    while len(left := left[left + step < scan_end[left]]):
        lower_bound = np.abs(distances[left] - distances[left + step]).max(axis=1)
        candidates = left[lower_bound <= max_distance]
        a, b = order[candidates], order[candidates + step]
        is_match = np.bitwise_count(members[a] ^ members[b]) <= max_distance
        yield a[is_match], b[is_match]
        step += 1


def _union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges (a, b) to the union-find array `root`, mapping nodes to their component minimum."""
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (grandparent := root[root])).any():
            root = grandparent
    return root


def spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    pivots: int = PIVOTS,
    max_cell: int = MAX_CELL,
) -> DataFrame:
    """Return edges (a, b) that span the connected components of matching fingerprints.

    `fingerprints` must be distinct and materialized. Each task emits a star graph per component it
    finds, so the edge count scales with the number of fingerprints rather than pairs. `pivots` and
    `max_cell` affect only performance.
    """
    if not 0 <= max_distance < max_cell.bit_length():
        raise ValueError(
            "max_distance must not be negative, nor 2 ** max_distance above max_cell"
        )
    pivot_values = np.random.default_rng(0).integers(
        1 << BITS, size=pivots, dtype=np.uint64
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for start, length in split_by_size(sizes, SEARCH_MEMBERS):
                members = batch["members"].slice(start, length).flatten().to_numpy()
                cell_ids = np.repeat(np.arange(length), sizes[start : start + length])
                nodes, node_idx = np.unique(members, return_inverse=True)
                root = np.arange(len(nodes))
                for a, b in find_close_pairs(
                    members.view(np.uint64), cell_ids, pivot_values, max_distance
                ):
                    root = _union_components(root, node_idx[a], node_idx[b])
                is_child = root != np.arange(len(nodes))
                yield pa.record_batch(
                    {"a": nodes[root[is_child]], "b": nodes[is_child]}
                )

    return _partition_into_cells(fingerprints, max_distance, max_cell).mapInArrow(
        find_edges, "a bigint, b bigint"
    )
