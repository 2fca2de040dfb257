"""Tests for SimHash fingerprints and pivot search against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest
import xxhash

from loadbay.llm.pivot_search import spanning_edges
from loadbay.llm.queries import near_copies, read_table
from loadbay.llm.simhash import drop_near_duplicates, group_near_duplicates
from loadbay.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    row_counts,
    documents,
    make_documents,
    generate_text,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}


def assert_groups_agree(result_df, texts: dict[int, str | None]) -> dict[int, int]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sorted(texts.items())
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert [tuple(row.values()) for row in collect_sorted(result_df)] == expected
    return component_ids


@pytest.mark.parametrize(
    ("distance", "max_cell"), [(3, 2048), (3, 64), (0, 1), (5, 2048)]
)
def test_spanning_edges_preserve_components_even_with_oversized_cells(
    spark, distance, max_cell
):
    rng, fingerprints = random.Random(0), {0, -1}
    for _ in range(60):
        value = rng.getrandbits(64) - 2**63
        for _ in range(5):
            value ^= sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 6)))
            fingerprints |= {value, value ^ (-1 << 63)}
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(28), 4)) for _ in range(400)
    }
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    actual_edges = spanning_edges(
        fingerprints_df, distance, max_cell=max_cell
    ).collect()
    reference_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert reference_connected_components(
        fingerprints, actual_edges
    ) == reference_connected_components(fingerprints, reference_edges)


def test_edge_case_texts_and_large_groups_without_broadcast_joins(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    original = generate_text(0, 600)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        *[f"{original} end{n}" for n in range(40)],
        *["same"] * 40,
    ]
    docs = documents(spark, texts)
    component_ids = assert_groups_agree(
        group_near_duplicates(docs), dict(enumerate(texts))
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row["doc_id"] for row in collect_sorted(deduped_df)] == sorted(
        set(component_ids.values())
    )


def test_handles_null_and_duplicate_ids(spark):
    docs = make_documents(
        spark, [(None, "A b"), (5, "a b"), (5, "other"), (None, "alone"), (6, "a B")]
    )
    deduped_counts = row_counts(drop_near_duplicates(docs), "doc_id", "text")
    assert deduped_counts == {(5, "a b"): 1, (5, "other"): 1, (None, "alone"): 1}


def test_empty_input_produces_empty_output(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert_groups_agree(near_copies(spark, data_dir), texts)
