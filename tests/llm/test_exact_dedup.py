"""Tests for the Misra-Gries summary and exact deduplication."""

import random
from collections import Counter

import pytest

from loadbay.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from loadbay.llm.heavy_hitters import misra_gries
from loadbay.llm.queries import EXACT_COPIES_SQL, exact_copies, read_table
from loadbay.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    assert_native,
    row_counts,
    documents,
    make_documents,
)


def test_three_level_misra_gries_summary_meets_error_bound(spark):
    rng, k = random.Random(0), 5
    keys = [rng.choice([0, 0, 1, -n, -n]) for n in range(20_000)]
    keys_df = create_local_df(spark, enumerate(keys), "spread bigint, key bigint")
    summary = dict(misra_gries(keys_df, len(keys), k).collect())
    exact_counts = Counter(keys)
    assert {0, 1} <= summary.keys() and len(summary) <= k
    assert all(
        0 <= exact_counts[key] - count <= len(keys) / (k + 1)
        for key, count in summary.items()
    )


@pytest.mark.parametrize("counters", [1, 4, None], ids=["none frequent", "one", "all"])
def test_dedup_matches_sql_with_and_without_heavy_hitters(spark, counters):
    hot_texts = [" " * (n % 3) + "hot text" for n in range(100)]
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *hot_texts,
            *[f"t {n // 2}" for n in range(190)],
            "hot\u00a0text",
        ],
    )
    marked_df = mark_exact_duplicates(docs, counters)
    assert_matches_sql(
        marked_df, EXACT_COPIES_SQL, documents=docs.select("doc_id", "text")
    )
    deduped_df = drop_exact_duplicates(docs, counters)
    assert deduped_df.columns == docs.columns
    assert row_counts(deduped_df, "doc_id") == row_counts(
        marked_df.filter("kept"), "doc_id"
    )


def test_keeps_one_row_per_group_and_ranks_null_ids_last(spark):
    docs = make_documents(spark, [(7, "a"), (7, "a"), (None, "a"), (None, "b")])
    assert row_counts(
        mark_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(
        [(7, 7, 3, True), (7, 7, 3, False), (None, 7, 3, False), (None, None, 1, True)]
    )
    assert row_counts(drop_exact_duplicates(docs), "doc_id", "text") == {
        (7, "a"): 1,
        (None, "b"): 1,
    }


def test_empty_input_produces_empty_output(spark):
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_sql(spark, data_dir):
    result_df = exact_copies(spark, data_dir)
    docs = read_table(spark, data_dir, "documents")
    assert_matches_sql(result_df, EXACT_COPIES_SQL, documents=docs)
    assert_native(result_df)
