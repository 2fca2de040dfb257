"""Tests for temperature-based source mixing."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadbay.llm.mixing import MixTarget, mix_sources, plan_mix, solve_temperature
from loadbay.llm.queries import source_mix
from loadbay.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native,
    row_counts,
    with_clashing_columns,
)

SIZES = [9000, 500, 500, 100]


def make_corpus(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id bigint, source string, text string")
    )


def solve(target: MixTarget) -> tuple[float, float, float]:
    """Return the solved mix's normalized entropy, maximum epochs per source and total tokens."""
    solution = solve_temperature(Counter(SIZES), target)
    weights = [size**solution.exponent / solution.normaliser for size in SIZES]
    assert sum(weights) == pytest.approx(1)
    entropy = -sum(weight * math.log(weight) for weight in weights) / math.log(
        len(SIZES)
    )
    return (
        entropy,
        max(w * solution.tokens / size for w, size in zip(weights, SIZES)),
        solution.tokens,
    )


def single_epoch_quotas(sizes: list[int], entropy: float = 0.95) -> list[float]:
    solution = solve_temperature(
        Counter(sizes), MixTarget(entropy, max_epochs=1, budget=None)
    )
    weights = [
        size * max(size, solution.full_size) ** (solution.exponent - 1)
        for size in sizes
    ]
    assert sum(weights) == pytest.approx(solution.normaliser)
    scale = solution.tokens / solution.normaliser
    return [min(size, weight * scale) for size, weight in zip(sizes, weights)]


def entropy_of(quotas: list[float]) -> float:
    return sum(quota * math.log(sum(quotas) / quota) for quota in quotas) / sum(quotas)


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    entropy, _, tokens = solve(MixTarget(entropy=0.8, max_epochs=100))
    assert (entropy, tokens) == pytest.approx((0.8, sum(SIZES)))
    entropy, epochs, tokens = solve(MixTarget(entropy=0.8, max_epochs=2))
    assert entropy < 0.8 and (epochs, tokens) == pytest.approx((2, sum(SIZES)))
    quotas = single_epoch_quotas(SIZES, entropy=0.8)
    assert quotas[0] < SIZES[0] and quotas[1:] == SIZES[1:]
    assert solve_temperature(Counter(SIZES), MixTarget(entropy=0.1)).exponent == 1


def test_single_epoch_meets_target_entropy_over_sampled_tokens():
    quotas = single_epoch_quotas([7000, 1500, 1000, 500], entropy=0.9)
    assert entropy_of(quotas) == pytest.approx(
        0.9 * entropy_of([2500, 1500, 1000, 500])
    )
    assert quotas[1:] == [1500, 1000, 500]
    assert single_epoch_quotas([10**9, 1]) == pytest.approx([10**9, 1])


@pytest.mark.parametrize(
    "rare", [[400], [400] * 1000, [6_000_000]], ids=["one", "many", "percent"]
)
def test_rare_sources_are_fully_retained_and_barely_affect_other_quotas(rare):
    sizes = [190_000_000] + [20_000_000] * 19
    dominant_quota, *other_quotas = single_epoch_quotas(sizes + rare)
    assert other_quotas == sizes[1:] + rare
    assert dominant_quota < sizes[0] and dominant_quota == pytest.approx(
        single_epoch_quotas(sizes)[0], rel=0.02
    )


@pytest.mark.parametrize(
    "sizes", [SIZES, [10**6] + [10] * 10**4, [10**6 // rank for rank in range(1, 2000)]]
)
def test_single_epoch_downsamples_dominant_source_but_retains_half_of_corpus(sizes):
    quotas = single_epoch_quotas(sizes, entropy=1)
    assert round(sum(quotas)) >= sum(sizes) // 2 and quotas[0] < 0.6 * sizes[0]


def test_rejects_infeasible_target():
    with pytest.raises(ValueError, match="budget"):
        MixTarget(max_epochs=1, budget=2)


def test_sampling_fills_each_quota_and_repeats_documents_evenly(spark):
    sources = ["hot"] * 1500 + ["small"] * 200 + [None] * 100
    docs = make_corpus(
        spark, [(i, source, "w " * (1 + i % 9)) for i, source in enumerate(sources)]
    )
    target = MixTarget(entropy=0.85)
    plan_df = plan_mix(docs, target)
    samples = plan_df.collect()
    assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples)
    sample_counts = Counter(row.doc_id for row in samples)
    for source, expected_counts in (("hot", {0, 1}), ("small", {2, 3}), (None, {2, 3})):
        source_samples = [row for row in samples if row.source == source]
        assert source_samples[0].quota == round(
            source_samples[0].weight * 5 * len(sources)
        )
        assert (
            0
            <= source_samples[0].quota - sum(row.n_tokens for row in source_samples)
            < 9
        )
        assert {
            sample_counts[i] for i, name in enumerate(sources) if name == source
        } == expected_counts
        assert len({row.progress for row in source_samples}) == len(source_samples)

    mixed_df = mix_sources(docs.repartition(5), target)
    assert mixed_df.columns == docs.columns and row_counts(
        mixed_df, "doc_id"
    ) == row_counts(plan_df, "doc_id")
    assert row_counts(plan_mix(docs, MixTarget(0.85, seed=1)), "doc_id") != row_counts(
        plan_df, "doc_id"
    )


def test_single_source_with_edge_case_rows_is_unchanged(spark):
    rows = [(i, "a", text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a", "x")
    ] * 2
    mixed_df = mix_sources(make_corpus(spark, [*rows, (99, "wordless", None)]))
    assert row_counts(mixed_df, "doc_id", "source", "text") == Counter(rows)


def test_custom_token_counts_and_empty_input(spark):
    docs = make_corpus(spark, [(5, "a", "one"), (None, "a", "two words")])
    assert row_counts(plan_mix(docs, tokens=F.col("doc_id")), "n_tokens") == {
        (5,): 1,
        (0,): 1,
    }
    assert plan_mix(make_corpus(spark, [])).isEmpty()


def test_sample_corpus_mix_uses_native_operators(spark, data_dir):
    plan_df = source_mix(spark, data_dir)
    assert_native(plan_df)
    assert sum(
        weight for _, weight in row_counts(plan_df, "source", "weight")
    ) == pytest.approx(1)
