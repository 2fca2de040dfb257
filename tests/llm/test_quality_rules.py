"""Tests for the base quality metrics and the likelihood ratio. The spam examples are synthetic."""

import math
import re
from collections import Counter

import pytest

from loadbay.llm.quality_rules import drop_low_quality, fit_log_ratios, evaluate_quality
from loadbay.llm.queries import quality_verdicts, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native,
    collect_sorted,
    row_counts,
    documents,
    make_documents,
    executed_plan,
    generate_text,
)


def reference_metrics(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_base_metrics_on_edge_cases_and_at_thresholds(spark):
    def make_distinct_words(count: int) -> str:
        return " ".join(f"w{n}" for n in range(count))

    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\r\n \na\n<#>",
        "a b c a b c",
        make_distinct_words(49),
        make_distinct_words(50),
    ]
    texts += [make_distinct_words(30) + " r" * 30, make_distinct_words(30) + " r" * 31]
    docs = documents(spark, texts)
    rows = collect_sorted(evaluate_quality(docs, fit_log_ratios(docs, docs.limit(0))))
    for text, row in zip(texts, rows, strict=True):
        assert reference_metrics(text).items() <= row.items()
        assert row["kept"] != row["base_failed"] and row["log_ratio"] == 0


def test_log_ratio_matches_hand_computed_values(spark):
    docs = documents(spark, ["a a", "a b"])
    rows = collect_sorted(
        evaluate_quality(docs, fit_log_ratios(docs, docs.filter("doc_id = 0")))
    )
    unigram_ratio = math.log(4 / 3.5)
    bigram_ratio = math.log(3 / 2.5)
    unseen_ratio = math.log(2 / 2.5)
    expected = [
        (2 * unigram_ratio + bigram_ratio) / 3,
        (unigram_ratio + 2 * unseen_ratio) / 3,
    ]
    assert [row["log_ratio"] for row in rows] == pytest.approx(expected, abs=1e-4)


def test_drops_spam_and_keeps_heavily_duplicated_clean_text(spark):
    clean = [(n, generate_text(n, 200)) for n in range(200)] + [
        (None, generate_text(-1, 200))
    ] * 2
    clean += [
        (1000 + n, generate_text(0, 200, ("ka", "lo", "mi", "zu"))) for n in range(200)
    ]
    spam = [(2000 + n, generate_text(n, 200).replace(" ", " $$$ ")) for n in range(30)]
    docs = make_documents(spark, clean + spam)
    log_ratios = fit_log_ratios(docs, docs.filter("doc_id < 100"), max_trusted=80)
    filtered_df = drop_low_quality(docs, log_ratios)
    expected = Counter(row[:1] for row in clean)
    assert (
        filtered_df.columns == docs.columns
        and row_counts(filtered_df, "doc_id") == expected
    )
    assert (
        row_counts(evaluate_quality(docs, log_ratios).filter("kept"), "doc_id")
        == expected
    )


def test_empty_input_produces_empty_output(spark):
    docs = documents(spark, [])
    assert evaluate_quality(docs, fit_log_ratios(docs, docs)).isEmpty()


def test_sample_corpus_metrics_match_reference_and_verdicts_match_labels(
    spark, data_dir
):
    result_df = quality_verdicts(spark, data_dir)
    assert_native(result_df)
    assert "Exchange" not in executed_plan(result_df)
    labels = dict(
        read_table(spark, data_dir, "labels").select("doc_id", "quality").collect()
    )
    confusion = Counter()
    for doc, row in zip(
        collect_sorted(read_table(spark, data_dir, "documents")),
        collect_sorted(result_df),
        strict=True,
    ):
        assert reference_metrics(doc["text"]).items() <= row.items()
        confusion[labels.get(doc["doc_id"]), row["kept"]] += not row["base_failed"]
    assert confusion[1, False] == 0 and confusion[0, False] > 9 * confusion[0, True]
