"""Tests for the sparse rule ensemble classifier. The spam examples are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadbay.llm.quality_classifier import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
)
from loadbay.llm.queries import quality_scores, read_table
from loadbay.llm.text_statistics import text_statistics
from loadbay.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native,
    collect_sorted,
    documents,
    executed_plan,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_on_short_text(spark):
    stats = (
        spark.range(1)
        .select(text_statistics(F.lit("GO 42!\n\nGO 42!\n## a.")))
        .first()[0]
    )
    assert stats.asDict() == pytest.approx(
        {
            "words": 6,
            "word_length": 20 / 6,
            "line_words": 2,
            "distinct_words": 4 / 6,
            "distinct_pairs": 4 / 5,
            "distinct_lines": 2 / 3,
            "capital_runs": 2 / 6,
            "numbers": 2 / 6,
            "symbol_runs": 1 / 6,
            "exclamations": 2 / 6,
            "pauses": 1 / 6,
        }
    )


def test_rules_compile_to_one_native_expression(spark):
    rule = (Condition("words", True, 1.0), Condition("numbers", False, 0.0))
    ensemble = RuleEnsemble(-1.0, {rule: 1.0})
    scored_df = score_quality(documents(spark, ["a b", "a 1", "a", None]), ensemble)
    assert [row["score"] for row in collect_sorted(scored_df)] == pytest.approx(
        [0.5, *[0.2689] * 3], abs=1e-4
    )
    assert [row["predicted"] for row in collect_sorted(scored_df)] == [1, 0, 0, 0]
    assert str(ensemble) == "-1.000\n+1.000 if words > 1 and numbers <= 0"
    assert RuleEnsemble.from_json(ensemble.to_json()) == ensemble
    assert_native(scored_df)
    assert "Exchange" not in executed_plan(scored_df)


def test_learns_spam_despite_null_duplicate_and_unmatched_labels(spark):
    texts = [
        generate_text(n, 30 + n).replace(" ", (" ", " ", "!! ", " | ")[n % 4])
        for n in range(120)
    ]
    labels = [(n, int(n % 4 < 2)) for n in range(80)] + [
        (0, 1),
        (81, None),
        (None, 1),
        (999, 0),
    ]
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS])
    ensemble = fit_rule_ensemble(
        docs, create_local_df(spark, labels, LABELS_SCHEMA), max_labelled=70, trees=4
    )
    scored_rows = collect_sorted(score_quality(docs, ensemble))
    assert [row["predicted"] for row in scored_rows[80:120]] == [1, 1, 0, 0] * 10
    assert all(0 <= row["score"] <= 1 for row in scored_rows)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 1), (1, 0)], 0.5)]
)
def test_score_falls_back_to_prior_without_training_signal(spark, labels, score):
    docs = documents(spark, ["same", "same"])
    ensemble = fit_rule_ensemble(docs, create_local_df(spark, labels, LABELS_SCHEMA))
    assert score_quality(docs, ensemble).first().score == pytest.approx(score)
    assert score_quality(documents(spark, []), ensemble).isEmpty()


def test_held_out_recall_per_class_on_sample_corpus(spark, data_dir):
    labels = dict(
        read_table(spark, data_dir, "labels").select("doc_id", "quality").collect()
    )
    rows = quality_scores(spark, data_dir).filter("held_out").collect()
    confusion = Counter((labels.get(row.doc_id), row.predicted) for row in rows)
    assert (
        confusion[1, 1] > 19 * confusion[1, 0] and confusion[0, 0] > 9 * confusion[0, 1]
    )
