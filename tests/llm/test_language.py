"""Tests for the segmentation lattice and language identification, using synthetic languages."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loadbay.llm.language import identify_languages, train_language_model
from loadbay.llm.lattice import PART_BYTES, Lattice, PieceTrie
from loadbay.llm.queries import document_languages, read_table
from loadbay.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    row_counts,
    documents,
    generate_text,
)

TRIE = PieceTrie([b"ab", b"ba", b"aba", b"abab", b"bbb", b" a"])
LABELLED_SCHEMA = "doc_id bigint, lang string, text string"


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [
        (i, piece) for i, piece in enumerate(TRIE.pieces) if word.startswith(piece)
    ]
    return [
        [i, *rest]
        for i, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def test_lattice_matches_brute_force_segmentation():
    words = [b"a", b" ababab", b"bbbbaba", "é".encode(), b"bb"]
    counts = np.array([1, 2, 3, 4, 5])
    probs = np.random.default_rng(0).dirichlet(np.ones(len(TRIE.pieces)), 2).T
    lattice = Lattice(TRIE, pa.array(words))
    likelihoods = [
        sum(probs[path].prod(axis=0) for path in enumerate_segmentations(word))
        for word in words
    ]
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))

    expected = np.zeros(len(probs))
    for word, count, likelihood in zip(words, counts, likelihoods, strict=True):
        for path in enumerate_segmentations(word):
            np.add.at(expected, path, count * probs[path, 0].prod() / likelihood[0])
    assert lattice.expected_counts(np.log(probs[:, 0]), counts) == pytest.approx(
        expected
    )


def test_likelihood_includes_every_byte_of_long_word():
    length = 10 * PART_BYTES + 1
    log_probs = np.full((len(TRIE.pieces), 1), math.log(0.001))
    actual = Lattice(TRIE, pa.array([b"x" * length, b"x"])).log_likelihoods(log_probs)
    assert actual[:, 0] == pytest.approx([length * math.log(0.001), math.log(0.001)])


def test_predicts_from_full_text_and_marks_non_alphabetic_text_undetermined(spark):
    zw_syllables = ("zö", "sch", "wy", "pf")
    rows = [(n, "kl", generate_text(n, 50)) for n in range(20)]
    rows += [(20 + n, "zw", generate_text(n, 50, zw_syllables)) for n in range(20)]
    rows += [
        (40, None, generate_text(0, 50)),
        (41, "zw", None),
        (None, "xx", "no id"),
        rows[0],
    ]
    model = train_language_model(
        create_local_df(spark, rows, LABELLED_SCHEMA), TRIE, max_docs_per_language=9
    )
    assert model.languages == ("kl", "zw")
    assert np.exp(model.log_probs).sum(axis=0) == pytest.approx(1, abs=1e-4)

    texts = [
        generate_text(99, 5).upper(),
        generate_text(98, 300) + " " + generate_text(98, 3000, zw_syllables),
        *EDGE_CASE_TEXTS,
        "\u0301",
    ]
    predictions = collect_sorted(identify_languages(documents(spark, texts), model))
    assert [row["lang_pred"] for row in predictions[:2]] == ["kl", "zw"]
    for text, row in zip(texts, predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row["lang_pred"] in model.languages and 0.5 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0.0)
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_ties_resolve_to_first_language(spark):
    training_df = create_local_df(
        spark, [(1, "b", "abab"), (2, "a", "abab")], LABELLED_SCHEMA
    )
    model = train_language_model(training_df, TRIE, iterations=1)
    predictions_df = identify_languages(documents(spark, ["abab"]), model)
    assert row_counts(predictions_df, "lang_pred", "score") == {("a", 0.5): 1}


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(
        create_local_df(spark, [], LABELLED_SCHEMA), TRIE, iterations=1
    )
    assert (
        identify_languages(documents(spark, ["abc"]), model).first().lang_pred == "und"
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    labels = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = document_languages(spark, data_dir).collect()
    match_counts = Counter(
        row.lang_pred == labels[row.doc_id] for row in rows if row.held_out
    )
    assert len(rows) == len(labels) and match_counts.total() > len(rows) / 5
    assert match_counts[True] >= 0.98 * match_counts.total()
