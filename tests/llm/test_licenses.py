"""Tests for license scanning, using synthetic texts that embed public license notices."""

import pytest

from loadbay.llm.license_templates import NOTICES, Template
from loadbay.llm.licenses import scan_licenses
from loadbay.llm.queries import BASE_LICENSE_PLACES_SQL, license_labels, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    assert_native,
    collect_sorted,
    documents,
    make_documents,
    executed_plan,
)


def collect_spans(spark, texts, **options) -> list[list[tuple]]:
    rows = collect_sorted(scan_licenses(documents(spark, texts), **options))
    return [
        [(span["label"], span["start"], span["end"]) for span in row["spans"]]
        for row in rows
    ]


def test_base_license_positions_match_sql(spark, data_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY-NC",
        "cc by nc cc by nc, UNDER\nthe (MIT) license",
        "under the old mit license; under the mit; the mit license; under the mit licenseé",
        "filler " * 50_000 + "Apache License, Version 2.0",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for input_dir in (data_dir, str(tmp_path)):
        docs = read_table(spark, input_dir, "documents")
        assert_matches_sql(
            license_labels(spark, input_dir), BASE_LICENSE_PLACES_SQL, documents=docs
        )


def test_labels_include_base_and_additional_licenses(spark, tmp_path):
    texts = ["All rights reserved. CC BY-NC", "nothing to find here"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted(license_labels(spark, str(tmp_path)))
    assert [(row["base_labels"], row["labels"], row["score"]) for row in rows] == [
        ("cc-by-nc", "all-rights-reserved,cc-by-nc", 1.0),
        ("", "", 0.0),
    ]


def test_tolerates_small_edits_by_merging_nearby_alignment_diagonals(spark):
    words = [f"w{n}" for n in range(30)]
    texts = [
        ["intro", *words[:10], "two", "more", *words[10:20], *words[21:]],
        [*words, *words],
        [*words[:15], *["far"] * 20, *words[15:]],
        words[::-1],
    ]
    spans = collect_spans(
        spark, map(" ".join, texts), templates=[Template("t", " ".join(words), 0.7)]
    )
    assert spans == [[("t", 1, 32)], [("t", 0, 30), ("t", 30, 60)], [], []]


def test_detects_each_notice_when_reflowed_and_edited(spark):
    texts = [notice.text.replace(" the ", "\n * THE said ", 1) for notice in NOTICES]
    for notice, spans in zip(
        NOTICES, collect_spans(spark, texts, templates=NOTICES), strict=True
    ):
        assert [label for label, *_ in spans] == [notice.label]


def test_distinct_texts_are_scanned_separately_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "cc by nc"),
        (None, "not a license"),
        (1, "cc by nc"),
        (1, "cc by nc"),
    ]
    span_counts = [
        (row.doc_id or 0, len(row.spans))
        for row in scan_licenses(make_documents(spark, rows)).collect()
    ]
    assert sorted(span_counts) == [(0, 0), (0, 1), (1, 1)]


def test_accepts_empty_inputs_and_rejects_short_templates(spark):
    assert collect_spans(spark, []) == []
    assert collect_spans(spark, ["cc by nc"], templates=[]) == [[]]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        collect_spans(spark, [], templates=[Template("mit", "MIT license")])


def test_scan_is_native_and_shuffles_once(spark, data_dir):
    result_df = license_labels(spark, data_dir)
    assert_native(result_df)
    assert executed_plan(result_df).count("Exchange hashpartitioning") == 1
