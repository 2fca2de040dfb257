"""Tests for the five stages from raw documents to packed sequences, using synthetic texts."""

from itertools import pairwise

import corpus_pipeline
from loadbay.operators.frames import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def write_corpus(spark, corpus_dir, rows, labels):
    docs = with_clashing_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = create_local_df(spark, labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return docs


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rows = [
        (n, generate_text(n, 80), None, "hot" if n < 50 else None) for n in range(60)
    ]
    long_text = generate_text(99, 3000)
    rows += [(70, long_text, "kl", "hot"), (71, long_text + "  ", "kl", "hot")]
    rows += [
        (72, long_text + " ka", "kl", "hot"),
        (73, generate_text(98, 80).replace(" ", " ### "), "kl", "a"),
    ]
    rows += [(100 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        rows[0]
    ]
    docs = write_corpus(
        spark, tmp_path, rows, [(n, 1) for n in range(0, 60, 2)] + [(1, None)]
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == docs.columns for df in stage_dfs[:-1])
    ids = [
        {row.doc_id for row in df.select("doc_id").collect()}
        for df in [docs, *stage_dfs]
    ]
    low_quality, exact_dups, near_dups, sampled_out, not_packed = (
        a - b for a, b in pairwise(ids)
    )
    assert low_quality == {73, *range(100, 100 + len(EDGE_CASE_TEXTS))}
    assert (exact_dups, near_dups, not_packed) == ({70}, {72}, set())
    assert sampled_out and sampled_out.isdisjoint(range(50, 60))
    assert packed_df.filter("piece = 0").count() == len(ids[-1])


def test_single_document_source_barely_affects_sampling_of_other_sources(spark):
    sources = ["hot"] * 950 + [f"site{n % 19}" for n in range(1900)]
    rows = [(n, "word " * 10, None, source) for n, source in enumerate(sources)]

    def get_sampled_ids(rows) -> set[int]:
        mixed_df = corpus_pipeline.balance_sources(
            spark, create_local_df(spark, rows, DOCUMENTS_SCHEMA), ""
        )
        return {row.doc_id for row in mixed_df.collect()}

    baseline_ids = get_sampled_ids(rows)
    ids_with_rare_source = get_sampled_ids([*rows, (-1, "word " * 10, None, None)])
    assert ids_with_rare_source >= {-1, *range(950, len(rows))}
    assert len(baseline_ids ^ ids_with_rare_source) <= 2 and len(baseline_ids) < len(
        rows
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
