"""Tests for reading documents and splitting them into words, using synthetic texts."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from loadbay.llm.licenses import LICENSE_WORD
from loadbay.llm.queries import read_documents
from loadbay.llm.text import WORD, words
from tests.llm.support import collect_sorted, documents, executed_plan


@pytest.mark.parametrize(
    ("pattern", "spelled_out"),
    [(WORD, r"[^\x20\x09-\x0D]+"), (LICENSE_WORD, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")],
    ids=["words", "license words"],
)
def test_word_pattern_matches_reference_regex_for_all_code_points(
    spark, pattern, spelled_out
):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    (actual,) = documents(spark, [text]).select(words(F.col("text"), pattern)).first()
    assert actual == re.findall(spelled_out, text)


@pytest.mark.parametrize(
    ("files", "split_size", "is_dealt"),
    [(1, "128m", True), (8, "128m", False), (1, "1m", False)],
)
def test_repartitions_only_when_scan_parallelism_is_low(
    spark, tmp_path, monkeypatch, set_option, files, split_size, is_dealt
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    set_option("spark.sql.files.maxPartitionBytes", split_size)
    rng = random.Random(0)
    table_dir = tmp_path / "documents.parquet"
    rows = [{"doc_id": i, "text": rng.randbytes(40_000).hex()} for i in range(64)]
    table_dir.mkdir()
    for i in range(files):
        part = pa.Table.from_pylist(rows[i::files])
        pq.write_table(part, table_dir / f"{i}.parquet", compression="none")
    docs = read_documents(spark, str(tmp_path))
    assert ("Exchange" in executed_plan(docs)) == is_dealt
    assert collect_sorted(docs) == rows
