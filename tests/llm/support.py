"""Helpers for building small synthetic corpora and checking results against DuckDB."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.frames import create_local_df

# Output and intermediate column names used by the operators.
CLASHING_COLUMNS = """row rank score words hash key length start piece digest claim winner document
    fingerprint block n_tokens weight epoch end label statistics kept host path segment""".split()

# Synthetic edge cases: null, empty, blank, short, non-ASCII, duplicate and very long texts.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "Two WORDS",
    "ÉCOLE İ \u212a \u00a0nbsp\u2003em \u0085 x\x00y 😀😀 中文字 ",
    "a  b   c \n d\n\n e's  'll <|endoftext|> 12 345 ",
    "12345 !!! ...",
    "long " * 30_000,
    "x" * 20_000,
)


def generate_text(
    seed: int, n_words: int, syllables: Sequence[str] = ("ka", "lo", "mi", "ren", "tu")
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0 and the clashing columns."""
    return make_documents(spark, enumerate(texts))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_matches_sql(result_df: DataFrame, sql: str, **tables: DataFrame) -> None:
    """Assert that the result matches a DuckDB query on the query's columns, in any row order."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table.toArrow())
        expected = connection.sql(sql)
        assert row_counts(result_df, *expected.columns) == Counter(expected.fetchall())


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native(df: DataFrame) -> None:
    banned_operators = ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    assert not [name for name in banned_operators if name in executed_plan(df)]
