"""Tests for URL allow/block rules, using synthetic URLs."""

import random

from loadbay.llm.queries import URL_VERDICTS_SQL, read_table, url_verdicts
from loadbay.llm.urls import apply_url_rules
from loadbay.operators.frames import create_local_df
from tests.llm.support import (
    assert_matches_sql,
    collect_sorted,
    row_counts,
    with_clashing_columns,
)

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def judge(spark, pages, rules, **options):
    pages = with_clashing_columns(create_local_df(spark, pages, PAGES))
    return apply_url_rules(pages, create_local_df(spark, rules, RULES), **options)


def test_verdicts_match_sql(spark, data_dir, tmp_path):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "HTTP://WWW.Example.NET/en/a?b#c",
        "http://example.net/EN/",
        "http://example.net?/en/",
        "http://badexample.net/en/",
        "http://example.net.org/fr/://example.com/de/",
        "http://É.example.com/de/\n" + "x" * 100_000,
    ]
    create_local_df(spark, enumerate(urls), PAGES).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    for input_dir in (data_dir, str(tmp_path)):
        pages_df = read_table(spark, input_dir, "pages")
        assert_matches_sql(
            url_verdicts(spark, input_dir), URL_VERDICTS_SQL, pages=pages_df
        )


def test_nested_rules_across_range_partitions_match_brute_force(spark, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)

    def generate_host_and_path(max_depth: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_depth))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_depth)))

    rules = {
        generate_host_and_path(3): rng.choice(["allow", "block"]) for _ in range(200)
    }
    pages = [generate_host_and_path(5) for _ in range(2000)] + [
        ("b.a.a", "/xy/x")
    ] * 1000

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            (len(h + p), len(h), h + p, verdict)
            for (h, p), verdict in rules.items()
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[2:] if matches else (None, "allow")

    urls = enumerate(f"http://{host}{path}" for host, path in pages)
    rows = collect_sorted(
        judge(spark, urls, [(*key, value) for key, value in rules.items()]), "page_id"
    )
    assert [(row["rule"], row["verdict"]) for row in rows] == [
        find_longest_match(*page) for page in pages
    ]


def test_edge_case_rules_and_duplicate_pages(spark):
    rules = [
        ("A", None, "allow"),
        ("a", "", "block"),
        (None, "/", "block"),
        ("b", "/", None),
    ]
    pages = [(1, "x://a"), (1, "x://a"), (None, "x://b/")]
    actual = row_counts(judge(spark, pages, rules), "page_id", "rule", "verdict")
    assert actual == {(1, "a", "block"): 1, (None, None, "allow"): 1}


def test_empty_tables(spark):
    assert judge(spark, [], [("a", "/", "block")]).isEmpty()
    assert judge(spark, [(1, "x://a/")], [], default="block").first().verdict == "block"
