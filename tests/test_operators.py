"""Tests for the distributed operators against plain Python reference implementations."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from loadbay import filesystem
from loadbay.operators import checksums, joins, packing
from loadbay.operators.bloom import BloomTable, bloom_prefilter
from loadbay.operators.frames import create_local_df
from loadbay.operators.graphs import connected_components, follow_links
from loadbay.operators.ordering import running_total, with_previous, with_record_numbers
from loadbay.operators.scratch import (
    materialize,
    materialize_with_size,
    run_concurrently,
    scratch_scope,
)
from loadbay.plans.intake.duplicates import file_digests
from loadbay.sources.folders import read_landing
from loadbay.sources.landing import Landing
from tests.support import md5, physical_plan, values


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 100)
    skewed_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 50, 1)) AS key", "id"
    )
    lookup_rows = [(7, "hot"), (7, "twice"), (2, "cold"), (None, "matches nothing")]
    lookup_df = create_local_df(spark, lookup_rows, "key int, value string")
    joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], how, ["id"])
    assert values(joined_df) == values(skewed_df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, set_option, monkeypatch):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 1000)
    skewed_df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    joined_df = joins.lookup_join(
        skewed_df, spark.range(-1, 90_000).toDF("key"), ["key"], spread_by=["id"]
    )
    rows_per_partition = values(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(rows_per_partition) == 90_000
    assert max(rows_per_partition) < 18_000


def test_lookup_join_broadcasts_only_within_size_limit(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "2KB")
    assert joins.broadcast_limit(spark) == 8192

    def get_join_plan(lookup_row_count: int) -> str:
        df = spark.range(10_000)
        lookup_df = spark.range(lookup_row_count)
        return physical_plan(
            joins.lookup_join(df, lookup_df, ["id"], spread_by=["id"], size_bound=10**9)
        )

    assert "SortMergeJoin" not in get_join_plan(10)
    assert "SortMergeJoin" in get_join_plan(5000)


def test_broadcast_config_rejects_oversized_table(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_CONFIG_ROWS", 5)
    with pytest.raises(ValueError, match="more than 5 rows"):
        joins.broadcast_config(spark.range(6))


def _random_positions(rng: Random) -> list[int]:
    """Return sorted, distinct positions of both signs, in dense clusters separated by large gaps."""
    starts = [-(2**63), -500, 2**18 - 50, 2**41 - 50, 2**63 - 1000]
    return sorted({start + rng.randrange(1000) for start in starts for _ in range(60)})


def test_running_total_accumulates_across_blocks(spark):
    rng = Random(1)
    groups = {
        key: [(pos, rng.randint(-3, 5)) for pos in _random_positions(rng)]
        for key in "ab"
    }
    rows = [(key, *row) for key, group in groups.items() for row in group]
    df = create_local_df(spark, rows, "key string, at bigint, step bigint")
    totals = [
        total
        for group in groups.values()
        for total in accumulate(step for _, step in group)
    ]
    actual = values(running_total(df, ["key"], "at", "step", "total"))
    assert actual == [(*row, total) for row, total in zip(rows, totals)]


def test_record_numbers_match_rank_within_file(spark):
    rng = Random(2)
    ranked_rows = [
        (file_id, pos, rank)
        for file_id in (1, 2)
        for rank, pos in enumerate(_random_positions(rng), 1)
    ]
    sampled_rows = sorted(rng.sample(ranked_rows, 40))

    def to_df(rows):
        return create_local_df(
            spark, [row[:2] for row in rows], "file_id bigint, line_pos bigint"
        )

    assert (
        values(with_record_numbers(to_df(sampled_rows), to_df(ranked_rows)))
        == sampled_rows
    )


def test_with_previous_finds_previous_row_across_range_partitions(spark, set_option):
    set_option("spark.sql.adaptive.enabled", "false")
    numbers = sorted(Random(3).sample(range(200), 50))
    df = create_local_df(
        spark, [("alone", 7), *[("hot", n) for n in numbers]], "key string, no int"
    )
    result_df = with_previous(df, ["key"], ["no"], F.col("no"), "before")
    expected = [("hot", n, previous) for n, previous in zip(numbers, [None, *numbers])]
    assert values(result_df) == [("alone", 7, None), *expected]


def test_blockwise_packing_matches_sequential_greedy_packing(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_BITS", 2)
    rng, expected = Random(4), []
    for file_id, weights in enumerate([[0, 1, 2, 3], [0] * 12 + [1], [1], [3]]):
        group_start = group_weight = prev_record_no = None
        for record_no in (n for n in range(1, 150) if rng.random() < 0.95):
            weight = rng.choice(weights)
            if (
                prev_record_no != record_no - 1
                or group_weight >= 4
                or group_weight + weight > 4
            ):
                group_start, group_weight = record_no, 0
            group_weight = group_weight + weight
            prev_record_no = record_no
            expected.append((file_id, record_no, weight, group_start))
    schema = "file_id bigint, record_no bigint, weight int, capacity int"
    records_df = create_local_df(spark, [(*row[:3], 4) for row in expected], schema)
    packed_df = packing.pack_consecutive(records_df)
    assert (
        values(packed_df, "file_id", "record_no", "weight", "group_start") == expected
    )


def test_block_summary_size_is_bounded_by_capacity():
    block = packing._Block(list(range(4096)), [0] * 4096, capacity=4)
    assert block.outcomes() == [[0, 0, 0, 0]]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = range(300)
    star = range(1000, 1200)
    pair = (5000, 5001)
    edges = [
        *zip(chain, chain[1:]),
        *[(star[-1], leaf) for leaf in star[:-1]],
        pair,
        pair[::-1],
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    grouped_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert values(grouped_df, "nodes") == [list(chain), list(star), list(pair)]


def test_follow_links_detects_roots_dangling_links_and_cycles(spark):
    links = {
        node: node - 1 for node in [*range(1, 70), *range(101, 120), *range(201, 240)]
    }
    links |= {0: None, 200: 205, 300: 300, 301: None}

    def traverse(node: int) -> tuple:
        path = [node]
        while links[path[-1]] in links:
            if len(path) > len(links):
                return node, "cyclic", None, None
            path.append(links[path[-1]])
        return (
            node,
            "rooted" if links[path[-1]] is None else "dangling",
            path[-1],
            len(path) - 1,
        )

    result_df = follow_links(
        create_local_df(spark, links.items(), "node bigint, next bigint")
    )
    assert values(result_df) == [traverse(node) for node in sorted(links)]


def test_persisted_bloom_filter_has_no_false_negatives(spark, output_dir):
    keys_df = spark.range(40_000).withColumn("key", F.xxhash64("id"))
    BloomTable.build(keys_df.filter("id < 20000"), "key", 20_000, output_dir)
    probed_df = BloomTable.load(spark, output_dir).probe(
        keys_df, "key", "found", ["id"]
    )
    hit_counts = Counter(row.id < 20_000 for row in probed_df.filter("found").collect())
    assert hit_counts[True] == 20_000
    assert hit_counts[False] < 40


def test_large_files_are_hashed_in_chunks(spark, tables, monkeypatch, set_option):
    monkeypatch.setattr(checksums, "IN_MEMORY_BYTES", 20)
    set_option("spark.sql.adaptive.enabled", "false")
    set_option("spark.sql.files.maxRecordsPerFile", "40")
    lines = ["\ufeffé\r", *map(str, range(1000)), ""]
    tables.file("whole", lines)
    tables.file("cut", lines, final_newline=False)
    tables.file("small", ["a"])
    tables.file("empty")
    contents = ["\n".join(lines) + "\n", "\n".join(lines), "a\n", ""]
    assert values(
        file_digests(spark, tables.write()), "file_id", "size_bytes", "content_md5"
    ) == [
        (file_id, len(content.encode()), md5(content))
        for file_id, content in enumerate(contents, 1)
    ]


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    spark_context = spark.sparkContext
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    assert checkpoint_dir.rpartition(":")[2].lstrip("/") in unscoped_df.inputFiles()[0]
    assert unscoped_df.count() == 3
    assert not filesystem.exists(spark_context, scoped_df.inputFiles()[0])


@pytest.mark.parametrize(
    ("limit", "most_rows"), [("10m", 2050), ("600", 7000), ("-1", 20_000)]
)
def test_bloom_prefilter_keeps_all_matches_without_shuffle(
    spark, set_option, limit, most_rows
):
    set_option("spark.sql.autoBroadcastJoinThreshold", limit)
    lookup_keys = materialize_with_size(
        spark.range(0, 20_000, 10).selectExpr("int(id) AS id")
    )
    filtered_df = bloom_prefilter(spark.range(20_000), lookup_keys, ["id"])
    ids = values(filtered_df, "id")
    assert filtered_df.columns == [
        "id"
    ] and "Exchange hashpartitioning" not in physical_plan(filtered_df)
    assert (
        set(range(0, 20_000, 10)) <= set(ids) and len(set(ids)) == len(ids) <= most_rows
    )


def test_with_text_returns_exact_lines_above_broadcast_limit(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "600")
    lines_df = spark.range(20_000).selectExpr(
        "id % 3 AS file_id", "id AS line_pos", "hex(id) AS line"
    )
    landing = Landing(lines_df.select("file_id").distinct(), lines_df)
    result_df = landing.with_text(lines_df.filter("line_pos % 10 = 0").drop("line"))
    assert values(result_df) == [
        (pos, pos % 3, f"{pos:X}") for pos in range(0, 20_000, 10)
    ]


def test_with_text_reads_plain_file_lines_across_bitmaps_and_splits(
    spark, tmp_path, set_option
):
    set_option("spark.sql.files.maxPartitionBytes", "150000")
    lines = [
        "x" * 400_000 if pos == 5 else "" if pos == 6 else str(pos)
        for pos in range(1, 140_001)
    ]
    (tmp_path / "A.EXT").write_text("\n".join(lines))
    landing = read_landing(spark, str(tmp_path))
    positions = [1, 5, 6, 32_768, 32_769, *range(40_000, 60_000, 7), 98_305, 140_000]
    positions_df = landing.files.selectExpr(
        "file_id", f"explode(array{tuple(positions)}) AS line_pos"
    )
    expected = [(pos, lines[pos - 1]) for pos in positions]
    assert values(landing.with_text(positions_df), "line_pos", "line") == expected
    labelled_df = landing.with_text(positions_df.withColumn("label", F.col("line_pos")))
    assert values(labelled_df, "label", "line") == expected
