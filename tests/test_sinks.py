"""Tests that writes to stored tables are atomic and idempotent."""

import pytest
from pyspark.errors import PySparkException

from loadbay.operators.frames import create_local_df
from loadbay.operators.joins import MAX_PUSHDOWN_VALUES, prune_by_keys
from loadbay.sinks import upserts
from loadbay.sinks.registry import Registry
from loadbay.sinks.stored import StoredTable, read_stored_table, replace_parts
from loadbay.sinks.text_files import write_named_files
from tests.support import md5, physical_plan, values


def test_rewriting_partition_overwrites_only_that_partition(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "odd [name] {x}"), "id bigint")
    table.write(spark.range(0, 2), "_a/b")
    table.write(spark.range(5, 6), "c")
    before_overwrite_df = table.read()
    table.write(spark.range(3, 4), "_a/b")
    assert values(before_overwrite_df, "id") == [0, 1, 5]
    assert values(read_stored_table(spark, table.path), "id") == [3, 5]
    assert values(read_stored_table(spark, table.path, "_a/b"), "id") == [3]


def test_failed_write_leaves_table_unchanged(spark, output_dir):
    table = StoredTable(spark, output_dir, "id bigint")
    table.write(spark.range(1))
    failing_df = spark.range(80).selectExpr(
        "if(id < 79, id, raise_error('lost')) AS id"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.write(failing_df)
    assert values(table.read(), "id") == [0]
    table.write(spark.range(2))
    assert values(table.read(), "id") == [0, 1]


def test_multi_partition_overwrite_is_atomic(spark, output_dir):
    table = StoredTable(spark, output_dir, "id bigint")
    replace_parts(spark, output_dir, {"a": spark.range(1), "": spark.range(1, 2)})
    failing_df = spark.range(1).selectExpr("CAST(raise_error('lost') AS BIGINT) AS id")
    with pytest.raises(PySparkException, match="lost"):
        replace_parts(spark, output_dir, {"a": spark.range(7, 8), "": failing_df})
    assert values(table.read(), "id") == [0, 1]
    replace_parts(spark, output_dir, {"": spark.range(1).selectExpr("'retyped' AS id")})
    assert values(read_stored_table(spark, output_dir), "id") == ["0", "retyped"]


def test_upserts_are_idempotent_across_replays_and_compaction(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(upserts, "COMPACT_EVERY", 2)
    schema = "key string, value int"
    table = upserts.UpsertTable(spark, output_dir, schema, ["key"])
    batches = [{"a": 1, "b": 1}, {"b": 2, "c": 2}, {"a": None}, {"c": 4}]
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(
            create_local_df(spark, batches[batch_id].items(), schema), batch_id
        )
    assert values(table.read()) == [("a", None), ("b", 2), ("c", 4)]
    assert values(table.read_touched(3)) == [("c", 4)]
    assert "EqualTo(key,c)" in physical_plan(table.read_touched(3))


def _rows_scanned(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_small_digest_lookup_avoids_full_registry_scan(spark, output_dir):
    def create_files_df(*bounds: int):
        ids_df = spark.range(*bounds, numPartitions=1)
        return ids_df.selectExpr(
            "md5(string(id)) AS content_md5", "string(id) AS file_path"
        )

    registry = Registry(spark, output_dir)
    registry.add(create_files_df(100, 100 + 5 * MAX_PUSHDOWN_VALUES), "history")
    registry.add(create_files_df(90, 110), "recent")
    assert values(registry.table.read(["recent"]), "file_path") == list(
        map(str, range(90, 100))
    )

    null_digest_df = spark.range(1).selectExpr("string(NULL)", "'no digest'")
    pruned_df = prune_by_keys(
        registry.entries(), create_files_df(60, 92).union(null_digest_df), "content_md5"
    )
    assert values(pruned_df, "file_path") == ["90", "91"]
    assert _rows_scanned(pruned_df) == 10
    assert prune_by_keys(
        registry.entries(), create_files_df(0), "content_md5"
    ).isEmpty()


def test_write_named_files_sanitizes_names_to_prevent_path_traversal(spark, tmp_path):
    chunks = [("../a", 2, "two"), ("../a", 1, "one "), ("é" * 200 + ".log", 1, "long")]
    chunks_df = create_local_df(spark, chunks, "file_name string, no int, text string")
    write_named_files(chunks_df, ["no"], str(tmp_path / "logs"))
    paths_by_content = {
        path.read_text(): path for path in tmp_path.rglob("*") if path.is_file()
    }
    assert paths_by_content.keys() == {"one two", "long"}
    assert paths_by_content["one two"] == tmp_path / "logs" / f"{md5('../a')}-.._a"
    assert paths_by_content["long"].name.endswith("é.log")
