"""Jobs that modify stored rows or maintain a log are idempotent."""

from datetime import date

from loadbay.plans.runs.reconcile import close_batches, reconcile_loads
from loadbay.plans.warehouse.cleanup import deduplicate_staged_rows, with_kept_keys
from loadbay.plans.warehouse.members import member_history, merge_members
from loadbay.plans.warehouse.migration import (
    migrate,
    migrate_database,
    stop_during_copy,
)
from loadbay.plans.warehouse.repair import repair_successors
from loadbay.plans.warehouse.rollback import rollback_failed_loads
from loadbay.sinks.staged import StagedTables
from loadbay.sinks.warehouse import FolderWarehouse
from loadbay.sources.tables import StagingArea
from tests.support import assert_same_rows, run_reference_sql, stored, values


def test_migrates_catalog_tables_by_column_name(spark):
    spark.sql("CREATE DATABASE migration")
    table_queries = {
        "old_a": "SELECT 1 AS id, 'x' AS name",
        "new_old_a": "SELECT 'x' AS name, 2.5 AS added, 1L AS id LIMIT 0",
        "old_b": "SELECT 1 AS id",
        "new_old_b": "SELECT 7 AS id",
        "old_c": "SELECT 1 AS id, 2 AS dropped",
        "new_old_c": "SELECT 1 AS id LIMIT 0",
        "old_d": "SELECT 1 AS id",
        "older": "SELECT 1 AS id",
    }
    for table, query in table_queries.items():
        spark.sql(query).write.saveAsTable(f"migration.{table}")
    assert values(migrate_database(spark, "migration", r"OLD\_%", "NEW_")) == [
        ("old_a", "new_old_a", "migrated", 1, 1),
        ("old_b", "new_old_b", "skipped", 0, 1),
        ("old_c", "new_old_c", "failed", 0, 0),
        ("old_d", "new_old_d", "not_reached", 0, None),
    ]
    assert values(spark.table("migration.new_old_a")) == [("x", None, 1)]


def test_migration_copies_atomically_and_retries_only_failed_table(
    spark, tables, output_dir
):
    for table in ("NWTAP_A", "NWTAP_B"):
        tables.catalog(table, "ID TEXT")
        tables.catalog(f"C2_{table}", "ADDED TEXT, ID TEXT")
        tables.add("staged_rows", etl_unique_key=b"key", table_name=table, cells=["1"])
    staging = StagingArea(spark, tables.write())
    warehouse = FolderWarehouse.of(staging.read("table_columns"), output_dir)
    warehouse.fill(staging.read("staged_rows"), ["NWTAP_A", "NWTAP_B"])

    failed_run_df = migrate(warehouse, transform=stop_during_copy(2))
    assert values(failed_run_df, "old_table", "outcome") == [
        ("NWTAP_A", "migrated"),
        ("NWTAP_B", "failed"),
    ]
    assert values(warehouse.read("C2_NWTAP_A"), "ADDED", "ID") == [(None, "1")]
    assert warehouse.read("C2_NWTAP_B").isEmpty()
    assert values(migrate(warehouse), "old_table", "outcome", "rows_after") == [
        ("NWTAP_A", "skipped", 1),
        ("NWTAP_B", "migrated", 1),
    ]


def test_deduplication_accounts_for_all_rows_and_leaves_no_duplicates(
    spark, awkward_dir, output_dir
):
    removed_count = deduplicate_staged_rows(spark, awkward_dir, output_dir).count()
    deduped_df = spark.read.parquet(f"{output_dir}/staged_rows/removed=false").drop(
        "kept_key"
    )
    assert (
        0
        < removed_count
        == StagingArea(spark, awkward_dir).read("staged_rows").count()
        - deduped_df.count()
    )
    assert with_kept_keys(deduped_df).filter("kept_key IS NOT NULL").isEmpty()


def test_rollback_is_idempotent(spark, awkward_dir, output_dir):
    def run_rollback() -> int:
        return sum(
            values(
                rollback_failed_loads(spark, awkward_dir, output_dir), "rows_deleted"
            )
        )

    first_delete_count = run_rollback()
    second_delete_count = run_rollback()
    assert first_delete_count > second_delete_count == 0
    assert (
        StagedTables(spark, f"{output_dir}/deleted_rows").audit_rows().count()
        == first_delete_count
    )
    assert not stored(spark, output_dir, "files_to_reload").isEmpty()


def test_merge_members_is_idempotent(spark, awkward_dir, output_dir):
    first_df, second_df = (
        merge_members(spark, awkward_dir, output_dir) for _ in range(2)
    )
    assert values(second_df, "member_id", "cells") == values(
        first_df, "member_id", "cells"
    )
    assert set(values(second_df, "action")) <= {"same", "keep"}


def test_member_history_skips_already_processed_dates(spark, awkward_dir, output_dir):
    initial_history = values(member_history(spark, awkward_dir, output_dir))
    assert values(member_history(spark, awkward_dir, output_dir)) == initial_history


def test_late_and_corrected_member_files_rebuild_history(spark, tables, output_dir):
    def build_history() -> list[tuple]:
        history_df = member_history(spark, tables.write(), output_dir)
        return values(
            history_df, "member_id", "version_no", "line", "valid_from", "valid_to"
        )

    def make_date(day: int) -> date:
        return date(2024, 2, day)

    tables.control("MEMBER,2")
    for data_date in ("0221", "0223", "0225"):
        tables.extract("MEMBER", data_date, ["1\ta", "2\ta"])
    build_history()
    tables.clear("landing_files", "extract_lines")
    tables.extract("MEMBER", "0222", ["1\tlate", "2\ta"])
    tables.file("MEMBER_20240225_20240228_000000.EXT", ["1\ta"])
    assert build_history() == [
        ("1", 1, "1\ta", make_date(21), make_date(22)),
        ("1", 2, "1\tlate", make_date(22), make_date(23)),
        ("1", 3, "1\ta", make_date(23), None),
        ("2", 1, "2\ta", make_date(21), make_date(25)),
    ]


def test_successor_repair_is_idempotent_and_preserves_added_columns(
    spark, tables, output_dir
):
    tables.catalog("NWTAP_A", "ID TEXT")
    tables.catalog("C2_NWTAP_A", "ADDED TEXT, ID TEXT")
    source_rows = {1: [None], 2: ["right"], 3: ["missing"]}
    target_rows = {1: ["own", None], 2: ["own", "wrong"], 4: ["own", "surplus"]}
    for table, rows in {"NWTAP_A": source_rows, "C2_NWTAP_A": target_rows}.items():
        for key, cells in rows.items():
            tables.add(
                "staged_rows",
                etl_unique_key=bytes([key]),
                table_name=table,
                cells=cells,
            )
    repaired_df = repair_successors(spark, tables.write(), output_dir)
    assert_same_rows(
        repaired_df.toArrow(), run_reference_sql("repair_successors", tables.write())
    )
    assert values(repaired_df, "row_key", "action", "cells") == [
        ("01", "same", ["own", None]),
        ("02", "update", ["own", "right"]),
        ("03", "insert", [None, "missing"]),
        ("04", "remove", None),
    ]
    assert (
        values(repair_successors(spark, tables.write(), output_dir), "action")
        == ["same"] * 3
    )
    replaced_df = stored(spark, output_dir, "_replaced_rows/C2_NWTAP_A")
    assert values(replaced_df, "ID", "repair_action") == [
        ("surplus", "remove"),
        ("wrong", "update"),
    ]


def test_each_run_is_logged_once(spark, tables, output_dir):
    tables.run("A.EXT", inserted=5)
    tables.run("B.EXT", inserted=None)
    reconcile_loads(spark, tables.write(), output_dir)
    tables.run("B.EXT", inserted=4)
    reconcile_loads(spark, tables.write(), output_dir)
    assert values(stored(spark, output_dir, "status_log"), "line") == [
        "Problem loading table T from B.EXT. Recs in file: 5. Processed: 5. Inserted: 4",
        "Table T successfully loaded from A.EXT. Recs in file: 5. Processed: 5. Inserted: 5",
    ]
    assert values(stored(spark, output_dir, "unreadable_reports"), "run_id") == [2]


def test_open_batches_are_retained_until_closed(spark, tables, output_dir):
    tables.run("A.EXT", inserted=None, batch_id="silent")
    tables.run("A.EXT", inserted=4, batch_id="failed")
    close_batches(spark, tables.write(), output_dir)
    assert values(stored(spark, output_dir, "open_batches"), "batch_id") == [
        "failed",
        "silent",
    ]
    tables.clear("load_runs")
    tables.run("A.EXT", inserted=5, batch_id="silent")
    close_batches(spark, tables.write(), output_dir)
    assert values(stored(spark, output_dir, "open_batches"), "batch_id") == ["failed"]
