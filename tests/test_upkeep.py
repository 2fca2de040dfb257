"""Tests for post-load maintenance: reloads, rollbacks, downstream handoffs and purges."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from loadbay.plans.loading.batch import load_batch
from loadbay.plans.loading.reload import reload_quarantined_rows
from loadbay.plans.warehouse.purge import purge_processed_rows
from loadbay.plans.warehouse.rollback import rollback_warehouse
from tests.support import run_reference_sql, stored, values

VISITS_TABLE = "staging/NWTAP_VISIT"


def _list_version_dirs(base_dir: str, table: str) -> list[Path]:
    return sorted(Path(base_dir, table).glob("*/v*"))


def test_rolled_back_file_reloads_without_rewriting_other_tables(
    spark, tables, output_dir
):
    tables.loadable("VISIT", "ID INTEGER, NAME TEXT 3")
    tables.loadable("PLAN", "ID INTEGER")
    failed_file_id = tables.extract("VISIT", "0226", ["1\tAda", "2\tCyril"])
    tables.extract("VISIT", "0227", ["3\tBo"])
    tables.extract("PLAN", "0226", ["9"])
    load_batch(spark, tables.write(), output_dir, "1")
    plan_versions = _list_version_dirs(output_dir, "staging/NWTAP_PLAN")

    counts = values(rollback_warehouse(spark, output_dir))
    assert counts == [("NWTAP_PLAN", 1, 0, 0, 1), ("NWTAP_VISIT", 2, 1, 0, 1)]
    assert values(stored(spark, output_dir, "files_to_reload"), "file_id") == [
        failed_file_id
    ]
    assert values(stored(spark, output_dir, "deleted_rows/NWTAP_VISIT"), "NAME") == [
        "Ada"
    ]
    assert stored(spark, output_dir, "quarantine").isEmpty()

    tables.rows["table_columns"][1]["max_length"] = 9
    outcomes = values(load_batch(spark, tables.write(), output_dir), "outcome")
    assert outcomes == ["duplicate_file", "duplicate_file", "loaded"]
    assert values(rollback_warehouse(spark, output_dir), "rows_deleted") == [0, 0]
    assert values(stored(spark, output_dir, VISITS_TABLE), "ID") == [1, 2, 3]
    assert _list_version_dirs(output_dir, "staging/NWTAP_PLAN") == plan_versions


def test_reload_matches_reference_validation_under_original_and_corrected_configs(
    spark, any_dir
):
    table_overrides = {
        table: f"corrected_{table}" for table in ("column_maps", "table_columns")
    }
    initial_results = run_reference_sql("line_verdicts", any_dir).to_pylist()
    quarantined_keys = {
        (row["file_id"], row["line_pos"]) for row in initial_results if row["refusal"]
    }
    expected = [
        (
            *line_fields,
            reject_reason or "reloaded",
            column,
            int(not reject_reason),
            cells,
            None if reject_reason else "20240306020000",
        )
        for *line_fields, reject_reason, column, cells in map(
            dict.values,
            run_reference_sql("line_verdicts", any_dir, **table_overrides).to_pylist(),
        )
        if tuple(line_fields[:2]) in quarantined_keys
    ]
    assert "reloaded" in {row[3] for row in expected}
    assert values(reload_quarantined_rows(spark, any_dir)) == sorted(expected)


def test_purges_only_expired_processed_rows_from_staging_tables(
    spark, tables, output_dir
):
    cutoff = datetime(2024, 2, 25, 5)
    expired_ts = cutoff - timedelta(microseconds=1)
    rows = [
        ("NWTAP_A", "Y", expired_ts),
        ("NWTAP_A", "Y", cutoff),
        ("NWTAP_A", None, expired_ts),
    ]
    rows += [
        ("NWTAP_A", "Y", None),
        ("C2_NWTAP_A", "Y", expired_ts),
        ("", "Y", expired_ts),
        ("_a b+%/é", "Y", expired_ts),
    ]
    for i, (table, process_code, inserted_at) in enumerate(rows):
        audit_fields = {
            "etl_unique_key": bytes([i]),
            "etl_prcs_cd": process_code,
            "etl_insrt_dttm": inserted_at,
        }
        tables.add("staged_rows", table_name=table, cells=[], **audit_fields)
    assert values(purge_processed_rows(spark, tables.write(), output_dir)) == [
        ("", 1, 0, 0, 1, expired_ts),
        ("C2_NWTAP_A", 1, 1, 0, 0, None),
        ("NWTAP_A", 4, 1, 1, 3, cutoff),
        ("_a b+%/é", 1, 0, 0, 1, expired_ts),
    ]
    assert not any(
        values(purge_processed_rows(spark, tables.write(), output_dir), "rows_purged")
    )
    assert values(stored(spark, output_dir, "expired_folders"), "folder") == [
        f"file:{output_dir}/staging/{table}/imported/v1"
        for table in ("C2_NWTAP_A", "NWTAP_A")
    ]
