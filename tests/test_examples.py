"""Tests for reports on small inputs with hand-computed results. Log lines are synthetic."""

from datetime import date, datetime

from loadbay.plans.intake.deliveries import frozen_feeds
from loadbay.plans.intake.duplicates import duplicate_files, reordered_duplicates
from loadbay.plans.loading.admission import preview_rejects
from loadbay.plans.loading.stage import rejection_summary
from loadbay.plans.logs.pages import failed_load_diagnosis
from loadbay.plans.profiling.foreign_keys import discover_foreign_keys
from loadbay.plans.runs.reconcile import load_recoveries
from loadbay.plans.runs.workload import load_concurrency
from loadbay.plans.snapshots.changes import changed_fields, keyed_changes
from loadbay.plans.snapshots.diff import snapshot_diff_runs
from loadbay.plans.snapshots.repeats import conflicting_keys, repeated_lines
from loadbay.plans.warehouse.claim_links import orphan_claims
from loadbay.plans.warehouse.migration_checks import (
    migration_violations,
    schema_changes,
    verify_migration,
)
from loadbay.streaming.logs import stream_attempt_pages, stream_log_levels
from loadbay.streaming.runs import stream_batch_status
from tests.support import md5, values


def _at(hour: int, minute: int = 0) -> datetime:
    return datetime(2024, 2, 24, hour, minute)


def test_detects_exact_and_reordered_duplicate_files(spark, tables):
    tables.loadable("CODE", "ID TEXT")
    tables.control("SILENT,1")
    for data_date, lines in {
        "0226": "ab",
        "0227": "ab",
        "0228": "ba",
        "0229": "c",
    }.items():
        tables.extract("CODE", data_date, list(lines))
    tables.extract("CODE", "0301", ["a\r", "", "b"])
    tables.add("checksum_registry", entry_id=1, line=md5("c\n").upper() + "  /old")
    data_dir = tables.write()
    first_path = tables.rows["landing_files"][0]["file_path"]
    assert values(duplicate_files(spark, data_dir)) == [
        (2, md5("a\nb\n"), "twin", first_path),
        (4, md5("c\n"), "registered", "/old"),
    ]
    reordered = values(reordered_duplicates(spark, data_dir))
    assert reordered == [(2, 1, 2, True), (3, 1, 2, False), (5, 1, 2, False)]
    stale_feeds = values(frozen_feeds(spark, data_dir))
    assert stale_feeds == [(1, "CODE", date(2024, 2, 26), date(2024, 2, 28), 3, False)]
    assert values(preview_rejects(spark, data_dir), "file_id", "reason") == [
        (None, "no_files"),
        (2, "duplicate_file"),
        (4, "duplicate_file"),
        (5, "field_count"),
    ]


def test_detects_changes_between_snapshots(spark, tables):
    tables.loadable("MEMBER", "ID INTEGER, BORN DATE")
    tables.extract("MEMBER", "0226", ["1\t1/2/2014", "2\tx", "3\tgone", "\tno key"])
    tables.extract("MEMBER", "0228", ["1\t01/02/2014", "2\tearlier", "2\tx", "4\tnew"])
    changes_df = keyed_changes(spark, tables.write())
    assert values(changes_df, "record_key", "change_type", "old_line", "new_line") == [
        ("1", "update", "1\t1/2/2014", "1\t01/02/2014"),
        ("3", "delete", "3\tgone", None),
        ("4", "insert", None, "4\tnew"),
    ]
    field_changes = values(changed_fields(spark, tables.write()))
    assert field_changes == [
        ("MEMBER", 1, "ID", 2, 0, 0),
        ("MEMBER", 2, "BORN", 2, 1, 1),
    ]


def test_detects_duplicate_lines_and_key_conflicts_within_file(spark, tables):
    tables.control("CODE,3")
    tables.extract("CODE", "0226", ["1\ta\tx", "2\ta\tx", "1\ta\tx\r", "2\ta\ty"])
    tables.extract("CODE", "0226", ["1\ta\tx"], site_id=2)
    for site_id, line in [(1, md5("1\ta\tx").upper()), (1, md5("gone")), (2, "cut")]:
        tables.add("prior_digests", site_id=site_id, table_name="CODE", line=line)
    data_dir = tables.write()
    assert values(repeated_lines(spark, data_dir)) == [
        (1, md5("1\ta\tx"), "1\ta\tx", 2, 1, 3)
    ]
    assert values(conflicting_keys(spark, data_dir)) == [(1, "2", 2, 2, "2\ta\ty", [3])]
    runs = values(snapshot_diff_runs(spark, data_dir))
    assert runs == [(1, "repeated_line", 3, 1, 2, 1), (2, "bad_digest_set", 1, 0, 1, 0)]


def test_validates_claims_against_point_in_time_member_snapshot(spark, tables):
    tables.loadable("MEMBER", "MEMBER_ID INTEGER")
    tables.loadable("CLAIM", "CLAIM_ID TEXT 2, MEMBER_ID INTEGER")
    tables.extract("MEMBER", "0227", ["1"])
    tables.extract("MEMBER", "0229", ["2"])
    tables.extract("CLAIM", "0226", ["c1\t1"])
    tables.extract("CLAIM", "0228", ["c2\t1", "c3\t2", "long\t", "longer\t"])
    data_dir = tables.write()
    orphans = values(
        orphan_claims(spark, data_dir), "claim_id", "member_file_id", "reason"
    )
    assert orphans == [("c1", None, "no_snapshot"), ("c3", 1, "unknown_member")]
    foreign_keys = values(discover_foreign_keys(spark, data_dir))
    assert foreign_keys == [("CLAIM", 2, "MEMBER_ID", "MEMBER", True, 2, 2, 1.0)]
    rejections = values(
        rejection_summary(spark, data_dir), "reason", "refused_lines", "example_value"
    )
    assert rejections == [("too_long", 2, "long")]


def test_validates_migration_target_against_source_table(spark, tables):
    tables.catalog("NWTAP_A", "ID TEXT, NAME TEXT, OLD TEXT")
    tables.catalog("C2_NWTAP_A", "NEW TEXT, ID TEXT, NAME TEXT 3")
    source_rows = {1: ["1", None], 2: ["2", "Ada"], 3: ["3", "Cyril"]}
    target_rows = {1: ["own", "1"], 2: [None, "2", "ada"], 4: []}
    for table, rows in {"NWTAP_A": source_rows, "C2_NWTAP_A": target_rows}.items():
        for key, cells in rows.items():
            tables.add(
                "staged_rows",
                etl_unique_key=bytes([key]),
                table_name=table,
                cells=cells,
            )
    data_dir = tables.write()
    findings = values(
        verify_migration(spark, data_dir), "row_key", "finding", "differing_columns"
    )
    assert findings == [
        ("02", "different", ["NAME"]),
        ("03", "missing", []),
        ("04", "extra", []),
    ]
    assert values(
        schema_changes(spark, data_dir), "column_name", "change_type", "blocks_copy"
    ) == [
        ("ID", "moved", False),
        ("NAME", "retyped", False),
        ("NEW", "added", False),
        ("OLD", "dropped", True),
    ]
    violations = values(migration_violations(spark, data_dir))
    assert violations == [("NWTAP_A", "03", "NAME", "too_long", "Cyril")]


def test_reports_failed_load_and_successful_retry(spark, tables):
    tables.run("A.EXT", 5, started_at=_at(1, 30), finished_at=_at(2, 10))
    tables.run("A.EXT", 4, started_at=_at(1), finished_at=_at(1, 30), job_id="job_1")
    tables.run("B.EXT", None, started_at=_at(2, 5), finished_at=_at(3))
    tables.job("/h/1", ["http://h/1"])
    tables.rows["job_history"][0]["tasks"][0]["attempts"][0] |= {
        "status": "FAILED",
        "host": "h",
    }
    tables.page("http://h/1", "a.OuterException: x\nCaused by: a.InnerError")
    data_dir = tables.write()
    assert values(failed_load_diagnosis(spark, data_dir)) == [
        (2, "T", "A.EXT", "problem", 1, "a0", "h", "a.InnerError"),
        (3, "T", "B.EXT", "unreadable", 0, None, None, None),
    ]
    hourly_concurrency = values(load_concurrency(spark, data_dir))
    assert hourly_concurrency == [(_at(1), 2, 1, _at(1)), (_at(2), 2, 2, _at(2, 5))]
    assert values(load_recoveries(spark, data_dir)) == [
        (1, "A.EXT", 2, 1, _at(1), 4, True, 1800),
        (1, "B.EXT", 1, 1, _at(2, 5), 0, False, None),
    ]
    assert values(stream_batch_status(spark, data_dir)) == [
        ("1", 3, 2, 1, 5, "pending")
    ]


def test_log_streams_handle_refetched_and_late_pages(spark, tables):
    events = "2024-02-24 01:09:59,999 INFO a: one\n2024-02-24 01:10:00,000 INFO a: two"
    tables.job("/h/1", ["http://h/1", "http://h/late"])
    tables.page("http://h/1", events, http_status=503)
    tables.page("http://h/1", events, fetched_at=_at(1))
    tables.page("http://h/late", events.split("\n")[0], fetched_at=_at(1, 1))
    level_counts = values(stream_log_levels(spark, tables.write()))
    assert level_counts == [(_at(1), "INFO", 2, 2), (_at(1, 10), "INFO", 1, 1)]
    assert values(stream_attempt_pages(spark, tables.write())) == [
        ("/h/1", "http://h/1", True, 2, _at(1)),
        ("/h/1", "http://h/late", False, None, None),
    ]
