"""Tests for task log fetching, consolidation and mining. All hosts and log lines are synthetic."""

import time
from datetime import datetime
from email.message import Message
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError

from loadbay.plans.logs.consolidate import consolidate_files, consolidate_task_logs
from loadbay.plans.logs.fetch import capture_task_logs, fetch_task_logs
from loadbay.plans.logs.pages import log_events
from loadbay.plans.logs.templates import log_templates
from loadbay.sources import web
from loadbay.sources.logs import page_lines
from loadbay.sources.tables import StagingArea
from tests.support import assert_same_rows, run_reference_sql, stored, values


def test_consolidation_writes_one_log_per_job_and_overwrites_existing(
    spark, tables, tmp_path
):
    tables.job("/h/1/job", ["http://h/1", "http://h/lost", "ftp://h/1"])
    tables.job("/h/2/conf.xml", ["http://h/1"])
    tables.page("http://h/1", "<title>x</title><body>one<br> <br>two")
    staging_area = StagingArea(spark, tables.write())
    staging_area.read("job_history").write.json(f"{tmp_path}/jobs")
    staging_area.read("log_pages").write.json(f"{tmp_path}/pages")
    log_path = tmp_path / "logs" / "load_job_1_allTasks.log"
    log_path.parent.mkdir()
    log_path.write_text("an earlier log")

    consolidate_files(
        spark, f"{tmp_path}/jobs", f"{tmp_path}/pages", str(log_path.parent)
    )

    assert list(log_path.parent.glob("*.log")) == [log_path]
    assert log_path.read_text() == (
        "Task Type = MAP,  Attempt Id = a0,  URL = http://h/1\none\ntwo\n\n"
        "Task Type = MAP,  Attempt Id = a1,  URL = http://h/lost\nError retrieving task logs!\n"
    )
    assert values(
        stored(spark, str(log_path.parent), "folders_without_job"), "folder"
    ) == ["/h/2/"]


def test_refetch_requests_only_missing_pages(spark, tables, output_dir):
    def fake_get(url: str, _timeout: float) -> tuple[int, str]:
        if "down" in url:
            raise ConnectionRefusedError("no answer")
        return (404, "purged") if url.endswith("old") else (200, f"log of {url}")

    def fetch_pages(fetcher: web.Fetcher) -> list[tuple]:
        pages_df = fetch_task_logs(spark, tables.write(), output_dir, fetcher)
        return values(pages_df, "url", "http_status", "html", "error")

    tables.job(
        "/h/1",
        ["http://up/1", "http://up/1", "http://up/old", "http://down/1", "file:/x"],
    )
    assert fetch_pages(web.Fetcher(fake_get)) == [
        ("http://down/1", None, None, "ConnectionRefusedError: no answer"),
        ("http://up/1", 200, "log of http://up/1", None),
        ("http://up/old", 404, "purged", None),
    ]
    retried_pages = fetch_pages(web.Fetcher(lambda url, timeout: (200, "back")))
    assert retried_pages == [
        ("http://down/1", 200, "back", None),
        ("http://up/old", 200, "back", None),
    ]


def test_failed_urls_do_not_block_others_and_are_retried_last(
    spark, tables, output_dir
):
    def fake_get(url: str, _timeout: float) -> tuple[int, str]:
        if "broken" in url:
            raise TimeoutError
        return 200, "log"

    def fetch_statuses_in_order() -> list[int | None]:
        fetcher = web.Fetcher(fake_get, threads=1)
        pages_df = fetch_task_logs(
            spark, tables.write(), output_dir, fetcher, tasks_per_host=1
        )
        return [status for _, status in values(pages_df, "fetched_at", "http_status")]

    tables.job("/h/1", [f"http://h/broken{i}" for i in range(8)])
    tables.job("/h/2", [f"http://h/healthy{i}" for i in range(200)])
    assert fetch_statuses_in_order() == [None] * 8 + [200] * 200
    tables.job("/h/3", ["http://h/new"])
    assert fetch_statuses_in_order() == [200] + [None] * 8


def test_capture_fetches_missing_pages_and_writes_log(spark, tables, output_dir):
    def fake_get(url: str, _timeout: float) -> tuple[int, str]:
        if "down" in url:
            raise ConnectionRefusedError
        return (404, "purged") if "old" in url else (200, "fresh")

    def capture_logs() -> list[tuple]:
        counts_df = capture_task_logs(
            spark, tables.write(), output_dir, web.Fetcher(fake_get)
        )
        return values(counts_df, "urls", "reused", "requested", "answered", "lacking")

    tables.job(
        "/h/1",
        [f"http://h/{name}" for name in ("kept", "stale", "old", "down1", "down2")],
    )
    tables.page("http://h/kept", "stored")
    tables.page(
        "http://h/stale", "busy", http_status=503, fetched_at=datetime(2999, 1, 1)
    )
    tables.page("http://h/down1", "busy", http_status=503)
    assert (capture_logs(), capture_logs()) == ([(5, 1, 4, 2, 1)], [(5, 2, 3, 1, 1)])
    log_lines = Path(output_dir, "load_job_1_allTasks.log").read_text().splitlines()
    bodies = [line for line in log_lines if line and not line.startswith("Task Type")]
    assert bodies == [
        "stored",
        "fresh",
        "purged",
        "busy",
        "Error retrieving task logs!",
    ]
    failed_requests_df = stored(spark, output_dir, "failed_requests")
    assert values(failed_requests_df, "http_status") == [None] * 4 + [404] * 2


def test_capture_counts_reflect_stored_pages_when_all_requests_fail(spark, any_dir):
    def fake_get(_url: str, _timeout: float) -> tuple[int, str]:
        raise ConnectionRefusedError

    counts_df = capture_task_logs(
        spark, any_dir, fetcher=web.Fetcher(fake_get, longest_pause_seconds=0)
    )
    assert_same_rows(
        counts_df.toArrow(), run_reference_sql("unanswered_capture_counts", any_dir)
    )


def test_preserves_valid_log_names_and_reports_sanitized_names(
    spark, tables, output_dir
):
    for i, job_name in enumerate(["100%load", "../up"]):
        tables.job(f"/h/{i}", [])
        tables.rows["job_history"][-1]["job_name"] = job_name
    consolidate_task_logs(spark, tables.write(), output_dir)
    ((log_name, stored_name),) = values(stored(spark, output_dir, "renamed_logs"))
    assert log_name == "../up_job_2_allTasks.log"
    written_names = {path.name for path in Path(output_dir).glob("*.log")}
    assert written_names == {"100%load_job_1_allTasks.log", stored_name}


def test_unclosed_script_tags_are_parsed_in_linear_time(spark, tables):
    tables.page(
        "http://h/1",
        "<script>a</script>" + "<script>" * 50_000 + "<style>b</style>text",
    )
    start_time = time.monotonic()
    pages_df = StagingArea(spark, tables.write()).read("log_pages")
    assert values(page_lines(pages_df), "lines") == [["text"]]
    assert time.monotonic() - start_time < 30


def test_http_get_decodes_error_page_with_declared_charset(monkeypatch):
    def fake_urlopen(url: str, timeout: float):
        headers = Message()
        headers["Content-Type"] = "text/html; charset=latin-1"
        raise HTTPError(url, 410, "Gone", headers, BytesIO("purgé".encode("latin-1")))

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    assert web.http_get("http://h/1", 1.0) == (410, "purgé")


def test_log_events_are_partitioned_by_day(spark, tables, output_dir):
    events = [
        "2024-02-24 23:59:59,999 INFO a: late",
        "2024-02-25 00:00:00,000 INFO a: early",
    ]
    tables.page("http://h/1", "\n".join(events))
    log_events(spark, tables.write(), output_dir)
    partitions = sorted(
        path.name for path in Path(output_dir, "log_events").glob("day=*")
    )
    assert partitions == ["day=2024-02-24", "day=2024-02-25"]


def test_log_templates_mask_variables_and_flag_rare_and_new_patterns(spark, tables):
    error_line = "ERROR a.Writer: step failed\n"
    for i, table in enumerate(["CLAIM", "MEMBER", "PLAN", "VISIT", "NOTE"]):
        tables.page(
            f"http://h/{i}",
            f"2024-02-20 01:00:00,000 INFO a.Writer: wrote {i} rows to {table}\n"
            f"2024-02-20 01:00:01,000 INFO a.Reader: opened /in/{table} as '{table}'s file'\n"
            f"2024-02-20 01:00:02,000 {error_line}a.UsualError: {i}</body>",
        )
    tables.page(
        "http://h/novel", f"2024-02-25 01:00:00,000 {error_line}a.NovelError</body>"
    )
    tables.page("http://h/cut", "2024-02-25 01:00:00,000 INFO a.Writer: wrote 1 ro")
    templates_df = log_templates(spark, tables.write(), rare_share=0.1)
    assert values(
        templates_df, "template", "exception", "events", "is_rare", "is_new"
    ) == [
        ("(cut off)", None, 1, False, False),
        ("opened <*> as <*>", None, 5, False, False),
        ("step failed", "a.NovelError", 1, True, True),
        ("step failed", "a.UsualError", 5, False, False),
        ("wrote <*> rows to <*>", None, 5, False, False),
    ]


def test_long_message_with_stray_quotes_is_fully_masked(spark, tables):
    tables.page(
        "http://h/1", "2024-02-20 01:00:00,000 INFO a: " + "'tis " * 40_000 + "no 7\n"
    )
    (template,) = values(log_templates(spark, tables.write()), "template")
    assert template == "<*>tis " * 20_000 + "no <*>"


def test_few_templates_cover_all_events(spark, data_dir):
    event_counts = values(log_templates(spark, data_dir), "events")
    assert sum(event_counts) == run_reference_sql("log_events", data_dir).num_rows
    assert len(event_counts) < sum(event_counts) / 50
