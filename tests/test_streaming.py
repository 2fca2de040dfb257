"""Streams resume from their checkpoints, and replaying a micro-batch is idempotent."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from loadbay.operators.frames import create_local_df
from loadbay.sources.landing import LinesByFile
from loadbay.sources.tables import SCHEMAS, StagingArea
from loadbay.streaming.arrivals import (
    ContinuousLoad,
    DeliverySessions,
    stream_load_landing,
    watch_folder,
)
from loadbay.streaming.lines import CurrentClaims, NewLines, stream_field_counts
from loadbay.streaming.logs import CapturedLogs
from loadbay.streaming.queries import StreamFolder, await_queries
from tests.support import md5, run_reference_sql, stored, values


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends rows to a job's source and waits for the job to process them."""

    def append_and_process(job, table: str, df) -> None:
        df.write.mode("append").parquet(f"{tmp_path}/inbox")
        await_queries(
            job.start(
                spark.readStream.schema(SCHEMAS[table]).parquet(f"{tmp_path}/inbox")
            )
        )

    return append_and_process


def _inject_failure_after(func):
    def call_and_fail(*args):
        func(*args)
        raise OSError("lost before the increment was marked as done")

    return call_and_fail


def test_loads_each_distinct_file_content_exactly_once(spark, any_dir, output_dir):
    eligible = set(
        zip(*run_reference_sql("eligible_deliveries", any_dir).to_pydict().values())
    )
    loaded = values(stream_load_landing(spark, any_dir, output_dir))
    assert set(loaded) <= eligible
    assert [row[0] for row in loaded] == sorted({row[0] for row in eligible})
    logged = values(stored(spark, output_dir, "status_log"), "file_id", "inserted")
    assert logged == sorted(row[3:] for row in loaded)


def test_watch_folder_resumes_after_restart(spark, site, output_dir):
    site.deliver("sub folder/VISIT_20240226_20240226_230000.EXT", "1\tAda\t\n")
    watch_folder(spark, *site.folders, output_dir)
    site.deliver_visits("0225", "1\tAda\t\n")
    site.deliver_visits("0227", "2\tBo\t\n")
    manifest_df = watch_folder(spark, *site.folders, output_dir)
    outcomes = values(manifest_df, "run_no", "outcome")
    assert outcomes == [(1, "loaded"), (2, "duplicate_file"), (2, "loaded")]
    assert values(stored(spark, output_dir, "staging/NWTAP_VISIT"), "ID") == [1, 2]


def test_watch_folder_detects_corrected_files_and_hidden_paths(spark, site, output_dir):
    site.deliver_visits("0226", "1\tshort\n")
    site.deliver_visits("0227", "")
    assert values(watch_folder(spark, *site.folders, output_dir), "outcome") == [
        "field_count"
    ]
    site.deliver_visits("0226", "1\tAda\t\n")
    site.deliver_visits("0227", "2\tBo\t\n")
    site.deliver("_resend/VISIT_20240228_20240228_230000.EXT", "3\tCy\t\n")
    manifest_df = watch_folder(spark, *site.folders, output_dir, files_per_increment=2)
    assert values(manifest_df, "run_no") == [1, 2, 2, 3]
    assert values(stored(spark, output_dir, "staging/NWTAP_VISIT"), "ID") == [1, 2, 3]


def test_micro_batch_prunes_most_lines_from_other_files(spark, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = LinesByFile(
        spark.range(8000).selectExpr("id % 80 AS file_id", "id AS line_pos")
    )
    scanned_df = lines.landing_of(spark.range(7, 8).toDF("file_id")).lines
    assert scanned_df.filter("file_id = 7").count() == 100 and scanned_df.count() < 3000


def test_continuous_load_replay_is_idempotent(
    spark, tables, feed, output_dir, monkeypatch
):
    tables.loadable("VISIT", "ID INTEGER")
    tables.extract("VISIT", "0226", ["1", "2"])
    staging = StagingArea(spark, tables.write())
    job = ContinuousLoad(
        spark, staging.config, StreamFolder(output_dir), lambda _: staging.landing
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(job, "load_increment", _inject_failure_after(job.load_increment))
        feed(job, "landing_files", staging.landing.files)
    stream_df = spark.readStream.schema(SCHEMAS["landing_files"]).parquet(
        f"{output_dir}/../inbox"
    )
    await_queries(job.start(stream_df))
    assert values(job.result(), "deliveries", "inserted") == [(1, 2)]


def test_late_and_replayed_claims_preserve_latest_version(
    spark, tables, feed, output_dir, monkeypatch
):
    tables.loadable("CLAIM", "CLAIM_ID INTEGER, STATUS_CD TEXT")
    old_file_id = tables.extract("CLAIM", "0226", ["1\tOPEN", "2\tOPEN"])
    new_file_id = tables.extract("CLAIM", "0227", ["1\t", "x\tPAID"])
    staging = StagingArea(spark, tables.write())
    job = CurrentClaims(staging.landing.files, staging.config, StreamFolder(output_dir))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(job.claims, "upsert", _inject_failure_after(job.claims.upsert))
        feed(
            job,
            "extract_lines",
            staging.landing.lines.filter(f"file_id = {new_file_id}"),
        )
    feed(job, "extract_lines", staging.landing.lines.filter(f"file_id = {old_file_id}"))
    claims = values(job.result(), "claim_id", "status_cd", "file_id", "versions")
    assert claims == [(1, None, new_file_id, 2), (2, "OPEN", old_file_id, 1)]
    assert values(spark.read.parquet(f"{output_dir}/quarantine"), "bad_value") == ["x"]


def test_micro_batch_replay_writes_new_lines_exactly_once(
    spark, tables, feed, output_dir, monkeypatch
):
    tables.add("prior_digests", site_id=1, table_name="CODE", line=md5("old"))
    first_file_id = tables.extract("CODE", "0226", ["old", "a", "a\r"])
    second_file_id = tables.extract("CODE", "0227", ["a", "b", "old"])
    staging = StagingArea(spark, tables.write())
    job = NewLines(
        staging.landing.files, staging.read("prior_digests"), StreamFolder(output_dir)
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(
            job, "append_increment", _inject_failure_after(job.append_increment)
        )
        feed(
            job,
            "extract_lines",
            staging.landing.lines.filter(f"file_id = {first_file_id}"),
        )
    feed(
        job,
        "extract_lines",
        staging.landing.lines.filter(f"file_id = {second_file_id}"),
    )
    assert values(job.result(), "line") == ["a", "b"]


def test_late_arrival_merges_two_sessions(spark, tables, feed, output_dir):
    for hour, minute in [(1, 0), (2, 0), (1, 30)]:
        tables.extract(
            "CLAIM", "0226", [], arrived_at=datetime(2024, 2, 27, hour, minute)
        )
    files_df = StagingArea(spark, tables.write()).landing.files
    job = DeliverySessions(spark, StreamFolder(output_dir))
    feed(job, "landing_files", files_df.filter("file_id < 3"))
    assert values(job.result(), "files") == [1, 1]
    feed(job, "landing_files", files_df.filter("file_id = 3"))
    assert values(job.result()) == [
        (1, datetime(2024, 2, 27, 1), datetime(2024, 2, 27, 2), 3, 1)
    ]


def test_replay_quarantines_once_and_preserves_spark_conf(
    spark, awkward_dir, output_dir
):
    original_conf = spark.conf.getAll
    counts_df = stream_field_counts(spark, awkward_dir, output_dir)
    quarantined = values(
        spark.read.parquet(f"{output_dir}/quarantine"), "file_id", "line_pos"
    )
    assert (
        len(set(quarantined))
        == len(quarantined)
        == sum(values(counts_df, "bad_records"))
        > 0
    )
    assert spark.conf.getAll == original_conf
    with pytest.raises(FileExistsError, match="already holds a stream"):
        stream_field_counts(spark, awkward_dir, output_dir)


@pytest.mark.parametrize(
    "limit", [timedelta(seconds=0.5), timedelta(seconds=2.5)], ids=str
)
def test_fetch_join_on_skewed_url_matches_brute_force_search(
    spark, output_dir, set_option, limit
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(0)

    def generate_event() -> tuple[str, datetime]:
        elapsed = timedelta(seconds=rng.randrange(400) / 4)
        return rng.choice("aaab"), datetime(2024, 3, 1) + elapsed

    jobs = {f"/h/{i:03}": generate_event() for i in range(400)}
    fetches = [(*generate_event(), fetch_id) for fetch_id in range(80)]
    rows = [(url, ts, path, None) for path, (url, ts) in jobs.items()]
    rows += [(url, ts, None, fetch_id) for url, ts, fetch_id in fetches]
    schema = (
        "log_url string, seen_at timestamp_ntz, history_path string, fetch_id bigint"
    )
    expected = []
    for path, (url, end) in jobs.items():
        matches = [
            (ts, fetch_id)
            for fetch_url, ts, fetch_id in fetches
            if fetch_url == url and end <= ts <= end + limit
        ]
        expected.append((path, url, bool(matches), *min(matches, default=(None, None))))
    job = CapturedLogs(spark, StreamFolder(output_dir), limit)
    columns = "history_path", "log_url", "captured", "fetched_at", "fetch_id"
    assert values(job.match(create_local_df(spark, rows, schema)), *columns) == expected
