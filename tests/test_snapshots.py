"""Tests for snapshot diffs, where each run's digests are the baseline for the next run."""

from pathlib import Path

import pytest

from loadbay.plans.snapshots.chain import snapshot_chain
from loadbay.plans.snapshots.diff import (
    SnapshotError,
    diff_extracts,
    diff_files,
    snapshot_diff,
)
from loadbay.plans.snapshots.digest_sets import check_digest_sets, refresh_digest_sets
from loadbay.sources.landing import Landing
from loadbay.sources.tables import StagingArea
from tests.support import md5, stored, values


def _read_sorted_lines(directory: Path) -> list[str]:
    return sorted(
        line
        for path in directory.glob("part-*")
        for line in path.read_text().splitlines()
    )


def test_diff_uses_previous_day_digests_as_baseline(spark, site, tmp_path):
    def run_diff(digests_path: str | Path, snapshot: str, day: str) -> list[tuple]:
        snapshot_path = site.deliver(day, snapshot)
        return values(
            diff_files(spark, str(digests_path), snapshot_path, str(tmp_path / day))
        )

    digests_path = site.deliver(
        "digests", f"{md5('a').upper()}\n{md5('a')}\n{md5('gone')}\n"
    )
    assert run_diff(digests_path, "a\r\n\nb\tc\nA", "monday") == [(3, 1, 2)]
    assert _read_sorted_lines(tmp_path / "monday/diffs") == ["A", "b\tc"]
    assert _read_sorted_lines(tmp_path / "monday/md5s") == sorted(
        map(md5, ["a", "A", "b\tc"])
    )

    assert run_diff(tmp_path / "monday/md5s", "b\tc\na\n", "tuesday") == [(2, 2, 0)]
    with pytest.raises(FileExistsError):
        run_diff(tmp_path / "monday/md5s", "other\n", "tuesday")
    assert not (tmp_path / "tuesday/diffs").exists()
    assert run_diff(tmp_path / "tuesday/md5s", "A\n", "wednesday") == [(1, 0, 1)]


def test_diff_preserves_bom_and_accepts_empty_baseline(spark, site, tmp_path):
    def run_diff(digests_path: str | Path, snapshot: str, day: str) -> list[tuple]:
        snapshot_path = site.deliver(f"_{day}", snapshot)
        return values(
            diff_files(spark, str(digests_path), snapshot_path, str(tmp_path / day))
        )

    digests_path = site.deliver(".digests", md5("\ufeffa"))
    assert run_diff(digests_path, "\ufeffa\na\n", "marked") == [(2, 1, 1)]
    assert run_diff(tmp_path / "marked/md5s", "", "empty") == [(0, 0, 0)]
    assert not list((tmp_path / "empty/md5s").iterdir())
    assert run_diff(tmp_path / "empty/md5s", "a\n", "full") == [(1, 0, 1)]


@pytest.mark.parametrize(
    ("digests", "snapshot", "reason"),
    [
        (f"{md5('a')}\tx\n", "a\n", "bad_digest_set"),
        (md5("a"), "a\na\r\n", "repeated_line"),
    ],
)
def test_failed_diff_writes_no_output(
    spark, site, output_dir, digests, snapshot, reason
):
    with pytest.raises(SnapshotError, match=f"^{reason}"):
        diff_files(
            spark,
            site.deliver("old", digests),
            site.deliver("new", snapshot),
            output_dir,
        )
    assert not Path(output_dir).exists()


def test_allow_repeats_deduplicates_lines(spark, site, output_dir):
    digests_path = site.deliver("old", "")
    snapshot_path = site.deliver("new", "a\na\r\n")
    assert values(
        diff_files(spark, digests_path, snapshot_path, output_dir, allow_repeats=True)
    ) == [(1, 0, 1)]
    assert _read_sorted_lines(Path(output_dir, "diffs")) == ["a"]


def test_diff_of_extracts_against_own_digests_is_empty(spark, awkward_dir, tmp_path):
    assert not snapshot_diff(spark, awkward_dir, f"{tmp_path}/first").isEmpty()
    runs_df, digests_df = (
        spark.read.parquet(f"{tmp_path}/first/{name}") for name in ("runs", "md5s")
    )
    assert set(values(runs_df, "status")) == {"ok", "bad_digest_set", "repeated_line"}
    assert set(values(digests_df.join(runs_df, "file_id"), "status")) == {"ok"}

    landing = StagingArea(spark, awkward_dir).landing
    ok_files_df = landing.files.join(
        runs_df.filter("status = 'ok'"), "file_id", "left_semi"
    )
    assert diff_extracts(
        Landing(ok_files_df, landing.lines), digests_df, f"{tmp_path}/second"
    ).isEmpty()
    assert not list((tmp_path / "second/diffs").rglob("part-*"))


def test_snapshot_chain_skips_failed_files_and_resumes_in_next_batch(
    spark, tables, output_dir
):
    tables.control("CODE,1")
    tables.extract("CODE", "0226", ["a", "b"])
    failed_file_id = tables.extract("CODE", "0227", ["c", "c"])
    tables.extract("CODE", "0228", ["b", "c"])
    first_batch_df = snapshot_chain(spark, tables.write(), output_dir, "1")
    assert values(first_batch_df, "line", "baseline_file_id") == [
        ("a", None),
        ("b", None),
        ("c", 1),
    ]
    assert values(stored(spark, output_dir, "failed_files"), "file_id") == [
        failed_file_id
    ]

    tables.clear("landing_files", "extract_lines")
    tables.extract("CODE", "0229", ["a", "c"])
    assert values(snapshot_chain(spark, tables.write(), output_dir, "2"), "line") == [
        "a"
    ]
    assert values(stored(spark, output_dir, "new_lines"), "line") == [
        "a",
        "a",
        "b",
        "c",
    ]


def test_refresh_digest_sets_is_idempotent(spark, awkward_dir, output_dir):
    first_run_rows = values(refresh_digest_sets(spark, awkward_dir, output_dir, "1"))
    assert (
        values(refresh_digest_sets(spark, awkward_dir, output_dir, "2"))
        == first_run_rows
    )


def test_malformed_digests_are_quarantined(spark, tables, output_dir):
    for line in (md5("a"), f" {md5('a')}"):
        tables.add("prior_digests", site_id=1, table_name="CODE", line=line)
    check_digest_sets(spark, tables.write(), output_dir)
    assert values(spark.read.parquet(f"{output_dir}/malformed_digests"), "line") == [
        f" {md5('a')}"
    ]
