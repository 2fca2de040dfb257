"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

import loadbay
from loadbay.cli import FILE_JOBS, build_parser, main, get_table_jobs
from loadbay.plans.intake.deliveries import missing_extract_dates
from tests.support import values


def test_job_parameters_are_parsed_as_typed_arguments():
    parse_args = build_parser().parse_args
    args = parse_args(["missing-extract-dates", "tables", "--last-day", "2024-03-09"])
    assert args.job is missing_extract_dates
    assert (args.first_day, args.last_day) == (date(2024, 2, 26), date(2024, 3, 9))
    args = parse_args(["check-file-tokens", "a", "b", "3", ",", "--strict"])
    assert (args.paths, args.expected, args.strict) == (["a", "b"], 3, True)


def test_table_jobs_can_read_capture_folders_output(spark, site, tmp_path, capsys):
    site.deliver("site7/VISIT_20240226_20240226_230000.EXT", "1\tAda\t\n2\tBo\t")
    site.deliver("site7/notes.txt", "not an extract\n")
    data_dir = f"{tmp_path}/tables"
    save_dir = f"{tmp_path}/inventory"
    assert (
        main(
            [
                "capture-folders",
                *site.folders,
                data_dir,
                "--site-pattern",
                r"/site(\d+)/",
            ]
        )
        == 0
    )
    assert main(["landing-inventory", data_dir, "--save", save_dir]) == 0
    inventory = values(
        spark.read.parquet(save_dir), "site_id", "table_name", "records", "size_bytes"
    )
    assert inventory == [(7, "VISIT", 2, 12)]
    assert "2024-02-26" in capsys.readouterr().out


def test_invalid_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["digest-path", f"{tmp_path}/missing"]) == 1
    assert "missing doesn't exist" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(loadbay.__file__).parent.parent / "README.md").read_text("utf-8")
    job_names = [job.__name__ for job in (*FILE_JOBS, *get_table_jobs())]
    assert [name for name in job_names if f"`{name}`" not in readme] == []
