"""Tests for raw file validation and the persisted output of intake jobs."""

import gzip
from pathlib import Path

import pytest

from loadbay import raw_files
from loadbay.plans.intake.broken_records import rejoin_broken_records
from loadbay.plans.intake.configuration import parse_column_maps
from loadbay.plans.intake.duplicates import digest_path, merge_registry
from loadbay.plans.intake.inventory import control_coverage, file_lifecycle
from loadbay.plans.intake.overlaps import overlapping_file_groups
from loadbay.plans.intake.widths import BadRecordError, check_file_tokens, check_folder
from loadbay.sources.folders import read_landing
from tests.support import column_map, md5, physical_plan, run_reference_sql, values


def test_line_numbers_are_preserved_across_input_splits(spark, site, set_option):
    set_option("spark.sql.files.maxPartitionBytes", "2000")
    set_option("spark.sql.files.openCostInBytes", "0")
    lines = [f"{line_no}\r" if line_no % 7 else "" for line_no in range(1, 3001)]
    site.deliver("A.EXT", "\n".join(lines))
    site.deliver("B.EXT", "\ufeffmarked\n")
    actual = values(read_landing(spark, site.landing).lines, "line_pos", "line")
    assert actual == sorted([*enumerate(lines, 1), (1, "\ufeffmarked")])


@pytest.mark.parametrize(
    "content", [b"\n", b"a", b"\n\nab\n\xff\r\n\nlong line\nz", b"a\nb\n\n"]
)
@pytest.mark.parametrize("name", ["plain", "packed.gz"])
def test_reads_each_line_exactly_once_for_any_split_size(
    tmp_path, monkeypatch, content, name
):
    monkeypatch.setattr(raw_files, "READ_BYTES", 3)
    size = (tmp_path / name).write_bytes(
        gzip.compress(content) if "gz" in name else content
    )
    for step in range(1, size + 1):
        splits = [
            (f"file:{tmp_path}/{name}", size, start, start + step)
            for start in range(0, size, step)
        ]
        blocks = [
            block for split in splits for block in raw_files.read_line_blocks(*split)
        ]
        assert blocks and b"\n".join(blocks) == content.removesuffix(b"\n")


def test_check_folder_writes_validation_failures(spark, site, output_dir):
    site.deliver("_resend/.site7/VISIT_20240226_20240226_230000.EXT", "1\t\t\n4\t5\t6")
    site.deliver_visits("0227", "1\t2\t3\n" * 1732 + "1\t2\n\n")
    report_df = check_folder(spark, site.landing, site.control_list, output_dir)
    assert values(report_df, "records", "bad_records", "passed") == [
        (2, 0, True),
        (1734, 2, False),
    ]
    failed_df = spark.read.parquet(f"{output_dir}/width_checks/passed=false")
    assert values(failed_df, "first_bad_record", "first_bad_fields") == [(1733, 2)]


def test_strict_token_check_raises_on_missing_value(spark, site):
    path = site.deliver("_any.csv", "a,b;c\na,,c\n")
    report_df = check_file_tokens(spark, [path], 3, ",;")
    assert values(report_df, "first_bad_record", "first_bad_tokens") == [(2, 2)]
    with pytest.raises(
        BadRecordError, match="record 2 of .*any.csv has 2 tokens, not 3"
    ):
        check_file_tokens(spark, [path], 3, ",;", strict=True)


@pytest.mark.parametrize(("expected", "separators"), [(0, ","), (3, "")])
def test_token_check_requires_positive_count_and_separator(
    spark, site, expected, separators
):
    with pytest.raises(ValueError, match="are needed"):
        check_file_tokens(spark, [site.landing], expected, separators)


def test_digest_path_checksums_all_regular_files(spark, site, monkeypatch):
    monkeypatch.setattr(raw_files, "READ_BYTES", 7)
    contents = {"a b%.gz": "\ufeffline\r\n" * 20, "deep/er/_hidden": "x", "empty": ""}
    paths = [site.deliver(name, content) for name, content in contents.items()]
    Path(site.landing, "link").symlink_to(paths[0])
    expected = [
        (f"file:{path}", len(content.encode()), md5(content))
        for path, content in zip(paths, contents.values())
    ]
    assert values(digest_path(spark, site.landing)) == expected
    assert values(digest_path(spark, paths[0])) == expected[:1]
    with pytest.raises(FileNotFoundError):
        digest_path(spark, f"{site.landing}/missing")


def test_control_coverage_prunes_line_columns(spark, data_dir):
    plan_lines = physical_plan(control_coverage(spark, data_dir)).splitlines()
    assert any(
        line.endswith("ReadSchema: struct<file_id:bigint>") for line in plan_lines
    )
    assert not any("file_id:bigint,line" in line for line in plan_lines)


def test_column_maps_are_parsed_as_xml(spark, tables):
    valid = column_map("A<!-- ,X -->,B&amp;C,<![CDATA[<D>]]>")
    duplicate_key = column_map("A").replace(
        "columnNames</name><value>A", "fieldNames</name><value>Z"
    )
    xml_docs = {
        "WHOLE": valid,
        "REPEATED": duplicate_key,
        "TRAILING": valid + "x",
        "RAW": column_map("&"),
    }
    for table, xml_text in xml_docs.items():
        tables.add("column_maps", file_name=f"map_{table}.xml", xml_text=xml_text)
    assert dict(
        values(parse_column_maps(spark, tables.write()), "table_name", "field_names")
    ) == {
        "WHOLE": ["A", "B&C", "<D>"],
        "REPEATED": ["Z"],
        "TRAILING": None,
        "RAW": None,
    }


def test_rejoined_records_are_written_in_original_order(spark, tables, output_dir):
    tables.control("NOTE,3")
    tables.extract(
        "NOTE", "0226", ["1\tall\twell", "2\tbroken", "", "note\tend", "3\tcut"]
    )
    tables.extract("NOTE", "0227", ["4\tnot\taffected"])
    rejoin_broken_records(spark, tables.write(), output_dir)
    rejoined = values(
        spark.read.parquet(f"{output_dir}/rejoined_lines"), "line_pos", "line"
    )
    assert [line for _, line in rejoined] == ["1\tall\twell", "2\tbroken  note\tend"]
    unrepaired_df = spark.read.parquet(f"{output_dir}/unrepaired_groups")
    assert values(unrepaired_df, "joined_line") == ["3\tcut"]


def test_merge_registry_is_idempotent(spark, awkward_dir, output_dir):
    first_result = values(merge_registry(spark, awkward_dir, output_dir))
    assert values(merge_registry(spark, awkward_dir, output_dir)) == first_result


def test_file_lifecycle_upserts_stages_and_retains_removed_files(
    spark, tables, output_dir
):
    tables.file("GONE.EXT", ["1"])
    tables.file("STAYS.EXT", ["1"])
    file_lifecycle(spark, tables.write(), output_dir)
    tables.clear("landing_files")
    tables.run("STAYS.EXT", inserted=5)
    stages = values(
        file_lifecycle(spark, tables.write(), output_dir), "file_name", "stage"
    )
    assert stages == [("GONE.EXT", "input"), ("STAYS.EXT", "archive")]


def test_overlap_groups_match_reference_connected_components(spark, any_dir):
    groups = []
    for file in run_reference_sql("extract_line_sets", any_dir).to_pylist():
        lines, members = set(file["lines"]), [file]
        for group in [group for group in groups if not lines.isdisjoint(group[0])]:
            groups.remove(group)
            lines, members = lines | group[0], members + group[1]
        groups.append((lines, members))
    expected = []
    for _, members in groups:
        min_path = min(file["file_path"] for file in members)
        site_ids = {file["site_id"] for file in members}
        expected += [
            (file["file_id"], min_path, len(members), len(site_ids)) for file in members
        ]
    assert values(overlapping_file_groups(spark, any_dir)) == sorted(expected)
