"""Tests for load outputs and load behavior on interruption and rerun."""

import json
import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loadbay.functions.names import base_name
from loadbay.operators.layouts import validate_lines
from loadbay.plans.loading.batch import (
    BatchLoad,
    LoadStopped,
    close_open_batch,
    load_batch,
    load_folder,
)
from loadbay.plans.loading.delta import delta_load
from loadbay.plans.loading.stage import (
    stage_claims,
    stage_files,
    stage_mapped_tables,
    stageable_files,
)
from loadbay.sources.folders import read_config
from loadbay.sources.landing import Landing
from loadbay.sources.tables import StagingArea
from tests.support import (
    assert_same_rows,
    md5,
    physical_plan,
    run_reference_sql,
    stored,
    values,
)

VISIT_TABLE_PATH = "staging/NWTAP_VISIT"


def _values_by_file_name(df, *columns):
    return values(
        df.withColumn("name", base_name(F.col("file_path"))), "name", *columns
    )


def test_load_folder_validates_loads_and_audits_files(
    spark, site, tmp_path, output_dir
):
    valid_content = "1\tAda\t1/2/2014 3:4\n2\t\t13/45/2014"
    registered_content = "9\tOld\t\n"
    original_path = site.deliver_visits("0226", valid_content)
    site.deliver_visits("0227", valid_content)
    site.deliver_visits("0228", registered_content)
    site.deliver_visits("0229", "3\tCy\t\n\n4\tDi\n")
    site.deliver_visits("0301", "")
    site.deliver("sub/VISIT_202403_202403_230000.EXT", "5\tEd\t\n")
    site.deliver("PLAN_20240226_20240226_230000.EXT", "1\tgold\n")
    site.deliver("FOO.EXT", "1\n")
    site.deliver("notes.txt", "not an extract\n")
    Path(site.landing, "VISIT_20240101_20240101_000000.EXT").symlink_to(original_path)
    Path(site.control_list).write_text("VISIT,3\nPLAN,2\nSILENT,1\n")
    registry_path = tmp_path / "registry.txt"
    registry_path.write_text(
        f"{md5(registered_content).upper()} /earlier/file\nnot an entry\n"
    )

    manifest_df = load_folder(spark, *site.folders, output_dir, "1", str(registry_path))

    assert _values_by_file_name(
        manifest_df, "outcome", "records", "inserted", "stage"
    ) == [
        ("FOO.EXT", "unknown_table", 1, 0, "input"),
        ("PLAN_20240226_20240226_230000.EXT", "bad_config", 1, 0, "input"),
        ("VISIT_20240226_20240226_230000.EXT", "loaded", 2, 2, "archive"),
        ("VISIT_20240227_20240227_230000.EXT", "duplicate_file", 2, 0, "input"),
        ("VISIT_20240228_20240228_230000.EXT", "duplicate_file", 1, 0, "input"),
        ("VISIT_20240229_20240229_230000.EXT", "field_count", 3, 0, "input"),
        ("VISIT_202403_202403_230000.EXT", "bad_file_name", 1, 0, "input"),
    ]
    visits_df = stored(spark, output_dir, VISIT_TABLE_PATH)
    assert values(
        visits_df, "ID", "SEEN", "NAME", "etl_line_pos", "fork_extract_dttm"
    ) == [
        (1, datetime(2014, 1, 2, 3, 4), "Ada", 1, datetime(2024, 2, 26, 23)),
        (2, datetime(2015, 2, 14), None, 2, datetime(2024, 2, 26, 23)),
    ]
    rejects = values(
        stored(spark, output_dir, "rejects"), "table_name", "reason", "detail"
    )
    assert ("VISIT", "field_count", "record 2 has 0 fields, not 3") in rejects
    assert ("SILENT", "no_files", None) in rejects
    assert values(stored(spark, output_dir, "status_log"), "line") == [
        "Table VISIT successfully loaded from VISIT_20240226_20240226_230000.EXT."
        " Recs in file: 2. Processed: 2. Inserted: 2"
    ]
    digests = values(stored(spark, output_dir, "registry"), "content_md5")
    assert digests == sorted([md5(valid_content), md5(registered_content)])
    assert values(stored(spark, output_dir, "invalid_registry_lines")) == [
        (2, "not an entry")
    ]
    assert all(values(manifest_df, "batch_closed"))
    assert stored(spark, output_dir, "open_batch").isEmpty()


def test_invalid_records_keep_batch_open_and_rerun_inserts_nothing(
    spark, tables, output_dir
):
    tables.loadable("VISIT", "ID INTEGER REQUIRED, NAME TEXT 3")
    tables.extract("VISIT", "0226", ["1\tAda", "1\tAda", "\tBo", "3\tCyril"])
    first_run_df = load_batch(spark, tables.write(), output_dir, "1")
    rerun_df = load_batch(spark, tables.write(), output_dir, "2")

    assert values(first_run_df, "outcome", "inserted", "batch_closed") == [
        ("problem", 2, False)
    ]
    assert values(rerun_df, "outcome", "inserted", "batch_closed") == [
        ("duplicate_file", 0, False)
    ]
    assert values(stored(spark, output_dir, "manifest"), "batch_id") == ["1", "1"]
    assert values(stored(spark, output_dir, VISIT_TABLE_PATH), "ID") == [1, 1]
    assert values(stored(spark, output_dir, "quarantine"), "reason", "bad_value") == [
        ("missing_value", ""),
        ("too_long", "Cyril"),
    ]
    assert values(close_open_batch(spark, output_dir), "processed", "inserted") == [
        (4, 2)
    ]
    with pytest.raises(ValueError, match="no batch is open"):
        close_open_batch(spark, output_dir)


@pytest.mark.parametrize(
    ("resent", "outcomes"),
    [(7, ["loaded", "duplicate_file"]), (8, ["problem", "loaded"])],
)
def test_file_replaced_while_load_is_stopped_is_loaded_once(
    spark, tables, output_dir, resent, outcomes
):
    tables.loadable("VISIT", "ID INTEGER")
    tables.extract("VISIT", "0226", ["7"])
    tables.extract("VISIT", "0226", [str(resent)])
    staging_area = StagingArea(spark, tables.write())
    files_df = staging_area.landing.files
    lines_df = staging_area.landing.lines
    batch_load = BatchLoad(spark, output_dir, staging_area.config)
    with pytest.raises(LoadStopped):
        batch_load.run(
            Landing(files_df.filter("file_id = 1"), lines_df),
            "1",
            should_stop=lambda: True,
        )
    batch_load.run(
        Landing(files_df.filter("file_id = 2"), lines_df.filter("file_id = 2"))
    )
    assert values(batch_load.manifest.read(), "file_id", "outcome") == list(
        enumerate(outcomes, 1)
    )
    assert values(stored(spark, output_dir, VISIT_TABLE_PATH), "ID") == [resent]


def test_loads_extracts_from_hidden_paths_with_custom_separator(
    spark, site, output_dir
):
    file_name = "VISIT_20240226_20240226_230000.EXT"
    for i, prefix in enumerate(["", "_resend/", ".site7/", "_"]):
        site.deliver(prefix + file_name, f"{i}|A\tb|1/2/2014\n")
    manifest_df = load_folder(spark, *site.folders, output_dir, field_separator="|")
    assert values(manifest_df, "outcome") == ["loaded"] * 3 + ["unknown_table"]
    visits = values(stored(spark, output_dir, VISIT_TABLE_PATH), "ID", "NAME", "SEEN")
    assert visits == [(i, "A\tb", datetime(2014, 1, 2)) for i in range(3)]


def test_staged_claims_have_typed_values_and_audit_columns(spark, any_dir, output_dir):
    claims = stage_claims(spark, any_dir, output_dir).toArrow()
    deterministic_values = claims.drop_columns(["etl_unique_key", "etl_insrt_dttm"])
    assert_same_rows(
        deterministic_values, run_reference_sql("staged_claim_values", any_dir)
    )
    keys = claims["etl_unique_key"].to_pylist()
    assert len(set(keys)) == len(keys) and {len(key) for key in keys} == {16}
    assert claims["etl_insrt_dttm"].null_count == 0
    counts_df = stored(spark, output_dir, "file_counts")
    rejected_count = stored(spark, output_dir, "quarantine").count()
    assert counts_df.groupBy().sum("processed", "inserted").first() == (
        len(keys) + rejected_count,
        len(keys),
    )


def test_restaging_batch_overwrites_only_that_batch(spark, tables, output_dir):
    tables.loadable("VISIT", "ID INTEGER")
    tables.extract("VISIT", "0226", ["1"])
    stage_mapped_tables(spark, tables.write(), output_dir, "1")
    stage_mapped_tables(spark, tables.write(), output_dir, "2")
    tables.rows["extract_lines"][0]["line"] = "one"
    stage_mapped_tables(spark, tables.write(), output_dir, "1")
    assert values(
        stored(spark, output_dir, VISIT_TABLE_PATH), "ID", "etl_batch_id"
    ) == [(1, "2")]


def test_line_validation_uses_no_shuffle_or_python_udf(spark, data_dir):
    staging_area = StagingArea(spark, data_dir)
    lines_df = staging_area.landing.lines_of(
        stageable_files(staging_area.landing, staging_area.config), "layout_no"
    )
    plan = physical_plan(validate_lines(lines_df, staging_area.config.layouts))
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_stage_files_loads_given_paths_into_target_table(spark, site, output_dir):
    def stage_file(table_name: str, path: str):
        return stage_files(
            spark, table_name, [path], "1", site.control_list, site.config, output_dir
        )

    path = site.deliver("RESENT_20240226_20240227_000000.EXT", "1\tAda\t\n2\tBo\n")
    assert values(stage_file("VISIT", path), "processed", "inserted") == [(2, 1)]
    assert values(stored(spark, output_dir, VISIT_TABLE_PATH), "NAME") == ["Ada"]
    with pytest.raises(ValueError, match="isn't loadable"):
        stage_file("PLAN", path)
    with pytest.raises(ValueError, match="no data date"):
        stage_file("VISIT", site.deliver("VISIT.txt", "1\tAda\t\n"))


def test_stage_files_appends_new_files_and_overwrites_restaged_files(
    spark, site, output_dir
):
    def stage_and_read(*paths: str) -> tuple[list, list]:
        stage_files(
            spark, "VISIT", paths, "1", site.control_list, site.config, output_dir
        )
        quarantine_df = stored(spark, output_dir, "quarantine")
        return values(stored(spark, output_dir, VISIT_TABLE_PATH), "ID"), values(
            quarantine_df, "line"
        )

    stage_and_read(
        site.deliver_visits("0226", "1\t\t\nbad\n"),
        site.deliver_visits("0227", "2\t\t\n"),
    )
    assert stage_and_read(site.deliver_visits("0228", "3\t\t\n")) == (
        [1, 2, 3],
        ["bad"],
    )
    assert stage_and_read(site.deliver_visits("0226", "1\t\t\n4\t\t\n")) == (
        [1, 2, 3, 4],
        [],
    )


def test_options_file_overrides_defaults(spark, site, output_dir):
    options = {
        "date_patterns": ["dd.MM.yyyy", "yyyyMMdd"],
        "map_properties": ["app.fieldNames", "app.columnNames", "app.dateFields"],
        "staging_prefix": "STG_",
        "source_system": "BILLING",
    }
    Path(site.config, "options.json").write_text(json.dumps(options))
    for path in (Path(site.config, "map_VISIT.xml"), Path(site.config, "catalog.csv")):
        path.write_text(
            path.read_text().replace("loader.", "app.").replace("NWTAP_", "STG_")
        )
    path = site.deliver_visits(
        "0226", "1\t\t31.04.2020\n2\t\t20200102\n3\t\t01/02/2020\n"
    )
    stage_files(spark, "VISIT", [path], "1", site.control_list, site.config, output_dir)
    assert values(
        stored(spark, output_dir, "staging/STG_VISIT"), "SEEN", "etl_src_sys_cd"
    ) == [
        (datetime(2020, 1, 2), "BILLING"),
        (datetime(2020, 5, 1), "BILLING"),
    ]
    assert values(stored(spark, output_dir, "quarantine"), "reason") == ["bad_date"]

    Path(site.config, "options.json").write_text('{"prefix": "STG_"}')
    with pytest.raises(ValueError, match="not a valid options file"):
        read_config(spark, site.control_list, site.config)


def test_delta_load_uses_previous_batch_as_baseline(spark, tables, output_dir):
    def load_and_count_new_lines(batch_id: str) -> list[int]:
        return values(
            delta_load(spark, tables.write(), output_dir, batch_id), "new_lines"
        )

    tables.loadable("VISIT", "ID INTEGER")
    tables.add("prior_digests", site_id=1, table_name="VISIT", line=md5("1"))
    tables.extract("VISIT", "0226", ["1", "2", "2", "x"])
    assert load_and_count_new_lines("1") == load_and_count_new_lines("1") == [2]
    tables.clear("landing_files", "extract_lines")
    tables.extract("VISIT", "0227", ["2", "3"])
    assert load_and_count_new_lines("2") == [1]
    assert values(
        stored(spark, output_dir, VISIT_TABLE_PATH), "ID", "etl_batch_id"
    ) == [(2, "1"), (3, "2")]
    assert values(stored(spark, output_dir, "quarantine"), "line") == ["x"]


def test_delta_load_skips_processed_and_late_arriving_files(spark, tables, output_dir):
    tables.loadable("VISIT", "ID INTEGER")
    tables.extract("VISIT", "0226", ["1", "2"])
    tables.extract("VISIT", "0227", ["2", "3"])
    tables.extract("VISIT", "0227", ["9"], site_id=2)
    delta_load(spark, tables.write(), output_dir, "1")
    unchanged_file_id = tables.extract("VISIT", "0228", ["2", "3"])
    late_file_id = tables.extract("VISIT", "0225", ["0"])
    second_batch_df = delta_load(spark, tables.write(), output_dir, "2")
    assert values(second_batch_df, "file_id", "new_lines") == [(unchanged_file_id, 0)]
    assert values(stored(spark, output_dir, VISIT_TABLE_PATH), "ID") == [1, 2, 3, 9]
    assert values(stored(spark, output_dir, "older_arrivals"), "file_id") == [
        late_file_id
    ]
    assert values(
        stored(spark, output_dir, "digest_sets").filter("part = '2'"), "site_id"
    ) == [1, 1]
