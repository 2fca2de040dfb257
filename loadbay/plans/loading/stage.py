"""Stage extracts with line-level validation, skipping the nightly batch's file-level checks."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.audit import AUDIT_COLUMNS
from loadbay.functions.times import format_timestamp
from loadbay.operators.frames import conform_to_schema, create_empty_df, union_all
from loadbay.operators.joins import lookup_join
from loadbay.operators.layouts import (
    validate_lines,
    layout_value,
    refused_lines,
    with_text_cells,
)
from loadbay.operators.ordering import with_sparse_record_numbers
from loadbay.operators.scratch import materialize, output_folder, write_and_read
from loadbay.plans.loading.claims import CLAIM_TABLE, claim_columns
from loadbay.settings import CANONICAL_DATE_PATTERN, DEFAULT_BATCH_ID
from loadbay.sinks.staging import FILE_COLUMNS, Staging
from loadbay.sinks.stored import StoredTable, read_stored_table, replace_parts
from loadbay.sources.config import LoadConfig
from loadbay.sources.folders import FolderLanding, list_deliveries, read_config
from loadbay.sources.landing import FEED_KEY, Landing, has_valid_name, named_files
from loadbay.sources.tables import StagingArea


def stageable_files(landing: Landing, config: LoadConfig) -> DataFrame:
    """Return the validly named files of loadable tables, with their layout_no."""
    return landing.candidates.filter(has_valid_name()).join(
        config.loadable, "table_name"
    )


def _file_counts_table(staging: Staging) -> StoredTable:
    schema = "file_id bigint, processed bigint, inserted bigint, part string"
    return StoredTable(staging.spark, f"{staging.folder}/file_counts", schema)


def _stage_and_count(
    staging: Staging, lines: DataFrame, batch_id: str, part: str
) -> DataFrame:
    staging.write(lines, batch_id, part)
    counts_table = _file_counts_table(staging)
    counts_table.write(staging.counts(part).withColumn("part", F.lit(part)), part)
    return counts_table.read([part]).drop("part")


def _delete_file_rows(staging: Staging, files: DataFrame, parts: Sequence[str]) -> None:
    """Delete the rows loaded from `files` from one table, rewriting only the affected `parts`."""
    counts_table = _file_counts_table(staging)
    file_ids = files.select("file_id")
    affected_parts = (
        counts_table.read(parts)
        .join(file_ids, "file_id")
        .select("part")
        .distinct()
        .collect()
    )
    targets = [
        (staging.table(staging.config.layouts[0]), "etl_file_id", "etl_line_pos"),
        (staging.quarantine, "file_id", "line_pos"),
        (counts_table, "file_id", "file_id"),
    ]
    for (part,), (table, join_key, salt_col) in product(affected_parts, targets):
        existing = read_stored_table(staging.spark, table.path, part)
        retained = lookup_join(
            existing,
            file_ids.toDF(join_key),
            [join_key],
            "left_anti",
            spread_by=[salt_col],
        )
        replace_parts(
            staging.spark,
            table.path,
            {part: conform_to_schema(retained, existing.schema)},
        )


def stage_files(
    spark: SparkSession,
    table_name: str,
    paths: Sequence[str],
    batch_id: str,
    control_list: str,
    config_folder: str,
    output_dir: str,
) -> DataFrame:
    """Load extract files into one staging table and return processed and inserted counts per file.

    The data date and extract time are parsed from the file names, but the table name is not. Rows
    are appended to the batch, except that reloading a file replaces that file's existing rows.
    """
    config = read_config(spark, control_list, config_folder).only(table_name)
    if not config.layouts:
        raise ValueError(f"table {table_name} isn't loadable")
    deliveries = list_deliveries(spark, paths, suffix="")
    landing = FolderLanding(deliveries.withColumn("file_id", F.xxhash64("file_path")))
    files = named_files(landing.files)
    if misnamed_file := files.filter(~has_valid_name()).first():
        raise ValueError(
            f"the name of {misnamed_file.file_path} gives no data date and extract time"
        )
    lines = landing.lines_of(files.withColumn("layout_no", F.lit(0)), *FILE_COLUMNS)
    staging = Staging(spark, output_dir, config)
    part_prefix = f"{batch_id}-{table_name}"
    existing_parts = [
        part
        for part in _file_counts_table(staging).parts()
        if part.rpartition("-")[0] == part_prefix
    ]
    _delete_file_rows(staging, files, existing_parts)
    counts = _stage_and_count(
        staging, lines, batch_id, f"{part_prefix}-{len(existing_parts) + 1}"
    )
    return landing.files.select("file_id", "file_path").join(counts, "file_id")


def stage_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str = DEFAULT_BATCH_ID,
) -> DataFrame:
    """Load validly named CLAIM extracts into their typed staging table and return its rows.

    Dates are normalized, empty fields become null, and audit columns are added. Rejected lines are
    written to `quarantine`, and per-file processed and inserted counts to `file_counts`.
    """
    area = StagingArea(spark, data_dir)
    config = area.config.only(CLAIM_TABLE)
    staging = Staging(spark, output_folder(spark, output_dir), config)
    lines = area.landing.lines_of(stageable_files(area.landing, config), *FILE_COLUMNS)
    _stage_and_count(staging, lines, batch_id, f"{batch_id}-{CLAIM_TABLE}")
    staged = (
        staging.table(config.layouts[0]).read() if config.layouts else staging.lineage()
    )
    return staged.select(
        F.col("etl_file_id").alias("file_id"),
        F.col("etl_line_pos").alias("line_pos"),
        *claim_columns(staged),
        *AUDIT_COLUMNS,
    )


def stage_mapped_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str = DEFAULT_BATCH_ID,
) -> DataFrame:
    """Stage every loadable table in one pass, driven only by the column mappings and the catalog.

    Each table gets its own typed staging table, and rejected lines go to `quarantine`. Rerunning a
    batch overwrites only that batch. Returns the staged lines as string `cells` in column order.
    """
    area = StagingArea(spark, data_dir)
    formatted_dates = {
        "fork_extract_dttm": format_timestamp(
            F.col("extract_time"), CANONICAL_DATE_PATTERN
        ),
        "fork_data_date": format_timestamp(F.col("data_date"), CANONICAL_DATE_PATTERN),
    }
    files = stageable_files(area.landing, area.config).withColumns(formatted_dates)
    staging = Staging(spark, output_folder(spark, output_dir), area.config)
    lines = area.landing.lines_of(files, *FILE_COLUMNS, *formatted_dates)
    staged = staging.write(lines, batch_id, part=batch_id)
    table_dfs = [
        with_text_cells(df, layout).select(
            "file_id",
            "line_pos",
            F.lit(layout.staging_table).alias("staging_table"),
            "cells",
            *formatted_dates,
        )
        for layout, df in staged.insertable.items()
    ]
    schema = """file_id bigint, line_pos bigint, staging_table string, cells array<string>,
        fork_extract_dttm string, fork_data_date string"""
    return union_all([create_empty_df(spark, schema), *table_dfs])


def _rejected_lines(area: StagingArea, *file_columns: str) -> DataFrame:
    """Return the lines that fail staging validation, across all extracts of loadable tables."""
    files = area.landing.candidates.join(area.config.loadable, "table_name")
    lines = area.landing.lines_of(files, "layout_no", *file_columns)
    return refused_lines(validate_lines(lines, area.config.layouts)).withColumn(
        "table_name", layout_value(area.config.layouts, "table_name")
    )


def quarantine_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every line that staging would reject, with the reason and the offending value.

    The `reason` is field_count, or else missing_value, bad_number, bad_date or too_long for the
    first invalid column. The lines are written to `refused_lines`, partitioned by table.
    """
    area = StagingArea(spark, data_dir)
    rejected = with_sparse_record_numbers(
        materialize(_rejected_lines(area)), area.landing.lines
    ).select(
        "file_id",
        "line_pos",
        "record_no",
        "reason",
        "column_name",
        "bad_value",
        "line",
        "table_name",
    )
    path = f"{output_folder(spark, output_dir)}/refused_lines"
    return write_and_read(rejected, path, "table_name").drop("table_name")


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each site's rejected lines as a list of data quality issues to fix.

    Returns one row per feed, reason and column, with an example value. Many files across a range of
    data dates suggest a bug in the export, while a single file suggests a one-off error.
    """
    rejected = _rejected_lines(StagingArea(spark, data_dir), "site_id", "data_date")
    return rejected.groupBy(*FEED_KEY, "reason", "column_name").agg(
        F.count("*").alias("refused_lines"),
        F.count_distinct("file_id").alias("files"),
        F.min("data_date").alias("first_data_date"),
        F.max("data_date").alias("last_data_date"),
        F.min("bad_value").alias("example_value"),
    )
