"""Reprocess quarantined lines with a corrected configuration, staging valid ones exactly once.

Lines are staged before they are removed from the quarantine. Lines staged by an earlier reload are
skipped, so a reload interrupted between the two steps is safe to retry.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.reports import format_status_message
from loadbay.operators.frames import create_empty_df, union_all
from loadbay.operators.layouts import TableLayout, with_text_cells
from loadbay.operators.scratch import materialize, output_folder
from loadbay.plans.loading.batch import BatchLoad
from loadbay.settings import DEFAULT_BATCH_ID
from loadbay.sinks.database import Connection
from loadbay.sinks.staged import StagedTables
from loadbay.sinks.staging import (
    FILE_COLUMNS,
    QUARANTINE_SCHEMA,
    SortedLines,
    Staging,
    sort_lines,
)
from loadbay.sources.config import LoadConfig
from loadbay.sources.folders import read_config
from loadbay.sources.landing import has_valid_name
from loadbay.sources.tables import StagingArea

_RELOAD_PREFIX = "reload-"
_LINE_KEY = ["file_id", "line_pos"]
_LINE_KEY_EXPRS = ("etl_file_id AS file_id", "etl_line_pos AS line_pos")


def is_reload(part: Column) -> Column:
    """Return whether a staging table part was written by a reload."""
    return part.startswith(_RELOAD_PREFIX)


def _validate_all_lines(lines: DataFrame, config: LoadConfig) -> SortedLines:
    """Apply `sort_lines` to lines with a table_name, and also reject those without a layout."""
    has_layout = F.isnotnull("layout_no")
    validated_lines = sort_lines(lines.filter(has_layout), config)
    unloadable_lines = lines.filter(~has_layout).withColumn(
        "reason", F.lit("bad_config")
    )
    return SortedLines(
        validated_lines.insertable,
        union_all([validated_lines.refused, unloadable_lines]),
    )


def _reloaded_rows(staging: Staging) -> dict[TableLayout, DataFrame]:
    """Return all rows staged by reloads, keyed by table layout. Tables with none are omitted."""
    rows_by_layout = {}
    for layout in staging.config.layouts:
        table = staging.table(layout)
        if parts := [part for part in table.parts() if part.startswith(_RELOAD_PREFIX)]:
            rows_by_layout[layout] = table.read(parts)
    return rows_by_layout


def _reloaded_lines(staging: Staging) -> DataFrame:
    reloaded_dfs = _reloaded_rows(staging).values()
    empty_df = create_empty_df(staging.spark, "file_id bigint, line_pos bigint")
    return union_all(
        [empty_df, *[df.selectExpr(*_LINE_KEY_EXPRS) for df in reloaded_dfs]]
    )


def reload_quarantine(staging: Staging, batch_id: str) -> dict[TableLayout, DataFrame]:
    """Revalidate quarantined lines against `staging.config`, then stage and return the valid ones.

    Lines that still fail stay in their original quarantine parts, with updated rejection reasons.
    """
    spark = staging.spark
    quarantine = staging.quarantine
    parts = list(quarantine.parts())
    quarantined_lines = union_all(
        [
            create_empty_df(spark, f"{QUARANTINE_SCHEMA}, part string"),
            *[
                quarantine.read([part]).withColumn("part", F.lit(part))
                for part in parts
            ],
        ]
    )
    pending_lines = materialize(
        quarantined_lines.drop("reason", "column_name", "bad_value")
        .join(_reloaded_lines(staging), _LINE_KEY, "left_anti")
        .join(
            staging.config.control.select("table_name", "layout_no"),
            "table_name",
            "left",
        )
    )
    validated_lines = _validate_all_lines(pending_lines, staging.config)
    existing_parts = {
        part
        for layout in staging.config.layouts
        for part in staging.table(layout).parts()
    }
    staging.write_rows(
        validated_lines.insertable,
        batch_id,
        f"{_RELOAD_PREFIX}{batch_id}-{len(existing_parts)}",
    )
    for (part,) in quarantined_lines.select("part").distinct().collect():
        quarantine.write(validated_lines.refused.filter(F.col("part") == part), part)
    return validated_lines.insertable


def reload_warehouse(
    spark: SparkSession,
    control_list: str,
    config_folder: str,
    warehouse: str,
    batch_id: str,
    connection: Connection | None = None,
) -> DataFrame:
    """Stage a warehouse's quarantined lines that are valid under a corrected configuration.

    The landing files aren't needed. Rows are tagged with `batch_id` and keep their file's data date
    and extract time. Returns the new status log entries, one per file with reloaded lines.

    With a `connection`, the rows are also appended to that database, whose tables must already have
    the corrected schema. `inserted` is then the number of reloaded rows in the database.
    """
    loader = BatchLoad(
        spark, warehouse, read_config(spark, control_list, config_folder), connection
    )
    reload_quarantine(loader.staging, batch_id)
    table_name = F.substr(
        "table_name", F.lit(len(loader.config.options.staging_prefix) + 1)
    )
    in_batch = F.col("etl_batch_id") == batch_id
    file_counts = (
        StagedTables.of_warehouse(spark, warehouse)
        .audit_rows()
        .filter(in_batch)
        .groupBy(table_name.alias("table_name"), F.col("etl_file_id").alias("file_id"))
        .agg(
            F.count_if(is_reload(F.col("part"))).alias("records"),
            F.count("*").alias("stored"),
        )
        .filter("records > 0")
    )
    records = inserted = F.col("records")
    if loader.database:
        reloaded = _reloaded_rows(loader.staging)
        loader.database.load(
            {layout: df.filter(in_batch) for layout, df in reloaded.items()}, batch_id
        )
        file_counts = file_counts.join(
            loader.database.file_counts(reloaded, batch_id), "file_id", "left"
        )
        # Exclude any rows from the file's initial load that share this batch id.
        inserted = F.greatest(
            F.zeroifnull("inserted") - (F.col("stored") - records), F.lit(0)
        )
    message = format_status_message(
        F.col("table_name"), F.lit("quarantine"), records, records, inserted
    )
    log_entries = file_counts.withColumns(
        {"processed": records, "inserted": inserted, "line": message}
        | {"batch_id": F.lit(batch_id), "run_no": F.lit(None), "file_path": F.lit(None)}
    )
    loader.status_log.write(log_entries, _RELOAD_PREFIX + batch_id)
    return loader.status_log.read([_RELOAD_PREFIX + batch_id])


def reload_quarantined_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str = DEFAULT_BATCH_ID,
    reload_batch_id: str = "20240306020000",
) -> DataFrame:
    """Load all validly named extracts, then reload the quarantine twice with the corrected config.

    Returns one row per initially quarantined line. Its `outcome` is `bad_config`, `field_count`,
    `misfit` (with the failing column_name) or `reloaded` (with its cells). `staged` is the number
    of staging rows for that line.
    """
    area = StagingArea(spark, data_dir)
    folder = output_folder(spark, output_dir)
    initial_staging = Staging(spark, folder, area.config)
    files = area.landing.candidates.filter(has_valid_name()).join(
        area.config.control, "table_name"
    )
    validated_lines = _validate_all_lines(
        area.landing.lines_of(files, "table_name", *FILE_COLUMNS), area.config
    )
    initial_staging.write_rows(validated_lines.insertable, batch_id, batch_id)
    initial_staging.quarantine.write(validated_lines.refused, batch_id)
    quarantined_lines = initial_staging.quarantine.read([batch_id]).select(
        *_LINE_KEY, "table_name"
    )

    corrected_staging = Staging(spark, folder, area.corrected_config)
    cell_dfs = [
        create_empty_df(spark, "file_id bigint, line_pos bigint, cells array<string>")
    ]
    for _ in range(2):
        reloaded = reload_quarantine(corrected_staging, reload_batch_id).items()
        cell_dfs += [
            with_text_cells(df, layout).select(*_LINE_KEY, "cells")
            for layout, df in reloaded
        ]

    staged_counts = (
        StagedTables.of_warehouse(spark, folder)
        .audit_rows()
        .groupBy(*map(F.expr, _LINE_KEY_EXPRS))
        .agg(F.count("*").alias("staged"), F.max("etl_batch_id").alias("etl_batch_id"))
    )
    rejected_lines = corrected_staging.quarantine.read([batch_id]).select(
        *_LINE_KEY, "reason", "column_name"
    )
    outcome = F.when(F.isnotnull("column_name"), "misfit").otherwise(F.col("reason"))
    return (
        quarantined_lines.join(rejected_lines, _LINE_KEY, "left")
        .join(staged_counts, _LINE_KEY, "left")
        .join(union_all(cell_dfs), _LINE_KEY, "left")
        .select(
            *quarantined_lines.columns,
            F.coalesce(outcome, F.lit("reloaded")).alias("outcome"),
            "column_name",
            F.zeroifnull("staged").alias("staged"),
            "cells",
            "etl_batch_id",
        )
    )
