"""Ingest raw files into a staging area of Parquet tables that all other jobs can read."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.frames import conform_to_schema, create_local_df, create_empty_df
from loadbay.operators.scratch import run_concurrently, write_and_read
from loadbay.sources.folders import (
    read_catalog,
    read_column_maps,
    read_landing,
    read_numbered_lines,
)
from loadbay.sources.tables import SCHEMAS


def capture_folders(
    spark: SparkSession,
    control_list: str,
    landing_folder: str,
    config_folder: str,
    tables_dir: str,
    registry_file: str | None = None,
    site_pattern: str | None = None,
) -> DataFrame:
    """Write a landing folder and its configuration to Parquet and return each table's row count.

    `tables_dir` can then be used as the data_dir of any job. The first capture group of the regex
    `site_pattern` extracts the site ID from a file's path. Load history tables are left empty.
    """
    landing = read_landing(spark, landing_folder, suffix="", site_pattern=site_pattern)
    source_dfs = {
        "landing_files": landing.files,
        "extract_lines": landing.lines,
        "control_lines": read_numbered_lines(spark, control_list, "line_no"),
        "column_maps": read_column_maps(spark, config_folder),
        "table_columns": read_catalog(spark, config_folder),
    }
    if registry_file:
        source_dfs["checksum_registry"] = read_numbered_lines(
            spark, registry_file, "entry_id"
        )

    def write_table(table: str, schema: str) -> tuple[str, int]:
        df = (
            conform_to_schema(source_dfs[table], schema)
            if table in source_dfs
            else create_empty_df(spark, schema)
        )
        return table, write_and_read(df, f"{tables_dir}/{table}.parquet").count()

    row_counts = run_concurrently(
        spark, [partial(write_table, *item) for item in SCHEMAS.items()]
    )
    return create_local_df(spark, row_counts, "table_name string, row_count bigint")
