"""Purge processed staging rows that are past their retention period."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.times import timestamp_literal
from loadbay.operators.frames import create_local_df
from loadbay.operators.scratch import materialize, output_folder
from loadbay.settings import PROCESSED_ROW_CODE, STAGING_PREFIX, SUCCESSOR_PREFIX
from loadbay.sinks.database import Connection, Database
from loadbay.sinks.staged import Parts, StagedTables
from loadbay.sinks.stored import StoredTable
from loadbay.sources.tables import StagingArea

RETENTION_DAYS = 7.0


def purge_warehouse(
    spark: SparkSession,
    warehouse: str,
    run_time: datetime | None = None,
    retention_days: float = RETENTION_DAYS,
    staging_prefix: str = STAGING_PREFIX,
    connection: Connection | None = None,
) -> DataFrame:
    """Purge processed rows inserted more than `retention_days` before `run_time` (default: now).

    Each staging table and successor table is purged atomically. Expired rows that are still
    unprocessed are retained, and only parts with purged rows are rewritten. Returns row counts per
    table. No files are deleted: the `expired_folders` table lists obsolete folders for the storage
    owner to clean up.

    If given the `connection` used by the loads, this also purges that database's tables, based on
    the processing codes stored there, and adds database_rows_purged to the result.
    """
    tables = StagedTables.of_warehouse(spark, warehouse)
    table_name = F.col("table_name")
    inserted_at = F.col("etl_insrt_dttm")
    cutoff = (run_time or datetime.now()) - timedelta(days=retention_days)
    prefixes = staging_prefix, SUCCESSOR_PREFIX + staging_prefix
    target_tables = [table for table in tables.names() if table.startswith(prefixes)]
    is_expired = inserted_at < timestamp_literal(cutoff)
    is_target = table_name.isin(target_tables)
    is_processed = F.col("etl_prcs_cd").eqNullSafe(PROCESSED_ROW_CODE)

    def purge_table(table: str, parts: Parts) -> None:
        is_retained = ~(is_expired & is_processed).eqNullSafe(True)
        tables.replace(
            table, {part: df.filter(is_retained) for part, df in parts.items()}
        )

    part_counts_df = materialize(
        tables.audit_rows()
        .groupBy("table_name", "part")
        .agg(
            F.count("*").alias("rows_before"),
            F.count_if(is_target & is_expired & is_processed).alias("rows_purged"),
            F.count_if(is_target & is_expired & ~is_processed).alias("rows_held"),
        )
    )
    tables.for_touched(part_counts_df.filter("rows_purged > 0"), purge_table)
    expired_table = StoredTable(spark, f"{warehouse}/expired_folders", "folder string")
    expired_table.write(
        create_local_df(spark, zip(tables.superseded_folders()), expired_table.schema)
    )
    oldest_processed_at = F.min(F.when(is_processed, inserted_at)).alias(
        "oldest_processed_at"
    )
    report_df = tables.report(part_counts_df, oldest_processed_at)
    if not connection:
        return report_df
    db_counts = Database(spark, connection).purge(target_tables, cutoff).items()
    db_counts_df = create_local_df(
        spark, db_counts, "table_name string, database_rows_purged bigint"
    )
    return report_df.join(db_counts_df, "table_name", "left").fillna(
        0, "database_rows_purged"
    )


def purge_processed_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = datetime(2024, 3, 3, 5),
    retention_days: float = RETENTION_DAYS,
) -> DataFrame:
    """Purge processed staging rows older than the retention period, atomically per table.

    Runs `purge_warehouse` on the `staging/<name>` tables, which are seeded from `staged_rows`.
    """
    folder = output_folder(spark, output_dir)
    StagedTables.starting_from(StagingArea(spark, data_dir).read("staged_rows"), folder)
    return purge_warehouse(spark, folder, run_time, retention_days)
