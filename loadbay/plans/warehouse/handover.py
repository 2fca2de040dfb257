"""Exactly-once delivery of new rows from closed batches to the next warehouse stage.

Rows are appended to the output before being marked as processed. The append is idempotent because
it skips keys already in the output, so a run interrupted between the two steps is safe to retry.
"""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.audit import row_key
from loadbay.operators.joins import lookup_join
from loadbay.operators.scratch import materialize, materialize_with_size, output_folder
from loadbay.plans.loading.batch import BatchLoad
from loadbay.plans.runs.reconcile import batch_verdicts
from loadbay.settings import NEW_ROW_CODE, PROCESSED_ROW_CODE, STAGING_PREFIX
from loadbay.sinks.database import Connection, Database
from loadbay.sinks.staged import Parts, StagedTables
from loadbay.sinks.stored import StoredTable
from loadbay.sources.config import LoadConfig
from loadbay.sources.tables import StagingArea

_KEY = "etl_unique_key"


class HandoverStopped(RuntimeError):
    """Raised when a stop is requested after delivery. The next run completes the handover."""


def hand_over(
    tables: StagedTables,
    closed_batches: DataFrame,
    output: StagedTables,
    staging_prefix: str = STAGING_PREFIX,
    should_stop: Callable[[], bool] = lambda: False,
    database: Database | None = None,
) -> DataFrame:
    """Deliver the new rows of `closed_batches` (batch_id) and mark them as processed.

    Each delivery is a new part, sorted by batch, in the output table of the same name. Only staging
    parts with pending rows are read in full, and each table is marked atomically. The stored tables
    determine which rows are pending, so they are marked last, after `database`. Returns row counts
    by table and batch.
    """
    closed_lookup = materialize_with_size(
        closed_batches.select("batch_id").distinct()
    ).select(F.col("batch_id").alias("etl_batch_id"), F.lit(True).alias("_is_closed"))
    is_pending = F.isnotnull("_is_closed") & F.col("etl_prcs_cd").eqNullSafe(
        NEW_ROW_CODE
    )

    def with_closed_flag(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, closed_lookup, ["etl_batch_id"], "left", spread_by=[_KEY]
        )

    def deliver_rows(table: str, parts: Parts) -> None:
        output_parts = list(output.parts(table))
        for part, df in parts.items():
            target = StoredTable(output.spark, output.path(table), df.schema)
            prior_parts = [
                name for name in output_parts if name.rpartition("-")[0] == part
            ]
            undelivered = (
                with_closed_flag(df)
                .filter(is_pending)
                .join(target.read(prior_parts), _KEY, "left_anti")
            )
            target.write(
                undelivered.sortWithinPartitions("etl_batch_id"),
                f"{part}-{len(prior_parts) + 1}",
            )

    def mark_processed(table: str, parts: Parts) -> None:
        process_code = F.when(is_pending, PROCESSED_ROW_CODE).otherwise(
            F.col("etl_prcs_cd")
        )
        updated_parts = {
            part: with_closed_flag(df)
            .withColumn("etl_prcs_cd", process_code)
            .to(df.schema)
            for part, df in parts.items()
        }
        tables.replace(table, updated_parts)

    pending_counts = materialize(
        with_closed_flag(
            tables.audit_rows().filter(F.col("table_name").startswith(staging_prefix))
        )
        .filter(is_pending)
        .groupBy("table_name", "part", "etl_batch_id")
        .count()
    )
    tables.for_touched(pending_counts, deliver_rows)
    if should_stop():
        raise HandoverStopped("the rows were delivered, but not yet marked")
    if database:
        table_names = [
            row.table_name
            for row in pending_counts.select("table_name").distinct().collect()
        ]
        database.mark_processed(table_names, pending_counts)
    tables.for_touched(pending_counts, mark_processed)
    return pending_counts.groupBy("table_name", "etl_batch_id").agg(
        F.sum("count").alias("rows_delivered")
    )


def hand_over_warehouse(
    spark: SparkSession,
    warehouse: str,
    output_dir: str,
    staging_prefix: str = STAGING_PREFIX,
    connection: Connection | None = None,
) -> DataFrame:
    """Deliver the new rows of a warehouse's closed batches to the `<output_dir>/<name>` tables.

    A batch is closed if it has status entries, is not the open batch and has no interrupted run.
    Delivered rows are marked as processed in staging, and also in the load database if `connection`
    is given. Returns row counts by table and batch.
    """
    load = BatchLoad(spark, warehouse, LoadConfig.empty(spark), connection)
    run_key = ["batch_id", "run_no"]
    started_runs, finished_runs = (
        table.read().select(run_key) for table in (load.admissions, load.manifest)
    )
    incomplete_batches = (
        started_runs.subtract(finished_runs)
        .select("batch_id")
        .union(load.open_batch.read())
    )
    closed_batches = (
        load.status_log.read()
        .select("batch_id")
        .distinct()
        .subtract(incomplete_batches)
    )
    tables = StagedTables.of_warehouse(spark, warehouse)
    output = StagedTables(spark, output_dir)
    return hand_over(
        tables, closed_batches, output, staging_prefix, database=load.database
    )


def hand_over_staged_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deliver new staging rows of closed batches exactly once across an interruption and a retry.

    The first attempt stops before marking the rows. The `staging/<name>` tables are seeded from
    `staged_rows`, and output goes to `delivered/<name>`. Returns each initially new row with its
    batch_state (closed, open or unknown), number of copies in the output, and final process code.
    """
    staging = StagingArea(spark, data_dir)
    folder = output_folder(spark, output_dir)
    tables = StagedTables.starting_from(staging.read("staged_rows"), folder)
    output = StagedTables(spark, f"{folder}/delivered")
    batch_results = batch_verdicts(
        staging.read("status_lines"), staging.read("load_runs")
    )
    known_batches = materialize_with_size(
        batch_results.filter("entries > 0").select("batch_id", "closed")
    )
    is_new = F.col("etl_prcs_cd") == NEW_ROW_CODE
    is_candidate = is_new & F.col("table_name").startswith(STAGING_PREFIX)
    join_keys = ["table_name", _KEY]
    candidates = (
        tables.audit_rows().filter(is_candidate).select(*join_keys, "etl_batch_id")
    )

    with suppress(HandoverStopped):
        hand_over(
            tables,
            known_batches.frame.filter("closed"),
            output,
            should_stop=lambda: True,
        )
    hand_over(tables, known_batches.frame.filter("closed"), output)

    state_lookup = known_batches.select(
        F.col("batch_id").alias("etl_batch_id"), "closed"
    )
    batch_state = (
        F.when(F.col("closed"), "closed")
        .when(~F.col("closed"), "open")
        .otherwise("unknown")
    )
    return (
        lookup_join(
            candidates, state_lookup, ["etl_batch_id"], "left", spread_by=[_KEY]
        )
        .join(output.audit_rows().groupBy(join_keys).count(), join_keys, "left")
        .join(tables.audit_rows().select(*join_keys, "etl_prcs_cd"), join_keys)
        .select(
            "table_name",
            row_key().alias("row_key"),
            "etl_batch_id",
            batch_state.alias("batch_state"),
            F.zeroifnull("count").alias("delivered"),
            "etl_prcs_cd",
        )
    )
