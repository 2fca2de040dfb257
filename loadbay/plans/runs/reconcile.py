"""Reconcile source files, loader reports, status logs and staging tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.aggregates import sum_where
from loadbay.functions.names import table_of
from loadbay.functions.reports import (
    FAILURE_TEMPLATE,
    SUCCESS_TEMPLATE,
    is_failure_message,
    parse_status_message,
    format_status_message,
)
from loadbay.functions.times import micros_between
from loadbay.operators.frames import union_all
from loadbay.operators.scratch import materialize, output_folder, run_concurrently
from loadbay.settings import STAGING_PREFIX
from loadbay.sinks.stored import StoredTable
from loadbay.sources.runs import run_verdict, with_file_times, with_totals
from loadbay.sources.tables import StagingArea


def reconcile_runs(runs: DataFrame) -> DataFrame:
    """Add each run's totals, its verdict and, if its report is readable, its status `message`."""
    values = map(
        F.col, ("table_name", "file_name", "rec_count", "processed", "inserted")
    )
    message = F.when(F.col("is_readable"), format_status_message(*values))
    return with_totals(runs).withColumns({"verdict": run_verdict(), "message": message})


def _append_new_runs(path: str, runs: DataFrame) -> None:
    log = StoredTable(runs.sparkSession, path, runs.schema)
    new_runs = runs.join(log.read(), "run_id", "left_anti")
    log.write(
        new_runs.sortWithinPartitions("batch_id", "run_id"),
        f"append-{len(log.parts())}",
    )


def reconcile_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each file's record count with its loader report, and log a status message.

    `verdict` is ok, problem, or unreadable for a missing, truncated or duplicated report. Messages
    are appended to `status_log` with their batch id, and unreadable reports to
    `unreadable_reports`. Appends are idempotent: runs that are already logged are skipped.
    """
    folder = output_folder(spark, output_dir)
    runs = reconcile_runs(StagingArea(spark, data_dir).read("load_runs"))
    messages = runs.filter("is_readable").selectExpr(
        "batch_id", "run_id", "message AS line"
    )
    unreadable = runs.filter("NOT is_readable").select(
        "batch_id", "run_id", "file_name", "report"
    )
    run_concurrently(
        spark,
        [
            lambda: _append_new_runs(f"{folder}/status_log", messages),
            lambda: _append_new_runs(f"{folder}/unreadable_reports", unreadable),
        ],
    )
    return runs.select(
        "run_id", "batch_id", "rec_count", "processed", "inserted", "verdict", "message"
    )


def batch_verdicts(status_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Mark each batch as closed if its status log has entries and no current or past failure."""
    line = F.col("line")
    messages = reconcile_runs(runs).select("batch_id", F.col("message").alias("line"))
    return (
        union_all([status_lines.select("batch_id", "line"), messages])
        .groupBy("batch_id")
        .agg(
            F.count(line).alias("entries"),
            F.count_if(is_failure_message(line)).alias("problems"),
            F.count_if(line.isNull()).alias("unreadable_reports"),
        )
        .withColumn("closed", (F.col("entries") > 0) & (F.col("problems") == 0))
    )


def close_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Determine from the status logs which batches to close and which to keep open for a restart.

    A batch closes if its log has entries and no failures; a later success doesn't clear a failure.
    The remaining batches are persisted in `open_batches` for the next run.
    """
    area = StagingArea(spark, data_dir)
    verdicts = materialize(
        batch_verdicts(area.read("status_lines"), area.read("load_runs"))
    )
    path = f"{output_folder(spark, output_dir)}/open_batches"
    state = StoredTable(spark, path, "batch_id string")
    pending_batches = state.read().join(verdicts, "batch_id", "left_anti")
    state.write(
        pending_batches.union(verdicts.filter(~F.col("closed")).select("batch_id"))
    )
    return verdicts


def parse_status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse historical status log messages into a load history table.

    `verdict` is ok, problem, or other for free-text notes and truncated messages. If a message has
    no table name, it is derived from the file name.
    """
    line = F.col("line")
    values = F.coalesce("ok", "problem")
    verdict = F.when(F.isnotnull("ok"), "ok").when(F.isnotnull("problem"), "problem")
    count_columns = ("rec_count", "processed", "inserted")
    return (
        StagingArea(spark, data_dir)
        .read("status_lines")
        .withColumn("ok", parse_status_message(line, SUCCESS_TEMPLATE))
        .withColumn("problem", parse_status_message(line, FAILURE_TEMPLATE))
        .select(
            "entry_id",
            "batch_id",
            verdict.otherwise("other").alias("verdict"),
            F.when(values[0] == "", table_of(values[1]))
            .otherwise(values[0])
            .alias("table_name"),
            values[1].alias("file_name"),
            *[
                values[index].cast("bigint").alias(name)
                for index, name in enumerate(count_columns, 2)
            ],
        )
    )


def load_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recovery status and time to recovery of every file that had a failed load.

    `is_recovered` is true if the file's latest run is clean. `rows_from_failed_runs` counts rows
    inserted by failed runs; a rerun duplicates them in staging unless they were rolled back.
    """
    has_failed = ~F.col("is_clean")
    first_failure = F.min(F.when(has_failed, F.col("started_at")))
    is_recovered = F.max_by("is_clean", F.struct("started_at", "run_id"))
    seconds_to_rerun = micros_between(first_failure, F.max("started_at")) / 1e6
    return (
        with_totals(StagingArea(spark, data_dir).read("load_runs"))
        .groupBy("site_id", "file_name")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(has_failed).alias("failed_runs"),
            first_failure.alias("first_failed_at"),
            F.zeroifnull(sum_where(has_failed, "inserted")).alias(
                "rows_from_failed_runs"
            ),
            is_recovered.alias("is_recovered"),
            F.when(is_recovered, seconds_to_rerun).alias("seconds_to_rerun"),
        )
        .filter(F.col("failed_runs") > 0)
    )


def staging_vs_reports(
    spark: SparkSession, data_dir: str, start_date: date = date(2024, 2, 24)
) -> DataFrame:
    """Reconcile staging row counts with reported counts, per batch, table and data date.

    A surplus suggests a duplicate load, and a shortfall suggests lost rows. Data dates before
    `start_date` are excluded because staging no longer retains them.
    """
    area = StagingArea(spark, data_dir)
    staging_table = F.concat(F.lit(STAGING_PREFIX), "table_name").alias("staging_table")
    reported = (
        with_totals(
            with_file_times(area.read("load_runs")).filter(
                F.col("data_date") >= start_date
            )
        )
        .groupBy("batch_id", staging_table, "data_date")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(~F.col("is_readable")).alias("unreadable_reports"),
            F.sum("inserted").alias("reported"),
        )
    )
    join_keys = ["batch_id", "staging_table", "data_date"]
    staged = (
        area.read("staged_rows")
        .filter(
            F.col("table_name").startswith(STAGING_PREFIX) & F.isnotnull("etl_batch_id")
        )
        .filter(F.col("fork_data_date") >= F.lit(start_date).cast("timestamp_ntz"))
        .groupBy("etl_batch_id", "table_name", F.col("fork_data_date").cast("date"))
        .count()
        .toDF(*join_keys, "staged")
    )
    count_diff = F.col("staged") - F.col("reported")
    verdict = (
        F.when(count_diff == 0, "match")
        .when(count_diff > 0, "surplus")
        .otherwise("shortfall")
    )
    return (
        reported.join(staged, join_keys, "full")
        .fillna(0)
        .withColumn("verdict", verdict)
    )
