"""Landing directory inventory and file lifecycle tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.times import format_timestamp
from loadbay.operators.frames import union_all
from loadbay.operators.scratch import output_folder
from loadbay.settings import CANONICAL_DATE_PATTERN
from loadbay.sinks.stored import StoredTable
from loadbay.sources.config import control_entries
from loadbay.sources.landing import FEED_KEY, has_valid_name, named_files
from loadbay.sources.tables import StagingArea


def parse_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the table, data date and extract time from each file name, and flag invalid names.

    Both timestamps are null unless the name matches `<table>_<yyyyMMdd>_<yyyyMMdd>_<HHmmss>.EXT`.
    """
    return named_files(StagingArea(spark, data_dir).read("landing_files")).select(
        "file_id",
        "base_name",
        "table_name",
        has_valid_name().alias("well_named"),
        format_timestamp(F.col("data_date"), CANONICAL_DATE_PATTERN).alias("data_date"),
        format_timestamp(F.col("extract_time"), CANONICAL_DATE_PATTERN).alias(
            "extract_time"
        ),
    )


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the landing directory by feed: pending files, volume and data date range."""
    landing = StagingArea(spark, data_dir).landing
    return (
        landing.with_sizes(landing.candidates)
        .groupBy(*FEED_KEY)
        .agg(
            F.count("*").alias("files"),
            F.sum("records").alias("records"),
            F.sum("size_bytes").alias("size_bytes"),
            F.sort_array(F.collect_list("file_path")).alias("file_paths"),
            F.min("data_date").alias("first_data_date"),
            F.max("data_date").alias("last_data_date"),
        )
    )


def control_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the control list against the landed extracts.

    `status` is "no_files" for a listed table with no deliveries, and "unknown_table" for deliveries
    to an unlisted table, which no load would pick up.
    """
    staging = StagingArea(spark, data_dir)
    delivery_counts = staging.landing.named_extracts.groupBy("table_name").agg(
        F.count("*").alias("files"), F.count_distinct("site_id").alias("sites")
    )
    status = (
        F.when(F.col("files").isNull(), "no_files")
        .when(F.col("width").isNull(), "unknown_table")
        .otherwise("ok")
    )
    return (
        control_entries(staging.read("control_lines"))
        .join(delivery_counts, "table_name", "full")
        .withColumn("status", status)
        .fillna(0, ["files", "sites"])
    )


def file_stages(extracts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per site and file name in `extracts` or `runs`, with its lifecycle `stage`."""
    run = F.struct("started_at", "run_id", "batch_id", "exit_code").alias("run")
    file_events = union_all(
        [
            extracts.select("site_id", F.col("base_name").alias("file_name")),
            runs.select("site_id", "file_name", run),
        ]
    )
    latest_run = F.max("run")
    return file_events.groupBy("site_id", "file_name").agg(
        F.count_if(F.col("run").isNull()).alias("landed_copies"),
        F.count("run").alias("runs"),
        latest_run["batch_id"].alias("batch_id"),
        F.when(latest_run.isNull(), "input")
        .when(latest_run["exit_code"] == 0, "archive")
        .otherwise("process")
        .alias("stage"),
    )


def file_lifecycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each known file's stage: "input" (pending), "process" (stalled) or "archive".

    A file is archived if its latest run exited with code 0. Stages are upserted into the
    `file_stages` table, so it retains files whose runs have since been purged.
    """
    staging = StagingArea(spark, data_dir)
    updates = file_stages(staging.landing.named_extracts, staging.read("load_runs"))
    manifest = StoredTable(
        spark, f"{output_folder(spark, output_dir)}/file_stages", updates.schema
    )
    retained = manifest.read().join(updates, ["site_id", "file_name"], "left_anti")
    manifest.write(updates.unionByName(retained))
    return manifest.read()
