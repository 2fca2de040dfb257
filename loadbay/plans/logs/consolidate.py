"""Merge the log pages of each job's task attempts into a single log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.pages import MISSING_PAGE_TEXT, body_text
from loadbay.operators.joins import lookup_join
from loadbay.operators.scratch import output_folder, run_concurrently
from loadbay.plans.logs.attempts import history_folders
from loadbay.sinks.stored import StoredTable
from loadbay.sinks.text_files import stored_name, write_named_files
from loadbay.sources.logs import attempts, has_log, is_job, page_lines
from loadbay.sources.tables import SCHEMAS, StagingArea

# Format strings for a job's log file name (job name and id) and for each attempt's block in it.
LOG_NAME_FORMAT = "%s_%s_allTasks.log"
BLOCK_FORMAT = "Task Type = %s,  Attempt Id = %s,  URL = %s\n%s\n"

_BLOCK_ORDER = ("task_id", "attempt_id", "task_pos", "attempt_pos")


def log_name() -> Column:
    """Return the log file name for a job record."""
    return F.format_string(LOG_NAME_FORMAT, "job_name", "job_id").alias("log_name")


def log_blocks(job_history: DataFrame, log_pages: DataFrame) -> DataFrame:
    """Return a `text` block per attempt, plus an empty block per job so that no job is dropped."""
    page_bodies = page_lines(log_pages).select(
        F.col("url").alias("log_url"), body_text(F.col("lines")).alias("body")
    )
    logged_attempts = attempts(job_history).filter(has_log())
    body = F.coalesce("body", F.lit(MISSING_PAGE_TEXT))
    blocks = lookup_join(
        logged_attempts,
        page_bodies,
        ["log_url"],
        "left",
        spread_by=["history_path", "task_pos", "attempt_pos"],
    ).withColumn(
        "text",
        F.format_string(BLOCK_FORMAT, "task_type", "attempt_id", "log_url", body),
    )
    empty_blocks = (
        job_history.filter(is_job()).drop("tasks").withColumn("text", F.lit(""))
    )
    return blocks.unionByName(empty_blocks, allowMissingColumns=True).select(
        "history_path", log_name(), *_BLOCK_ORDER, "text"
    )


def consolidate(
    job_history: DataFrame, log_pages: DataFrame, log_folder: str
) -> DataFrame:
    """Write one log file per job to `log_folder` and return the same logs as rows.

    If jobs share a log name, the file holds the one with the latest written_at. Two tables are also
    written there: `folders_without_job` lists history folders with no job, and `renamed_logs` maps
    each log_name that is not a valid file name to its stored_name.
    """
    spark = job_history.sparkSession
    blocks = log_blocks(job_history, log_pages)
    latest_jobs = (
        job_history.filter(is_job())
        .groupBy(log_name().alias("file_name"))
        .agg(
            F.max(F.struct("written_at", "history_path"))["history_path"].alias(
                "history_path"
            )
        )
    )
    latest_job_blocks = blocks.join(latest_jobs, "history_path")
    invalid_folders = history_folders(job_history).filter(F.col("status") == "invalid")
    invalid_folders_table = StoredTable(
        spark, f"{log_folder}/folders_without_job", "folder string"
    )
    log_names = job_history.filter(is_job()).select(
        log_name(), stored_name(log_name()).alias("stored_name")
    )
    renamed_logs_table = StoredTable(
        spark, f"{log_folder}/renamed_logs", "log_name string, stored_name string"
    )
    run_concurrently(
        spark,
        [
            lambda: write_named_files(latest_job_blocks, _BLOCK_ORDER, log_folder),
            lambda: invalid_folders_table.write(invalid_folders),
            lambda: renamed_logs_table.write(
                log_names.filter("stored_name != log_name").distinct()
            ),
        ],
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct(*_BLOCK_ORDER, "text")))["text"]
    return blocks.groupBy("history_path", "log_name").agg(
        F.count("attempt_pos").alias("blocks"),
        F.array_join(sorted_texts, "").alias("log_text"),
    )


def consolidate_files(
    spark: SparkSession,
    jobs_path: str,
    pages_path: str,
    log_folder: str,
    file_format: str = "json",
) -> DataFrame:
    """Read job records and fetched pages from files and write one log per job.

    The files can be in any format Spark supports and must match the schemas of the staging area's
    `job_history` and `log_pages` tables.
    """
    jobs = spark.read.load(
        jobs_path, file_format, SCHEMAS["job_history"], mode="FAILFAST"
    )
    pages = spark.read.load(
        pages_path, file_format, SCHEMAS["log_pages"], mode="FAILFAST"
    )
    return consolidate(jobs, pages, log_folder)


def consolidate_task_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each job's attempt logs into one plain-text file and return the same text as a row.

    Each attempt gets a block headed by its task type, id and URL, with placeholder text if its page
    is missing. An existing file with the same name is overwritten.
    """
    area = StagingArea(spark, data_dir)
    log_folder = output_folder(spark, output_dir)
    return consolidate(area.read("job_history"), area.read("log_pages"), log_folder)
