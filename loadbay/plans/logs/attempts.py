"""Reports on jobs and their task attempts, based only on the job history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.arrays import median_of_sorted
from loadbay.functions.binding import bind, evaluate_once
from loadbay.functions.names import folder_name
from loadbay.functions.times import micros_between, seconds_between
from loadbay.sources.logs import attempts, has_log, is_job
from loadbay.sources.tables import StagingArea


def history_folders(job_history: DataFrame) -> DataFrame:
    """Return each folder's file counts, first job and status (ok if it has exactly one job)."""
    job_path = F.when(is_job(), F.col("history_path"))
    job_count = F.count_if(is_job())
    status = (
        F.when(job_count == 0, "invalid")
        .when(job_count == 1, "ok")
        .otherwise("ambiguous")
    )
    return job_history.groupBy(folder_name(F.col("history_path")).alias("folder")).agg(
        F.count_if(~is_job()).alias("settings_files"),
        job_count.alias("job_files"),
        F.min(job_path).alias("first_job_path"),
        F.min_by("job_id", job_path).alias("first_job_id"),
        status.alias("status"),
    )


def check_history_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the job record in each history folder and flag folders with zero or multiple jobs."""
    return history_folders(StagingArea(spark, data_dir).read("job_history"))


def task_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested job records into a table of task attempts, each with its duration."""
    duration_seconds = seconds_between(F.col("started_at"), F.col("finished_at"))
    return attempts(StagingArea(spark, data_dir).read("job_history")).select(
        "history_path",
        "job_id",
        "task_id",
        "task_type",
        "attempt_id",
        "status",
        "host",
        "log_url",
        F.floor(duration_seconds * 1000).cast("bigint").alias("millis"),
        has_log().alias("has_log"),
    )


def host_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate of load tasks on each worker host.

    Only map attempts are counted. The rate excludes killed attempts, which the host did not cause.
    """
    status = F.col("status")
    failure_count = F.count_if(status == "FAILED")
    success_count = F.count_if(status == "SUCCESS")
    return (
        attempts(StagingArea(spark, data_dir).read("job_history"))
        .filter((F.col("task_type") == "MAP") & F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("attempts"),
            success_count.alias("succeeded"),
            failure_count.alias("failed"),
            F.count_if(status == "KILLED").alias("killed"),
            F.try_divide(failure_count, failure_count + success_count).alias(
                "failure_rate"
            ),
            F.count_distinct(F.when(status == "FAILED", F.col("job_id"))).alias(
                "jobs_hit"
            ),
        )
    )


def straggler_attempts(
    spark: SparkSession, data_dir: str, factor: float = 2.0
) -> DataFrame:
    """Find straggler map attempts whose duration exceeds `factor` times their job's median.

    Only successful attempts are considered, in jobs with at least three of them. No shuffle is
    needed because all of a job's attempts are nested in one record.
    """

    def duration_micros(attempt: Column) -> Column:
        return micros_between(attempt["started_at"], attempt["finished_at"])

    map_tasks = F.filter(
        "tasks",
        lambda task: (task["task_type"] == "MAP") & task["attempts"].isNotNull(),
    )
    successful_attempts = F.filter(
        F.flatten(map_tasks["attempts"]),
        lambda attempt: (attempt["status"] == "SUCCESS")
        & (duration_micros(attempt) >= 0),
    )
    durations = F.sort_array(F.transform("timed", duration_micros))
    attempt = F.col("attempt")
    median = F.col("median")
    return (
        StagingArea(spark, data_dir)
        .read("job_history")
        .filter(is_job())
        .select("history_path", evaluate_once(successful_attempts).alias("timed"))
        .filter(F.size("timed") >= 3)
        .withColumn("median", evaluate_once(bind(durations, median_of_sorted)))
        .withColumn("attempt", F.explode("timed"))
        .filter(duration_micros(attempt) > factor * median)
        .select(
            "history_path",
            "attempt.attempt_id",
            "attempt.host",
            (duration_micros(attempt) / 1e6).alias("seconds"),
            (median / 1e6).alias("median_seconds"),
        )
    )
