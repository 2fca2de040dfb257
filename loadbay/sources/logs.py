"""Job histories and fetched log pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.binding import evaluate_once
from loadbay.functions.pages import root_cause, text_lines


def is_job() -> Column:
    """Check whether a history file is a job record rather than the job's XML configuration."""
    return ~F.col("history_path").endswith("xml")


def has_log() -> Column:
    """Check whether an attempt has a fetchable log URL."""
    return F.col("log_url").startswith("http").eqNullSafe(True)


def is_captured() -> Column:
    """Check whether a fetch returned the log page rather than an error."""
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def attempts(job_history: DataFrame) -> DataFrame:
    """Explode job history to one row per attempt, with task fields, task_pos and attempt_pos."""
    job_cols = [name for name in job_history.columns if name != "tasks"]
    task_cols = ["task_pos", "task.task_id", "task.task_type"]
    return (
        job_history.filter(is_job())
        .select(*job_cols, F.posexplode("tasks").alias("task_pos", "task"))
        .select(
            *job_cols,
            *task_cols,
            F.posexplode("task.attempts").alias("attempt_pos", "attempt")
        )
        .filter(F.col("attempt").isNotNull())
        .select("*", "attempt.*")
        .drop("attempt")
    )


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest row for each url by fetched_at, breaking ties by fetch_id."""
    order_cols = ["fetched_at", "fetch_id"]
    row = F.struct(*[name for name in fetches.columns if name != "url"])
    latest = fetches.groupBy("url").agg(
        F.max_by(row, F.struct(*order_cols)).alias("page")
    )
    return latest.select("url", "page.*")


def page_lines(log_pages: DataFrame) -> DataFrame:
    """Return the latest fetch for each url, replacing html with its text `lines`."""
    return (
        latest_fetches(log_pages)
        .withColumn("lines", evaluate_once(text_lines(F.col("html"))))
        .drop("html")
    )


def page_root_causes(log_pages: DataFrame) -> DataFrame:
    """Return url, fetched_at and root_cause for each url whose latest fetch shows an exception."""
    cause = root_cause(F.col("html")).alias("root_cause")
    causes = latest_fetches(log_pages.select("url", "fetch_id", "fetched_at", cause))
    return causes.filter(F.col("root_cause").isNotNull()).drop("fetch_id")
