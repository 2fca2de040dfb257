"""Extract text and events from fetched log pages and diagnose failed loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.pages import body_text, event_blocks, event_columns
from loadbay.operators.joins import lookup_join
from loadbay.operators.scratch import materialize, output_folder, write_and_read
from loadbay.sources.logs import attempts, page_lines, page_root_causes
from loadbay.sources.runs import run_verdict, with_totals
from loadbay.sources.tables import StagingArea


def log_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each URL's latest HTML page to plain text without blank lines.

    Failed fetches get placeholder text.
    """
    return page_lines(StagingArea(spark, data_dir).read("log_pages")).select(
        "url",
        "fetch_id",
        "http_status",
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint").alias("line_count"),
        body_text(F.col("lines")).alias("body_text"),
    )


def page_events(log_pages: DataFrame) -> DataFrame:
    """Parse each URL's latest page into events, with their continuation lines in `detail`."""
    blocks = F.posexplode(event_blocks(F.col("lines"))).alias("index", "block")
    return (
        page_lines(log_pages)
        .select("url", blocks)
        .select(
            "url",
            (F.col("index") + 1).alias("event_no"),
            *event_columns(F.col("block")),
        )
    )


def log_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the task logs into a searchable table of events, each with its stack trace.

    `detail` holds the lines between an event and the next. The table is written to `log_events`,
    partitioned by day.
    """
    events = page_events(StagingArea(spark, data_dir).read("log_pages"))
    events_with_day = events.withColumn("day", F.col("logged_at").cast("date"))
    path = f"{output_folder(spark, output_dir)}/log_events"
    return write_and_read(events_with_day, path, "day").drop("day")


def exception_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the root causes in the task logs by page count.

    A page's root cause is the last exception it contains. Ties share a rank.
    """
    causes = materialize(
        page_root_causes(StagingArea(spark, data_dir).read("log_pages"))
        .groupBy("root_cause")
        .agg(
            F.count("*").alias("pages"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.min("url").alias("example_url"),
        )
    )
    # N pages yield fewer than sqrt(2N) distinct counts, so a single-partition window is safe.
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("pages")))
    rank = (cumulative_count - F.col("count") + 1).cast("int").alias("cause_rank")
    ranks = causes.groupBy("pages").count().select("pages", rank)
    return causes.join(ranks, "pages").select(*causes.columns, "cause_rank")


def failed_load_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each load run with errors to its failed attempts and the latest one's root cause.

    Attempt, host and root_cause are null where the attempt, its page or an exception is missing.
    """
    area = StagingArea(spark, data_dir)
    latest_attempt = F.max(
        F.struct("finished_at", "attempt_id", F.col("log_url").alias("url"), "host")
    )
    failures = (
        attempts(area.read("job_history"))
        .filter(F.col("status") == "FAILED")
        .groupBy("job_id")
        .agg(F.count("*").alias("failed_attempts"), latest_attempt.alias("last"))
        .select("job_id", "failed_attempts", "last.attempt_id", "last.host", "last.url")
    )
    causes = page_root_causes(area.read("log_pages")).select("url", "root_cause")
    diagnoses = lookup_join(
        failures, causes, ["url"], "left", spread_by=["job_id"]
    ).drop("url")
    runs = with_totals(area.read("load_runs")).filter(~F.col("is_clean"))
    return lookup_join(
        runs, diagnoses, ["job_id"], "left", spread_by=["run_id"]
    ).select(
        "run_id",
        "table_name",
        "file_name",
        run_verdict().alias("verdict"),
        F.coalesce("failed_attempts", F.lit(0)).alias("failed_attempts"),
        "attempt_id",
        "host",
        "root_cause",
    )
