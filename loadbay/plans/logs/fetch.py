"""Fetch log pages from the worker hosts before they are purged."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.joins import lookup_join
from loadbay.operators.scratch import materialize, output_folder
from loadbay.plans.logs.consolidate import consolidate, log_name
from loadbay.sinks.stored import StoredTable
from loadbay.sources.logs import attempts, has_log, is_captured, is_job, latest_fetches
from loadbay.sources.tables import SCHEMAS, StagingArea
from loadbay.sources.web import FETCH_SCHEMA, Fetcher

TASKS_PER_HOST = 2

_FAILURES_SCHEMA = "url string, fetched_at timestamp_ntz, http_status int, error string"


def _log_urls(job_history: DataFrame) -> DataFrame:
    return attempts(job_history).filter(has_log()).withColumnRenamed("log_url", "url")


def _fetch_missing(
    job_history: DataFrame,
    captured_pages: DataFrame,
    failed_fetches: DataFrame,
    fetcher: Fetcher,
    tasks_per_host: int,
) -> DataFrame:
    """Fetch every log URL not in `captured_pages`. Materialize the result before reusing it.

    The oldest logs are fetched first because hosts purge them first, and URLs in `failed_fetches`
    are retried last. At most `tasks_per_host` tasks send requests to each host.
    """
    salt = F.pmod(F.xxhash64("url"), F.lit(tasks_per_host))
    return (
        _log_urls(job_history)
        .groupBy("url")
        .agg(F.min("written_at").alias("written_at"))
        .join(captured_pages.select("url").distinct(), "url", "left_anti")
        .join(
            failed_fetches.groupBy("url").agg(F.count("*").alias("failures")),
            "url",
            "left",
        )
        .withColumn("host", F.regexp_extract("url", "://([^/?#]*)", 1))
        .repartition(
            job_history.sparkSession.sparkContext.defaultParallelism, "host", salt
        )
        .sortWithinPartitions("failures", "written_at", "url")
        .select("url", "host")
        .mapInArrow(fetcher, FETCH_SCHEMA)
        .withColumn("fetch_id", F.xxhash64("url", "fetched_at"))
    )


def fetch_task_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fetcher: Fetcher = Fetcher(),
    tasks_per_host: int = TASKS_PER_HOST,
) -> DataFrame:
    """Fetch the attempt logs missing from the `log_pages` table and return the new fetches.

    The oldest logs are fetched first, with at most `tasks_per_host` tasks per host. A failed fetch
    is stored with its `error` and null html, and the next run retries it after the other URLs.
    """
    schema = f"{SCHEMAS['log_pages']}, error string"
    pages_table = StoredTable(
        spark, f"{output_folder(spark, output_dir)}/log_pages", schema
    )
    jobs = StagingArea(spark, data_dir).read("job_history")
    prior_fetches = pages_table.read()
    part = f"fetch-{len(pages_table.parts())}"
    captured = prior_fetches.filter(is_captured())
    pages_table.write(
        _fetch_missing(jobs, captured, prior_fetches, fetcher, tasks_per_host), part
    )
    return pages_table.read([part])


def _count_urls_per_job(
    job_history: DataFrame, prior_fetches: DataFrame, new_fetches: DataFrame
) -> DataFrame:
    responses = new_fetches.select("url", F.isnotnull("html").alias("is_answered"))
    url_states = prior_fetches.select("url", "is_reused", "has_html").join(
        responses, "url", "full"
    )
    urls = _log_urls(job_history).select("history_path", "url").distinct()
    has_page = (F.col("has_html") | F.col("is_answered")).eqNullSafe(True)
    counts = (
        lookup_join(urls, url_states, ["url"], "left", spread_by=["history_path"])
        .groupBy("history_path")
        .agg(
            F.count("*").alias("urls"),
            F.count_if("is_reused").alias("reused"),
            F.count("is_answered").alias("requested"),
            F.count_if("is_answered").alias("answered"),
            F.count_if(~has_page).alias("lacking"),
        )
    )
    jobs = job_history.filter(is_job()).select("history_path", log_name())
    return jobs.join(counts, "history_path", "left").fillna(0)


def capture(
    job_history: DataFrame,
    pages_table: StoredTable,
    log_folder: str,
    fetcher: Fetcher,
    tasks_per_host: int,
) -> DataFrame:
    """Fetch pages missing from `pages_table`, write each job's log and return its URL counts."""
    failures_table = StoredTable(
        pages_table.spark, f"{log_folder}/failed_requests", _FAILURES_SCHEMA
    )
    flags = {"is_reused": is_captured(), "has_html": F.isnotnull("html")}
    prior_fetches = materialize(
        latest_fetches(pages_table.read().withColumns(flags).drop("html"))
    )
    reused_pages = prior_fetches.filter("is_reused")
    new_fetches = materialize(
        _fetch_missing(
            job_history, reused_pages, failures_table.read(), fetcher, tasks_per_host
        )
    )

    # A new response must be the latest for its URL, even if clock skew future-dated a prior fetch.
    min_timestamps = prior_fetches.select(
        "url", (F.col("fetched_at") + timedelta(microseconds=1)).alias("after")
    )
    responses = (
        new_fetches.filter(F.isnotnull("html"))
        .join(min_timestamps, "url", "left")
        .withColumn(
            "fetched_at", F.greatest(F.col("fetched_at").cast("timestamp_ntz"), "after")
        )
    )
    part = f"fetch-{len(pages_table.parts())}"
    pages_table.write(responses, part)
    failures_table.write(new_fetches.filter(~is_captured()), part)
    consolidate(job_history, pages_table.read(), log_folder)
    return _count_urls_per_job(job_history, prior_fetches, new_fetches)


def capture_logs(
    spark: SparkSession,
    jobs_path: str,
    log_folder: str,
    page_store: str | None = None,
    file_format: str = "json",
    fetcher: Fetcher = Fetcher(),
    tasks_per_host: int = TASKS_PER_HOST,
) -> DataFrame:
    """Fetch the missing log pages for the job records in `jobs_path` and write each job's log.

    Responses are cached for later runs in the `page_store` table, by default `log_pages` in the log
    folder. Failed requests and HTTP errors are recorded in `failed_requests` in the log folder and
    do not fail any job. Returns each job's counts of distinct, reused, requested, answered and
    still missing (`lacking`) URLs.
    """
    jobs = spark.read.load(
        jobs_path, file_format, SCHEMAS["job_history"], mode="FAILFAST"
    )
    pages_table = StoredTable(
        spark, page_store or f"{log_folder}/log_pages", SCHEMAS["log_pages"]
    )
    return capture(jobs, pages_table, log_folder, fetcher, tasks_per_host)


def capture_task_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fetcher: Fetcher = Fetcher(),
    tasks_per_host: int = TASKS_PER_HOST,
) -> DataFrame:
    """Fetch the missing log pages for finished jobs and write their consolidated logs.

    Equivalent to `capture_logs` on `job_history`, with the page store seeded from `log_pages`.
    """
    area = StagingArea(spark, data_dir)
    folder = output_folder(spark, output_dir)
    pages_table = StoredTable(spark, f"{folder}/log_pages", SCHEMAS["log_pages"])
    if not pages_table.parts():
        pages_table.write(area.read("log_pages"), "imported")
    return capture(
        area.read("job_history"), pages_table, folder, fetcher, tasks_per_host
    )
