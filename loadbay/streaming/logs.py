"""Streaming jobs that process fetched log pages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.pages import event_columns, text_lines
from loadbay.functions.times import time_bucket
from loadbay.operators.frames import union_all
from loadbay.operators.joins import lookup_join
from loadbay.sinks.upserts import UpsertTable
from loadbay.sources.logs import attempts, has_log, is_captured
from loadbay.sources.tables import StagingArea
from loadbay.streaming.queries import StreamFolder
from loadbay.streaming.replay import replay, replay_folder


class LogLevelCounts:
    """Maintains exact distinct event and URL counts per time window and level in `log_levels`."""

    def __init__(
        self, spark: SparkSession, folder: StreamFolder, window: str = "10 minutes"
    ):
        self.folder, self.window = folder, window
        self.counts = UpsertTable(
            spark,
            f"{folder.path}/log_levels",
            "window_start timestamp_ntz, log_level string, event_count bigint, url_count bigint",
            keys=["window_start", "log_level"],
        )

    def start(self, pages_df: DataFrame) -> list[StreamingQuery]:
        """Start counting events in a stream of fetched pages. Refetched events count once.

        Streaming aggregations do not support distinct counts, so each event is exploded into two
        rows: one with its digest to count events, and one with a null digest to count URLs. The
        rows are deduplicated and then counted.
        """
        line, digest = F.col("line"), F.col("digest")
        counts_df = (
            pages_df.select("url", F.explode(text_lines(F.col("html"))).alias("line"))
            .select("url", line, *event_columns(line))
            .filter(F.col("logged_at").isNotNull())
            .withColumn("window_start", F.window("logged_at", self.window)["start"])
            .withColumn("digest", F.explode(F.array(F.unhex(F.md5(line)), F.lit(None))))
            .dropDuplicates(["window_start", "log_level", "url", "digest"])
            .groupBy("window_start", "log_level")
            .agg(
                F.count(digest).alias("event_count"),
                F.count_if(digest.isNull()).alias("url_count"),
            )
        )
        return [self.folder.apply(counts_df, "log_levels", self.counts.upsert)]

    def result(self) -> DataFrame:
        """Return the current counts per window and log level."""
        return self.counts.read()


class CapturedLogs:
    """Tracks in `attempt_pages` whether each log was fetched within `limit` of job completion.

    A stream-stream outer join would require watermarks, which drop late rows. Instead, both sides
    are stored in the narrow `sightings` table, and each micro-batch rematches the URLs it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: StreamFolder,
        limit: timedelta = timedelta(hours=1),
    ):
        self.folder, self.limit = folder, limit
        self.sightings = UpsertTable(
            spark,
            f"{folder.path}/sightings",
            "log_url string, seen_at timestamp_ntz, history_path string, fetch_id bigint",
            keys=["log_url", "seen_at", "history_path", "fetch_id"],
        )
        self.matches = UpsertTable(
            spark,
            f"{folder.path}/attempt_pages",
            """history_path string, log_url string, captured boolean, fetch_id bigint,
            fetched_at timestamp_ntz""",
            keys=["history_path", "log_url"],
        )

    def _next_fetches(self, events_df: DataFrame) -> DataFrame:
        """Return the `next` fetch per (log_url, seen_at), within the same or following time bucket.

        Timestamps are sorted within each second, and seconds within two adjacent buckets. This
        bounds the size of every sort, even for heavily skewed URLs, and avoids a pairwise join.
        """
        seen_at = F.col("seen_at")
        slot = F.col("slot")
        bucket_keys = ["log_url", "slot", "second"]
        fetch = F.when(
            F.isnotnull("fetch_id"), F.struct(seen_at.alias("fetched_at"), "fetch_id")
        )
        timestamps_df = (
            events_df.groupBy("log_url", "seen_at")
            .agg(F.min(fetch).alias("fetch"))
            .withColumn("slot", time_bucket(seen_at, self.limit))
            .withColumn("second", time_bucket(seen_at, timedelta(seconds=1)))
        )
        later_seconds_window = (
            Window.partitionBy("log_url", "seen_from")
            .orderBy(slot.desc(), F.desc("second"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        later_fetches_df = (
            timestamps_df.groupBy(bucket_keys)
            .agg(F.min("fetch").alias("fetch"))
            .withColumn("seen_from", F.explode(F.array(slot - 1, slot)))
            .withColumn("later", F.min("fetch").over(later_seconds_window))
            .filter(F.col("seen_from") == slot)
            .select(*bucket_keys, "later")
        )
        same_second_fetch = F.min("fetch").over(
            Window.partitionBy(bucket_keys).orderBy(seen_at.desc())
        )
        return timestamps_df.join(later_fetches_df, bucket_keys).select(
            "log_url", "seen_at", F.coalesce(same_second_fetch, "later").alias("next")
        )

    def match(self, events_df: DataFrame) -> DataFrame:
        """Match each job in `events_df` to its URL's first fetch within the time limit, if any."""
        jobs_df = events_df.filter(F.isnull("fetch_id")).drop("fetch_id")
        fetches_df = self._next_fetches(events_df)
        join_keys = ["log_url", "seen_at"]
        is_within_limit = F.col("next.fetched_at") - F.col("seen_at") <= self.limit
        return (
            lookup_join(
                jobs_df,
                fetches_df.filter(is_within_limit),
                join_keys,
                "left",
                spread_by=["history_path"],
            )
            .withColumn("captured", F.isnotnull("next"))
            .select("history_path", "log_url", "captured", "next.*")
        )

    def _update(self, events_df: DataFrame, micro_batch_id: int) -> None:
        self.sightings.upsert(events_df.distinct(), micro_batch_id)
        self.matches.upsert(
            self.match(self.sightings.read_touched(micro_batch_id)), micro_batch_id
        )

    def start(
        self, job_history_df: DataFrame, pages_df: DataFrame
    ) -> list[StreamingQuery]:
        """Start matching the job history and page fetch streams. Either side may arrive first."""
        attempts_df = attempts(job_history_df).filter(has_log())
        captured_df = pages_df.filter(is_captured())
        events_df = union_all(
            [
                attempts_df.selectExpr(
                    "log_url", "written_at AS seen_at", "history_path"
                ),
                captured_df.selectExpr(
                    "url AS log_url", "fetched_at AS seen_at", "fetch_id"
                ),
            ]
        )
        return [self.folder.apply(events_df, "sightings", self._update)]

    def result(self) -> DataFrame:
        """Return every job's log URLs with their current capture status."""
        return self.matches.read()


def stream_log_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count log events by level in ten-minute windows as pages are fetched.

    Windows use event time, and refetched events are deduplicated. Each micro-batch updates the
    `log_levels` table.
    """
    job = LogLevelCounts(spark, replay_folder(spark, output_dir))
    replay(StagingArea(spark, data_dir), ["log_pages"], job.start)
    return job.result()


def stream_attempt_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match finished jobs to fetched pages to identify logs not captured within an hour.

    Either side may arrive first. The `attempt_pages` table lists every job's log URLs, each with
    its first successful fetch in that hour, if any.
    """
    job = CapturedLogs(spark, replay_folder(spark, output_dir))
    replay(StagingArea(spark, data_dir), ["job_history", "log_pages"], job.start)
    return job.result()
