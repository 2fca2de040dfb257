"""Streaming jobs that process files arriving in the landing zone."""

import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.times import time_bucket
from loadbay.operators.scratch import materialize, materialize_with_size, scratch_scope
from loadbay.plans.loading.admission import is_accepted
from loadbay.plans.loading.batch import BatchLoad, get_or_create_batch_id, get_run_parts
from loadbay.sinks.database import Connection
from loadbay.sinks.stored import StoredTable
from loadbay.sinks.upserts import UpsertTable
from loadbay.sources.config import LoadConfig
from loadbay.sources.folders import FolderLanding, list_deliveries, read_config
from loadbay.sources.landing import Landing, LinesByFile, candidate_files
from loadbay.sources.tables import StagingArea
from loadbay.streaming.queries import StreamFolder
from loadbay.streaming.replay import replay, replay_folder

FILES_PER_INCREMENT = 100_000


class ContinuousLoad:
    """Loads extracts as they arrive, using one batch ID for the lifetime of the stream.

    Each micro-batch is one `BatchLoad` run, including all validation and audit records.
    `landing_of` converts the rows of a micro-batch into a `Landing` of files and their lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: LoadConfig,
        folder: StreamFolder,
        landing_of: Callable[[DataFrame], Landing],
        connection: Connection | None = None,
    ):
        self.folder, self.landing_of = folder, landing_of
        self.load = BatchLoad(spark, folder.path, config, connection)
        state_table = StoredTable(
            spark, f"{folder.path}/stream_batch", "batch_id string"
        )
        self.batch_id = get_or_create_batch_id(state_table, new_batch_id=None)

    def load_increment(self, arrivals_df: DataFrame, micro_batch_id: int) -> None:
        """Load a micro-batch, resuming any incomplete previous attempt."""
        self.load.complete_run(
            self.landing_of(arrivals_df), self.batch_id, micro_batch_id + 1
        )

    def start(self, arrivals_df: DataFrame) -> list[StreamingQuery]:
        """Start loading a stream of file arrivals."""
        return [self.folder.apply(arrivals_df, "arrivals", self.load_increment)]

    def result(self) -> DataFrame:
        """Return the valid delivery count, loaded file and staged row count per loaded checksum."""
        loaded_file = F.max(F.when(is_accepted(), F.struct("records", "file_id")))
        summary_df = (
            self.load.admissions.read()
            .filter(F.col("fault").isNull())
            .groupBy("content_md5")
            .agg(F.count("*").alias("deliveries"), loaded_file.alias("loaded"))
            .filter(F.col("loaded").isNotNull())
            .select("content_md5", "deliveries", "loaded.*")
        )
        staged_counts_df = (
            self.load.staging.lineage()
            .groupBy(F.col("etl_file_id").alias("file_id"))
            .count()
        )
        inserted = F.zeroifnull("count").alias("inserted")
        return summary_df.join(staged_counts_df, "file_id", "left").select(
            *summary_df.columns, inserted
        )


def watch_folder(
    spark: SparkSession,
    control_list: str,
    landing_folder: str,
    config_folder: str,
    warehouse: str,
    interval: str | None = None,
    connection: Connection | None = None,
    files_per_increment: int = FILES_PER_INCREMENT,
) -> DataFrame:
    """Load every extract that arrives under a folder and return the manifest of all runs so far.

    With an `interval` such as "1 minute", the job polls for new files until it is stopped.
    Otherwise, it loads the files that are new since it last ran. Files are identified by path,
    size and timestamp, so a corrected resend is re-evaluated and its checksum determines whether
    it is loaded. A file must be fully written before it gets its final name. If `connection` is
    given, rows are also written to that database.
    """
    config = read_config(spark, control_list, config_folder)
    job = ContinuousLoad(
        spark, config, StreamFolder(warehouse), FolderLanding, connection
    )
    poll_interval = (
        interval and spark.range(1).select(F.expr(f"INTERVAL {interval}")).first()[0]
    )
    micro_batch_id = max(get_run_parts(job.load.manifest, job.batch_id), default=0)
    while True:
        # Spark's built-in file source would skip hidden files and process each path only once.
        with scratch_scope(spark):
            files_df = materialize(
                list_deliveries(spark, landing_folder).filter("is_regular")
            )
            new_files_df = files_df.join(
                job.load.admissions.read(), "file_id", "left_anti"
            )
            arrivals = materialize_with_size(
                new_files_df.orderBy("arrived_at", "file_path").limit(
                    files_per_increment
                )
            )
            was_interrupted = job.load.admissions.has(
                f"{job.batch_id}-{micro_batch_id + 1}"
            )
            if was_interrupted or arrivals.rows:
                job.load_increment(
                    files_df if was_interrupted else arrivals.frame, micro_batch_id
                )
                micro_batch_id += 1
        if not was_interrupted and arrivals.rows < files_per_increment:
            if not poll_interval:
                return job.load.manifest.read()
            time.sleep(poll_interval.total_seconds())


class DeliverySessions:
    """Groups each site's arrivals into `sessions`, split by inactivity longer than `gap`.

    Spark's session windows either drop late rows or rewrite all sessions in every micro-batch.
    Instead, this job aggregates into time buckets (`slots`) of width `gap`, so arrivals in one
    bucket always share a session. Sessions are recomputed only for sites a micro-batch affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: StreamFolder,
        gap: timedelta = timedelta(minutes=30),
    ):
        base_schema = """site_id bigint, first_arrival timestamp_ntz, last_arrival timestamp_ntz,
            files bigint"""
        self.folder, self.gap = folder, gap
        self.slots = UpsertTable(
            spark,
            f"{folder.path}/slots",
            f"{base_schema}, slot bigint, table_name string",
            keys=["site_id", "slot", "table_name"],
        )
        self.sessions = UpsertTable(
            spark,
            f"{folder.path}/sessions",
            f"{base_schema}, table_count bigint",
            keys=["site_id"],
        )

    def _chained(self, slots_df: DataFrame) -> DataFrame:
        site_window = Window.partitionBy("site_id").orderBy("slot")
        preceding_window = site_window.rangeBetween(Window.unboundedPreceding, -1)
        previous_arrival = F.max("last_arrival").over(preceding_window)
        idle_time = (
            F.min("first_arrival").over(site_window.rangeBetween(0, 0))
            - previous_arrival
        )
        return (
            slots_df.withColumn(
                "opening",
                F.when(idle_time.isNull() | (idle_time > self.gap), F.col("slot")),
            )
            .withColumn("session", F.max("opening").over(site_window))
            .groupBy("site_id", "session")
            .agg(
                F.min("first_arrival").alias("first_arrival"),
                F.max("last_arrival").alias("last_arrival"),
                F.sum("files").alias("files"),
                F.count_distinct("table_name").alias("table_count"),
            )
        )

    def _update(self, slots_df: DataFrame, micro_batch_id: int) -> None:
        self.slots.upsert(slots_df, micro_batch_id)
        affected_slots_df = self.slots.read_touched(micro_batch_id)
        self.sessions.upsert(self._chained(affected_slots_df), micro_batch_id)

    def start(self, files_df: DataFrame) -> list[StreamingQuery]:
        """Start sessionizing a stream of file arrivals."""
        slot = time_bucket(F.col("arrived_at"), self.gap).alias("slot")
        slots_df = (
            candidate_files(files_df)
            .groupBy("site_id", slot, "table_name")
            .agg(
                F.min("arrived_at").alias("first_arrival"),
                F.max("arrived_at").alias("last_arrival"),
                F.count("*").alias("files"),
            )
        )
        return [self.folder.apply(slots_df, "slots", self._update)]

    def result(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        return self.sessions.read()


def stream_load_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load extracts as they arrive, exactly once per content checksum, even across restarts.

    If several `deliveries` have identical content, the first one the stream processes is loaded.
    The job writes the same tables as the nightly load.
    """
    area = StagingArea(spark, data_dir)
    folder = replay_folder(spark, output_dir)
    lines_by_file = LinesByFile(area.read("extract_lines"))
    job = ContinuousLoad(spark, area.config, folder, lines_by_file.landing_of)
    job.load.registry.start_from(area.read("checksum_registry"))
    replay(area, ["landing_files"], job.start)
    return job.result()


def stream_delivery_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each site's file arrivals so that a batch can start once the site is idle.

    A session ends after 30 minutes without a file, and a late row may merge two sessions. Results
    are stored in the `sessions` table.
    """
    job = DeliverySessions(spark, replay_folder(spark, output_dir))
    replay(StagingArea(spark, data_dir), ["landing_files"], job.start)
    return job.result()
