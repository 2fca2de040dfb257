"""Live batch status tracking from a stream of load runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadbay.sinks.upserts import UpsertTable
from loadbay.sources.runs import with_totals
from loadbay.sources.tables import StagingArea
from loadbay.streaming.queries import StreamFolder
from loadbay.streaming.replay import replay, replay_folder

_FILE_KEY = ("batch_id", "site_id", "file_name")


class BatchStatusTracker:
    """Tracks each file's latest run in `file_status` and each batch's totals in `batch_status`."""

    def __init__(self, spark: SparkSession, folder: StreamFolder):
        self.folder = folder
        self.files = UpsertTable(
            spark,
            f"{folder.path}/file_status",
            """batch_id string, site_id bigint, file_name string, runs bigint, is_clean boolean,
            inserted bigint""",
            keys=_FILE_KEY,
        )
        self.batches = UpsertTable(
            spark,
            f"{folder.path}/batch_status",
            """batch_id string, runs bigint, files bigint, pending_files bigint, inserted bigint,
            state string""",
            keys=["batch_id"],
        )

    def _update(self, file_status_df: DataFrame, micro_batch_id: int) -> None:
        self.files.upsert(file_status_df, micro_batch_id)
        batch_status_df = (
            self.files.read_touched(micro_batch_id)
            .groupBy("batch_id")
            .agg(
                F.sum("runs").alias("runs"),
                F.count("*").alias("files"),
                F.count_if(~F.col("is_clean")).alias("pending_files"),
                F.coalesce(F.sum("inserted"), F.lit(0)).alias("inserted"),
                F.when(F.every("is_clean"), "complete")
                .otherwise("pending")
                .alias("state"),
            )
        )
        self.batches.upsert(batch_status_df, micro_batch_id)

    def start(self, runs_df: DataFrame) -> list[StreamingQuery]:
        """Start tracking a stream of load runs, which may arrive out of order."""
        latest_run = F.max(F.struct("started_at", "run_id", "is_clean", "inserted"))
        file_status_df = (
            with_totals(runs_df)
            .groupBy(*_FILE_KEY)
            .agg(F.count("*").alias("runs"), latest_run.alias("latest"))
            .select(*_FILE_KEY, "runs", "latest.*")
        )
        return [self.folder.apply(file_status_df, "file_status", self._update)]

    def result(self) -> DataFrame:
        """Return each batch's status, which is pending while any file's latest run is not clean."""
        return self.batches.read()


def stream_batch_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the live status of each batch, including the files that still need a rerun.

    A file is pending until its latest run is clean, regardless of the order in which reports
    arrive. Each micro-batch updates `file_status` and `batch_status`.
    """
    job = BatchStatusTracker(spark, replay_folder(spark, output_dir))
    replay(StagingArea(spark, data_dir), ["load_runs"], job.start)
    return job.result()
