"""Replay stored tables through a streaming job for backfills or checkpoint recovery testing."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadbay import filesystem
from loadbay.operators.scratch import output_folder, scratch_folder, scratch_scope
from loadbay.sources.tables import StagingArea
from loadbay.streaming.queries import StreamFolder, await_queries


def replay_folder(spark: SparkSession, output_dir: str | None) -> StreamFolder:
    """Return the replay folder, raising if it has checkpoints to avoid double-counting rows."""
    folder = StreamFolder(output_folder(spark, output_dir))
    if filesystem.exists(spark.sparkContext, folder.progress):
        raise FileExistsError(
            f"{folder.path} already holds a stream; replay into a new folder"
        )
    return folder


def _replay_increments(
    area: StagingArea, table: str, num_micro_batches: int
) -> Iterator[DataFrame]:
    """Yield a stream of the table after moving each hash partition into the source directory."""
    sc, df = area.spark.sparkContext, area.read(table)
    pending_dir = scratch_folder(area.spark, "waiting")
    source_dir = scratch_folder(area.spark, "inbox")
    hash_bucket = F.pmod(F.xxhash64(*df.columns[:2]), F.lit(num_micro_batches))
    df.withColumn("turn", hash_bucket).write.partitionBy("turn").parquet(pending_dir)
    filesystem.make_folder(sc, source_dir)
    for bucket_id in range(num_micro_batches):
        for partition_path in filesystem.glob_paths(
            sc, pending_dir, f"turn={bucket_id}"
        ):
            filesystem.rename(sc, partition_path, f"{source_dir}/{bucket_id}")
        yield area.spark.readStream.schema(df.schema).parquet(
            source_dir, recursiveFileLookup=True
        )


def replay(
    area: StagingArea,
    tables: Sequence[str],
    start_queries: Callable[..., Sequence[StreamingQuery]],
    num_micro_batches: int = 3,
) -> None:
    """Replay `tables` in micro-batches through `start_queries`, which takes one stream per table.

    Rows are assigned to micro-batches by hash, so they arrive out of order. The job is stopped
    after each micro-batch and must resume from its checkpoint.
    """
    with scratch_scope(area.spark):
        for streams in zip(
            *[_replay_increments(area, table, num_micro_batches) for table in tables]
        ):
            await_queries(start_queries(*streams))
