"""Incremental load: stage only new or changed rows instead of full snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.scratch import output_folder, scratch_scope
from loadbay.plans.snapshots.chain import with_adjacent_file_ids, new_digests
from loadbay.plans.snapshots.digest_sets import DigestStore, materialize_digests
from loadbay.settings import DEFAULT_BATCH_ID
from loadbay.sinks.staging import FILE_COLUMNS, Staging
from loadbay.sources.tables import StagingArea


def delta_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str = DEFAULT_BATCH_ID,
) -> DataFrame:
    """Stage the distinct lines of each daily file that are not in its feed's previous file.

    Returns each file's new_lines count, and how many were inserted or rejected to `quarantine`.
    `digest_sets` is updated only after the rows are written, and rerunning a batch overwrites its
    own rows, so a failure at any point loses no changes. A later batch resumes after the files that
    this one processed, and reports late-arriving older files in `older_arrivals`.
    """
    area = StagingArea(spark, data_dir)
    landing = area.landing
    folder = output_folder(spark, output_dir)
    digest_store = DigestStore(folder, area.read("prior_digests"), batch_id)
    staging = Staging(spark, folder, area.config)
    daily_files = digest_store.pending(landing.daily(area.config.loadable))
    with scratch_scope(spark):
        digests = materialize_digests(landing, daily_files)
        new_lines = new_digests(
            landing, digests, with_adjacent_file_ids(daily_files), digest_store.before()
        ).drop("digest")
        lines = landing.with_text(
            landing.attach(new_lines, daily_files.select("file_id", *FILE_COLUMNS))
        )
        staging.write(lines, batch_id, part=batch_id)
        digest_store.advance(landing, digests, daily_files)

    counts = daily_files.join(staging.counts(batch_id), "file_id", "left")
    return counts.fillna(0, ["processed", "inserted"]).select(
        "file_id",
        "table_name",
        "data_date",
        "records",
        F.col("processed").alias("new_lines"),
        "inserted",
        (F.col("processed") - F.col("inserted")).alias("refused"),
    )
