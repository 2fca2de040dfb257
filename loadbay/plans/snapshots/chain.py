"""Backfill multiple days of snapshots in one job, diffing each against the previous one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.text import bare
from loadbay.operators.frames import union_all
from loadbay.operators.joins import lookup_join
from loadbay.operators.scratch import materialize, output_folder
from loadbay.plans.snapshots.diff import files_with_repeats
from loadbay.plans.snapshots.digest_sets import DigestStore, materialize_digests
from loadbay.settings import DEFAULT_BATCH_ID
from loadbay.sinks.stored import StoredTable
from loadbay.sources.landing import FEED_KEY, Landing, feed_date_window
from loadbay.sources.tables import StagingArea

# The digest comes first because sorting is fastest when the key's leading bytes differ.
FILE_DIGEST_KEY = ["digest", "file_id"]

_FAILED_FILES_SCHEMA = """file_id bigint, file_path string, site_id bigint, table_name string,
    data_date date, repeated_lines bigint"""
_NEW_LINES_SCHEMA = """file_id bigint, table_name string, data_date date, line_md5 string, line string,
    baseline_file_id bigint"""


def with_adjacent_file_ids(daily_files: DataFrame) -> DataFrame:
    """Add each daily file's `previous_file_id` and `next_file_id` within its feed."""
    adjacent_ids = {
        "previous_file_id": F.lag("file_id").over(feed_date_window()),
        "next_file_id": F.lead("file_id").over(feed_date_window()),
    }
    return daily_files.withColumns(adjacent_ids)


def baseline_digests(
    landing: Landing,
    digests: DataFrame,
    linked_files: DataFrame,
    stored_digests: DataFrame,
) -> DataFrame:
    """Return each file's baseline digests, from the previous file or else the feed's stored set.

    Each baseline is keyed by the `file_id` it is compared with, so all days share a single shuffle.
    """
    files_with_next = linked_files.filter("next_file_id IS NOT NULL").select(
        "file_id", "next_file_id"
    )
    from_files = landing.attach(digests, files_with_next).select(
        "digest", "next_file_id"
    )
    first_files = linked_files.filter("previous_file_id IS NULL").select(
        *FEED_KEY, "file_id"
    )
    from_store = lookup_join(
        stored_digests,
        first_files,
        FEED_KEY,
        spread_by=["line_md5"],
        size_bound=landing.size_bound(first_files),
    )
    return from_files.union(from_store.select(F.unhex("line_md5"), "file_id")).toDF(
        *FILE_DIGEST_KEY
    )


def new_digests(
    landing: Landing,
    digests: DataFrame,
    linked_files: DataFrame,
    stored_digests: DataFrame,
) -> DataFrame:
    """Return `digest`, `file_id` and first `line_pos` of each line not in its file's baseline."""
    combined = union_all(
        [digests, baseline_digests(landing, digests, linked_files, stored_digests)]
    )
    return (
        combined.groupBy(FILE_DIGEST_KEY)
        .agg(
            F.min("line_pos").alias("line_pos"),
            F.bool_or(F.isnull("line_pos")).alias("is_known"),
        )
        .filter(~F.col("is_known"))
        .drop("is_known")
    )


def snapshot_chain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str = DEFAULT_BATCH_ID,
) -> DataFrame:
    """Find the lines of each daily file that are absent from its feed's previous valid file.

    Equivalent to diffing day by day, so a line that is removed and later reappears counts as new.
    Files with duplicate lines are recorded in `failed_files` and never used as a baseline. Writes
    `new_lines` partitioned by table and data date, and saves each feed's latest digests to
    `digest_sets`. The next batch resumes after the files processed by this one.
    """
    area = StagingArea(spark, data_dir)
    landing = area.landing
    folder = output_folder(spark, output_dir)
    store = DigestStore(folder, area.read("prior_digests"), batch_id)
    failed_files = StoredTable(spark, f"{folder}/failed_files", _FAILED_FILES_SCHEMA)
    new_lines = StoredTable(
        spark, f"{folder}/new_lines", _NEW_LINES_SCHEMA, ["table_name", "data_date"]
    )

    daily_files = store.pending(landing.daily(area.control))
    digests = materialize_digests(landing, daily_files)
    failed_files.write(
        daily_files.join(files_with_repeats(digests), "file_id"), batch_id
    )
    linked_files = materialize(
        with_adjacent_file_ids(
            daily_files.join(failed_files.read([batch_id]), "file_id", "left_anti")
        )
    )
    file_metadata = linked_files.selectExpr(
        "file_id", *new_lines.partition_by, "previous_file_id AS baseline_file_id"
    )
    added_digests = landing.attach(
        new_digests(landing, digests, linked_files, store.before()), file_metadata
    )
    text_columns = {"line_md5": F.lower(F.hex("digest")), "line": bare(F.col("line"))}
    lines = landing.with_text(added_digests).withColumns(text_columns)
    new_lines.write(lines.hint("rebalance", *new_lines.partition_by), batch_id)
    store.advance(landing, digests, linked_files)
    return new_lines.read([batch_id]).drop("table_name")
