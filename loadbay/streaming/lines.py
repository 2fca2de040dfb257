"""Streaming jobs for extract lines. A file's lines may arrive out of order across micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadbay.filesystem import literal_glob
from loadbay.functions.text import field_count
from loadbay.operators.frames import union_all
from loadbay.operators.joins import lookup_join
from loadbay.operators.layouts import validate_lines, refused_lines
from loadbay.operators.scratch import Measured, materialize_with_size
from loadbay.plans.loading.claims import CLAIM_TABLE, claim_versions
from loadbay.sinks.stored import WHOLE, StoredTable
from loadbay.sinks.upserts import UpsertTable
from loadbay.sources.config import LoadConfig
from loadbay.sources.digests import prior_digest_sets
from loadbay.sources.landing import (
    FEED_KEY,
    SOURCE_ORDER,
    bare_lines,
    candidate_files,
    has_valid_name,
)
from loadbay.sources.tables import StagingArea
from loadbay.streaming.queries import StreamFolder
from loadbay.streaming.replay import replay, replay_folder


def _join_file_metadata(lines_df: DataFrame, files: Measured) -> DataFrame:
    return lookup_join(lines_df, files, ["file_id"], spread_by=["line_pos"])


class RunningWidthCheck:
    """Maintains per-file `field_counts` and writes lines with a wrong count to `quarantine`."""

    def __init__(
        self, files_df: DataFrame, control_df: DataFrame, folder: StreamFolder
    ):
        self.folder = folder
        configured_files_df = candidate_files(files_df).join(control_df, "table_name")
        self.files = materialize_with_size(
            configured_files_df.select("file_id", "width")
        )
        self.counts = UpsertTable(
            files_df.sparkSession,
            f"{folder.path}/field_counts",
            """file_id bigint, records bigint, bad_records bigint, min_fields int, max_fields int,
            first_bad_pos bigint""",
            keys=["file_id"],
        )

    def start(self, lines_df: DataFrame) -> list[StreamingQuery]:
        """Start validating field counts on a stream of (file_id, line_pos, line) rows."""
        counted_df = _join_file_metadata(lines_df, self.files).withColumn(
            "fields", field_count(F.col("line"))
        )
        is_invalid = F.col("fields") != F.col("width")
        file_stats_df = counted_df.groupBy("file_id").agg(
            F.count("*").alias("records"),
            F.count_if(is_invalid).alias("bad_records"),
            F.min("fields").alias("min_fields"),
            F.max("fields").alias("max_fields"),
            F.min(F.when(is_invalid, F.col("line_pos"))).alias("first_bad_pos"),
        )
        return [
            self.folder.apply(file_stats_df, "field_counts", self.counts.upsert),
            self.folder.append(counted_df.filter(is_invalid), "quarantine"),
        ]

    def result(self) -> DataFrame:
        """Return the current counts for each file."""
        return self.counts.read()


class NewLines:
    """Deduplicates lines per feed and appends each previously unseen line to `new_lines` once.

    Seen digests are held in Spark's state store, so the cost of a micro-batch depends only on its
    size. Prior digests seed the state in the first micro-batch. An aggregation is used instead of
    `dropDuplicates`, which would shuffle all copies of a line to one task.
    """

    _KEY = ["line_md5", *FEED_KEY]

    def __init__(
        self, files_df: DataFrame, prior_digests: DataFrame, folder: StreamFolder
    ):
        spark, self.folder = files_df.sparkSession, folder
        key_schema = "site_id bigint, table_name string, line_md5 string"
        self.files = materialize_with_size(
            candidate_files(files_df).select("file_id", *FEED_KEY)
        )
        self.lines = StoredTable(
            spark, f"{folder.path}/new_lines", f"{key_schema}, line string"
        )
        self.old_digests = StoredTable(spark, f"{folder.path}/old_digests", key_schema)
        if not self.old_digests.parts():
            self.old_digests.write(prior_digest_sets(prior_digests))

    def append_increment(self, updates_df: DataFrame, micro_batch_id: int) -> None:
        """Write the lines first seen in this micro-batch, overwriting any previous attempt."""
        self.lines.write(
            updates_df.filter("first_seen = last_seen AND NOT is_old"),
            str(micro_batch_id),
        )

    def start(self, lines_df: DataFrame) -> list[StreamingQuery]:
        """Start deduplicating a stream of (file_id, line_pos, line) rows."""
        reader = lines_df.sparkSession.readStream.schema(self.old_digests.schema)
        prior_digests_df = reader.parquet(literal_glob(self.old_digests.parts()[WHOLE]))
        hashed_df = bare_lines(_join_file_metadata(lines_df, self.files)).withColumn(
            "line_md5", F.md5("line")
        )
        # In a stream this is the micro-batch timestamp, which a retry restores from the checkpoint.
        occurrences_df = union_all([hashed_df, prior_digests_df]).withColumn(
            "seen", F.current_timestamp()
        )
        updates_df = occurrences_df.groupBy(self._KEY).agg(
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
            F.bool_or(F.isnull("line")).alias("is_old"),
            F.first("line").alias("line"),
        )
        return [self.folder.apply(updates_df, "new_lines", self.append_increment)]

    def result(self) -> DataFrame:
        """Return the new lines emitted so far."""
        return self.lines.read()


class CurrentClaims:
    """Upserts each claim's latest version into `claims` and writes rejected lines to `quarantine`.

    Versions are ranked by source order, so a late-arriving older version only changes the count.
    """

    _VALUES = ("member_id", "status_cd", "billed_amt", "update_date")

    def __init__(self, files_df: DataFrame, config: LoadConfig, folder: StreamFolder):
        self.folder = folder
        self.config = config.only(CLAIM_TABLE)
        valid_files_df = candidate_files(files_df).filter(has_valid_name())
        claim_files_df = valid_files_df.join(self.config.loadable, "table_name")
        self.files = materialize_with_size(
            claim_files_df.select("file_id", "layout_no", *SOURCE_ORDER)
        )
        self.claims = UpsertTable(
            files_df.sparkSession,
            f"{folder.path}/claims",
            """claim_id bigint, member_id bigint, status_cd string, billed_amt decimal(12,2),
            update_date timestamp_ntz, file_id bigint, data_date date, versions bigint""",
            keys=["claim_id"],
        )

    def start(self, lines_df: DataFrame) -> list[StreamingQuery]:
        """Start upserting claims from a stream of (file_id, line_pos, line) rows."""
        validated_df = validate_lines(
            _join_file_metadata(lines_df, self.files), self.config.layouts
        )
        version = F.struct("source_order.*", *self._VALUES)
        latest_df = (
            claim_versions(validated_df, self.config)
            .groupBy("claim_id")
            .agg(F.max(version).alias("newest"), F.count("*").alias("versions"))
            .select("claim_id", "newest.*", "versions")
        )
        rejected_df = refused_lines(validated_df).select(
            "file_id", "line_pos", "reason", "column_name", "bad_value", "line"
        )
        return [
            self.folder.apply(latest_df, "claims", self.claims.upsert),
            self.folder.append(rejected_df, "quarantine"),
        ]

    def result(self) -> DataFrame:
        """Return the latest version of each claim."""
        return self.claims.read()


def stream_field_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each file's field counts incrementally as its lines arrive.

    Each micro-batch updates `field_counts` and appends invalid lines to `quarantine`, exactly once.
    """
    area = StagingArea(spark, data_dir)
    folder = replay_folder(spark, output_dir)
    job = RunningWidthCheck(area.read("landing_files"), area.control, folder)
    replay(area, ["extract_lines"], job.start)
    return job.result()


def stream_new_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each new or changed line in the stream to the `new_lines` table once.

    A line is new if it is not in its feed's stored digests and the feed has not sent it earlier
    in the stream. Deduplication state never expires.
    """
    area = StagingArea(spark, data_dir)
    folder = replay_folder(spark, output_dir)
    job = NewLines(area.read("landing_files"), area.read("prior_digests"), folder)
    replay(area, ["extract_lines"], job.start)
    return job.result()


def stream_upsert_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert streaming lines into the `claims` table, keeping one row per claim.

    The version from the latest extract is kept regardless of arrival order, so a late-arriving
    older version never overwrites it. Rejected lines are written to `quarantine`.
    """
    area = StagingArea(spark, data_dir)
    folder = replay_folder(spark, output_dir)
    job = CurrentClaims(area.read("landing_files"), area.config, folder)
    replay(area, ["extract_lines"], job.start)
    return job.result()
