"""Persisted line digests of the latest loaded snapshot for each feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.aggregates import sum_where
from loadbay.functions.text import after_first_tab
from loadbay.operators.joins import lookup_join
from loadbay.operators.scratch import materialize, materialize_with_size, output_folder
from loadbay.settings import DEFAULT_BATCH_ID
from loadbay.sinks.stored import StoredTable
from loadbay.sources.digests import is_digest, prior_digest_sets
from loadbay.sources.landing import FEED_KEY, SOURCE_ORDER, Landing, line_digests
from loadbay.sources.tables import StagingArea

_SETS_SCHEMA = "site_id bigint, table_name string, line_md5 string, source_file_id bigint, part string"
_FILES_SCHEMA = """file_id bigint, site_id bigint, table_name string, data_date date,
    extract_time timestamp_ntz, file_path string"""
_IMPORTED_PART = "imported"


def materialize_digests(landing: Landing, files: DataFrame) -> DataFrame:
    """Hash the lines of `files` once and materialize file_id, line_pos and the 16-byte digest."""
    return materialize(
        landing.attach(line_digests(landing.lines), files.select("file_id"))
    )


def _latest_per_feed(files: DataFrame, *columns: str) -> DataFrame:
    return files.groupBy(*FEED_KEY).agg(
        F.max(F.struct(*SOURCE_ORDER, *columns)).alias("newest")
    )


class DigestStore:
    """Per-feed digest sets before and after a batch, initialized from `prior_digests`.

    A batch writes the sets of its changed feeds to `<folder>/digest_sets`, then commits them by
    recording the processed files in `consumed_files`. Only batches with lower ids are visible, so a
    rerun compares against the same baseline as the original run.
    """

    def __init__(self, folder: str, prior_digests: DataFrame, batch_id: str):
        spark = prior_digests.sparkSession
        self.batch_id = batch_id
        self.sets = StoredTable(spark, f"{folder}/digest_sets", _SETS_SCHEMA)
        self.consumed = StoredTable(
            spark, f"{folder}/consumed_files", f"{_FILES_SCHEMA}, part string"
        )
        self.older_arrivals = StoredTable(
            spark, f"{folder}/older_arrivals", _FILES_SCHEMA
        )
        self._earlier = [part for part in self.consumed.parts() if part < batch_id]
        if not self.sets.has(_IMPORTED_PART):
            lineage_columns = {
                "source_file_id": F.lit(None),
                "part": F.lit(_IMPORTED_PART),
            }
            self.sets.write(
                prior_digest_sets(prior_digests).withColumns(lineage_columns),
                _IMPORTED_PART,
            )

    def _after(self, batch_ids: list[str]) -> DataFrame:
        if not batch_ids:
            return self.sets.read([_IMPORTED_PART]).drop("part")
        latest_files = _latest_per_feed(self.consumed.read(batch_ids), "part")
        feed_parts = materialize_with_size(
            latest_files.select(*FEED_KEY, F.col("newest.part").alias("current"))
        )
        active_parts = [
            row.current
            for row in feed_parts.frame.select("current").distinct().collect()
        ]
        return (
            lookup_join(
                self.sets.read([_IMPORTED_PART, *active_parts]),
                feed_parts,
                FEED_KEY,
                "left",
                spread_by=["line_md5"],
            )
            .filter(F.col("part") == F.coalesce("current", F.lit(_IMPORTED_PART)))
            .drop("part", "current")
        )

    def before(self) -> DataFrame:
        """Return the digest sets as of the start of this batch."""
        return self._after(self._earlier)

    def after(self) -> DataFrame:
        """Return the digest sets including this batch's updates."""
        return self._after([*self._earlier, self.batch_id])

    def pending(self, daily_files: DataFrame) -> DataFrame:
        """Materialize and return the daily files newer than their feed's latest consumed file.

        Any other unconsumed files are late arrivals and are written to `older_arrivals`.
        """
        if not self._earlier:
            return materialize(daily_files)
        consumed = self.consumed.read(self._earlier)
        is_older = (F.struct(*SOURCE_ORDER) <= F.col("newest")).eqNullSafe(True)
        files = materialize(
            daily_files.join(_latest_per_feed(consumed), list(FEED_KEY), "left")
        )
        late_files = files.filter(is_older).join(
            consumed, [*FEED_KEY, *SOURCE_ORDER], "left_anti"
        )
        self.older_arrivals.write(late_files, self.batch_id)
        return files.filter(~is_older).drop("newest")

    def advance(self, landing: Landing, digests: DataFrame, files: DataFrame) -> None:
        """Store the `digests` of each feed's latest pending file and mark `files` as consumed."""
        latest_files = _latest_per_feed(files, "file_id").select(
            *FEED_KEY, "newest.file_id"
        )
        part = F.lit(self.batch_id)
        updated_sets = (
            landing.attach(digests, latest_files)
            .drop("line_pos")
            .distinct()
            .selectExpr(
                *FEED_KEY, "lower(hex(digest)) AS line_md5", "file_id AS source_file_id"
            )
        )
        self.sets.write(updated_sets.withColumn("part", part), self.batch_id)
        self.consumed.write(files.withColumn("part", part), self.batch_id)


def refresh_digest_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str = DEFAULT_BATCH_ID,
) -> DataFrame:
    """Rebuild each feed's digest set from its latest snapshot for the next comparison.

    Feeds without a daily file keep their existing set, with a null source_file_id. Returns the
    persisted `digest_sets` table.
    """
    staging = StagingArea(spark, data_dir)
    store = DigestStore(
        output_folder(spark, output_dir), staging.read("prior_digests"), batch_id
    )
    pending_files = store.pending(staging.landing.daily(staging.control))
    store.advance(staging.landing, line_digests(staging.landing.lines), pending_files)
    return store.after()


def check_digest_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count malformed and duplicate rows in each digest set before it is used for comparison.

    Malformed rows are written to `malformed_digests`; a single one makes its set unusable.
    rows_with_value counts rows with text after a tab, a sign of data lines stored as digests.
    """
    prior_digests = StagingArea(spark, data_dir).read("prior_digests")
    line, digest = F.col("line"), F.col("digest")
    prior_digests.filter(~is_digest(line)).write.parquet(
        f"{output_folder(spark, output_dir)}/malformed_digests"
    )
    digest_counts = prior_digests.groupBy(
        *FEED_KEY, F.when(is_digest(line), F.unhex(line)).alias("digest")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(after_first_tab(line) != "").alias("with_value"),
    )
    malformed_count = sum_where(digest.isNull(), "rows")
    return digest_counts.groupBy(*FEED_KEY).agg(
        F.sum("rows").alias("total_rows"),
        malformed_count.alias("malformed_rows"),
        F.sum("with_value").alias("rows_with_value"),
        F.count(digest).alias("distinct_digests"),
        (F.sum("rows") - malformed_count - F.count(digest)).alias("repeated_rows"),
        (malformed_count == 0).alias("usable"),
    )
