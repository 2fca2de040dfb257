"""Detect new or changed lines by comparing their MD5 digests with the last loaded snapshot.

A diff fails if its digest set is malformed or the snapshot contains duplicate lines, because
either one indicates invalid input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.filesystem import exists, literal_glob, make_folder
from loadbay.functions.text import after_first_tab, bare, binary_digest
from loadbay.operators.bloom import BloomTable
from loadbay.operators.frames import create_local_df
from loadbay.operators.joins import lookup_join
from loadbay.operators.scratch import (
    materialize,
    materialize_with_size,
    output_folder,
    run_concurrently,
    write_and_read,
)
from loadbay.sources.digests import is_digest, prior_digest_sets
from loadbay.sources.folders import FolderLanding, list_deliveries, read_landing
from loadbay.sources.landing import FEED_KEY, Landing, line_digests
from loadbay.sources.tables import StagingArea


class SnapshotError(ValueError):
    """Raised when a snapshot diff has invalid input. The message starts with the reason code."""


def _feed_digests(landing: Landing) -> DataFrame:
    return landing.attach(
        line_digests(landing.lines), landing.candidates.select("file_id", *FEED_KEY)
    )


def _status(is_malformed: Column, has_duplicates: Column) -> Column:
    status = F.when(is_malformed, "bad_digest_set").when(
        has_duplicates, "repeated_line"
    )
    return status.otherwise("ok").alias("status")


def files_with_repeats(digests: DataFrame) -> DataFrame:
    """Return `file_id` and the `repeated_lines` count for files with duplicate line digests."""
    return (
        digests.groupBy("file_id", "digest")
        .count()
        .filter(F.col("count") > 1)
        .groupBy("file_id")
        .agg(F.count("*").alias("repeated_lines"))
    )


def snapshot_diff_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extract's diff status and its counts of known, new and removed lines.

    `status` is ok, bad_digest_set or repeated_line. Counts are of distinct lines, and are reported
    for failed diffs too. `gone_digests` counts the feed's stored digests missing from the file.
    """
    area = StagingArea(spark, data_dir)
    landing, line = area.landing, F.col("line")
    digest = F.when(is_digest(line), F.unhex(line)).alias("digest")
    stored_digests = area.read("prior_digests").select(
        *FEED_KEY, digest, F.lit(True).alias("is_known")
    )
    baseline = materialize_with_size(stored_digests.distinct())
    baseline_stats = baseline.frame.groupBy(*FEED_KEY).agg(
        F.count("digest").alias("old_digests"),
        F.bool_or(F.isnull("digest")).alias("is_malformed"),
    )
    lines = _feed_digests(landing)
    counts = (
        lookup_join(
            lines,
            baseline,
            ["digest", *FEED_KEY],
            "left",
            spread_by=["file_id", "line_pos"],
        )
        .groupBy("file_id", "digest", "is_known")
        .count()
        .groupBy("file_id")
        .agg(
            F.count("*").alias("distinct_lines"),
            F.count("is_known").alias("known_lines"),
            (F.max("count") > 1).alias("has_repeats"),
        )
    )
    extracts = lookup_join(
        landing.named_extracts,
        baseline_stats,
        FEED_KEY,
        "left",
        spread_by=["file_id"],
        size_bound=baseline.size_bytes,
    )
    return (
        extracts.join(counts, "file_id", "left")
        .fillna(0, ["distinct_lines", "known_lines", "old_digests"])
        .select(
            "file_id",
            _status(F.col("is_malformed"), F.col("has_repeats")),
            "distinct_lines",
            "known_lines",
            (F.col("distinct_lines") - F.col("known_lines")).alias("new_lines"),
            (F.col("old_digests") - F.col("known_lines")).alias("gone_digests"),
        )
    )


def _require_unused_folder(spark: SparkSession, folder: str) -> None:
    """Fail fast if `folder` already has diff output, so results of two runs are never mixed."""
    if any(
        exists(spark.sparkContext, f"{folder}/{output}") for output in ("diffs", "md5s")
    ):
        raise FileExistsError(f"{folder} already holds a comparison")


def _run_statuses(
    landing: Landing, digests: DataFrame, prior_digests: DataFrame
) -> DataFrame:
    malformed = (
        prior_digests.filter(~is_digest(F.col("line"))).groupBy(*FEED_KEY).count()
    )
    duplicate_flags = (
        digests.groupBy("file_id", "digest")
        .agg((F.count("digest") > 1).alias("is_repeated"))
        .groupBy("file_id")
        .agg(F.max("is_repeated").alias("has_repeats"))
    )
    status = _status(F.col("count") > 0, F.col("has_repeats"))
    return (
        lookup_join(
            landing.candidates, malformed, FEED_KEY, "left", spread_by=["file_id"]
        )
        .join(duplicate_flags, "file_id")
        .select("file_id", "file_path", *FEED_KEY, "data_date", status)
    )


def diff_extracts(landing: Landing, prior_digests: DataFrame, folder: str) -> DataFrame:
    """Diff all extracts against their feeds' digests in one job, and return the new lines.

    Each line is hashed once. The diff runs on the materialized digests, and text is fetched
    afterwards for the new lines only.
    """
    spark = prior_digests.sparkSession
    _require_unused_folder(spark, folder)
    # Keep empty lines with a null digest so their file is still recognized as an extract.
    digest = binary_digest(F.nullif(bare(F.col("line")), F.lit(""))).alias("digest")
    stored_digests = prior_digest_sets(prior_digests).select(
        *FEED_KEY, F.unhex("line_md5").alias("digest")
    )
    hashed = landing.lines.select("file_id", "line_pos", digest)
    digests, baseline = run_concurrently(
        spark,
        [lambda: materialize(hashed), lambda: materialize_with_size(stored_digests)],
    )
    runs = write_and_read(
        _run_statuses(landing, digests, prior_digests), f"{folder}/runs"
    )
    valid_files = runs.filter(F.col("status") == "ok").select(
        "file_id", *FEED_KEY, "data_date"
    )
    valid_digests = landing.attach(digests.filter(F.isnotnull("digest")), valid_files)

    def write_diffs() -> None:
        added_digests = lookup_join(
            valid_digests,
            baseline,
            ["digest", *FEED_KEY],
            "left_anti",
            spread_by=["file_id"],
        )
        lines = landing.with_text(
            added_digests.select("file_id", "line_pos", "data_date")
        )
        prefixed_lines = lines.select(
            "data_date", F.concat_ws("\t", "file_id", bare(F.col("line")))
        )
        prefixed_lines.write.partitionBy("data_date").text(
            f"{folder}/diffs", lineSep="\n"
        )

    def write_digests() -> None:
        hex_digests = valid_digests.select(
            *FEED_KEY, F.lower(F.hex("digest")).alias("line"), "file_id", "data_date"
        )
        hex_digests.write.partitionBy("data_date").parquet(f"{folder}/md5s")

    run_concurrently(spark, [write_diffs, write_digests])
    diffs_path = literal_glob(f"{folder}/diffs")
    stored_diffs = spark.read.text(diffs_path, lineSep="\n", recursiveFileLookup=True)
    file_id = F.substring_index("value", "\t", 1).cast("bigint").alias("file_id")
    return stored_diffs.withColumn("line", after_first_tab(F.col("value"))).select(
        file_id, F.md5("line").alias("line_md5"), "line"
    )


def snapshot_diff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the new or changed lines of every extract by diffing against its feed's stored digests.

    `runs` records each diff's status, and failed diffs produce no lines. Successful ones write
    their new lines to `diffs` as text, prefixed with the file id and a tab, and all their digests
    to `md5s`, which can be the next run's `prior_digests`. Both are partitioned by data date, with
    no partition for dates without rows.
    """
    area = StagingArea(spark, data_dir)
    return diff_extracts(
        area.landing, area.read("prior_digests"), output_folder(spark, output_dir)
    )


def _read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file or folder, skipping Hadoop checksum files."""
    files = list_deliveries(spark, path, suffix="").filter(
        ~F.col("file_path").rlike(r"/\.[^/]*\.crc$")
    )
    return FolderLanding(files).lines.select(bare(F.col("line")).alias("line"))


def diff_files(
    spark: SparkSession,
    digests_path: str,
    snapshot_path: str,
    output_dir: str,
    allow_repeats: bool = False,
) -> DataFrame:
    """Find the new or changed lines of one snapshot file, and return the line counts.

    `digests_path` is a text file or folder with one MD5 per line. The job writes the new lines as
    text to `diffs`, and the digests of all lines to `md5s`, which is the next run's `digests_path`.
    No file is written for an empty output, and neither output is written on a `SnapshotError`.
    With `allow_repeats`, lines are deduplicated instead of duplicates failing the diff.
    """
    _require_unused_folder(spark, output_dir)
    prior_digests = _read_digests(spark, digests_path)
    if malformed := prior_digests.filter(~is_digest(F.col("line"))).first():
        raise SnapshotError(
            f"bad_digest_set: {malformed.line!r} in {digests_path} is no digest"
        )
    snapshot = read_landing(spark, snapshot_path, suffix="")
    first_occurrence = F.min(F.struct("file_id", "line_pos")).alias("first")
    digests = materialize_with_size(
        line_digests(snapshot.lines)
        .groupBy("digest")
        .agg(first_occurrence, F.count("*").alias("count"))
    )
    hex_digest = F.lower(F.hex("digest"))
    if not allow_repeats and (
        duplicate := digests.frame.filter("count > 1").select(hex_digest).first()
    ):
        raise SnapshotError(
            f"repeated_line: the line with MD5 {duplicate[0]} in {snapshot_path}"
        )

    baseline = prior_digests.select(F.unhex("line").alias("digest")).distinct()
    new_lines = materialize_with_size(
        digests.frame.join(baseline, "digest", "left_anti").select("first.*")
    )
    if new_lines.rows:
        snapshot.with_text(new_lines.frame).select(bare(F.col("line"))).write.text(
            f"{output_dir}/diffs"
        )
    if digests.rows:
        digests.frame.select(hex_digest).write.text(f"{output_dir}/md5s")
    else:
        make_folder(spark.sparkContext, f"{output_dir}/md5s")
    schema = "distinct_lines bigint, known_lines bigint, new_lines bigint"
    return create_local_df(
        spark, [(digests.rows, digests.rows - new_lines.rows, new_lines.rows)], schema
    )


def summarize_digest_sets(prior_digests: DataFrame, path: str) -> BloomTable:
    """Build and store a Bloom filter of all feeds' digests, a tenth the size of their text form."""
    key = F.xxhash64(*FEED_KEY, F.unhex("line")).alias("key")
    keys = materialize_with_size(
        prior_digests.filter(is_digest(F.col("line"))).select(key).distinct()
    )
    return BloomTable.build(keys.frame, "key", keys.rows, path)


def estimate_new_lines(landing: Landing, bloom_filter: BloomTable) -> DataFrame:
    """Count `bare_lines` and estimate `new_lines` per extract. Known lines never count as new."""
    key = F.xxhash64(*FEED_KEY, "digest").alias("key")
    keys = _feed_digests(landing).select("file_id", "line_pos", key)
    counts = (
        bloom_filter.probe(
            keys, "key", "seems_known", spread_by=["file_id", "line_pos"]
        )
        .groupBy("file_id")
        .agg(
            F.count("*").alias("bare_lines"),
            F.count_if(~F.col("seems_known")).alias("new_lines"),
        )
    )
    return (
        landing.named_extracts.select("file_id")
        .join(counts, "file_id", "left")
        .fillna(0)
    )


def approx_snapshot_diff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quickly estimate the number of new lines in each extract, without shuffling any text.

    Prior digests are summarized in a Bloom filter, saved as `digest_summary` for later runs. False
    positives count about 1 in 2,000 new lines as known; a known line is never counted as new.
    """
    area = StagingArea(spark, data_dir)
    path = f"{output_folder(spark, output_dir)}/digest_summary"
    return estimate_new_lines(
        area.landing, summarize_digest_sets(area.read("prior_digests"), path)
    )
