"""Validate a batch's extracts and report the reason for each rejection."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.text import field_count
from loadbay.operators.frames import union_all
from loadbay.operators.joins import lookup_join, prune_by_keys
from loadbay.operators.scratch import materialize, materialize_with_size
from loadbay.plans.intake.widths import check_file_widths, with_first_bad_record
from loadbay.sources.config import LoadConfig
from loadbay.sources.digests import registered_digests
from loadbay.sources.landing import Landing, has_valid_name
from loadbay.sources.tables import StagingArea


def is_accepted() -> Column:
    """Return whether a validated file is accepted for loading."""
    return F.col("rejection").isNull()


def validate_files(
    landing: Landing, config: LoadConfig, known_digests: DataFrame
) -> DataFrame:
    """Return all extracts with content_md5, their validation error (`fault`) and any `rejection`.

    Files are ordered by control entry, then path. A file is a duplicate if its digest is in
    `known_digests` or matches an earlier accepted file. Only the first valid file per digest can be
    accepted, so deduplication uses an aggregation instead of a sequential loop.
    """
    is_listed = F.col("width").isNotNull()
    validation_error = (
        F.when(~is_listed, "unknown_table")
        .when(F.col("bad_records") > 0, "field_count")
        .when(~has_valid_name(), "bad_file_name")
        .when(F.col("layout_no").isNull(), "bad_config")
    )
    candidates = landing.candidates.join(config.control, "table_name", "left")
    count_fields = partial(field_count, separator=config.options.field_separator)
    files = materialize(
        check_file_widths(landing, candidates, count_fields).withColumn(
            "fault", validation_error
        )
    )
    digests = landing.content_digests(files.filter(is_listed))
    hashed_files = materialize_with_size(files.join(digests, "file_id", "left"))
    known_digests = prune_by_keys(known_digests, hashed_files.frame, "content_md5")

    sort_key = F.struct("entry_line_no", "file_path", "file_id")
    digest_lookup = (
        hashed_files.frame.filter(is_listed)
        .groupBy("content_md5")
        .agg(F.min(F.when(F.col("fault").isNull(), sort_key)).alias("accepted_turn"))
        .join(
            known_digests.withColumn("is_registered", F.lit(True)),
            "content_md5",
            "left",
        )
    )
    is_duplicate = F.col("is_registered") | (sort_key > F.col("accepted_turn"))
    rejection = F.when(is_duplicate, "duplicate_file").otherwise(F.col("fault"))
    return lookup_join(
        hashed_files.frame,
        digest_lookup,
        ["content_md5"],
        "left",
        spread_by=["file_id"],
        size_bound=hashed_files.size_bytes,
    ).select(*hashed_files.frame.columns, rejection.alias("rejection"))


def resolve_source_ids(landing: Landing, accepted_files: DataFrame) -> DataFrame:
    """Add source_id to previously accepted files: the id of the file that now has their content.

    It differs from file_id if the file has since been touched, moved or resent.
    """
    present_files = accepted_files.join(landing.files, "file_id", "left_semi")
    missing_files = materialize(
        accepted_files.join(landing.files, "file_id", "left_anti")
    )
    resolved_files = present_files.withColumn("source_id", F.col("file_id"))
    if missing_files.isEmpty():
        return resolved_files
    candidates = materialize(
        landing.extracts.join(missing_files.select("records").distinct(), "records")
    )
    source_ids = (
        landing.content_digests(candidates).groupBy("content_md5").agg(F.min("file_id"))
    )
    return resolved_files.unionByName(
        missing_files.join(source_ids.toDF("content_md5", "source_id"), "content_md5")
    )


def explain_rejections(
    landing: Landing, config: LoadConfig, validated_files: DataFrame
) -> DataFrame:
    """Return rejected files with their reasons, plus control list tables that received no files.

    `validated_files` should already be materialized.
    """
    rejected_files = validated_files.filter(~is_accepted()).withColumnRenamed(
        "rejection", "reason"
    )
    reason = F.col("reason")
    width_message = F.format_string(
        "record %d has %d fields, not %d",
        "first_bad_record",
        "first_bad_fields",
        "width",
    )
    detail = F.when(reason == "field_count", width_message).when(
        reason == "duplicate_file", F.concat(F.lit("MD5 "), "content_md5")
    )
    rejections = with_first_bad_record(landing, rejected_files).select(
        "table_name", "file_id", "file_path", reason, detail.alias("detail")
    )
    tables_without_files = (
        union_all(
            [
                config.control.select("table_name"),
                validated_files.select("table_name", "file_id"),
            ]
        )
        .groupBy("table_name")
        .agg(F.count("file_id").alias("files"))
        .filter("files = 0")
    )
    return union_all(
        [
            rejections,
            tables_without_files.select(
                "table_name", F.lit("no_files").alias("reason")
            ),
        ]
    )


def preview_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run validation for the next nightly load, so senders can resend rejected files in time.

    Returns one row per rejected extract, with a `reason` and a `detail` such as the first bad
    record, and one row per control list table with no files. Nothing is staged or registered.
    """
    area = StagingArea(spark, data_dir)
    known_digests = registered_digests(area.read("checksum_registry")).select(
        "content_md5"
    )
    validated_files = materialize(
        validate_files(area.landing, area.config, known_digests)
    )
    return explain_rejections(area.landing, area.config, validated_files)
