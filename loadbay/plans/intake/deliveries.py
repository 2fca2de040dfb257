"""Completeness, freshness and volume checks for daily feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.aggregates import unordered_fingerprint
from loadbay.functions.arrays import median_of_sorted
from loadbay.functions.times import seconds_between
from loadbay.operators.joins import lookup_join
from loadbay.operators.scratch import materialize
from loadbay.sources.landing import (
    FEED_KEY,
    bare_lines,
    feed_date_window,
    all_lines_match_width,
    has_valid_name,
)
from loadbay.sources.tables import StagingArea


def missing_extract_dates(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 26),
    last_day: date = date(2024, 3, 3),
) -> DataFrame:
    """Find the dates in a range for which a feed delivered no valid extract.

    `reason` is "rejected" if an extract arrived with incorrect field counts, otherwise "absent".
    `last_good_date` shows how stale the feed's data is on that date.
    """
    if first_day > last_day:
        raise ValueError(
            f"the period ends on {last_day}, before it starts on {first_day}"
        )
    staging = StagingArea(spark, data_dir)
    delivered = (
        staging.landing.extracts.join(staging.control, "table_name")
        .filter(has_valid_name())
        .groupBy(*FEED_KEY, "data_date")
        .agg(F.bool_or(all_lines_match_width()).alias("is_good"))
    )
    date_spine = F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    expected = (
        delivered.select(*FEED_KEY).distinct().withColumn("data_date", date_spine)
    )
    data_date = F.col("data_date")
    is_valid = F.col("is_good")
    return (
        delivered.join(expected, [*FEED_KEY, "data_date"], "full")
        .withColumn(
            "reason", F.when(is_valid.isNull(), "absent").when(~is_valid, "rejected")
        )
        .withColumn(
            "last_good_date",
            F.max(F.when(is_valid, data_date)).over(feed_date_window()),
        )
        .filter(F.col("reason").isNotNull() & data_date.between(first_day, last_day))
        .drop("is_good")
    )


def late_extracts(
    spark: SparkSession, data_dir: str, allowed_hours: int = 24
) -> DataFrame:
    """Find extracts that arrived late or out of order within their feed.

    A file is late if it arrived more than `allowed_hours` after its extract time. `is_overtaken`
    flags out-of-order files, which would overwrite newer data if loaded in arrival order.
    """
    landing = StagingArea(spark, data_dir).landing
    join_keys = [*FEED_KEY, "data_date"]
    files = materialize(
        landing.named_extracts.filter(has_valid_name()).select(
            "file_id", *join_keys, "extract_time", "arrived_at"
        )
    )
    newer_window = (
        Window.partitionBy(*FEED_KEY)
        .orderBy(F.desc("data_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newer_arrivals = (
        files.groupBy(*join_keys)
        .agg(F.min("arrived_at").alias("first_arrival"))
        .select(
            *join_keys,
            F.min("first_arrival").over(newer_window).alias("newer_arrived_at"),
        )
    )
    lag_seconds = seconds_between(F.col("extract_time"), F.col("arrived_at"))
    is_out_of_order = (F.col("newer_arrived_at") < F.col("arrived_at")).eqNullSafe(True)
    size_bound = landing.size_bound(newer_arrivals)
    return (
        lookup_join(
            files,
            newer_arrivals,
            join_keys,
            spread_by=["file_id"],
            size_bound=size_bound,
        )
        .select(
            "file_id",
            "table_name",
            "data_date",
            F.floor(lag_seconds).cast("bigint").alias("lag_seconds"),
            (lag_seconds > allowed_hours * 3600).alias("is_late"),
            is_out_of_order.alias("is_overtaken"),
        )
        .filter(F.col("is_late") | F.col("is_overtaken"))
    )


def volume_anomalies(
    spark: SparkSession, data_dir: str, baseline_files: int = 5, tolerance: float = 2.0
) -> DataFrame:
    """Flag daily files whose record count deviates sharply from their feed's recent baseline.

    The baseline is the median record count of up to `baseline_files` previous files (minimum two).
    A file is "low" or "high" if it deviates by more than a factor of `tolerance`. This catches a
    truncated snapshot before it is mistaken for a mass deletion.
    """
    staging = StagingArea(spark, data_dir)
    history = F.collect_list("records").over(
        feed_date_window().rowsBetween(-baseline_files, -1)
    )
    ratio = F.col("records") / F.col("baseline")
    status = F.when(ratio < 1 / tolerance, "low").when(ratio > tolerance, "high")
    return (
        staging.landing.daily(staging.control)
        .withColumn("earlier", F.sort_array(history))
        .filter(F.size("earlier") >= 2)
        .withColumn("baseline", median_of_sorted(F.col("earlier")))
        .select("file_id", "table_name", "data_date", "records", "baseline")
        .withColumns({"ratio": ratio, "verdict": status.otherwise("normal")})
    )


def frozen_feeds(spark: SparkSession, data_dir: str, min_files: int = 3) -> DataFrame:
    """Find feeds whose daily content doesn't change, which suggests a stalled upstream export.

    Returns one row per streak of at least `min_files` consecutive daily files with the same lines,
    in any order. `is_ongoing` is true if the streak includes the feed's latest file.
    """
    staging = StagingArea(spark, data_dir)
    fingerprint = unordered_fingerprint("line").alias("content")
    fingerprints = bare_lines(staging.landing.lines).groupBy("file_id").agg(fingerprint)
    is_change = ~F.col("content").eqNullSafe(F.lag("content").over(feed_date_window()))
    return (
        staging.landing.daily(staging.control)
        .join(fingerprints, "file_id", "left")
        .withColumns(
            {
                "is_change": is_change,
                "next_file": F.lead("file_id").over(feed_date_window()),
            }
        )
        .withColumn("streak", F.count_if("is_change").over(feed_date_window()))
        .groupBy(*FEED_KEY, "streak")
        .agg(
            F.min("data_date").alias("first_data_date"),
            F.max("data_date").alias("last_data_date"),
            F.count("*").alias("files"),
            F.bool_or(F.isnull("next_file")).alias("is_ongoing"),
        )
        .filter(F.col("files") >= min_files)
        .drop("streak")
    )
