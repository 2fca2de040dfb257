"""Validate that every line has its table's expected number of fields (its width)."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.aggregates import sum_where
from loadbay.functions.text import field_count, token_count
from loadbay.operators.joins import broadcast_config
from loadbay.operators.ordering import with_previous
from loadbay.operators.scratch import materialize, output_folder, write_and_read
from loadbay.settings import FIELD_SEPARATOR
from loadbay.sources.config import control_entries
from loadbay.sources.folders import read_landing, read_numbered_lines
from loadbay.sources.landing import (
    FEED_KEY,
    SOURCE_ORDER,
    Landing,
    content_size,
    has_valid_name,
    named_files,
)
from loadbay.sources.tables import StagingArea

FieldCounter = Callable[[Column], Column]


class BadRecordError(ValueError):
    """Raised when a strict check finds a record of the wrong width."""


def _field_count_histogram(lines: DataFrame, count_fields: FieldCounter) -> DataFrame:
    """Return the line count, total bytes and first line position per file and field count."""
    return lines.groupBy("file_id", count_fields(F.col("line")).alias("fields")).agg(
        F.count("*").alias("lines"),
        F.sum(F.octet_length("line")).alias("line_bytes"),
        F.min("line_pos").alias("line_pos"),
    )


def check_file_widths(
    landing: Landing, files: DataFrame, count_fields: FieldCounter = field_count
) -> DataFrame:
    """Validate `files` against their `width` in a single pass, dropping files with no lines.

    Adds records, size_bytes, bad_records, first_bad_pos and first_bad_fields; the last two are null
    if all records are valid. Lines are aggregated before the join to avoid shuffling their text.
    """
    is_bad = F.col("fields") != F.col("width")
    bad_position = F.when(is_bad, F.col("line_pos"))
    return (
        _field_count_histogram(landing.lines, count_fields)
        .join(files, "file_id")
        .groupBy(*files.columns)
        .agg(
            F.sum("lines").alias("records"),
            content_size(F.sum("line_bytes"), F.sum("lines")).alias("size_bytes"),
            sum_where(is_bad, "lines").alias("bad_records"),
            F.min(bad_position).alias("first_bad_pos"),
            F.min_by("fields", bad_position).alias("first_bad_fields"),
        )
    )


def with_first_bad_record(landing: Landing, checked_files: DataFrame) -> DataFrame:
    """Add first_bad_record to `checked_files`, which should already be materialized.

    The record number is the count of lines up to and including first_bad_pos, which avoids a sort.
    """
    record_numbers = (
        landing.lines_of(
            checked_files.filter("first_bad_pos IS NOT NULL"), "first_bad_pos"
        )
        .filter("line_pos <= first_bad_pos")
        .groupBy("file_id")
        .agg(F.count("*").alias("first_bad_record"))
    )
    return checked_files.join(record_numbers, "file_id", "left")


def _write_width_report(
    landing: Landing, checked_files: DataFrame, unit: str, output_dir: str | None
) -> DataFrame:
    """Write `width_checks`, whose `passed=false` partition lists the failing files."""
    report = with_first_bad_record(landing, materialize(checked_files)).select(
        "file_id",
        "file_path",
        "table_name",
        F.col("width").alias("expected"),
        "records",
        "bad_records",
        "first_bad_record",
        F.col("first_bad_fields").alias(f"first_bad_{unit}"),
        (F.col("bad_records") == 0).alias("passed"),
    )
    folder = output_folder(report.sparkSession, output_dir)
    return write_and_read(report, f"{folder}/width_checks", "passed")


def _listed_files(landing: Landing, control: DataFrame) -> DataFrame:
    listed = landing.candidates.join(control, "table_name")
    return listed.select("file_id", "file_path", "final_newline", "table_name", "width")


def _write_field_count_report(
    landing: Landing, control: DataFrame, output_dir: str | None
) -> DataFrame:
    checked_files = check_file_widths(landing, _listed_files(landing, control))
    return _write_width_report(landing, checked_files, "fields", output_dir)


def _write_token_count_report(
    landing: Landing,
    files: DataFrame,
    separators: str,
    strict: bool,
    output_dir: str | None,
) -> DataFrame:
    checked_files = check_file_widths(
        landing, files, partial(token_count, separators=separators)
    )
    report = _write_width_report(landing, checked_files, "tokens", output_dir)
    if strict and (
        failure := report.filter(~F.col("passed")).orderBy("file_path").first()
    ):
        raise BadRecordError(
            f"record {failure.first_bad_record} of {failure.file_path} has {failure.first_bad_tokens} tokens,"
            f" not {failure.expected}"
        )
    return report


def check_field_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the field count of every line in the extracts of the control list's tables.

    Empty fields are counted, and an empty line has zero fields. Each file's row includes its first
    bad record and that record's field count, so the sender can locate the error. Writes the report
    to `width_checks`, whose `passed=false` partition lists the failing files.
    """
    area = StagingArea(spark, data_dir)
    return _write_field_count_report(area.landing, area.control, output_dir).drop(
        "file_path"
    )


def check_token_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    separators: str = FIELD_SEPARATOR,
    strict: bool = False,
) -> DataFrame:
    """Validate widths without counting empty fields, which also detects missing values.

    Each character in `separators` is a delimiter. With `strict`, a bad record fails the job after
    the `width_checks` report is written.
    """
    area = StagingArea(spark, data_dir)
    files = _listed_files(area.landing, area.control)
    return _write_token_count_report(
        area.landing, files, separators, strict, output_dir
    ).drop("file_path")


def check_folder(
    spark: SparkSession,
    landing_folder: str,
    control_list: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate the field counts of a folder of extracts against a control list file."""
    control = control_entries(read_numbered_lines(spark, control_list, "line_no"))
    return _write_field_count_report(
        read_landing(spark, landing_folder), broadcast_config(control), output_dir
    )


def check_file_tokens(
    spark: SparkSession,
    paths: Sequence[str],
    expected: int,
    separators: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate that every line of the given files has `expected` tokens, regardless of file name.

    A token is a non-empty sequence of characters not in `separators`. With `strict`, a bad record
    fails the job.
    """
    if expected < 1 or not separators:
        raise ValueError(
            "an expected count above 0 and at least one separator are needed"
        )
    landing = read_landing(spark, paths, suffix="")
    files = named_files(landing.files).withColumn("width", F.lit(expected))
    return _write_token_count_report(landing, files, separators, strict, output_dir)


def width_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extracts whose most common field count differs from that of the feed's previous extract.

    This indicates a source schema change rather than a few malformed lines. `usual_share` is the
    fraction of the file's lines that have the new count.
    """
    area = StagingArea(spark, data_dir)
    modal_widths = (
        _field_count_histogram(area.landing.lines, field_count)
        .groupBy("file_id")
        .agg(
            F.min_by("fields", F.struct(-F.col("lines"), "fields")).alias(
                "usual_fields"
            ),
            (F.max("lines") / F.sum("lines")).alias("usual_share"),
        )
    )
    files = area.landing.candidates.filter(has_valid_name()).select(
        "file_id", *FEED_KEY, *SOURCE_ORDER
    )
    files_with_previous = with_previous(
        files.join(modal_widths, "file_id"),
        FEED_KEY,
        order=[*SOURCE_ORDER, "file_id"],
        value=F.struct("file_id", "usual_fields"),
        name="previous",
    )
    return (
        files_with_previous.filter(
            F.col("usual_fields") != F.col("previous.usual_fields")
        )
        .join(area.control, "table_name", "left")
        .select(
            "file_id",
            "table_name",
            "data_date",
            "usual_fields",
            "usual_share",
            F.col("previous.file_id").alias("previous_file_id"),
            F.col("previous.usual_fields").alias("previous_fields"),
            "width",
        )
    )
