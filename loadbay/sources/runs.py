"""Enrich load runs with values parsed from their reports and file names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.binding import evaluate_once
from loadbay.functions.names import name_times
from loadbay.functions.reports import counts_match, report_totals
from loadbay.functions.times import micros_between


def with_totals(runs: DataFrame) -> DataFrame:
    """Add processed and inserted (null for unparseable reports), is_readable and is_clean.

    A run is clean if its reported processed and inserted counts match the file's record count.
    """
    processed = F.col("totals.processed")
    inserted = F.col("totals.inserted")
    return runs.withColumn(
        "totals", evaluate_once(report_totals(F.col("report")))
    ).select(
        *runs.columns,
        processed,
        inserted,
        processed.isNotNull().alias("is_readable"),
        counts_match(F.col("rec_count"), processed, inserted).alias("is_clean"),
    )


def run_verdict() -> Column:
    """Classify a run as ok, problem or unreadable. Requires the columns from `with_totals`."""
    status = F.when(F.col("is_clean"), "ok").when(F.col("is_readable"), "problem")
    return status.otherwise("unreadable")


def with_file_times(runs: DataFrame) -> DataFrame:
    """Add data_date and extract_time from the file name, dropping runs with invalid file names."""
    parsed = runs.withColumn("times", evaluate_once(name_times(F.col("file_name"))))
    return parsed.filter(F.col("times").isNotNull()).select(*runs.columns, "times.*")


def run_duration_micros() -> Column:
    """Return the duration in microseconds; null unless it is positive and the run succeeded."""
    micros = micros_between(F.col("started_at"), F.col("finished_at"))
    return F.when((F.col("exit_code") == 0) & (micros > 0), micros)
