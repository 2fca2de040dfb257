"""Parse loader reports, and format and parse status log messages."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions.binding import bind

# Status message templates. Arguments: table, file, and the total, processed and inserted counts.
SUCCESS_TEMPLATE = "Table %s successfully loaded from %s. Recs in file: %s. Processed: %s. Inserted: %s"
FAILURE_TEMPLATE = (
    "Problem loading table %s from %s. Recs in file: %s. Processed: %s. Inserted: %s"
)

_COUNT_REGEX = "[0-9]{1,18}"


def report_totals(report: Column) -> Column:
    """Parse a report into a struct of `processed` and `inserted`, or null if it is malformed.

    The lines starting with `Total` must contain exactly nine tokens combined, which rejects
    truncated or duplicated totals. The counts are the fifth and sixth tokens.
    """
    total_lines = F.regexp_extract_all(report, F.lit(r"(?md)^Total[ \t].*"), 0)
    total_tokens = F.regexp_extract_all(
        F.array_join(total_lines, " "), F.lit(r"[^ \t]+"), 0
    )
    count_regex = rf"^{_COUNT_REGEX}\z"

    def parse_totals(tokens: Column) -> Column:
        processed = F.get(tokens, 4)
        inserted = F.get(tokens, 5)
        return F.when(
            (F.size(tokens) == 9)
            & processed.rlike(count_regex)
            & inserted.rlike(count_regex),
            F.struct(
                processed.cast("bigint").alias("processed"),
                inserted.cast("bigint").alias("inserted"),
            ),
        )

    return bind(total_tokens, parse_totals)


def counts_match(record_count: Column, processed: Column, inserted: Column) -> Column:
    """Check that all records in a file were processed and inserted, using null-safe equality."""
    return record_count.eqNullSafe(processed) & record_count.eqNullSafe(inserted)


def format_status_message(
    table: Column,
    file_name: Column,
    record_count: Column,
    processed: Column,
    inserted: Column,
) -> Column:
    """Format the status log message for one loaded file."""
    values = (table, file_name, record_count, processed, inserted)
    return F.when(
        counts_match(record_count, processed, inserted),
        F.format_string(SUCCESS_TEMPLATE, *values),
    ).otherwise(F.format_string(FAILURE_TEMPLATE, *values))


def is_failure_message(line: Column) -> Column:
    """Check whether a status log line reports a failure, which keeps its batch open."""
    return line.startswith("Problem")


def parse_status_message(line: Column, template: str) -> Column:
    """Extract the five `template` values from a line as strings, or null if it doesn't match."""
    groups = ("([^ ]*)", "([^ ]+)", *[f"({_COUNT_REGEX})"] * 3)
    pattern = rf"^{re.escape(template) % groups}\z"
    values = F.split(F.regexp_replace(line, pattern, "$1 $2 $3 $4 $5"), " ")
    return F.when(line.rlike(pattern), values)
