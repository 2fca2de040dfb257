"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

`date_format`, `date_trunc` and `timestampdiff` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. These functions avoid that conversion.
"""

import re
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date pattern tokens and their units, from largest to smallest.
UNITS = {
    "yyyy": "year",
    "MM": "month",
    "dd": "day",
    "HH": "hour",
    "mm": "minute",
    "ss": "second",
}


def timestamp_literal(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def is_in_supported_range(timestamp: Column) -> Column:
    """Check whether a timestamp is within years 1 to 9999."""
    return timestamp.between(
        timestamp_literal(datetime.min), timestamp_literal(datetime.max)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds as a decimal."""
    return (end - start).cast("decimal(18,6)")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed microseconds."""
    return F.call_function("div", end - start, F.expr("INTERVAL 1 MICROSECOND"))


def add_micros(start: Column, micros: Column) -> Column:
    """Add `micros` microseconds to `start`."""
    return start + micros * F.expr("INTERVAL 1 MICROSECOND")


def time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size bucket containing `timestamp`, counted from 0001-01-01."""
    return F.call_function(
        "div", timestamp - timestamp_literal(datetime.min), F.lit(bucket_size)
    )


def tokenize_pattern(pattern: str) -> list[str]:
    """Split a date pattern into units and single literal characters."""
    tokens = [
        match.group() for match in re.finditer(r"([A-Za-z])\1*|.", pattern, re.DOTALL)
    ]
    unknown = [
        token for token in tokens if re.match("[A-Za-z]", token) and token not in UNITS
    ]
    if unknown:
        raise ValueError(
            f"date pattern {pattern!r} holds {unknown}; the units are {list(UNITS)}"
        )
    return tokens


def format_timestamp(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp using a pattern of `UNITS` tokens and literal characters."""
    template = "".join(
        f"${list(UNITS).index(token) + 1}" if token in UNITS else f"\\{token}"
        for token in tokenize_pattern(pattern)
    )
    iso = timestamp.cast("timestamp_ntz").cast("string")
    return F.regexp_replace(iso, r"^(....)-(..)-(..) (..):(..):(..).*", template)
