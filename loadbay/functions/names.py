"""Parse file names of the form `<table>_<data date>_<extract date>_<extract time>.EXT`."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions.binding import bind
from loadbay.settings import EXTRACT_SUFFIX

_TIMESTAMP_SUFFIX_REGEX = (
    rf"_([0-9]{{8}}_[0-9]{{8}}_[0-9]{{6}}){re.escape(EXTRACT_SUFFIX)}\z"
)


def base_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return the parent directory with its trailing slash, or an empty string if there is none."""
    return F.left(path, F.length(path) - F.length(base_name(path)))


def table_of(name: Column) -> Column:
    """Extract the table name: the base name before its last three groups of six to eight digits.

    Names without these groups are returned unchanged. Matching is more lenient than in
    `name_times`, so that a misnamed file is still reported under its table.
    """
    return F.regexp_replace(name, r"(?s)^(.*)(?:_[0-9]{6,8}){3}.*", "$1")


def _lenient_timestamp_sql(date_expr: str, time_expr: str = "0") -> str:
    """Build SQL for a timestamp from yyyyMMdd and HHmmss integers. Out-of-range units roll over."""
    return f"""TIMESTAMP_NTZ '0001-01-01' + make_interval(
        {date_expr} div 10000 - 1, {date_expr} div 100 % 100 - 1, 0, {date_expr} % 100 - 1,
        {time_expr} div 10000, {time_expr} div 100 % 100, {time_expr} % 100)"""


def name_times(name: Column) -> Column:
    """Parse a file name into a struct of `data_date` and `extract_time`, or null if invalid.

    A valid name ends in the three date and time groups, with both values within years 1 to 9999.
    """
    parts = F.split(F.regexp_extract(name, _TIMESTAMP_SUFFIX_REGEX, 1), "_").cast(
        "array<int>"
    )
    timestamps = bind(
        parts,
        f"n -> array({_lenient_timestamp_sql('n[0]')}, {_lenient_timestamp_sql('n[1]', 'n[2]')})",
    )
    struct_sql = """times -> if(year(array_min(times)) < 1 OR year(array_max(times)) > 9999, NULL,
        named_struct('data_date', CAST(times[0] AS DATE), 'extract_time', times[1]))"""
    return F.when(name.rlike(_TIMESTAMP_SUFFIX_REGEX), bind(timestamps, struct_sql))
