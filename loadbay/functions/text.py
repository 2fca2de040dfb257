"""Helpers for parsing delimited lines. Extracts use no quoting, escaping or trimming."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.settings import FIELD_SEPARATOR

SEPARATOR_REGEX = re.escape(FIELD_SEPARATOR)


def fields(line: Column, separator: str = FIELD_SEPARATOR) -> Column:
    """Split a line into fields. An empty line yields an empty array."""
    return F.when(line != "", F.split(line, re.escape(separator))).otherwise(F.array())


def field_count(line: Column, separator: str = FIELD_SEPARATOR) -> Column:
    """Count the fields in a line without splitting it."""
    length = F.octet_length if separator.isascii() else F.length
    separator_count = length(line) - length(F.replace(line, F.lit(separator)))
    return F.when(line == "", 0).otherwise(separator_count + 1)


def token_count(line: Column, separators: str) -> Column:
    """Count the non-empty tokens delimited by any character in `separators`."""
    if not separators:
        raise ValueError("at least one separator character is needed")
    # Spark skips regex matching when splitting on a single character.
    pattern = "|".join(map(re.escape, separators))
    return F.size(F.array_remove(F.split(line, pattern), ""))


def first_field(line: Column) -> Column:
    """Return the first field, which is the source key."""
    return F.substring_index(line, FIELD_SEPARATOR, 1)


def field_at(line: Column, position: Column) -> Column:
    """Return the field at a 1-based position without splitting the line. The field must exist."""
    prefix = F.call_function("substring_index", line, F.lit(FIELD_SEPARATOR), position)
    return F.substring_index(prefix, FIELD_SEPARATOR, -1)


def bare(line: Column) -> Column:
    """Strip one trailing CR so that line ending differences don't count as changes."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def binary_digest(line: Column) -> Column:
    """Return a line's 16-byte MD5 digest, to shuffle instead of the full line."""
    return F.unhex(F.md5(line))


def after_first_tab(line: Column) -> Column:
    """Return the value after the first tab of a key/value line, or an empty string if no tab."""
    return F.coalesce(F.get(F.split(line, "\t", 2), 1), F.lit(""))


def comma_list(text: Column) -> Column:
    """Split a comma-separated list, dropping empty items and preserving whitespace."""
    return F.array_remove(F.split(text, ","), "")
