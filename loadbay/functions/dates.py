"""Lenient parsing of dates from source systems.

A value is parseable if its prefix matches one of the patterns, and both its year and the result
are within years 1 to 9999. Numbers may have one to nine digits and leading spaces or tabs, trailing
text is ignored, and out-of-range units roll over: month 13 is January of the next year.
`to_timestamp` supports none of this, so the patterns are compiled to a regular expression.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions.text import SEPARATOR_REGEX
from loadbay.functions.times import (
    UNITS,
    format_timestamp,
    is_in_supported_range,
    tokenize_pattern,
)
from loadbay.settings import CANONICAL_DATE_PATTERN, DATE_PATTERNS

# A plain date is a valid date in this pattern, optionally truncated after the year, hour or minute.
# Most values are plain, and use a fast path when these four formats are the configured patterns.
_PLAIN_PATTERN = "MM/dd/yyyy HH:mm:ss"
_PLAIN_FORMATS = [_PLAIN_PATTERN[:length] for length in (19, 16, 13, 10)]
_PLAIN_DATE_REGEX = (
    r"(?:(?:0[1-9]|1[0-2])/(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])/(?:29|30)"
    r"|(?:0[13578]|1[02])/31|02/29(?=/..(?:0[48]|[2468][048]|[13579][26])))"
    r"/(?!0000)[0-9]{4}(?: (?:[01][0-9]|2[0-3])(?::[0-5][0-9]){0,2})?"
)


def is_plain_date(value: Column) -> Column:
    """Check whether the entire value is a valid plain-format date that needs at most padding."""
    return value.rlike(rf"^{_PLAIN_DATE_REGEX}\z")


def _literal_regex(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"


def _number_regex(unit: str, is_fixed_length: bool) -> str:
    """Build a regex that captures one unit's digits. Years must be between 1 and 9999."""
    if is_fixed_length:
        valid_year = "(?!0000)"
        digits = f"([0-9]{{{len(unit)}}})"
    else:
        valid_year = "(?=0*+[0-9]{1,4}+(?![0-9]))"
        digits = "([0-9]{1,9}+)(?![0-9])"
    return r"[ \t]*+" + (valid_year if unit == "yyyy" else "") + digits


def _regex_and_units(patterns: Sequence[str]) -> tuple[str, list[str]]:
    """Return a regex that tries the patterns in order, and the unit of each capture group."""
    if not patterns:
        raise ValueError("at least one date pattern is needed")
    branches, group_units = [], []
    for pattern in patterns:
        tokens = tokenize_pattern(pattern)
        units = [token for token in tokens if token in UNITS]
        if len(set(units)) < len(units) or not {"yyyy", "MM", "dd"} <= set(units):
            raise ValueError(
                f"date pattern {pattern!r} needs yyyy, MM and dd, and no unit twice"
            )
        fragments = [
            (
                _number_regex(token, next_token in UNITS)
                if token in UNITS
                else _literal_regex(token)
            )
            for token, next_token in zip(tokens, [*tokens[1:], None])
        ]
        if branches and branches[-1][: len(fragments)] == fragments:
            # This pattern is a prefix of the previous one, so make the remaining suffix optional.
            branches[-1] = [
                *fragments,
                f"(?:{''.join(branches[-1][len(fragments) :])})?",
            ]
        else:
            branches.append(fragments)
            group_units += units
    return "|".join(map("".join, branches)), group_units


def _parse_lenient(value: Column, patterns: Sequence[str]) -> Column:
    """Parse a value as a timestamp, returning an out-of-range timestamp if no pattern matches.

    The units are added to 0001-01-01 as an interval, so out-of-range values roll over.
    """
    regex, group_units = _regex_and_units(patterns)

    def build_group_refs(unit: str) -> str:
        return "0" + "".join(
            f"${i}" for i, name in enumerate(group_units, 1) if name == unit
        )

    template = " ".join(
        f"{build_group_refs(unit)} {name}" for unit, name in UNITS.items()
    )
    interval = F.regexp_replace(
        value, f"(?s)^(?:{regex})?.*", f"-13 month -1 day {template}"
    )
    return F.try_add(
        F.expr("TIMESTAMP_NTZ '0001-01-01'"), interval.try_cast("interval")
    )


def date_prefix(value: Column, patterns: Sequence[str] = DATE_PATTERNS) -> Column:
    """Extract the prefix of `value` that matches a pattern, or an empty string if none matches."""
    return F.regexp_extract(value, f"^(?:{_regex_and_units(patterns)[0]})", 0)


def fast_path_date_regex(patterns: Sequence[str]) -> str:
    """Build a regex that fully matches nearly all parseable fields, with no false positives.

    For years 1000 to 8999, two-digit units can't roll over beyond the supported date range.
    """
    year, unit = "[1-8][0-9]{3}", "[0-9]{1,2}"
    if list(patterns) == _PLAIN_FORMATS:
        return f"{unit}/{unit}/{year}(?:[^0-9{SEPARATOR_REGEX}]++[0-9]{{0,2}})*+|{_PLAIN_DATE_REGEX}"
    unit_regexes = dict.fromkeys(UNITS, "[0-9]{2}") | {"yyyy": year}
    tokens = tokenize_pattern(patterns[0])
    return "".join(unit_regexes.get(token) or _literal_regex(token) for token in tokens)


def is_readable_date(value: Column, patterns: Sequence[str] = DATE_PATTERNS) -> Column:
    """Check whether `value` can be parsed with the given patterns."""
    is_parseable = is_in_supported_range(_parse_lenient(value, patterns)).eqNullSafe(
        True
    )
    if list(patterns) != _PLAIN_FORMATS:
        return is_parseable
    matches_fast_path = value.rlike(rf"^(?:{fast_path_date_regex(patterns)})\z")
    return (
        F.when(~value.contains("/"), False)
        .when(matches_fast_path, True)
        .otherwise(is_parseable)
    )


def readable_timestamp(
    value: Column, patterns: Sequence[str] = DATE_PATTERNS
) -> Column:
    """Convert a value known to be parseable or empty to a timestamp. Empty values become null."""
    timestamp = F.when(value != "", _parse_lenient(value, patterns))
    if list(patterns) != _PLAIN_FORMATS:
        return timestamp
    day_and_time = F.concat(value.substr(4, 2), value.substr(11, 9))
    iso = F.concat_ws("-", value.substr(7, 4), value.substr(1, 2), day_and_time)
    return F.when(is_plain_date(value), iso.cast("timestamp_ntz")).otherwise(timestamp)


def repaired_date(
    value: Column,
    patterns: Sequence[str] = DATE_PATTERNS,
    output_pattern: str = CANONICAL_DATE_PATTERN,
) -> Column:
    """Normalize `value` to `output_pattern`, or return null if it can't be parsed."""
    timestamp = F.when(
        is_readable_date(value, patterns), _parse_lenient(value, patterns)
    )
    formatted = format_timestamp(timestamp, output_pattern)
    if (list(patterns), output_pattern) != (_PLAIN_FORMATS, _PLAIN_PATTERN):
        return formatted
    padded = F.overlay(F.lit("00/00/0000 00:00:00"), value, 1)
    return F.when(is_plain_date(value), padded).otherwise(formatted)
