"""Catalog data types and type validation for raw fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

from loadbay.functions.dates import is_readable_date

# The regex that a non-empty field must match, per numeric type.
NUMBER_PATTERNS = {
    "INTEGER": r"-?[0-9]{1,18}",
    "DECIMAL": r"-?[0-9]{1,10}(?:\.[0-9]{1,2})?",
}

_SPARK_TYPES = {
    "INTEGER": LongType(),
    "DECIMAL": DecimalType(12, 2),
    "DATE": TimestampNTZType(),
}


def spark_type(data_type: str) -> DataType:
    """Map a catalog type to a Spark type. Unknown types default to string."""
    return _SPARK_TYPES.get(data_type, StringType())


def matches_type(field: Column, data_type: str, date_patterns: Sequence[str]) -> Column:
    """Check whether a field is valid for `data_type`: INTEGER, DECIMAL or DATE."""
    if data_type == "DATE":
        return is_readable_date(field, date_patterns)
    return field.rlike(rf"^{NUMBER_PATTERNS[data_type]}\z")


def rejection_reason(
    field: Column, column_spec: Column, date_patterns: Sequence[str]
) -> Column:
    """Return the reason a field fails validation, or null if it is valid.

    `column_spec` is a struct of data_type, max_length and is_nullable.
    """
    reason = F.when(field == "", F.when(~column_spec["is_nullable"], "missing_value"))
    for name, error in (
        ("INTEGER", "bad_number"),
        ("DECIMAL", "bad_number"),
        ("DATE", "bad_date"),
    ):
        is_valid = matches_type(field, name, date_patterns)
        reason = reason.when(column_spec["data_type"] == name, F.when(~is_valid, error))
    return reason.when(F.length(field) > column_spec["max_length"], "too_long")
