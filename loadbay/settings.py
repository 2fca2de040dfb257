"""Warehouse conventions, also used as defaults by jobs that accept overrides."""

from collections.abc import Sequence
from dataclasses import dataclass

# Extract files.
EXTRACT_SUFFIX = ".EXT"
FIELD_SEPARATOR = "\t"

# Column map properties that list the field names, mapped columns and date fields.
MAP_PROPERTIES = ("loader.fieldNames", "loader.columnNames", "loader.dateFields")

# Table T loads into STAGING_PREFIX + T; a migrated table is SUCCESSOR_PREFIX + its old name.
STAGING_PREFIX = "NWTAP_"
SUCCESSOR_PREFIX = "C2_"

# Audit column values.
NEW_ROW_CODE = "N"
PROCESSED_ROW_CODE = "Y"
LOAD_USER = "OLH"
SOURCE_SYSTEM = "TAPESTRY"

# Source date formats, most specific first, and the canonical format used in staging.
DATE_PATTERNS = (
    "MM/dd/yyyy HH:mm:ss",
    "MM/dd/yyyy HH:mm",
    "MM/dd/yyyy HH",
    "MM/dd/yyyy",
)
CANONICAL_DATE_PATTERN = "MM/dd/yyyy HH:mm:ss"

# Default batch to load for jobs that read from a folder of tables.
DEFAULT_BATCH_ID = "20240305020000"


@dataclass(frozen=True)
class LoadOptions:
    """Settings that can be overridden per load."""

    date_patterns: Sequence[str] = DATE_PATTERNS
    map_properties: Sequence[str] = MAP_PROPERTIES
    staging_prefix: str = STAGING_PREFIX
    load_user: str = LOAD_USER
    source_system: str = SOURCE_SYSTEM
    field_separator: str = FIELD_SEPARATOR

    def __post_init__(self):
        if len(self.field_separator) != 1 or self.field_separator == "\n":
            raise ValueError("the field separator must be one character other than LF")
