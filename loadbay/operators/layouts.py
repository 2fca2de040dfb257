"""Table layouts, used to validate lines against the catalog and parse them into column values."""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.binding import bind, evaluate_once
from loadbay.functions.cells import NUMBER_PATTERNS, rejection_reason, spark_type
from loadbay.functions.dates import (
    readable_timestamp,
    repaired_date,
    fast_path_date_regex,
)
from loadbay.functions.text import fields
from loadbay.operators.frames import quote_identifier
from loadbay.settings import FIELD_SEPARATOR, LoadOptions

_LAYOUT_TYPES = {
    "table_name": "string",
    "field_names": "array<string>",
    "date_indexes": "array<int>",
    "width": "int",
    "mapped_columns": """array<struct<name: string, data_type: string, max_length: int,
        is_nullable: boolean, field_index: int>>""",
}


@dataclass(frozen=True)
class StagingColumn:
    """A staging table column. `field_index` is zero-based, or None if the column is unmapped."""

    name: str
    data_type: str
    max_length: int | None
    is_nullable: bool
    field_index: int | None


@dataclass(frozen=True)
class TableLayout:
    """The mapping from input lines to staging rows for one loadable table."""

    table_name: str
    staging_table: str
    field_names: tuple[str, ...]
    date_indexes: tuple[int, ...]
    columns: tuple[StagingColumn, ...]
    options: LoadOptions = field(compare=False)

    @property
    def width(self) -> int:
        """The number of fields in a line."""
        return len(self.field_names)

    @property
    def mapped_columns(self) -> list[StagingColumn]:
        """The columns mapped to a source field, in column order."""
        return [column for column in self.columns if column.field_index is not None]

    @cached_property
    def date_columns(self) -> list[StagingColumn]:
        """The mapped columns of type DATE."""
        return [column for column in self.mapped_columns if column.data_type == "DATE"]


def layout_value(layouts: Sequence[TableLayout], attribute: str) -> Column:
    """Look up an attribute of the layout identified by each row's layout_no."""
    values = json.dumps(
        [getattr(layout, attribute) for layout in layouts], default=asdict
    )
    return F.get(
        F.from_json(F.lit(values), f"array<{_LAYOUT_TYPES[attribute]}>"), "layout_no"
    )


def _fast_path_field_regex(
    column: StagingColumn, date_patterns: Sequence[str], field_char: str
) -> str:
    if column.data_type == "DATE":
        pattern = fast_path_date_regex(date_patterns)
    elif column.data_type in NUMBER_PATTERNS:
        pattern = NUMBER_PATTERNS[column.data_type]
    else:
        max_length = "" if column.max_length is None else max(column.max_length, 0)
        pattern = f"(?={field_char}){field_char}{{0,{max_length}}}+"
    return f"(?>(?:{pattern}){'?' if column.is_nullable else ''}(?!{field_char}))"


def _fast_path_line_regex(layout: TableLayout) -> str:
    """Build a regex that matches nearly all of a table's valid lines and no invalid ones."""
    options = layout.options
    separator = rf"\x{{{ord(options.field_separator):x}}}"
    field_char = f"[^{separator}]"
    field_patterns = {
        column.field_index: _fast_path_field_regex(
            column, options.date_patterns, field_char
        )
        for column in layout.mapped_columns
    }
    line_pattern = separator.join(
        field_patterns.get(index, f"{field_char}*+") for index in range(layout.width)
    )
    if options.field_separator != FIELD_SEPARATOR:
        # Unlike a tab, a custom separator could be matched as part of a number or a date.
        line_pattern = (
            rf"(?={separator.join([f'{field_char}*+'] * layout.width)}\z){line_pattern}"
        )
    return rf"^(?!\z){line_pattern}\z"


def _first_rejection(
    line_fields: Column, layouts: Sequence[TableLayout], date_patterns: Sequence[str]
) -> Column:
    def validate_field(column: Column) -> Column:
        value = F.get(line_fields, column["field_index"])
        return F.struct(
            rejection_reason(value, column, date_patterns).alias("reason"),
            column["name"].alias("column_name"),
            value.alias("bad_value"),
        )

    results = F.transform(layout_value(layouts, "mapped_columns"), validate_field)
    rejections = F.filter(results, lambda result: result["reason"].isNotNull())
    field_count_rejection = F.expr(
        "struct('field_count' AS reason, NULL AS column_name, NULL AS bad_value)"
    )
    field_count_matches = F.size(line_fields) == layout_value(layouts, "width")
    return F.when(field_count_matches, F.get(rejections, 0)).otherwise(
        field_count_rejection
    )


def validate_lines(lines_df: DataFrame, layouts: Sequence[TableLayout]) -> DataFrame:
    """Validate lines that have a layout_no and add `refusal`, which is null for valid lines.

    For invalid lines it holds the `reason` and, for field-level errors, the first failing
    `column_name` and its `bad_value`. A single regex accepts most lines as a fast path; only the
    rest are validated column by column. All layouts must come from the same configuration.
    """
    when_clauses = " ".join(
        f"WHEN {layout_no} THEN line RLIKE r'{_fast_path_line_regex(layout)}'"
        for layout_no, layout in enumerate(layouts)
    )
    matches_fast_path = F.expr(
        f"CASE layout_no {when_clauses} END" if when_clauses else "false"
    )
    options = layouts[0].options if layouts else LoadOptions()
    rejection = bind(
        fields(F.col("line"), options.field_separator),
        lambda line_fields: _first_rejection(
            line_fields, layouts, options.date_patterns
        ),
    )
    return lines_df.withColumn(
        "refusal", evaluate_once(F.when(~matches_fast_path, rejection))
    )


def refused_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with reason, column_name and bad_value."""
    return (
        validated_df.filter("refusal IS NOT NULL")
        .select("*", "refusal.*")
        .drop("refusal")
    )


def insertable_lines(
    validated_df: DataFrame, separator: str = FIELD_SEPARATOR
) -> DataFrame:
    """Return the lines that passed validation, split into `fields`."""
    line_fields = F.split("line", re.escape(separator))
    return validated_df.filter("refusal IS NULL").withColumn("fields", line_fields)


def _with_dates(
    lines_df: DataFrame, layout: TableLayout, parse_date: Callable[..., Column]
) -> DataFrame:
    """Parse all date columns into one `dates` array, which keeps the plan small for wide tables."""
    fields_sql = ", ".join(
        f"fields[{column.field_index}]" for column in layout.date_columns
    )
    raw_dates = F.expr(f"CAST(array({fields_sql}) AS ARRAY<STRING>)")
    dates = F.transform(
        raw_dates, lambda value: parse_date(value, layout.options.date_patterns)
    )
    return lines_df.withColumn("dates", dates)


def _cell_sql(layout: TableLayout, column: StagingColumn) -> str:
    if column.field_index is None:
        return "NULL"
    if column.data_type == "DATE":
        return f"dates[{layout.date_columns.index(column)}]"
    value = f"fields[{column.field_index}]"
    return f"if({value} = '', NULL, {value})"


def select_typed(
    valid_df: DataFrame, layout: TableLayout, *extra_cols: Column
) -> DataFrame:
    """Select one table's typed columns from its valid lines, followed by `extra_cols`.

    Empty fields and unmapped columns become null.
    """

    def cast_column(column: StagingColumn) -> Column:
        dtype = spark_type(column.data_type).simpleString()
        return F.expr(
            f"CAST({_cell_sql(layout, column)} AS {dtype}) AS {quote_identifier(column.name)}"
        )

    parsed_df = _with_dates(valid_df, layout, readable_timestamp)
    return parsed_df.select(*map(cast_column, layout.columns), *extra_cols)


def with_text_cells(valid_df: DataFrame, layout: TableLayout) -> DataFrame:
    """Add `cells`, the column values as strings. Dates are normalized; other values stay raw."""
    cells_sql = ", ".join(_cell_sql(layout, column) for column in layout.columns)
    normalized_df = _with_dates(valid_df, layout, repaired_date)
    return normalized_df.withColumn("cells", F.expr(f"array({cells_sql})"))
