"""Load configuration: the control list, column maps and warehouse catalog.

A table is *listed* if the control list defines its *width*, the number of fields per line. It is
*loadable* if its column map names that many fields and maps some of them to staging table columns.
"""

from dataclasses import dataclass
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.arrays import names_where
from loadbay.functions.text import comma_list
from loadbay.operators.frames import create_empty_df, union_all
from loadbay.operators.joins import collect_config
from loadbay.operators.layouts import StagingColumn, TableLayout
from loadbay.settings import LoadOptions

_MAP_LIST_COLUMNS = ("field_names", "mapped_columns", "date_fields")


def _valid_control_lines(control_lines: DataFrame) -> DataFrame:
    entry_pattern = r"(?s)^[ \t]*+([^,]+),(?:.*,)?([0-9]{1,9})[ \t]*\z"
    return control_lines.select(
        F.regexp_extract("line", entry_pattern, 1).alias("table_name"),
        "line_no",
        F.regexp_extract("line", entry_pattern, 2).try_cast("int").alias("width"),
    ).filter("width > 0")


def _first_entry() -> list[Column]:
    return [
        F.min("line_no").alias("entry_line_no"),
        F.min_by("width", "line_no").alias("width"),
    ]


def control_entries(control_lines: DataFrame) -> DataFrame:
    """Parse each table's first valid `table,count` line to table_name, entry_line_no and width."""
    return (
        _valid_control_lines(control_lines).groupBy("table_name").agg(*_first_entry())
    )


def _xml_properties(xml_text: Column) -> Column:
    """Parse an XML document's properties into a map, or null if the document is malformed.

    Spark's built-in XML functions either fail the job on malformed XML or ignore the errors.
    """

    def parse_properties(document: str) -> list[tuple[str, str]] | None:
        try:
            entries = ElementTree.fromstring(document).findall("property")
        except ElementTree.ParseError:
            return None
        properties = {
            entry.findtext("name", ""): entry.findtext("value", "") for entry in entries
        }
        return list(properties.items())

    @F.arrow_udf("map<string,string>")
    def read_properties(docs: pa.Array) -> pa.Array:
        return pa.array(
            map(parse_properties, docs.to_pylist()), pa.map_(pa.string(), pa.string())
        )

    return read_properties(xml_text)


def map_lists(
    column_maps: DataFrame, options: LoadOptions = LoadOptions()
) -> DataFrame:
    """Extract the three name lists from each `map_<table>.xml`; they are null for malformed XML."""
    file_pattern = r"(?s)^map_(.*)\.xml\z"
    parsed = column_maps.filter(F.col("file_name").rlike(file_pattern)).select(
        F.regexp_extract("file_name", file_pattern, 1).alias("table_name"),
        _xml_properties(F.col("xml_text")).alias("properties"),
    )
    well_formed = F.col("properties").isNotNull()

    def parse_list(name: str) -> Column:
        value = F.coalesce(F.try_element_at("properties", F.lit(name)), F.lit(""))
        return F.when(well_formed, comma_list(value))

    column_properties = zip(_MAP_LIST_COLUMNS, options.map_properties, strict=True)
    list_cols = [parse_list(name).alias(column) for column, name in column_properties]
    return parsed.select("table_name", well_formed.alias("well_formed"), *list_cols)


def _ordered_columns() -> Column:
    column = F.struct(
        "column_no", "column_name", "data_type", "max_length", "is_nullable"
    )
    return F.sort_array(
        F.collect_set(F.when(F.isnotnull("column_name"), column))
    ).alias("columns")


def catalog_tables(table_columns: DataFrame) -> DataFrame:
    """Return one row per catalog table, with its `columns` sorted by ordinal position."""
    return table_columns.groupBy("table_name").agg(_ordered_columns())


def listed_tables(
    control_lines: DataFrame,
    column_maps: DataFrame,
    table_columns: DataFrame,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Return each control entry with its column map, staging `columns`, `faults` and `loadable`."""
    table = F.col("table_name")
    prefix = options.staging_prefix
    staging_columns = table_columns.filter(table.startswith(prefix)).withColumn(
        "table_name", F.substr(table, F.lit(len(prefix) + 1))
    )
    parsed_maps = map_lists(column_maps, options)
    list_aggs = [
        F.first(name, ignorenulls=True).alias(name) for name in _MAP_LIST_COLUMNS
    ]
    joined = (
        union_all([_valid_control_lines(control_lines), parsed_maps, staging_columns])
        .groupBy("table_name")
        .agg(*_first_entry(), *list_aggs, _ordered_columns())
        .filter("width IS NOT NULL")
    )

    def has_unknown(names_col: str, known_col: str) -> Column:
        return F.array_size(F.array_except(names_col, known_col)) > 0

    checks = {
        "no_staging_table": F.size("columns") == 0,
        "no_map": F.col("field_names").isNull(),
        "width_mismatch": F.array_size("field_names") != F.col("width"),
        "no_columns": F.array_size("mapped_columns") == 0,
        "unknown_field": has_unknown("mapped_columns", "field_names"),
        "unknown_column": has_unknown("mapped_columns", "columns.column_name"),
        "unknown_date_field": has_unknown("date_fields", "field_names"),
    }
    is_loadable = F.size(F.array_remove("faults", "unknown_date_field")) == 0
    return joined.withColumn("faults", names_where(checks)).withColumn(
        "loadable", is_loadable
    )


def _build_layout(table_config: dict, options: LoadOptions) -> TableLayout:
    """Build a table layout from a loadable row of `listed_tables`."""
    table = table_config["table_name"]
    names = table_config["field_names"]
    field_index_by_column = {
        name: names.index(name) for name in table_config["mapped_columns"]
    }
    date_indices = {
        names.index(name) for name in table_config["date_fields"] if name in names
    }
    columns = tuple(
        StagingColumn(
            column["column_name"],
            column["data_type"],
            column["max_length"],
            column["is_nullable"],
            field_index_by_column.get(column["column_name"]),
        )
        for column in table_config["columns"]
    )
    staging_table = options.staging_prefix + table
    return TableLayout(
        table,
        staging_table,
        tuple(names),
        tuple(sorted(date_indices)),
        columns,
        options,
    )


@dataclass(frozen=True)
class LoadConfig:
    """The resolved load configuration.

    `control` has table_name, entry_line_no, width and layout_no for every listed table. layout_no
    is the table's index in `layouts`, or null if the table isn't loadable.
    """

    control: DataFrame
    layouts: tuple[TableLayout, ...]
    options: LoadOptions = LoadOptions()

    @classmethod
    def resolve(
        cls,
        control_lines: DataFrame,
        column_maps: DataFrame,
        table_columns: DataFrame,
        options: LoadOptions = LoadOptions(),
    ) -> "LoadConfig":
        """Combine the three small inputs by table and collect the result to the driver."""
        tables = collect_config(
            listed_tables(control_lines, column_maps, table_columns, options)
        )
        tables = tables.sort_by(
            [("loadable", "descending"), ("entry_line_no", "ascending")]
        )
        layouts = tuple(
            _build_layout(row, options) for row in tables.to_pylist() if row["loadable"]
        )
        layout_indices = [
            i if i < len(layouts) else None for i in range(tables.num_rows)
        ]
        control = tables.select(["table_name", "entry_line_no", "width"]).append_column(
            "layout_no", pa.array(layout_indices, pa.int32())
        )
        control_df = F.broadcast(control_lines.sparkSession.createDataFrame(control))
        return cls(control_df, layouts, options)

    @classmethod
    def empty(cls, spark: SparkSession) -> "LoadConfig":
        """Create a configuration with no tables."""
        schema = "table_name string, entry_line_no bigint, width int, layout_no int"
        return cls(create_empty_df(spark, schema), ())

    @property
    def loadable(self) -> DataFrame:
        """The control entries of the loadable tables."""
        return self.control.filter(F.col("layout_no").isNotNull())

    def layout(self, table_name: str) -> TableLayout | None:
        """A table's layout; None if the table isn't loadable."""
        return next(
            (layout for layout in self.layouts if layout.table_name == table_name), None
        )

    def only(self, table_name: str) -> "LoadConfig":
        """Return a copy of the configuration filtered to a single table."""
        layout = self.layout(table_name)
        entry = self.control.filter(F.col("table_name") == table_name)
        layout_no = F.lit(0 if layout else None).cast("int")
        layouts = (layout,) if layout else ()
        return LoadConfig(
            entry.withColumn("layout_no", layout_no), layouts, self.options
        )
