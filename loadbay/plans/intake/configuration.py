"""Load configuration reports to run before a batch."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.sources.config import listed_tables, map_lists
from loadbay.sources.tables import StagingArea


def parse_column_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the field names, mapped columns and date fields from each table's XML column map.

    Lists preserve order, duplicates and blank entries. They are null if the XML is malformed.
    """
    return map_lists(StagingArea(spark, data_dir).read("column_maps"))


def validate_load_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the control list, column map and catalog are consistent for each listed table.

    `faults` lists every inconsistency. Any fault except unknown_date_field makes `loadable` false.
    """
    staging = StagingArea(spark, data_dir)
    tables = listed_tables(
        *map(staging.read, ("control_lines", "column_maps", "table_columns"))
    )
    return tables.select("table_name", "faults", "loadable")
