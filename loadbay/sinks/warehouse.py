"""The warehouse interface and backends used by the migration and repair jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loadbay.functions.audit import AUDIT_COLUMNS, AUDIT_FIELDS
from loadbay.operators.frames import (
    conform_to_schema,
    create_empty_df,
    quote_identifier,
)
from loadbay.operators.joins import collect_config
from loadbay.operators.scratch import route, run_concurrently, scratch_scope
from loadbay.sinks.stored import StoredTable, folder_safe, replace_parts
from loadbay.sources.config import catalog_tables


class Warehouse(Protocol):
    """Interface for reading and writing a set of tables."""

    spark: SparkSession

    def columns(self) -> dict[str, list[str]]:
        """Return each table's column names, in schema order."""

    def read(self, table: str) -> DataFrame:
        """Read a table."""

    def insert(self, table: str, df: DataFrame) -> None:
        """Atomically append rows by column name, filling missing columns with nulls."""


def _with_all_columns(df: DataFrame, schema: StructType) -> DataFrame:
    missing_columns = {
        name: F.lit(None) for name in schema.names if name not in df.columns
    }
    return conform_to_schema(df.withColumns(missing_columns), schema)


def split_by_table(df: DataFrame, tables: Sequence[str]) -> dict[str, DataFrame]:
    """Split `df` by table_name in a single pass, returning only the `tables` that have rows."""
    position = F.array_position(
        F.lit(list(tables)).cast("array<string>"), F.col("table_name")
    )
    return {
        tables[i]: table_df
        for i, table_df in route(df.filter(position > 0), position - 1).items()
    }


@dataclass(frozen=True)
class FolderWarehouse:
    """Tables stored at `<folder>/<name>`, with string-typed catalog columns plus audit columns."""

    spark: SparkSession
    folder: str
    catalog: dict[str, list[str]]

    @classmethod
    def of(cls, table_columns_df: DataFrame, folder: str) -> "FolderWarehouse":
        """Create a warehouse for the tables listed in a column catalog."""
        tables_df = catalog_tables(table_columns_df).select(
            "table_name", "columns.column_name"
        )
        catalog = dict(zip(*collect_config(tables_df).to_pydict().values()))
        return cls(table_columns_df.sparkSession, folder, catalog)

    def columns(self) -> dict[str, list[str]]:
        """Return each table's column names, in schema order, excluding audit columns."""
        return self.catalog

    def _stored(self, table: str) -> StoredTable:
        data_fields = [StructField(name, StringType()) for name in self.catalog[table]]
        path = f"{self.folder}/{folder_safe(table)}"
        return StoredTable(self.spark, path, StructType([*data_fields, *AUDIT_FIELDS]))

    def read(self, table: str) -> DataFrame:
        """Read a table."""
        return self._stored(table).read()

    def insert(self, table: str, df: DataFrame) -> None:
        """Atomically append rows by column name, filling missing columns with nulls."""
        target = self._stored(table)
        target.write(
            _with_all_columns(df, target.schema), f"insert-{len(target.parts())}"
        )

    def replace(self, table: str, df: DataFrame, replaced_df: DataFrame) -> None:
        """Atomically overwrite a table with `df`.

        The rows in `replaced_df` are archived first, keyed by the table state they came from so
        that a retry can't duplicate them.
        """
        target = self._stored(table)
        truncated_parts = dict.fromkeys(
            target.parts(), create_empty_df(self.spark, target.schema)
        )
        part = f"replace-{len(truncated_parts)}"
        audit_path = f"{self.folder}/_replaced_rows/{folder_safe(table)}"
        StoredTable(self.spark, audit_path, replaced_df.schema).write(replaced_df, part)
        replace_parts(
            self.spark,
            target.path,
            truncated_parts | {part: conform_to_schema(df, target.schema)},
        )

    def fill(self, staged_df: DataFrame, tables: Sequence[str]) -> None:
        """Seed any unwritten `tables` from `staged_df` by table_name, expanding `cells` to columns."""

        def seed_table(table: str, df: DataFrame) -> None:
            data_columns = [
                F.get("cells", i).alias(name)
                for i, name in enumerate(self.catalog[table])
            ]
            self.insert(table, df.select(*data_columns, *AUDIT_COLUMNS))

        missing_tables = [table for table in tables if not self._stored(table).parts()]
        with scratch_scope(self.spark):
            dfs_by_table = split_by_table(staged_df, missing_tables)
            run_concurrently(
                self.spark,
                [partial(seed_table, *item) for item in dfs_by_table.items()],
            )


@dataclass(frozen=True)
class CatalogWarehouse:
    """Tables in a Spark catalog database. The catalog lowercases table names."""

    spark: SparkSession
    database: str

    def _name(self, table: str) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(table)}"

    def columns(self) -> dict[str, list[str]]:
        """Return each table's column names, in schema order. Views are excluded."""
        entries = self.spark.catalog.listTables(quote_identifier(self.database))
        tables = [
            table.name
            for table in entries
            if table.tableType in ("MANAGED", "EXTERNAL")
        ]
        return {table: self.read(table).columns for table in tables}

    def read(self, table: str) -> DataFrame:
        """Read a table."""
        return self.spark.table(self._name(table))

    def insert(self, table: str, df: DataFrame) -> None:
        """Append rows by column name in one commit, filling missing columns with nulls."""
        _with_all_columns(df, self.read(table).schema).write.insertInto(
            self._name(table)
        )
