"""Access to a warehouse folder's staging tables, for jobs that modify rows after loading."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay import filesystem
from loadbay.functions.audit import AUDIT_FIELDS
from loadbay.operators.frames import create_local_df, create_empty_df
from loadbay.operators.joins import collect_config
from loadbay.operators.scratch import run_concurrently, scratch_scope
from loadbay.sinks.staging import LINEAGE_FIELDS
from loadbay.sinks.stored import (
    StoredTable,
    current_folders,
    folder_safe,
    decode_folder_name,
    replace_parts,
)
from loadbay.sinks.warehouse import split_by_table

Parts = Mapping[str, DataFrame]

_IMPORTED_PART = "imported"
_AUDIT_SCHEMA = StructType([*AUDIT_FIELDS, *LINEAGE_FIELDS])


@dataclass(frozen=True)
class StagedTables:
    """Tables stored at `<folder>/<name>`, each with audit columns and arbitrary data columns.

    A single scan of the audit columns identifies the parts a job affects, and only those parts are
    read in full.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def of_warehouse(cls, spark: SparkSession, warehouse: str) -> "StagedTables":
        """Return the staging tables that loads write to in `warehouse`."""
        return cls(spark, f"{warehouse}/staging")

    @classmethod
    def starting_from(cls, staged_df: DataFrame, warehouse: str) -> "StagedTables":
        """Return the staging tables, seeding any missing ones from `staged_df` by table_name."""
        spark = staged_df.sparkSession
        tables = cls.of_warehouse(spark, warehouse)
        table_names = collect_config(staged_df.select("table_name").distinct())[
            "table_name"
        ]
        missing_tables = [
            name for name in table_names.to_pylist() if not tables.parts(name)
        ]

        def seed_table(name: str, df: DataFrame) -> None:
            schema = df.drop("table_name").schema
            StoredTable(spark, tables.path(name), schema).write(df, _IMPORTED_PART)

        with scratch_scope(spark):
            dfs_by_table = split_by_table(staged_df, missing_tables)
            run_concurrently(
                spark, [partial(seed_table, *item) for item in dfs_by_table.items()]
            )
        return tables

    def path(self, table: str) -> str:
        """Return a table's storage path."""
        return f"{self.folder}/{folder_safe(table)}"

    def names(self) -> list[str]:
        """List all table names."""
        folders = filesystem.glob_paths(self.spark.sparkContext, self.folder, "[^_.]*")
        return [decode_folder_name(folder.rpartition("/")[2]) for folder in folders]

    def parts(self, table: str) -> dict[str, str]:
        """Map each part of a table to its current version folder."""
        return current_folders(self.spark, self.path(table))

    def audit_rows(self) -> DataFrame:
        """Return table_name, part and the audit and lineage columns for all current rows."""
        part_folders = [
            (table, *item)
            for table in self.names()
            for item in self.parts(table).items()
        ]
        part_ddl = "table_name string, part string"
        if not part_folders:
            return create_empty_df(
                self.spark, StructType([*_AUDIT_SCHEMA, *StructType.fromDDL(part_ddl)])
            )
        path_lookup = [
            (table, part, f"{folder_safe(table)}/{folder_safe(part)}")
            for table, part, _ in part_folders
        ]
        part_path = F.url_decode(
            F.array_join(F.slice(F.split("_metadata.file_path", "/"), -4, 2), "/")
        )
        return (
            self.spark.read.schema(_AUDIT_SCHEMA)
            .parquet(*[filesystem.literal_glob(folder) for *_, folder in part_folders])
            .withColumn("place", part_path)
            .join(
                F.broadcast(
                    create_local_df(
                        self.spark, path_lookup, f"{part_ddl}, place string"
                    )
                ),
                "place",
            )
            .drop("place")
        )

    def for_touched(
        self, audit_df: DataFrame, callback: Callable[[str, Parts], None]
    ) -> None:
        """Call `callback` once per table, with all rows of the parts referenced in `audit_df`."""
        affected_parts = defaultdict(list)
        for table, part in audit_df.select("table_name", "part").distinct().collect():
            affected_parts[table].append(part)

        def process_table(table: str, parts: list[str]) -> None:
            folders = current_folders(self.spark, self.path(table), parts)
            read_parquet = self.spark.read.parquet
            callback(
                table,
                {
                    part: read_parquet(filesystem.literal_glob(folders[part]))
                    for part in parts
                },
            )

        run_concurrently(
            self.spark,
            [partial(process_table, *item) for item in affected_parts.items()],
        )

    def replace(self, table: str, parts: Parts) -> None:
        """Atomically overwrite the given parts of a table."""
        replace_parts(self.spark, self.path(table), parts)

    def superseded_folders(self) -> list[str]:
        """List the folders of superseded versions and uncommitted writes."""
        active_folders = {
            folder for table in self.names() for folder in self.parts(table).values()
        }
        all_folders = filesystem.glob_paths(
            self.spark.sparkContext, self.folder, "*/*/v*"
        )
        return sorted(set(all_folders) - active_folders)

    def report(self, part_counts_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Sum a job's counts per table, adding rows_after and `extra_aggs` over its current rows."""
        count_columns = part_counts_df.drop("table_name", "part").columns
        totals_df = part_counts_df.groupBy("table_name").agg(
            *[F.sum(name).alias(name) for name in count_columns]
        )
        current_stats_df = (
            self.audit_rows()
            .groupBy("table_name")
            .agg(F.count("*").alias("rows_after"), *extra_aggs)
        )
        return (
            create_local_df(self.spark, zip(self.names()), "table_name string")
            .join(totals_df, "table_name", "left")
            .join(current_stats_df, "table_name", "left")
            .fillna(0, [*count_columns, "rows_after"])
        )
