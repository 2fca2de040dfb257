"""Reconcile successor tables skipped by a migration with their old tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.audit import AUDIT_COLUMNS, row_key
from loadbay.operators.frames import exact_column, create_empty_df, union_all
from loadbay.operators.scratch import materialize, run_concurrently
from loadbay.plans.warehouse.migration import (
    STAGING_TABLE_PATTERN,
    seed_migration_warehouse,
    table_pairs,
)
from loadbay.settings import SUCCESSOR_PREFIX
from loadbay.sinks.warehouse import FolderWarehouse
from loadbay.sources.tables import StagingArea

_KEY = "etl_unique_key"


def _repair_table(
    warehouse: FolderWarehouse, old_table: str, new_table: str
) -> DataFrame:
    """Sync `new_table` with `old_table` and return the `action` per etl_unique_key in either."""
    copied_columns = [*warehouse.catalog[old_table], *AUDIT_COLUMNS]
    old, new = F.col("old"), F.col("new")

    def read_as_struct(table: str, alias: str) -> DataFrame:
        return warehouse.read(table).select(_KEY, F.struct("*").alias(alias))

    old_values, new_values = (
        F.struct(*[row[name] for name in copied_columns]) for row in (old, new)
    )
    action = (
        F.when(new.isNull(), "insert")
        .when(old.isNull(), "remove")
        .when(old_values != new_values, "update")
        .otherwise("same")
    )
    joined_df = read_as_struct(old_table, "old").join(
        read_as_struct(new_table, "new"), _KEY, "full"
    )
    diff_df = materialize(joined_df.withColumn("action", action))
    if not diff_df.filter(F.col("action") != "same").isEmpty():
        added_columns = [
            name for name in warehouse.catalog[new_table] if name not in copied_columns
        ]
        repaired_df = diff_df.filter(old.isNotNull()).select(
            "old.*", *[new[name].alias(name) for name in added_columns]
        )
        replaced_df = diff_df.filter(F.col("action").isin("remove", "update"))
        warehouse.replace(
            new_table,
            repaired_df,
            replaced_df.selectExpr("new.*", "action AS repair_action"),
        )
    return diff_df.select(_KEY, "action")


def repair(
    warehouse: FolderWarehouse,
    pattern: str = STAGING_TABLE_PATTERN,
    prefix: str = SUCCESSOR_PREFIX,
) -> dict[str, DataFrame]:
    """Atomically repair each non-empty successor table that has all of its old table's columns.

    Returns the actions keyed by successor table. Tables already in sync are not rewritten.
    """
    catalog = warehouse.catalog

    def repair_if_populated(old: str, new: str) -> dict[str, DataFrame]:
        return (
            {}
            if warehouse.read(new).isEmpty()
            else {new: _repair_table(warehouse, old, new)}
        )

    repair_tasks = [
        partial(repair_if_populated, old, new)
        for old, new in table_pairs(warehouse, pattern, prefix).items()
        if new in catalog and set(catalog[old]) <= set(catalog[new])
    ]
    return {
        table: df
        for result in run_concurrently(warehouse.spark, repair_tasks)
        for table, df in result.items()
    }


def repair_successors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = STAGING_TABLE_PATTERN,
    prefix: str = SUCCESSOR_PREFIX,
) -> DataFrame:
    """Reconcile non-empty successor tables with their old tables.

    Operates on the tables that `migrate_tables` stores in the same folder. Rows are joined by key
    and assigned an `action`: insert, update, remove or same. Successor-only columns keep their
    values. Removed and overwritten rows are archived in `_replaced_rows/<successor>`.
    """
    warehouse, _ = seed_migration_warehouse(
        StagingArea(spark, data_dir), output_dir, pattern, prefix
    )

    def build_report(table: str, actions_df: DataFrame) -> DataFrame:
        cells = F.array(*map(exact_column, warehouse.catalog[table])).alias("cells")
        stored_df = warehouse.read(table).select(
            _KEY, cells, "etl_prcs_cd", "etl_batch_id"
        )
        id_columns = {"table_name": F.lit(table), "row_key": row_key()}
        return (
            actions_df.join(stored_df, _KEY, "left").withColumns(id_columns).drop(_KEY)
        )

    schema = """table_name string, row_key string, action string, cells array<string>,
        etl_prcs_cd string, etl_batch_id string"""
    actions_by_table = repair(warehouse, pattern, prefix)
    return union_all(
        [
            create_empty_df(spark, schema),
            *[build_report(*item) for item in actions_by_table.items()],
        ]
    )
