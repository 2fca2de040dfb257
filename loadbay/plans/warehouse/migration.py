"""Migrate a set of tables to target tables with added or reordered columns."""

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.audit import row_key
from loadbay.operators.frames import (
    exact_column,
    create_local_df,
    create_empty_df,
    union_all,
)
from loadbay.operators.scratch import output_folder, run_concurrently
from loadbay.settings import STAGING_PREFIX, SUCCESSOR_PREFIX
from loadbay.sinks.warehouse import CatalogWarehouse, FolderWarehouse, Warehouse
from loadbay.sources.tables import StagingArea

STAGING_TABLE_PATTERN = STAGING_PREFIX.replace("_", r"\_") + "%"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MigrationStep:
    """Migration outcome for one table: migrated, skipped, failed or not_reached."""

    old_table: str
    new_table: str
    outcome: str


def table_pairs(warehouse: Warehouse, pattern: str, prefix: str) -> dict[str, str]:
    """Map each table name matching the LIKE `pattern` to its target table name, in name order."""
    table_names = create_local_df(
        warehouse.spark, [(name,) for name in warehouse.columns()], "name string"
    )
    source_tables = sorted(
        row.name for row in table_names.filter(F.col("name").like(pattern)).collect()
    )
    return {name: prefix + name for name in source_tables}


def _non_empty_tables(warehouse: Warehouse, tables: list[str]) -> set[str]:
    empty_flags = run_concurrently(
        warehouse.spark, [warehouse.read(table).isEmpty for table in tables]
    )
    return {
        table
        for table, is_empty in zip(tables, empty_flags, strict=True)
        if not is_empty
    }


def migrate(
    warehouse: Warehouse,
    pattern: str = STAGING_TABLE_PATTERN,
    prefix: str = SUCCESSOR_PREFIX,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Copy each table matching the LIKE `pattern` to `<prefix><name>` and report its outcome.

    Non-empty targets are skipped. A copy that can't start or is interrupted fails, leaves no rows
    and ends the run. Each copy commits independently, so the next run resumes from the failure.
    `transform` is applied to the rows of each copy, for example to populate a new column.
    """
    catalog = warehouse.columns()
    pairs = table_pairs(warehouse, pattern, prefix)
    populated_tables = _non_empty_tables(
        warehouse, [*pairs, *(catalog.keys() & pairs.values())]
    )

    def copy_table(source: str, target: str) -> str:
        if target not in catalog:
            _log.warning(
                "%s can't be migrated: %s isn't in the catalog", source, target
            )
            return "failed"
        if target in populated_tables:
            return "skipped"
        if missing_columns := [
            name for name in catalog[source] if name not in catalog[target]
        ]:
            _log.warning(
                "%s can't be migrated: %s lacks %s",
                source,
                target,
                ", ".join(missing_columns),
            )
            return "failed"
        try:
            if source in populated_tables:
                warehouse.insert(target, transform(warehouse.read(source)))
                populated_tables.add(target)
        except (Py4JJavaError, PySparkException) as error:
            _log.warning(
                "the copy of %s broke off: %s",
                source,
                str(error).partition("\n\tat ")[0],
            )
            return "failed"
        return "migrated"

    steps = []
    for source, target in pairs.items():
        is_aborted = steps and steps[-1].outcome in ("failed", "not_reached")
        steps.append(
            MigrationStep(
                source,
                target,
                "not_reached" if is_aborted else copy_table(source, target),
            )
        )
    return _build_report(warehouse, steps)


def _build_report(warehouse: Warehouse, steps: list[MigrationStep]) -> DataFrame:
    spark = warehouse.spark
    catalog = warehouse.columns()
    target_tables = [step.new_table for step in steps if step.new_table in catalog]
    target_dfs = [
        warehouse.read(table).select(F.lit(table).alias("new_table"))
        for table in target_tables
    ]
    counts = (
        union_all([create_empty_df(spark, "new_table string"), *target_dfs])
        .groupBy("new_table")
        .count()
    )
    row_count = F.coalesce("count", F.lit(0))
    return (
        create_local_df(
            spark,
            map(astuple, steps),
            "old_table string, new_table string, outcome string",
        )
        .join(counts, "new_table", "left")
        .select(
            "old_table",
            "new_table",
            "outcome",
            F.when(F.col("outcome") == "migrated", row_count)
            .otherwise(0)
            .alias("rows_inserted"),
            F.when(F.col("new_table").isin(target_tables), row_count).alias(
                "rows_after"
            ),
        )
    )


def migrate_database(
    spark: SparkSession, database: str, pattern: str, prefix: str
) -> DataFrame:
    """Migrate the tables of a Spark catalog database and report each table's outcome.

    Each table matching the LIKE `pattern` is copied to `<prefix><name>`, unless the target already
    contains rows. Names in this catalog are case-insensitive.
    """
    return migrate(CatalogWarehouse(spark, database), pattern.lower(), prefix.lower())


def seed_migration_warehouse(
    staging: StagingArea, output_dir: str | None, pattern: str, prefix: str
) -> tuple[FolderWarehouse, list[str]]:
    """Write each source and target table separately; return the warehouse and the target names."""
    folder = output_folder(staging.spark, output_dir)
    warehouse = FolderWarehouse.of(staging.read("table_columns"), folder)
    pairs = table_pairs(warehouse, pattern, prefix)
    target_tables = [table for table in pairs.values() if table in warehouse.catalog]
    warehouse.fill(staging.read("staged_rows"), [*pairs, *target_tables])
    return warehouse, target_tables


def migrate_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = STAGING_TABLE_PATTERN,
    prefix: str = SUCCESSOR_PREFIX,
) -> DataFrame:
    """Copy each staging table matching the LIKE `pattern` to its target, mapping columns by name.

    Tables are copied in name order, each atomically. `outcome` is migrated, skipped if the target
    is non-empty, or failed if the target is missing or lacks a column. After a failure, the
    remaining tables are reported as not_reached.
    """
    warehouse, _ = seed_migration_warehouse(
        StagingArea(spark, data_dir), output_dir, pattern, prefix
    )
    return migrate(warehouse, pattern, prefix)


def stop_during_copy(copy_no: int) -> Callable[[DataFrame], DataFrame]:
    """Return a `transform` that injects a failure at the last row of copy `copy_no` (1-based)."""
    copy_counter = count(1)
    injected_error = F.raise_error(F.lit("stopped by the recovery drill"))

    def inject_failure(df: DataFrame) -> DataFrame:
        if next(copy_counter) != copy_no:
            return df
        key = F.col("etl_unique_key")
        (max_key,) = df.agg(F.max(key)).first()
        key_or_error = F.when(key < F.lit(max_key), key).otherwise(injected_error)
        return df.sortWithinPartitions(key).withColumn("etl_unique_key", key_or_error)

    return inject_failure


def migrate_tables_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a failure in the second copy, rerun the migration and return the target rows.

    The failed copy commits no rows, so the restart retries it without recopying completed tables.
    The result matches that of an uninterrupted run.
    """
    staging = StagingArea(spark, data_dir)
    warehouse, target_tables = seed_migration_warehouse(
        staging, output_dir, STAGING_TABLE_PATTERN, SUCCESSOR_PREFIX
    )
    migrate(warehouse, transform=stop_during_copy(2))
    migrate(warehouse)

    def read_as_cells(table: str) -> DataFrame:
        return warehouse.read(table).select(
            F.lit(table).alias("table_name"),
            row_key().alias("row_key"),
            F.array(*map(exact_column, warehouse.catalog[table])).alias("cells"),
            "etl_batch_id",
            "fork_data_date",
        )

    schema = """table_name string, row_key string, cells array<string>, etl_batch_id string,
        fork_data_date timestamp_ntz"""
    return union_all(
        [create_empty_df(spark, schema), *map(read_as_cells, target_tables)]
    )
