"""Read-only pre- and post-migration validation reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.audit import row_key
from loadbay.functions.cells import rejection_reason
from loadbay.operators.joins import broadcast_config
from loadbay.settings import DATE_PATTERNS, STAGING_PREFIX, SUCCESSOR_PREFIX
from loadbay.sources.config import catalog_tables
from loadbay.sources.tables import StagingArea


def _old_tables(table_columns: DataFrame) -> DataFrame:
    """Return old_table, new_table, old_columns and new_columns (null if the target is missing)."""
    tables = catalog_tables(table_columns)
    return (
        tables.toDF("old_table", "old_columns")
        .filter(F.col("old_table").startswith(STAGING_PREFIX))
        .withColumn("new_table", F.concat(F.lit(SUCCESSOR_PREFIX), "old_table"))
        .join(tables.toDF("new_table", "new_columns"), "new_table", "left")
    )


def _position(columns: str, column_name: Column) -> Column:
    return F.nullif(
        F.array_position(f"{columns}.column_name", column_name), F.lit(0)
    ).cast("int")


def migration_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equivalent INSERT statement for each migration step, as a dry run."""
    column_list = F.array_join("old_columns.column_name", ",")
    statement = F.format_string(
        "INSERT INTO %s (%s) SELECT %s FROM %s",
        "new_table",
        column_list,
        column_list,
        "old_table",
    )
    # An unpartitioned window is safe here because the catalog doesn't grow with the data.
    step_no = F.row_number().over(Window.orderBy("old_table"))
    return _old_tables(StagingArea(spark, data_dir).read("table_columns")).select(
        "old_table",
        step_no.alias("step_no"),
        column_list.alias("column_list"),
        statement.alias("statement"),
    )


def schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target schemas column by column to detect breaking changes.

    A dropped column or missing target sets `blocks_copy`. Added, moved and retyped columns don't.
    """
    new_names = F.coalesce("new_columns.column_name", F.array())
    column_name = F.col("column_name")
    old_pos = F.col("old_position")
    new_pos = F.col("new_position")

    def get_definition(columns: str, position: Column) -> Column:
        return F.get(columns, position - 1).dropFields("column_no")

    change_type = (
        F.when(F.col("new_columns").isNull(), "no_successor")
        .when(new_pos.isNull(), "dropped")
        .when(old_pos.isNull(), "added")
        .when(
            get_definition("old_columns", old_pos)
            != get_definition("new_columns", new_pos),
            "retyped",
        )
        .when(old_pos != new_pos, "moved")
        .otherwise("same")
    )
    return (
        _old_tables(StagingArea(spark, data_dir).read("table_columns"))
        .withColumn(
            "column_name",
            F.explode(F.array_union("old_columns.column_name", new_names)),
        )
        .withColumn("old_position", _position("old_columns", column_name))
        .withColumn("new_position", _position("new_columns", column_name))
        .withColumns({"change_type": change_type, "blocks_copy": new_pos.isNull()})
        .select(
            "old_table", column_name, old_pos, new_pos, "change_type", "blocks_copy"
        )
    )


def migration_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged values that violate their column definition in the target table.

    Migrations copy values without validation, so a shortened, retyped or newly required column
    could receive invalid data. `reason` uses the same field rejection reasons as a load.
    """
    staging = StagingArea(spark, data_dir)
    target_columns = _old_tables(staging.read("table_columns")).withColumn(
        "new", F.explode("new_columns")
    )
    column_mapping = broadcast_config(
        target_columns.select(
            F.col("old_table").alias("table_name"),
            "new",
            _position("old_columns", F.col("new.column_name")).alias("old_position"),
        )
    )
    value = F.get("cells", F.col("old_position") - 1)
    reason = rejection_reason(F.coalesce(value, F.lit("")), F.col("new"), DATE_PATTERNS)
    return (
        staging.read("staged_rows")
        .join(column_mapping, "table_name")
        .select(
            F.col("table_name").alias("old_table"),
            row_key().alias("row_key"),
            "new.column_name",
            reason.alias("reason"),
            value.alias("bad_value"),
        )
        .filter("reason IS NOT NULL")
    )


def verify_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile non-empty target tables, which a restart would skip, against their sources.

    Rows are matched by key and columns by name. `finding` is missing, extra or different; an exact
    copy produces no rows.
    """
    staging = StagingArea(spark, data_dir)
    staged_rows = staging.read("staged_rows")
    populated_tables = staged_rows.select(
        F.col("table_name").alias("new_table")
    ).distinct()
    shared_columns = F.sort_array(
        F.array_intersect("old_columns.column_name", "new_columns.column_name")
    )
    table_pairs = broadcast_config(
        _old_tables(staging.read("table_columns"))
        .filter(F.col("new_columns").isNotNull())
        .join(populated_tables, "new_table", "left_semi")
        .withColumn("shared", shared_columns)
    )

    def select_shared_values(side: str) -> DataFrame:
        positions = F.transform(
            "shared", lambda name: _position(f"{side}_columns", name)
        )
        tables = table_pairs.select(
            F.col(f"{side}_table").alias("table_name"),
            "old_table",
            positions.alias("positions"),
        )
        values = F.transform("positions", lambda position: F.get("cells", position - 1))
        joined = staged_rows.join(tables, "table_name")
        return joined.select("old_table", "etl_unique_key", values.alias(side))

    old, new = F.col("old"), F.col("new")
    finding = (
        F.when(new.isNull(), "missing")
        .when(old.isNull(), "extra")
        .otherwise("different")
    )
    differing_columns = F.filter(
        "shared",
        lambda _, index: (finding == "different") & ~old[index].eqNullSafe(new[index]),
    )
    return (
        select_shared_values("old")
        .join(select_shared_values("new"), ["etl_unique_key", "old_table"], "full")
        .filter(~old.eqNullSafe(new))
        .join(table_pairs.select("old_table", "shared"), "old_table")
        .select(
            "old_table",
            row_key().alias("row_key"),
            finding.alias("finding"),
            differing_columns.alias("differing_columns"),
        )
    )
