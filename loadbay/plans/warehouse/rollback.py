"""Roll back failed loads from staging so that their files can be reloaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.joins import collect_config, lookup_join
from loadbay.operators.scratch import materialize, materialize_with_size, output_folder
from loadbay.plans.loading.batch import BatchLoad
from loadbay.plans.loading.reload import is_reload
from loadbay.settings import PROCESSED_ROW_CODE, STAGING_PREFIX
from loadbay.sinks.database import Connection
from loadbay.sinks.staged import Parts, StagedTables
from loadbay.sinks.stored import StoredTable, replace_parts
from loadbay.sources.config import LoadConfig
from loadbay.sources.runs import with_file_times, with_totals
from loadbay.sources.tables import StagingArea

# Join keys that identify a staging row's source file and load: its audit columns or, for loads run
# by this library, its run's part and its file ID.
LOAD_KEY = ("table_name", "etl_batch_id", "fork_data_date", "fork_extract_dttm")
_RUN_KEY = ("part", "etl_file_id")


def _is_processed() -> Column:
    return F.col("etl_prcs_cd").eqNullSafe(PROCESSED_ROW_CODE)


def failed_loads(runs_df: DataFrame) -> DataFrame:
    """Return the files from failed runs, with the audit values that identify their staging rows."""
    failed_df = with_file_times(with_totals(runs_df).filter(~F.col("is_clean")))
    return failed_df.select(
        "site_id",
        "file_name",
        F.concat(F.lit(STAGING_PREFIX), "table_name").alias("table_name"),
        F.col("batch_id").alias("etl_batch_id"),
        F.col("data_date").cast("timestamp_ntz").alias("fork_data_date"),
        F.col("extract_time").alias("fork_extract_dttm"),
    ).distinct()


def roll_back(
    tables: StagedTables,
    audit_tables: StagedTables,
    failed_df: DataFrame,
    join_keys: Sequence[str],
) -> DataFrame:
    """Delete unprocessed rows that match `failed_df` on `join_keys` and return counts per table.

    Only parts with deleted rows are rewritten, in one commit per table. Deleted rows are first
    archived in `audit_tables`, keyed by their source version so that a retry can't duplicate them.
    """
    load_keys_df = materialize_with_size(
        failed_df.select(*join_keys).distinct()
    ).select(F.struct(*join_keys).alias("_load"), F.lit(True).alias("_is_affected"))
    is_affected = F.isnotnull("_is_affected")
    should_delete = is_affected & ~_is_processed()

    def flag_affected_rows(df: DataFrame, **literals: str) -> DataFrame:
        load_key = F.struct(
            *[
                F.lit(literals[name]).alias(name) if name in literals else name
                for name in join_keys
            ]
        )
        keyed_df = df.withColumn("_load", load_key)
        return lookup_join(
            keyed_df, load_keys_df, ["_load"], "left", spread_by=["etl_unique_key"]
        ).drop("_load")

    def delete_rows(table: str, parts: Parts) -> None:
        version_folders = tables.parts(table)
        deleted_by_part = {}
        retained_by_part = {}
        for part, df in parts.items():
            df = flag_affected_rows(df, table_name=table, part=part)
            version = version_folders[part].split("/")[-1]
            deleted_by_part[f"{part}-{version}"] = df.filter(should_delete).drop(
                "_is_affected"
            )
            retained_by_part[part] = df.filter(~should_delete).drop("_is_affected")
        audit_tables.replace(table, deleted_by_part)
        tables.replace(table, retained_by_part)

    part_counts_df = materialize(
        flag_affected_rows(tables.audit_rows())
        .groupBy("table_name", "part")
        .agg(
            F.count("*").alias("rows_before"),
            F.count_if(should_delete).alias("rows_deleted"),
            F.count_if(is_affected & ~should_delete).alias("rows_held"),
        )
    )
    tables.for_touched(part_counts_df.filter("rows_deleted > 0"), delete_rows)
    return tables.report(part_counts_df)


def _forget(
    table: StoredTable, files_df: DataFrame, join_key: str, spread_by: str
) -> None:
    """Delete each file's rows from the part of `table` written by that file's run."""

    def get_remaining_rows(part: str) -> DataFrame:
        keys_df = files_df.filter(F.col("part") == part).select(join_key)
        return lookup_join(
            table.read([part]), keys_df, [join_key], "left_anti", spread_by=[spread_by]
        )

    if parts := [row.part for row in files_df.select("part").distinct().collect()]:
        replace_parts(
            table.spark, table.path, {part: get_remaining_rows(part) for part in parts}
        )


def rollback_warehouse(
    spark: SparkSession, warehouse: str, connection: Connection | None = None
) -> DataFrame:
    """Roll back the files that `load_folder` or `watch_folder` loaded with a `problem` outcome.

    Moves their rows from the staging tables to `deleted_rows` and removes their quarantined lines
    and registered digests, so the next load picks them up again. The files are listed in
    `files_to_reload`. A file with any processed row is skipped, because reloading it would
    duplicate that row. Returns row counts per table.

    Pass the `connection` used by the loads, if any. Rows are deleted from that database first, so
    an interrupted rollback can be rerun. Files with a row processed there are skipped too.
    """
    load = BatchLoad(spark, warehouse, LoadConfig.empty(spark), connection)
    tables = StagedTables.of_warehouse(spark, warehouse)
    staged_df = tables.audit_rows().withColumnRenamed("etl_file_id", "file_id")
    failed_df = (
        load.manifest.read()
        .filter(F.col("outcome") == "problem")
        .select("batch_id", "run_no", "file_id")
        .join(load.admissions.read(), ["batch_id", "run_no", "file_id"])
        .withColumn("part", F.concat_ws("-", "batch_id", "run_no"))
        .join(load.registry.entries(), ["content_md5", "part"], "left_semi")
        .join(
            staged_df.filter(_is_processed()).select("file_id").distinct(),
            "file_id",
            "left_anti",
        )
        .select("file_id", "file_path", "table_name", "content_md5", "part", "batch_id")
    )
    if load.database:
        failed_df = materialize(failed_df)
        affected_df = (
            staged_df.select("table_name", "file_id")
            .distinct()
            .join(failed_df, "file_id", "semi")
        )
        table_names = collect_config(affected_df.select("table_name").distinct())[
            "table_name"
        ].to_pylist()
        failed_df = failed_df.join(
            load.database.withdraw(table_names, failed_df), "file_id", "left_anti"
        )
    reload_table = StoredTable(spark, f"{warehouse}/files_to_reload", failed_df.schema)
    reload_table.write(failed_df)
    files_df = reload_table.read()

    reloaded_df = (
        staged_df.filter(is_reload(F.col("part"))).select("part", "file_id").distinct()
    )
    run_keys_df = files_df.select("part", "file_id").unionByName(
        reloaded_df.join(files_df, "file_id", "left_semi")
    )
    audit_tables = StagedTables(spark, f"{warehouse}/deleted_rows")
    counts_df = roll_back(tables, audit_tables, run_keys_df.toDF(*_RUN_KEY), _RUN_KEY)
    _forget(load.staging.quarantine, files_df, "file_id", "line_pos")
    _forget(load.registry.table, files_df, "content_md5", "content_md5")
    return counts_df


def rollback_failed_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the staging rows of failed `load_runs` so that their files can be reloaded.

    The `staging/<name>` tables are seeded from `staged_rows`. Rows that are already processed are
    retained. Returns row counts per table, and also writes the `deleted_rows/<name>` audit tables
    and the `files_to_reload` table.
    """
    staging_area = StagingArea(spark, data_dir)
    folder = output_folder(spark, output_dir)
    tables = StagedTables.starting_from(staging_area.read("staged_rows"), folder)
    failed_df = failed_loads(staging_area.read("load_runs"))
    reload_table = StoredTable(spark, f"{folder}/files_to_reload", failed_df.schema)
    reload_table.write(failed_df)
    audit_tables = StagedTables(spark, f"{folder}/deleted_rows")
    return roll_back(tables, audit_tables, reload_table.read(), LOAD_KEY)
