"""Maintain the current member table and the SCD Type 2 member history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.arrays import resize_array
from loadbay.functions.binding import evaluate_once
from loadbay.operators.frames import create_empty_df
from loadbay.operators.joins import lookup_join
from loadbay.operators.layouts import validate_lines, insertable_lines, with_text_cells
from loadbay.operators.scratch import materialize, output_folder
from loadbay.settings import STAGING_PREFIX
from loadbay.sinks.stored import StoredTable
from loadbay.sources.config import LoadConfig
from loadbay.sources.landing import SOURCE_ORDER, Landing, keyed_lines
from loadbay.sources.tables import StagingArea

MEMBER_TABLE = "MEMBER"

_MEMBERS_SCHEMA = "member_id string, action string, cells array<string>, data_date date"
_HISTORY_SCHEMA = """site_id bigint, member_id string, version_no int, line string, valid_from date,
    valid_to date, is_current boolean"""
_MERGED_FILES_SCHEMA = """site_id bigint, data_date date, extract_time timestamp_ntz, file_path string,
    file_id bigint"""


def _latest_per_member(df: DataFrame, *order_by: str) -> DataFrame:
    member_id = F.get("cells", 0).alias("member_id")
    latest_row = F.max_by(F.struct("cells", "data_date"), F.struct(*order_by)).alias(
        "row"
    )
    rows_with_id = df.filter(member_id.isNotNull())
    return rows_with_id.groupBy(member_id).agg(latest_row).select("member_id", "row.*")


def staged_members(staged_rows: DataFrame, table_columns: DataFrame) -> DataFrame:
    """Return each member's latest staged row as member_id, cells and data_date."""
    is_member_table = F.col("table_name") == STAGING_PREFIX + MEMBER_TABLE
    cells = resize_array(F.col("cells"), table_columns.filter(is_member_table).count())
    member_rows = staged_rows.filter(is_member_table).withColumns(
        {"cells": cells, "data_date": F.col("fork_data_date").cast("date")}
    )
    return _latest_per_member(
        member_rows, "fork_data_date", "fork_extract_dttm", "etl_unique_key"
    )


def delivered_members(landing: Landing, config: LoadConfig) -> DataFrame:
    """Return each member's latest insertable daily file line as member_id, cells and data_date."""
    config = config.only(MEMBER_TABLE)
    if not config.layouts:
        return create_empty_df(landing.lines.sparkSession, _MEMBERS_SCHEMA).drop(
            "action"
        )
    lines = landing.lines_of(landing.daily(config.loadable), "layout_no", *SOURCE_ORDER)
    parsed_rows = with_text_cells(
        insertable_lines(validate_lines(lines, config.layouts)), config.layouts[0]
    )
    member_rows = parsed_rows.withColumn("cells", evaluate_once(F.col("cells")))
    return _latest_per_member(member_rows, *SOURCE_ORDER, "line_pos", "file_id")


def upsert_members(table: StoredTable, updates: DataFrame) -> None:
    """Upsert `updates` in a single commit, keeping existing rows that have a later data date."""

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select("member_id", F.struct("cells", "data_date").alias(alias))

    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "insert")
        .when(new.isNull() | (old["data_date"] > new["data_date"]), "keep")
        .when(old["cells"] == new["cells"], "same")
        .otherwise("update")
    )
    joined = pack_as_struct(table.read(), "old").join(
        pack_as_struct(updates, "new"), "member_id", "full"
    )
    merged_row = F.when(action == "keep", old).otherwise(new).alias("row")
    table.write(
        joined.select("member_id", action.alias("action"), merged_row).select(
            "*", "row.*"
        )
    )


def merge_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily member files into the `members` table, keeping one current row per member.

    The table is seeded from the staged member rows. `action` records each row's merge result:
    insert, update, same, or keep if nothing newer was delivered. Members are never deleted.
    """
    staging = StagingArea(spark, data_dir)
    table = StoredTable(
        spark, f"{output_folder(spark, output_dir)}/members", _MEMBERS_SCHEMA
    )
    if not table.parts():
        initial_members = staged_members(
            staging.read("staged_rows"), staging.read("table_columns")
        )
        table.write(initial_members.withColumn("action", F.lit("keep")))
    upsert_members(table, delivered_members(staging.landing, staging.config))
    return table.read()


def _merge_periods(periods: DataFrame) -> DataFrame:
    """Merge each member's contiguous periods with identical lines and assign version numbers.

    A member has at most one period per day, which bounds the window partition size.
    """
    member_key = ["site_id", "member_id"]
    member_window = Window.partitionBy(*member_key).orderBy("valid_from")
    is_continuation = (F.lag("line").over(member_window) == F.col("line")) & (
        F.lag("valid_to").over(member_window) == F.col("valid_from")
    )
    return (
        periods.withColumn("is_new", ~is_continuation.eqNullSafe(True))
        .withColumn("version_no", F.count_if("is_new").over(member_window))
        .groupBy(*member_key, "version_no", "line")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def _split_periods_at_new_days(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Split existing validity periods so that none covers the date of a new snapshot.

    From the site's first new snapshot onward, a period keeps one segment per unchanged snapshot.
    """
    existing_period = F.when(
        ~F.col("is_new"), F.struct(F.col("data_date").alias("valid_from"), "valid_to")
    )
    site_dates = snapshots.groupBy("site_id").agg(
        F.min(F.when(F.col("is_new"), F.col("data_date"))).alias("first_new_day"),
        F.collect_list(existing_period).alias("old_days"),
    )
    start, end, first_new_day = map(F.col, ("valid_from", "valid_to", "first_new_day"))

    def is_covered(period: Column) -> Column:
        is_before_end = end.isNull() | (period["valid_from"] < end)
        return (
            (period["valid_from"] >= start)
            & (period["valid_from"] > first_new_day)
            & is_before_end
        )

    first_segment = F.struct(start, F.least(end, first_new_day).alias("valid_to"))
    later_segments = F.coalesce(F.filter("old_days", is_covered), F.array())
    segments = F.when(start >= first_new_day, later_segments).otherwise(
        F.array_prepend(later_segments, first_segment)
    )
    joined = lookup_join(
        history, site_dates, ["site_id"], "left", spread_by=["member_id"]
    )
    return joined.select("member_id", "site_id", "line", F.inline(segments))


def extend_history(
    history_table: StoredTable,
    merged_files: StoredTable,
    landing: Landing,
    daily_files: DataFrame,
) -> None:
    """Merge daily member files into a history table. `merged_files` tracks each day's source file.

    A file is applied if its data date is new, however late it arrives, or if it was extracted after
    the file already merged for that date. Files for other dates don't need to be reprocessed.
    """
    precedence = F.struct(
        "extract_time", "file_path", (~F.col("is_new")).alias("is_merged"), "file_id"
    )
    incoming_files = daily_files.select(*merged_files.read().columns).withColumn(
        "is_new", F.lit(True)
    )
    site_window = Window.partitionBy("site_id").orderBy("data_date")
    snapshots = materialize(
        incoming_files.unionByName(
            merged_files.read().withColumn("is_new", F.lit(False))
        )
        .groupBy("site_id", "data_date")
        .agg(F.max(precedence).alias("file"))
        .select(
            "site_id", "data_date", "file.*", (~F.col("file.is_merged")).alias("is_new")
        )
        .withColumn("valid_to", F.lead("data_date").over(site_window))
    )
    periods = (
        keyed_lines(
            landing.lines_of(
                snapshots.filter("is_new"), "site_id", "data_date", "valid_to"
            )
        )
        .groupBy(
            F.col("record_key").alias("member_id"), "site_id", "data_date", "valid_to"
        )
        .agg(F.max_by("line", "line_pos").alias("line"))
        .withColumnRenamed("data_date", "valid_from")
    )
    if history_table.parts():
        periods = periods.unionByName(
            _split_periods_at_new_days(history_table.read(), snapshots)
        )
    history_table.write(_merge_periods(periods))
    merged_files.write(snapshots)


def member_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    merge_from: date = date(2024, 3, 1),
) -> DataFrame:
    """Build `member_history`, an SCD Type 2 table of member versions and their validity dates.

    A version is valid until a daily file changes or omits the member; valid_to is exclusive. The
    initial load covers dates before `merge_from`, and the rest are merged incrementally. A late or
    corrected file rebuilds its site's versions from its data date onward.
    """
    staging = StagingArea(spark, data_dir)
    folder = output_folder(spark, output_dir)
    history_table = StoredTable(spark, f"{folder}/member_history", _HISTORY_SCHEMA)
    merged_files = StoredTable(spark, f"{folder}/member_files", _MERGED_FILES_SCHEMA)
    daily_files = staging.landing.daily(
        staging.control.filter(F.col("table_name") == MEMBER_TABLE)
    )
    extend_history(
        history_table,
        merged_files,
        staging.landing,
        daily_files.filter(F.col("data_date") < merge_from),
    )
    extend_history(history_table, merged_files, staging.landing, daily_files)
    return history_table.read()
