"""Key-based change data capture (CDC) between consecutive full snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.dates import repaired_date
from loadbay.functions.text import fields
from loadbay.operators.layouts import layout_value
from loadbay.sources.landing import Landing, feed_date_window, keyed_lines
from loadbay.sources.tables import StagingArea

SNAPSHOT_TABLES = ("MEMBER", "COVERAGE", "PROVIDER")


def record_pairs(
    landing: Landing, daily_files: DataFrame, feed_column: str
) -> DataFrame:
    """Pair `old_line` and `new_line` by `record_key` for each daily file except a feed's first.

    Each line is emitted twice: as the old version for the next file and the new version for its
    own. One aggregation then pairs each side's last record, for all days at once without a join.
    """
    snapshot = F.struct("file_id", "data_date")
    linked_files = daily_files.withColumns(
        {
            "old_in": F.lead(snapshot).over(feed_date_window()),
            "new_in": F.when(
                F.lag("file_id").over(feed_date_window()).isNotNull(), snapshot
            ),
        }
    )
    record_versions = keyed_lines(
        landing.lines_of(linked_files, feed_column, "old_in", "new_in")
    ).select(
        "record_key",
        F.posexplode(F.array("old_in", "new_in")).alias("side", "day"),
        feed_column,
        F.struct("line_pos", "line").alias("record"),
    )

    def last_line(side: int) -> Column:
        return F.max(F.when(F.col("side") == side, F.col("record")))["line"]

    return (
        record_versions.filter(F.col("day").isNotNull())
        .groupBy("record_key", "day.file_id", "day.data_date", feed_column)
        .agg(last_line(0).alias("old_line"), last_line(1).alias("new_line"))
    )


def keyed_changes(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = SNAPSHOT_TABLES
) -> DataFrame:
    """Derive inserts, updates and deletes by key from consecutive full snapshots.

    The key is a line's first field; for duplicate keys, the last line is kept. Applying a file's
    changes to its feed's previous daily file reproduces the newer file's records.
    """
    area = StagingArea(spark, data_dir)
    daily_files = area.landing.daily(
        area.control.filter(F.col("table_name").isin(*tables))
    )
    old, new = F.col("old_line"), F.col("new_line")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        record_pairs(area.landing, daily_files, "table_name")
        .filter(~old.eqNullSafe(new))
        .withColumn("change_type", change_type)
        .select(
            "file_id", "table_name", "data_date", "record_key", "change_type", old, new
        )
    )


def changed_fields(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = SNAPSHOT_TABLES
) -> DataFrame:
    """Count changes per field to show which fields cause the updates between snapshots.

    `pairs` counts the keys present in two consecutive snapshots, and `changed` those whose field
    differs. `respelled` counts changes that only reformat a date, which cause unnecessary reloads.
    """
    area = StagingArea(spark, data_dir)
    config = area.config
    daily_files = area.landing.daily(
        config.loadable.filter(F.col("table_name").isin(*tables))
    )
    pairs = record_pairs(area.landing, daily_files, "layout_no").dropna(
        subset=["old_line", "new_line"]
    )
    is_update = F.col("old_line") != F.col("new_line")
    indexes = F.sequence(F.lit(0), layout_value(config.layouts, "width") - 1)
    per_field = pairs.select(
        "layout_no",
        F.when(is_update, fields(F.col("old_line"))).alias("old"),
        F.when(is_update, fields(F.col("new_line"))).alias("new"),
    ).withColumn("index", F.explode(indexes))
    index = F.col("index")
    old = F.get("old", index)
    new = F.get("new", index)
    is_date = F.array_contains(layout_value(config.layouts, "date_indexes"), index)
    is_reformatted = F.when(
        (old != new) & is_date, repaired_date(old) == repaired_date(new)
    )
    counts = per_field.groupBy("layout_no", "index").agg(
        F.count("*").alias("pairs"),
        F.count_if(old != new).alias("changed"),
        F.count_if(is_reformatted).alias("respelled"),
    )
    return counts.select(
        layout_value(config.layouts, "table_name").alias("table_name"),
        (index + 1).alias("field_no"),
        layout_value(config.layouts, "field_names")[index].alias("field_name"),
        "pairs",
        "changed",
        "respelled",
    )
