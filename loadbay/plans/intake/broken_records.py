"""Repair records split across lines by newlines embedded in a text field."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.text import field_count
from loadbay.operators.ordering import with_record_numbers
from loadbay.operators.packing import pack_consecutive
from loadbay.operators.scratch import materialize, output_folder, run_concurrently
from loadbay.sources.landing import Landing
from loadbay.sources.tables import StagingArea


def short_line_groups(landing: Landing, files: DataFrame) -> DataFrame:
    """Concatenate consecutive short lines in `files` with spaces, up to the table's field count."""
    num_fields = field_count(F.col("line"))
    width = F.col("width")
    short_lines = landing.lines_of(files, "width").filter(num_fields < width)
    # A record is complete once it has all its tab delimiters. Width 1 requires two empty lines.
    weight = F.when(width == 1, 1).otherwise(F.greatest(num_fields - 1, F.lit(0)))
    capacity = F.when(width == 1, 2).otherwise(width - 1)
    weighted = materialize(
        short_lines.withColumns({"weight": weight, "capacity": capacity})
    )
    fragments = F.sort_array(F.collect_list(F.struct("line_pos", "line")))["line"]
    return (
        pack_consecutive(
            materialize(with_record_numbers(weighted, landing.lines_around(weighted)))
        )
        .groupBy("file_id", "width", "group_start")
        .agg(
            F.min("line_pos").alias("line_pos"),
            F.count("*").alias("pieces"),
            F.array_join(fragments, " ").alias("joined_line"),
        )
        .withColumn("repaired", field_count(F.col("joined_line")) == width)
        .drop("group_start")
    )


def rejoin_broken_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reassemble records split by embedded newlines so their files can be loaded.

    Returns each group of consecutive short lines, concatenated with spaces. A group is `repaired`
    if its field count equals the table's width. Affected files are rewritten to `rejoined_lines`
    with the repaired records in place. Incomplete groups are written to `unrepaired_groups`.
    """
    staging = StagingArea(spark, data_dir)
    landing = staging.landing
    base_dir = output_folder(spark, output_dir)
    groups = materialize(
        short_line_groups(
            landing, landing.candidates.join(staging.control, "table_name")
        )
    )
    intact = (
        landing.lines_of(groups.select("file_id", "width").distinct(), "width")
        .filter(field_count(F.col("line")) >= F.col("width"))
        .drop("width")
    )
    repaired = groups.filter("repaired").select(
        "file_id", "line_pos", F.col("joined_line").alias("line")
    )
    run_concurrently(
        spark,
        [
            lambda: intact.unionByName(repaired).write.parquet(
                f"{base_dir}/rejoined_lines"
            ),
            lambda: groups.filter(~F.col("repaired")).write.parquet(
                f"{base_dir}/unrepaired_groups"
            ),
        ],
    )
    return groups.drop("width")
