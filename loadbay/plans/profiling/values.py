"""Exact field-level profiling of delivered files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.aggregates import sum_where
from loadbay.functions.cells import matches_type
from loadbay.functions.text import field_count, fields
from loadbay.operators.layouts import layout_value
from loadbay.settings import DATE_PATTERNS
from loadbay.sources.landing import Landing, bare_lines, has_valid_name
from loadbay.sources.tables import StagingArea


def valid_width_lines(landing: Landing, control: DataFrame, *columns: str) -> DataFrame:
    """Return the extract lines with the expected field count, for the tables in `control`."""
    lines = landing.lines_of(
        landing.candidates.join(control, "table_name"), *columns, "width"
    )
    return lines.filter(field_count(F.col("line")) == F.col("width"))


def field_values(lines: DataFrame, *columns: str) -> DataFrame:
    """Explode lines into one row per field, with `columns`, a 1-based `field_no` and `value`."""
    exploded = lines.select(
        *columns, F.posexplode(fields(F.col("line"))).alias("index", "value")
    )
    return exploded.select(*columns, (F.col("index") + 1).alias("field_no"), "value")


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of the loadable tables: empty and distinct counts, lengths, top value.

    Counts are exact and cover lines with the expected field count. Rows are pre-aggregated by
    value, so a heavily skewed value is shuffled as a single row per task.
    """
    area = StagingArea(spark, data_dir)
    config = area.config
    non_empty_value = F.nullif("value", F.lit(""))
    most_frequent = F.min(
        F.when(
            non_empty_value.isNotNull(),
            F.struct((-F.col("count")).alias("order"), "value"),
        )
    )
    profile = (
        field_values(
            valid_width_lines(area.landing, config.loadable, "layout_no"), "layout_no"
        )
        .groupBy("layout_no", "field_no", "value")
        .count()
        .groupBy("layout_no", "field_no")
        .agg(
            F.sum("count").alias("value_count"),
            sum_where(non_empty_value.isNull(), "count").alias("empty_count"),
            F.count(non_empty_value).alias("distinct_count"),
            F.min(F.length(non_empty_value)).alias("min_length"),
            F.max(F.length(non_empty_value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["order"]).alias("top_count"),
        )
    )
    return profile.select(
        layout_value(config.layouts, "table_name").alias("table_name"),
        "field_no",
        layout_value(config.layouts, "field_names")[F.col("field_no") - 1].alias(
            "field_name"
        ),
        *profile.columns[2:],
    )


def infer_field_types(
    spark: SparkSession, data_dir: str, min_percent: int = 95
) -> DataFrame:
    """Infer each table's staging schema from its data, to onboard a table or validate a mapping.

    Only lines with the table's most common field count are used. A field gets the narrowest type
    matching at least `min_percent` of its non-empty values, and `misfits` counts the rest. All
    field counts are profiled in one pass, and the most common is selected from the aggregates.
    """
    landing = StagingArea(spark, data_dir).landing
    lines = bare_lines(
        landing.lines_of(landing.candidates.filter(has_valid_name()), "table_name")
    )
    value = F.col("value")
    non_empty_count = F.col("filled")
    type_checks = {
        name: matches_type(value, name, DATE_PATTERNS)
        for name in ("INTEGER", "DECIMAL", "DATE")
    }
    totals = (
        field_values(
            lines.withColumn("fields", field_count(F.col("line"))),
            "table_name",
            "fields",
        )
        .groupBy("table_name", "fields", "field_no")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(value != "").alias("filled"),
            F.max(F.length(value)).alias("max_length"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in type_checks.items()
            ],
        )
    )
    most_common_width = F.min_by("fields", F.struct(-F.col("lines"), "fields"))
    meets_threshold = {
        name: (non_empty_count > 0)
        & (100 * F.col(name) >= min_percent * non_empty_count)
        for name in type_checks
    }
    data_type = F.coalesce(
        *[F.when(meets_threshold[name], name) for name in type_checks], F.lit("TEXT")
    )
    match_count = F.coalesce(
        *[F.when(meets_threshold[name], F.col(name)) for name in type_checks],
        non_empty_count,
    )
    return (
        totals.withColumn(
            "usual", most_common_width.over(Window.partitionBy("table_name"))
        )
        .filter(F.col("fields") == F.col("usual"))
        .select(
            "table_name",
            "field_no",
            data_type.alias("data_type"),
            (non_empty_count - match_count).alias("misfits"),
            "max_length",
            (non_empty_count < F.col("lines")).alias("is_nullable"),
        )
    )
