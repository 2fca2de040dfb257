"""Profile the formats of configured date fields and normalize their values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.aggregates import sum_where
from loadbay.functions.dates import date_prefix, is_plain_date, repaired_date
from loadbay.functions.text import field_at
from loadbay.operators.layouts import layout_value
from loadbay.plans.profiling.values import valid_width_lines
from loadbay.settings import CANONICAL_DATE_PATTERN, DATE_PATTERNS
from loadbay.sources.config import LoadConfig
from loadbay.sources.landing import Landing
from loadbay.sources.tables import StagingArea


def date_values(landing: Landing, config: LoadConfig) -> DataFrame:
    """Return file_id, line_pos, table_name, field_name and raw_value per line and date field."""
    index = F.col("index")
    return (
        valid_width_lines(landing, config.loadable, "layout_no")
        .withColumn("index", F.explode(layout_value(config.layouts, "date_indexes")))
        .select(
            "file_id",
            "line_pos",
            layout_value(config.layouts, "table_name").alias("table_name"),
            layout_value(config.layouts, "field_names")[index].alias("field_name"),
            field_at(F.col("line"), index + 1).alias("raw_value"),
        )
    )


def repair_dates(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = DATE_PATTERNS,
    output_pattern: str = CANONICAL_DATE_PATTERN,
) -> DataFrame:
    """Normalize the values of all configured date fields to a single format.

    `patterns` are tried in order with lenient parsing, so `1/2/2014 3:4` becomes
    `01/02/2014 03:04:00`. Unparseable values are left unchanged, with is_readable set to false.
    """
    area = StagingArea(spark, data_dir)
    return (
        date_values(area.landing, area.config)
        .withColumn(
            "repaired", repaired_date(F.col("raw_value"), patterns, output_pattern)
        )
        .withColumn("repaired_value", F.coalesce("repaired", "raw_value"))
        .withColumn("is_readable", F.col("repaired").isNotNull())
        .drop("table_name", "repaired")
    )


def _extract_numbers(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("[0-9]+"), 0).cast("array<int>")


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each date field's values by format, and how often normalization changes their meaning.

    `spelling` is the value's precision, or empty or unreadable. `rolled_over` counts values such as
    02/30, which silently roll over to another day. `with_rest` counts those with an ignored suffix.
    """
    area = StagingArea(spark, data_dir)
    raw = F.col("raw_value")
    repaired = F.col("repaired")
    parsed_prefix = F.col("read")
    # Plain dates of the same length share a format, so group them under one representative value.
    representative = F.when(
        is_plain_date(raw), F.left(F.lit("01/01/2000 00:00:00"), F.length(raw))
    )
    value_counts = (
        date_values(area.landing, area.config)
        .groupBy(
            "table_name", "field_name", representative.otherwise(raw).alias("raw_value")
        )
        .count()
        .withColumn("repaired", repaired_date(raw))
        .withColumn("read", F.when(repaired.isNotNull(), date_prefix(raw)))
    )
    num_components = F.array_size(_extract_numbers(parsed_prefix))
    precision = (
        F.when(
            parsed_prefix.isNotNull(),
            F.get(F.lit(["day", "hour", "minute", "second"]), num_components - 3),
        )
        .when(F.btrim(raw, F.lit(" \t")) == "", "empty")
        .otherwise("unreadable")
    )
    has_rollover = _extract_numbers(parsed_prefix) != F.slice(
        _extract_numbers(repaired), 1, num_components
    )
    return value_counts.groupBy(
        "table_name", "field_name", precision.alias("spelling")
    ).agg(
        F.sum("count").alias("value_count"),
        sum_where(has_rollover, "count").alias("rolled_over"),
        sum_where(parsed_prefix != raw, "count").alias("with_rest"),
    )
