"""Approximate profiling with mergeable sketches. Sketches are shuffled instead of raw values."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.text import first_field
from loadbay.operators.scratch import output_folder, write_and_read
from loadbay.plans.profiling.values import field_values, valid_width_lines
from loadbay.sources.tables import StagingArea

# 2**14 HyperLogLog buckets: 16 KB and a standard error of 0.8 percent.
HLL_BITS = 14
# A frequent-items sketch of this size has an error below 0.1 percent of the total count.
TRACKED_VALUES = 3000


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's cardinality, to identify keys and categorical fields cheaply.

    `value_count` is the exact number of non-empty values. The estimate's error is about 1 percent.
    """
    area = StagingArea(spark, data_dir)
    non_empty_value = F.nullif("value", F.lit(""))
    return (
        field_values(
            valid_width_lines(area.landing, area.control, "table_name"), "table_name"
        )
        .groupBy("table_name", "field_no")
        .agg(
            F.count(non_empty_value).alias("value_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(non_empty_value, HLL_BITS)).alias(
                "approx_distinct"
            ),
        )
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.045
) -> DataFrame:
    """Find each field's most frequent values (heavy hitters), such as placeholder ids.

    A value is reported if its estimated count is at least `min_share` of the field's non-empty
    count. The error is at most about 0.1 percent of that non-empty count.
    """
    area = StagingArea(spark, data_dir)
    # At most 1 / min_share values can reach the threshold.
    top_k = F.call_function(
        "approx_top_k",
        F.col("value"),
        F.lit(ceil(1 / min_share) + 1),
        F.lit(TRACKED_VALUES),
    )
    return (
        field_values(
            valid_width_lines(area.landing, area.control, "table_name"), "table_name"
        )
        .filter(F.col("value") != "")
        .groupBy("table_name", "field_no")
        .agg(F.count("*").alias("value_count"), top_k.alias("leaders"))
        .select("*", F.inline("leaders").alias("field_value", "approx_count"))
        .filter(F.col("approx_count") >= min_share * F.col("value_count"))
        .select("table_name", "field_no", "field_value", "value_count", "approx_count")
    )


def approx_line_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each table's line size, for sizing buffers.

    Sizes are UTF-8 bytes excluding the LF. Each percentile is an observed size, with a relative
    rank error of at most 1 in 2,000.
    """
    landing = StagingArea(spark, data_dir).landing
    lines = landing.lines.withColumn("size", F.octet_length("line").cast("bigint"))
    percents = (50, 90, 99)
    sizes = F.percentile_approx("size", [percent / 100 for percent in percents], 2000)
    return (
        landing.attach(lines, landing.candidates.select("file_id", "table_name"))
        .groupBy("table_name")
        .agg(
            F.count("*").alias("records"),
            F.max("size").alias("max_bytes"),
            *[
                sizes[index].alias(f"p{percent}_bytes")
                for index, percent in enumerate(percents)
            ],
        )
    )


def key_growth(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct keys from a `keys` sketch per table and data date."""
    cumulative_sketch = F.hll_union_agg("keys").over(
        Window.partitionBy("table_name").orderBy("data_date")
    )
    return sketches.select(
        "table_name",
        "data_date",
        "records",
        F.hll_sketch_estimate("keys").alias("approx_keys"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_keys_so_far"),
    )


def approx_key_growth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each table's distinct key count per data date and cumulatively.

    Writes one small HLL sketch per table and day to `key_summaries`. Both estimates use only these
    sketches, so `key_growth` can merge them with later ones without rescanning the source lines.
    """
    area = StagingArea(spark, data_dir)
    keys = area.landing.lines.withColumn("key", first_field(F.col("line"))).filter(
        "key != ''"
    )
    valid_files = area.landing.sound(area.control).select(
        "file_id", "table_name", "data_date"
    )
    sketches = (
        area.landing.attach(keys, valid_files)
        .groupBy("table_name", "data_date")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("key", HLL_BITS).alias("keys"),
        )
    )
    path = f"{output_folder(spark, output_dir)}/key_summaries"
    return key_growth(write_and_read(sketches, path))
