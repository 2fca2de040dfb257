"""Discover foreign key relationships between the delivered tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.operators.layouts import layout_value
from loadbay.plans.profiling.values import field_values, valid_width_lines
from loadbay.sources.landing import bare_lines
from loadbay.sources.tables import StagingArea

_FIELD_KEY = ("layout_no", "field_no")


def _field_cooccurrence_counts(lines: DataFrame) -> DataFrame:
    """Count distinct (site, value) pairs by the set of `fields` they occur in.

    Values are deduplicated per field, so the number of configured fields bounds the array size.
    """
    return (
        field_values(lines, "site_id", "layout_no")
        .filter("value != ''")
        .select(
            F.xxhash64("value", "site_id").alias("sort_key"),
            "value",
            "site_id",
            *_FIELD_KEY
        )
        .distinct()
        .groupBy("sort_key", "value", "site_id")
        .agg(F.sort_array(F.collect_list(F.struct(*_FIELD_KEY))).alias("fields"))
        .groupBy("fields")
        .count()
    )


def discover_foreign_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.95
) -> DataFrame:
    """Find candidate foreign keys and count how many of their values match the referenced key.

    `share` is the fraction of a field's distinct values found in the key (first field) of
    `key_table` for the same site. A field with a matching name (`is_named_alike`), such as
    PRIOR_CLAIM_ID for CLAIM_ID, is reported at any share above 0, and a low share suggests missing
    parent records. Other fields must reach `min_share`, as unrelated ids often overlap by chance.
    """
    area = StagingArea(spark, data_dir)
    table_name = layout_value(area.config.layouts, "table_name")
    field_names = layout_value(area.config.layouts, "field_names")
    lines = bare_lines(
        valid_width_lines(area.landing, area.config.loadable, "site_id", "layout_no")
    )
    parent_layouts = F.filter("fields", lambda field: field["field_no"] == 1)[
        "layout_no"
    ]
    field_counts = (
        _field_cooccurrence_counts(lines)
        .select(F.inline("fields"), parent_layouts.alias("keys"), "count")
        .filter("field_no > 1")
        .groupBy(*_FIELD_KEY, "keys")
        .agg(F.sum("count").alias("count"))
        .select(
            table_name.alias("table_name"),
            "field_no",
            field_names[F.col("field_no") - 1].alias("field_name"),
            F.sum("count")
            .over(Window.partitionBy(*_FIELD_KEY))
            .alias("distinct_values"),
            "keys",
            "count",
        )
    )
    matches_key_name = F.col("field_name").endswith(field_names[0])
    return (
        field_counts.withColumn("layout_no", F.explode("keys"))
        .withColumns({"key_table": table_name, "is_named_alike": matches_key_name})
        .groupBy("table_name", "field_no", "field_name", "key_table", "is_named_alike")
        .agg(
            F.max("distinct_values").alias("distinct_values"),
            F.sum("count").alias("found"),
        )
        .withColumn("share", F.col("found") / F.col("distinct_values"))
        .filter(F.col("is_named_alike") | (F.col("share") >= min_share))
    )
