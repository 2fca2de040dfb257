"""Skew-tolerant lookup joins for large inputs, where one key may hold a third of the rows."""

import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.scratch import Measured, materialize_with_size

MAX_CONFIG_ROWS = 100_000
# Spark's broadcast threshold assumes compressed files; in-memory rows are larger by this factor.
EXPANSION_FACTOR = 4
ROWS_PER_SLICE = 10_000
PROBES_PER_SLICE = 50
# Only the N most frequent keys are salted; any other key has less than 1/N of the rows.
MAX_SALTED_KEYS = 20_000
# A stream can't be counted in advance, so this setting fixes the salt bucket count for every key.
STREAM_SALT_BUCKETS_SETTING = "spark.loadbay.streamSlices"
DEFAULT_STREAM_SALT_BUCKETS = 16
# Up to this many values are pushed down to Parquet, which then skips non-matching pages.
MAX_PUSHDOWN_VALUES = 1000


def collect_config(rows: DataFrame) -> pa.Table:
    """Collect configuration rows to the driver. Raises ValueError above `MAX_CONFIG_ROWS`."""
    table = rows.limit(MAX_CONFIG_ROWS + 1).toArrow()
    if table.num_rows > MAX_CONFIG_ROWS:
        raise ValueError(
            f"configuration {rows.columns} has more than {MAX_CONFIG_ROWS} rows"
        )
    return table


def broadcast_config(rows: DataFrame) -> DataFrame:
    """Evaluate configuration rows once, check their size and add a broadcast hint."""
    return F.broadcast(
        rows.sparkSession.createDataFrame(collect_config(rows), rows.schema)
    )


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Read a session size setting, such as 10m, and convert it to bytes."""
    value = spark.conf.get(name).strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", value).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table in bytes (40 MB by default)."""
    return EXPANSION_FACTOR * get_conf_bytes(
        spark, "spark.sql.autoBroadcastJoinThreshold"
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    size_bound: int | None = None,
    hot_keys: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Join `rows` with a `lookup` table that has one or a few rows per join key.

    The table is broadcast if it fits within `broadcast_limit`. It is materialized to measure its
    size, unless `size_bound` already shows that it fits. Larger tables use `salted_join`. To save
    that a pass over `rows`, supply `hot_keys`, a callable that returns the equivalent of
    `estimate_salt_buckets`. `how` is inner, left, left_semi or left_anti.
    """
    limit = broadcast_limit(rows.sparkSession)
    if not isinstance(lookup, Measured) and (size_bound is None or size_bound > limit):
        lookup = materialize_with_size(lookup)
    if isinstance(lookup, Measured):
        lookup, size_bound = lookup.frame, lookup.size_bytes
    if size_bound <= limit:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, spread_by, hot_keys and hot_keys())


def prune_by_keys(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows in `df` that join with `wanted` on `key`.

    A small key set is pushed down as a filter to avoid a full scan.
    """
    key_values = [
        value for (value,) in wanted.select(key).take(MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(key_values) > MAX_PUSHDOWN_VALUES:
        return df
    return df.filter(F.col(key).isin(sorted(set(key_values) - {None})))


def estimate_salt_buckets(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate salt buckets per hot key. Sampling error affects task balance, not correctness."""
    max_buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_count = F.least(
        F.ceil(F.col("count") / PROBES_PER_SLICE), F.lit(max_buckets)
    )
    return broadcast_config(
        rows.select(*keys)
        .sample(min(1.0, PROBES_PER_SLICE / ROWS_PER_SLICE), seed=0)
        .groupBy(F.xxhash64(*keys).alias("_key"))
        .count()
        .filter(F.col("count") > PROBES_PER_SLICE)
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS)
        .select("_key", bucket_count.alias("_slices"))
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    hot_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, splitting each hot key into salt buckets in proportion to its row count.

    Only lookup rows for hot keys are replicated. The salt is a hash of the `spread_by` columns,
    which must vary within a key; unlike a random salt, it is deterministic across task retries.
    """
    if hot_keys_df is None and not rows.isStreaming:
        hot_keys_df = estimate_salt_buckets(rows, keys)

    def with_bucket_count(df: DataFrame) -> DataFrame:
        if hot_keys_df is None:
            bucket_count = rows.sparkSession.conf.get(
                STREAM_SALT_BUCKETS_SETTING, str(DEFAULT_STREAM_SALT_BUCKETS)
            )
            return df.withColumn("_slices", F.lit(int(bucket_count)))
        joined_df = df.withColumn("_key", F.xxhash64(*keys)).join(
            hot_keys_df, "_key", "left"
        )
        return joined_df.drop("_key").fillna(1, "_slices")

    lookup = lookup.withColumns(
        {key: F.col(key).cast(dict(rows.dtypes)[key]) for key in keys}
    )
    row_salt = F.pmod(F.xxhash64(*spread_by), "_slices")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    left_df = with_bucket_count(rows).withColumn("_slice", row_salt).drop("_slices")
    right_df = with_bucket_count(lookup).withColumn("_slice", all_salts).drop("_slices")
    return left_df.join(right_df, [*keys, "_slice"], how).drop("_slice")
