"""Row-level DataFrame helpers shared by several operators. None runs Python on the executors."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.operators.scratch import materialize

_HASH_STEPS = 1 << 40


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], fields: str
) -> DataFrame:
    """Embed a few rows in the query plan. `fields` has the format `name: type, name: type`."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize rows and compute the named aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized_df, observation.get


def bounded_sample(
    rows: DataFrame, limit: int, group_size: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Sample at most `limit` distinct rows, overall or `per` group, by hashing doc_id.

    `group_size` is the row count of each row's group, used to downsample before ranking.
    """
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_STEPS)) / _HASH_STEPS
    candidates_df = rows.filter(
        F.isnotnull("doc_id") & (hash_fraction * group_size < 2 * limit)
    ).distinct()
    if not per:
        return candidates_df.orderBy(hash_fraction, *rows.columns).limit(limit)
    rank = F.row_number().over(
        Window.partitionBy(*per).orderBy(hash_fraction, *rows.columns)
    )
    ranked_df = candidates_df.select(row_struct(), rank.alias("rank"))
    return ranked_df.filter(F.col("rank") <= limit).select("row.*")
