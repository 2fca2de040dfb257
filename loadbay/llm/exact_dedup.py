"""Skew-aware exact deduplication using only built-in Spark functions.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
empty. The longest text in code points is kept, with ties broken by lowest doc_id (nulls last).

A Misra-Gries summary finds candidate heavy hitters, which are then counted exactly. The winning row
of each confirmed heavy hitter is broadcast, so its duplicates are resolved without a shuffle. Any
other digest accounts for at most one in `counters` rows and goes through a regular shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.llm.heavy_hitters import misra_gries
from loadbay.llm.rows import materialize_with_metrics, row_struct
from loadbay.llm.text import WHITE_SPACE, or_empty
from loadbay.operators.scratch import materialize

MIN_COUNTERS = 1024
MAX_COUNTERS = 100_000


def _default_counters(spark: SparkSession) -> int:
    """Return enough counters that a shuffled digest adds at most 25% to its task's rows."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(4 * n_partitions, MIN_COUNTERS), MAX_COUNTERS)


def _text_digest() -> Column:
    normalized_text = F.regexp_replace(or_empty("text"), WHITE_SPACE, "")
    return F.unhex(F.sha2(normalized_text, 256)).alias("digest")


def _dedup_priority() -> Column:
    """Build the sort key for duplicates; the row with the lowest key is kept."""
    return F.struct(
        (-F.length(or_empty("text"))).alias("shortness"),
        F.isnull("doc_id").alias("lacks_id"),
        F.col("doc_id"),
    ).alias("claim")


def _digests_and_heavy_hitters(
    docs_df: DataFrame, counters: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return all row digests, and the winner and group_size of up to `counters` heavy hitters."""
    counters = counters or _default_counters(docs_df.sparkSession)
    if counters > MAX_COUNTERS:
        raise ValueError(f"more than {MAX_COUNTERS} winners are too many to broadcast")
    row_id = F.monotonically_increasing_id().alias("row_no")
    digests_df, metrics = materialize_with_metrics(
        docs_df.select(_text_digest(), _dedup_priority(), row_id), rows=F.count("*")
    )
    key = F.xxhash64("digest")
    keys_df = digests_df.select(key.alias("key"), F.col("row_no").alias("spread"))
    candidates_df = F.broadcast(misra_gries(keys_df, metrics["rows"], counters))
    heavy_hitters_df = (
        digests_df.join(candidates_df, key == F.col("key"), "left_semi")
        .groupBy("digest")
        .agg(
            F.min(F.struct("claim", "row_no")).alias("winner"),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("group_size") > max(1, metrics["rows"] // (counters + 1)))
    )
    return digests_df, F.broadcast(materialize(heavy_hitters_df))


def mark_exact_duplicates(docs_df: DataFrame, counters: int | None = None) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 (of the normalized text) per row.

    Exactly one row per group is kept, even if the winning row appears more than once. Text is read
    once and never shuffled.
    """
    digests_df, heavy_hitters_df = _digests_and_heavy_hitters(docs_df, counters)
    sort_key = F.struct("claim", "row_no")
    digest_window = Window.partitionBy("digest")
    frequent_df = digests_df.join(heavy_hitters_df, "digest")
    infrequent_df = digests_df.join(
        heavy_hitters_df, "digest", "left_anti"
    ).withColumns(
        {
            "winner": F.min(sort_key).over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return frequent_df.unionByName(infrequent_df).select(
        "claim.doc_id",
        F.col("winner.claim.doc_id").alias("keep_id"),
        "group_size",
        (sort_key == F.col("winner")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs_df: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the rows `mark_exact_duplicates` keeps, filtering heavy hitters before the shuffle."""
    _, heavy_hitters_df = _digests_and_heavy_hitters(docs_df, counters)
    return (
        docs_df.select(row_struct(), _text_digest(), _dedup_priority())
        .join(heavy_hitters_df, "digest", "left")
        .filter(F.isnull("winner") | (F.col("winner.claim") == F.col("claim")))
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("digest").orderBy("claim"))
        )
        .filter(F.col("rank") == 1)
        .select("row.*")
    )
