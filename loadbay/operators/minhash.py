"""MinHash LSH search that matches each set to an earlier near-duplicate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import lookup_join
from loadbay.operators.scratch import Measured, materialize_with_size

SIGNATURE_LENGTH = 96
# Short bands provide recall: sets with similarity 0.9 miss all 16 with a probability of 5 in a
# million. Longer bands split large buckets of loosely similar sets, and the full signature groups
# identical sets.
BAND_LENGTHS = (6, 12, SIGNATURE_LENGTH)
# Signatures estimate similarity with a standard error of at most 0.05.
ESTIMATE_MARGIN = 0.15


def _signatures(members: DataFrame) -> DataFrame:
    min_hashes = ", ".join(
        f"min(hash(item, {seed}))" for seed in range(SIGNATURE_LENGTH)
    )
    return members.groupBy("set_id").agg(F.expr(f"array({min_hashes}) AS signature"))


def _lsh_buckets() -> Column:
    band_hashes = ", ".join(
        f"xxhash64({start}, slice(signature, {start}, {length}))"
        for length in BAND_LENGTHS
        for start in range(1, SIGNATURE_LENGTH, length)
    )
    return F.expr(f"array({band_hashes})")


def _best_candidates(signatures: Measured, min_estimate: float) -> DataFrame:
    """Pick each set's best match, by estimated similarity, among its buckets' earliest sets."""
    bucketed = signatures.frame.select(
        "set_id", "order", F.explode(_lsh_buckets()).alias("bucket")
    )
    earliest_per_bucket = (
        bucketed.groupBy("bucket")
        .agg(
            F.min_by("set_id", "order").alias("partner_id"), F.count("*").alias("sets")
        )
        .filter(F.col("sets") > 1)
        .drop("sets")
    )
    pairs = (
        lookup_join(bucketed, earliest_per_bucket, ["bucket"], spread_by=["set_id"])
        .filter(F.col("set_id") != F.col("partner_id"))
        .select("set_id", "partner_id")
        .distinct()
    )
    partners = signatures.select(
        F.col("set_id").alias("partner_id"), F.col("signature").alias("theirs")
    )
    matches = F.array_remove(
        F.zip_with("signature", "theirs", lambda a, b: a == b), False
    )
    return (
        lookup_join(pairs, partners, ["partner_id"], spread_by=["set_id"])
        .join(signatures.frame, "set_id")
        .withColumn("estimate", F.size(matches) / SIGNATURE_LENGTH)
        .groupBy("set_id")
        .agg(F.max(F.struct("estimate", "partner_id")).alias("best"))
        .filter(F.col("best.estimate") >= min_estimate)
        .select("set_id", "best.partner_id")
    )


def _jaccard_similarities(members: DataFrame, pairs: Measured) -> DataFrame:
    """Compute the Jaccard similarity of each pair, shuffling only the items of paired sets."""
    partner_ids = pairs.frame.select("partner_id").distinct()
    partner_items = materialize_with_size(
        lookup_join(
            members.withColumnRenamed("set_id", "partner_id"),
            partner_ids,
            ["partner_id"],
            spread_by=["item"],
            size_bound=pairs.size_bytes,
        )
        .distinct()
        .withColumn("is_shared", F.lit(True))
    )
    set_items = lookup_join(members, pairs, ["set_id"], spread_by=["item"]).distinct()
    overlaps = (
        lookup_join(
            set_items,
            partner_items,
            ["item", "partner_id"],
            "left",
            spread_by=["set_id"],
        )
        .groupBy("set_id", "partner_id")
        .agg(F.count("*").alias("own"), F.count("is_shared").alias("shared"))
    )
    partner_sizes = partner_items.frame.groupBy("partner_id").agg(
        F.count("*").alias("theirs")
    )
    return lookup_join(
        overlaps,
        partner_sizes,
        ["partner_id"],
        spread_by=["set_id"],
        size_bound=pairs.size_bytes,
    ).selectExpr(
        "set_id", "partner_id", "shared / (own + theirs - shared) AS similarity"
    )


def find_similar_earlier_sets(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return set_id, partner_id and exact Jaccard similarity for matches at or above `threshold`.

    `members` has set_id and a 64-bit `item` hash, and may contain duplicates; `sets` has set_id and
    a unique `order`. Sets that share a MinHash band go into the same bucket and are compared only
    with its earliest set, so a bucket of any size costs one comparison per set.
    """
    signatures = materialize_with_size(_signatures(members).join(sets, "set_id"))
    pairs = materialize_with_size(
        _best_candidates(signatures, threshold - ESTIMATE_MARGIN)
    )
    return _jaccard_similarities(members, pairs).filter(
        F.col("similarity") >= threshold
    )
