"""Detect extracts with overlapping records, regardless of file name or site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.graphs import connected_components
from loadbay.operators.joins import lookup_join
from loadbay.operators.minhash import find_similar_earlier_sets
from loadbay.operators.scratch import materialize
from loadbay.sources.landing import Landing, bare_lines, line_digests
from loadbay.sources.tables import StagingArea


def _shared_line_edges(landing: Landing) -> DataFrame:
    """Link each line's lowest file_id to its other files, as a star to avoid all-pairs edges."""
    digests = landing.attach(
        line_digests(landing.lines), landing.candidates.select("file_id")
    )
    occurrences = materialize(digests.select("digest", F.col("file_id").alias("b")))
    shared_digests = (
        occurrences.groupBy("digest")
        .agg(F.min("b").alias("a"), F.max("b").alias("last"))
        .filter(F.col("a") != F.col("last"))
        .drop("last")
    )
    edges = lookup_join(occurrences, shared_digests, ["digest"], spread_by=["b"])
    return edges.filter(F.col("a") != F.col("b")).select("a", "b").distinct()


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group extracts that share lines, directly or transitively.

    Withdrawing or reloading one file affects the rest of its group. Each group is identified by its
    lexicographically smallest path, and a file with no shared lines forms its own group.
    """
    landing = StagingArea(spark, data_dir).landing
    components = connected_components(_shared_line_edges(landing)).withColumnRenamed(
        "node", "file_id"
    )
    members = materialize(
        landing.named_extracts.join(components, "file_id", "left").select(
            "file_id",
            "site_id",
            "file_path",
            F.coalesce("component", "file_id").alias("component"),
        )
    )
    groups = members.groupBy("component").agg(
        F.min("file_path").alias("group_path"),
        F.count("*").alias("group_files"),
        F.count_distinct("site_id").alias("group_sites"),
    )
    size = landing.size_bound(groups)
    joined = lookup_join(
        members, groups, ["component"], spread_by=["file_id"], size_bound=size
    )
    return joined.select("file_id", "group_path", "group_files", "group_sites")


def near_duplicate_files(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Match extracts to an earlier near-duplicate, regardless of file name or site.

    `similarity` is the exact Jaccard similarity of the files' distinct lines, and is at least
    `threshold`. The candidate search is approximate: recall is close to 100% for files with a match
    of 0.9 or higher, and drops closer to the threshold.
    """
    landing = StagingArea(spark, data_dir).landing
    set_id = F.col("file_id").alias("set_id")
    return find_similar_earlier_sets(
        bare_lines(landing.lines).select(set_id, F.xxhash64("line").alias("item")),
        landing.candidates.select(
            set_id, F.struct("arrived_at", "file_path", "file_id").alias("order")
        ),
        threshold,
    ).toDF("file_id", "similar_file_id", "similarity")
