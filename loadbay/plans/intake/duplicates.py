"""Compute file checksums and detect exact or reordered duplicate files."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.aggregates import unordered_fingerprint
from loadbay.operators.checksums import md5_of_paths
from loadbay.operators.joins import lookup_join
from loadbay.operators.ordering import with_record_numbers
from loadbay.operators.scratch import materialize, output_folder
from loadbay.sinks.registry import Registry
from loadbay.sources.digests import registered_digests
from loadbay.sources.folders import list_files
from loadbay.sources.landing import FEED_KEY, Landing, bare_lines, content_size
from loadbay.sources.tables import StagingArea

_EMPTY_DIGEST = hashlib.md5(usedforsecurity=False).hexdigest()


def file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and MD5 checksum of every regular file, regardless of name or size.

    The checksum covers the file's raw bytes, so it matches the one computed by the sender.
    """
    landing = StagingArea(spark, data_dir).landing
    regular_files = landing.files.filter("is_regular")
    sizes = materialize(
        landing.with_sizes(regular_files.select("file_id", "final_newline"))
    )
    return (
        regular_files.join(
            sizes.join(landing.content_digests(sizes), "file_id"), "file_id", "left"
        )
        .select("file_id", "file_path", "size_bytes", "content_md5")
        .fillna({"size_bytes": 0, "content_md5": _EMPTY_DIGEST})
    )


def digest_path(spark: SparkSession, path: str) -> DataFrame:
    """Compute the size and MD5 checksum of a file, or of every file under a directory.

    Files are streamed, so they can be any size. Raises an error if the path doesn't exist.
    """
    digest = md5_of_paths(F.array("file_path"), F.col("size_bytes"))
    return list_files(spark, path).withColumn("content_md5", digest)


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extracts that exactly duplicate a previously loaded file or another landed file.

    `reason` is "registered" or "twin", respectively. `original_path` comes from the digest's first
    registry entry, falling back to the first landed path with the same content.
    """
    staging = StagingArea(spark, data_dir)
    extracts = staging.landing.extracts
    digests = staging.landing.content_digests(extracts)
    hashed_files = materialize(
        extracts.select("file_id", "file_path").join(digests, "file_id")
    )
    registered = registered_digests(staging.read("checksum_registry")).select(
        "content_md5", F.struct("file_path").alias("entry")
    )
    is_registered = F.col("entry").isNotNull()
    originals = (
        hashed_files.groupBy("content_md5")
        .agg(
            F.min(F.struct("file_path", "file_id")).alias("first"),
            F.count("*").alias("copies"),
        )
        .join(registered, "content_md5", "left")
        .filter(is_registered | (F.col("copies") > 1))
    )
    return (
        lookup_join(hashed_files, originals, ["content_md5"], spread_by=["file_id"])
        .filter(is_registered | (F.col("file_id") != F.col("first.file_id")))
        .select(
            "file_id",
            "content_md5",
            F.when(is_registered, "registered").otherwise("twin").alias("reason"),
            F.when(is_registered, F.col("entry.file_path"))
            .otherwise(F.col("first.file_path"))
            .alias("original_path"),
        )
    )


def merge_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the checksums of valid extracts into the `registry` table (one row per digest).

    Existing digests keep their original path, so the merge is idempotent. Unparseable lines from
    the legacy text registry are written to `invalid_registry_lines`.
    """
    staging = StagingArea(spark, data_dir)
    registry = Registry(spark, output_folder(spark, output_dir))
    registry.start_from(staging.read("checksum_registry"))
    valid_extracts = staging.landing.sound(staging.control)
    incoming = materialize(
        valid_extracts.join(staging.landing.content_digests(valid_extracts), "file_id")
        .groupBy("content_md5")
        .agg(
            F.min(F.struct("entry_line_no", "file_path"))["file_path"].alias(
                "file_path"
            ),
            F.count("*").alias("landed_files"),
        )
    )
    registry.add(incoming, part=f"merge-{len(registry.table.parts())}")
    merged = registry.entries().drop("part")
    return merged.join(incoming.drop("file_path"), "content_md5", "left").fillna(
        0, "landed_files"
    )


def _with_same_bytes(landing: Landing, pairs: DataFrame) -> DataFrame:
    """Add `same_bytes` to (file_id, original_file_id) pairs, which must self-pair each original.

    Files are equal if they have the same size and the same non-empty lines at the same record
    numbers. This uses a sum of hashes, which unlike MD5 can be parallelized within a large file.
    """
    line_hashes = landing.lines.selectExpr(
        "file_id",
        "line_pos",
        "octet_length(line) AS line_bytes",
        "xxhash64(line) AS line_hash",
    )
    lines = materialize(landing.attach(line_hashes, pairs.select("file_id")))
    positional_hash = F.xxhash64("record_no", "line_hash").cast("decimal(20,0)")
    file_stats = (
        with_record_numbers(lines, lines)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("records"),
            F.sum("line_bytes").alias("line_bytes"),
            F.sum(F.when(F.col("line_bytes") > 0, positional_hash).otherwise(0)).alias(
                "placed"
            ),
        )
    )
    size_bytes = content_size(F.col("line_bytes"), F.col("records"))
    fingerprints = materialize(
        pairs.join(file_stats, "file_id").withColumn(
            "content", F.struct(size_bytes.alias("size_bytes"), "placed")
        )
    )
    originals = fingerprints.filter(
        F.col("file_id") == F.col("original_file_id")
    ).select("original_file_id", F.col("content").alias("original_content"))
    joined = lookup_join(
        fingerprints,
        originals,
        ["original_file_id"],
        spread_by=["file_id"],
        size_bound=landing.size_bound(originals),
    )
    return joined.withColumn(
        "same_bytes", F.col("content") == F.col("original_content")
    )


def reordered_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate extracts that checksums miss because line order or line endings differ.

    Each duplicate is paired with the earliest file in its feed with the same multiset of lines.
    `same_bytes` flags byte-identical copies.
    """
    landing = StagingArea(spark, data_dir).landing
    fingerprints = (
        bare_lines(landing.lines)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("bare_lines"),
            unordered_fingerprint("line").alias("lines"),
        )
    )
    extracts = landing.named_extracts.join(fingerprints, "file_id", "left")
    files = materialize(extracts.fillna({"bare_lines": 0, "lines": ""}))
    dedup_keys = [*FEED_KEY, "bare_lines", "lines"]
    earliest_file_id = F.min(F.struct("arrived_at", "file_path", "file_id"))["file_id"]
    originals = (
        files.groupBy(*dedup_keys)
        .agg(earliest_file_id.alias("original_file_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    pairs = lookup_join(files, originals, dedup_keys, spread_by=["file_id"]).select(
        "file_id", "original_file_id", "bare_lines", "final_newline"
    )
    return (
        _with_same_bytes(landing, pairs)
        .filter(F.col("file_id") != F.col("original_file_id"))
        .select("file_id", "original_file_id", "bare_lines", "same_bytes")
    )
