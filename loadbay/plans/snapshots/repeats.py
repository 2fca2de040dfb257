"""Detect duplicate lines and keys within a single extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.text import fields
from loadbay.operators.joins import lookup_join
from loadbay.operators.ordering import with_record_numbers
from loadbay.operators.scratch import materialize_with_size
from loadbay.sources.landing import bare_lines, keyed_lines, line_digests
from loadbay.sources.tables import StagingArea


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate lines in each extract, which cause its snapshot comparison to fail.

    The first and last record numbers help the sender locate them. Duplicates are detected by
    digest, and line text is then fetched only for the matches.
    """
    landing = StagingArea(spark, data_dir).landing
    position_bounds = F.array(F.min("line_pos"), F.max("line_pos"))
    duplicates = (
        line_digests(landing.lines)
        .groupBy("file_id", "digest")
        .agg(F.count("*").alias("occurrences"), position_bounds.alias("ends"))
        .filter(F.col("occurrences") > 1)
        .select("file_id", "occurrences", F.explode("ends").alias("line_pos"))
    )
    positions = materialize_with_size(
        landing.attach(duplicates, landing.candidates.select("file_id"))
    )
    duplicate_lines = lookup_join(
        landing.lines, positions, ["line_pos", "file_id"], spread_by=["line_pos"]
    )
    return (
        with_record_numbers(
            bare_lines(duplicate_lines), landing.lines_around(positions.frame)
        )
        .groupBy("file_id", F.md5("line").alias("line_md5"), "line", "occurrences")
        .agg(
            F.min("record_no").alias("first_record"),
            F.max("record_no").alias("last_record"),
        )
    )


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting records within a valid extract, and list the differing fields.

    A digest comparison can't detect these, and a merge would silently keep `last_line`. Detection
    shuffles only keys and hashes; line text is then joined in for the few conflicting keys.
    """
    staging = StagingArea(spark, data_dir)
    key_columns = ["record_key", "file_id"]
    line_hash = F.xxhash64("line")
    lines = keyed_lines(staging.landing.lines)
    conflicts = (
        lines.groupBy(*key_columns)
        .agg(
            F.count("*").alias("occurrences"),
            (F.min(line_hash) < F.max(line_hash)).alias("vary"),
        )
        .filter("vary")
    )
    valid_files = staging.landing.sound(staging.control).select("file_id")
    valid_file_conflicts = staging.landing.attach(
        conflicts, valid_files, spread_by=["record_key"]
    )
    versions = (
        lookup_join(lines, valid_file_conflicts, key_columns, spread_by=["line_pos"])
        .groupBy(*key_columns, "occurrences", "line")
        .agg(F.max("line_pos").alias("line_pos"))
    )
    # Attach the full line to its first field only, to avoid shuffling a copy per field.
    version = F.when(F.col("pos") == 0, F.struct("line_pos", "line"))
    field_stats = (
        versions.select("*", F.posexplode(fields(F.col("line"))))
        .groupBy(*key_columns, "occurrences", "pos")
        .agg(
            F.count("*").alias("versions"),
            F.max(version).alias("last"),
            (F.min("col") != F.max("col")).alias("differs"),
        )
    )
    differing_fields = F.collect_list(F.when(F.col("differs"), F.col("pos") + 1))
    return field_stats.groupBy("file_id", "record_key", "occurrences", "versions").agg(
        F.max("last")["line"].alias("last_line"),
        F.sort_array(differing_fields).alias("differing_fields"),
    )
