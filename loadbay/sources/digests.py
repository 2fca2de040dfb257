"""Parse digests saved as text by previous loads: the file registry and per-feed line digests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.sources.landing import FEED_KEY

_DIGEST_PATTERN = "[0-9A-Fa-f]{32}"


def is_digest(line: Column) -> Column:
    """Check whether a line is exactly one hex MD5 digest (case-insensitive)."""
    return line.rlike(rf"^{_DIGEST_PATTERN}\z")


def is_registry_entry(line: Column) -> Column:
    """Check whether a line is a digest, optionally followed by spaces and a path."""
    return line.rlike(rf"^{_DIGEST_PATTERN}(?: |\z)")


def registered_digests(registry_lines: DataFrame) -> DataFrame:
    """Return each content_md5 with its first entry's file_path and its registry_lines count."""
    line = F.col("line")
    path = F.nullif(F.ltrim(F.substr(line, F.lit(33))), F.lit(""))
    return (
        registry_lines.filter(is_registry_entry(line))
        .groupBy(F.lower(line.substr(1, 32)).alias("content_md5"))
        .agg(
            F.min_by(path, "entry_id").alias("file_path"),
            F.count("*").alias("registry_lines"),
        )
    )


def prior_digest_sets(prior_digests: DataFrame) -> DataFrame:
    """Return each feed's distinct line_md5 values, skipping malformed rows."""
    return (
        prior_digests.filter(is_digest(F.col("line")))
        .select(*FEED_KEY, F.lower("line").alias("line_md5"))
        .distinct()
    )
