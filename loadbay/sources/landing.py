"""The landing area: delivered files, their lines and common file filters.

An *extract* is a regular `.EXT` file with at least one line, and a *feed* is one site's extracts of
one table. An extract is valid (*sound*) if its file name is valid, its table is in the control list
and every line has that table's field count. The *daily file* is a feed's latest valid extract for
a given data date.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from loadbay.functions.names import base_name, name_times, table_of
from loadbay.functions.text import bare, binary_digest, field_count, first_field
from loadbay.operators import checksums
from loadbay.operators.bloom import bloom_prefilter
from loadbay.operators.joins import (
    broadcast_limit,
    lookup_join,
    prune_by_keys,
    estimate_salt_buckets,
)
from loadbay.operators.scratch import materialize, materialize_with_size
from loadbay.settings import EXTRACT_SUFFIX, FIELD_SEPARATOR

FEED_KEY = ("site_id", "table_name")
SOURCE_ORDER = ("data_date", "extract_time", "file_path")


def named_files(files: DataFrame) -> DataFrame:
    """Add base_name and table_name, plus data_date and extract_time (null for invalid names)."""
    name = base_name(F.col("file_path"))
    return (
        files.select(
            "*",
            name.alias("base_name"),
            table_of(name).alias("table_name"),
            name_times(name).alias("times"),
        )
        .select("*", "times.*")
        .drop("times")
    )


def candidate_files(files: DataFrame) -> DataFrame:
    """Return the regular `.EXT` files, including empty ones, with their parsed name columns."""
    is_candidate = F.col("is_regular") & F.col("file_path").endswith(EXTRACT_SUFFIX)
    return named_files(files.filter(is_candidate))


def has_valid_name() -> Column:
    """Check whether `named_files` parsed a data date and extract time from the file name."""
    return F.col("data_date").isNotNull()


def all_lines_match_width() -> Column:
    """Check whether every line of an extract has the field count of its joined control entry."""
    return (F.col("min_fields") == F.col("width")) & (
        F.col("max_fields") == F.col("width")
    )


def content_size(line_bytes: Column, line_count: Column) -> Column:
    """Compute a non-empty file's size in bytes, including the LFs between and after its lines."""
    return line_bytes + line_count - (~F.col("final_newline")).cast("int")


def feed_date_window() -> WindowSpec:
    """Return a window partitioned by feed and ordered by data date.

    Expects one row per feed and data date, so the number of dates bounds the partition size.
    """
    return Window.partitionBy(*FEED_KEY).orderBy("data_date")


def bare_lines(lines: DataFrame) -> DataFrame:
    """Normalize lines for snapshot comparison: strip a trailing CR and drop empty lines."""
    return lines.filter(~F.col("line").isin("", "\r")).withColumn(
        "line", bare(F.col("line"))
    )


def line_digests(lines: DataFrame) -> DataFrame:
    """Return file_id, line_pos and the binary `digest` of each normalized line."""
    digest = binary_digest(F.col("line")).alias("digest")
    return bare_lines(lines).select("file_id", "line_pos", digest)


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Return normalized lines with a non-empty first field, adding that field as record_key."""
    normalized = bare_lines(lines.filter(~F.col("line").startswith(FIELD_SEPARATOR)))
    return normalized.withColumn("record_key", first_field(F.col("line")))


class Landing:
    """Files (file_id, site_id, file_path, is_regular, final_newline, arrived_at) and their lines
    (file_id, line_pos, line)."""

    def __init__(self, files: DataFrame, lines: DataFrame):
        self.files = files
        self.lines = lines

    @cached_property
    def candidates(self) -> DataFrame:
        """Candidate extracts, including empty files. Unlike `extracts`, this scans no lines."""
        return candidate_files(self.files)

    @cached_property
    def named_extracts(self) -> DataFrame:
        """All extracts with parsed names only. Unlike `extracts`, this doesn't read line text."""
        return self.candidates.join(
            self.lines.select("file_id").distinct(), "file_id", "left_semi"
        )

    def with_sizes(self, files: DataFrame) -> DataFrame:
        """Add records, min_fields, max_fields and size_bytes, dropping files with no lines."""
        field_counts = self.lines.withColumn("fields", field_count(F.col("line")))
        file_stats = field_counts.groupBy("file_id").agg(
            F.count("*").alias("records"),
            F.min("fields").alias("min_fields"),
            F.max("fields").alias("max_fields"),
            F.sum(F.octet_length("line")).alias("line_bytes"),
        )
        size = content_size(F.col("line_bytes"), F.col("records"))
        return (
            files.join(file_stats, "file_id")
            .withColumn("size_bytes", size)
            .drop("line_bytes")
        )

    @cached_property
    def extracts(self) -> DataFrame:
        """All extracts with parsed names and sizes, materialized after one scan of the lines."""
        return materialize(self.with_sizes(self.candidates))

    def sound(self, control: DataFrame) -> DataFrame:
        """Return extracts of the tables in `control` with a valid name and correct field counts."""
        return self.extracts.join(control, "table_name").filter(
            has_valid_name() & all_lines_match_width()
        )

    def daily(self, control: DataFrame) -> DataFrame:
        """Return the latest valid extract for each feed and data date."""
        valid = self.sound(control)
        keys = [*FEED_KEY, "data_date"]
        order_cols = ["extract_time", "file_path", "file_id"]
        value_cols = [name for name in valid.columns if name not in keys + order_cols]
        latest = valid.groupBy(*keys).agg(
            F.max(F.struct(*order_cols, *value_cols)).alias("file")
        )
        return latest.select(*keys, "file.*")

    @cached_property
    def _listing_size(self) -> tuple[int, int]:
        path_bytes = F.zeroifnull(F.sum(F.octet_length("file_path")))
        return tuple(self.files.agg(F.count("*"), path_bytes).first())

    def size_bound(self, file_metadata: DataFrame) -> int:
        """Return an upper bound in bytes for a DataFrame with one row per file.

        Assumes that its string values are substrings of the file path.
        """
        num_files, path_bytes = self._listing_size

        def estimate_bytes(data_type: DataType) -> int:
            if isinstance(data_type, StructType):
                return 16 * num_files + sum(
                    estimate_bytes(field.dataType) for field in data_type
                )
            return 8 * num_files + (
                path_bytes if isinstance(data_type, StringType) else 0
            )

        return estimate_bytes(file_metadata.schema)

    @cached_property
    def _hot_files(self) -> DataFrame:
        return estimate_salt_buckets(self.lines, ["file_id"])

    def attach(
        self,
        df: DataFrame,
        file_metadata: DataFrame,
        how: str = "inner",
        spread_by: Sequence[str] = ("line_pos",),
    ) -> DataFrame:
        """Join rows to their file's metadata, avoiding skew from very large files.

        With very many files this needs a shuffle, so filter and project the lines first.
        """
        return lookup_join(
            df,
            file_metadata,
            ["file_id"],
            how,
            spread_by=spread_by,
            size_bound=self.size_bound(file_metadata),
            hot_keys=lambda: self._hot_files,
        )

    def lines_of(self, files: DataFrame, *columns: str) -> DataFrame:
        """Return the lines of `files`, with the given file-level columns."""
        return self.attach(self.lines, files.select("file_id", *columns))

    def with_text(self, line_refs: DataFrame) -> DataFrame:
        """Add the `line` text to rows that are unique by file_id and line_pos, such as new digests.

        If `line_refs` is too large to broadcast, a Bloom filter prunes lines before the shuffle.
        """
        materialized = materialize_with_size(line_refs)
        join_keys = ["line_pos", "file_id"]
        if materialized.size_bytes <= broadcast_limit(line_refs.sparkSession):
            return self.lines.join(F.broadcast(materialized.frame), join_keys)
        return bloom_prefilter(self.lines, materialized, join_keys).join(
            materialized.frame, join_keys
        )

    def lines_around(self, df: DataFrame) -> DataFrame:
        """Return all lines of the files whose file_id appears in the materialized `df`."""
        return self.lines_of(df.select("file_id").distinct())

    def content_digests(self, files: DataFrame) -> DataFrame:
        """Compute content_md5 per file_id for materialized, non-empty `files` with size_bytes."""
        is_small = F.col("size_bytes") <= checksums.IN_MEMORY_BYTES
        digests = checksums.digest_in_memory(
            self.lines_of(files.filter(is_small), "final_newline")
        )
        large = files.filter(~is_small)
        if large.isEmpty():
            return digests
        lines = self.attach(
            prune_by_keys(self.lines, large, "file_id"), large.select("file_id")
        )
        return digests.unionByName(checksums.digest_streamed(lines, large))


class LinesByFile:
    """Lines materialized once and clustered by file, so reading a few files is cheap."""

    def __init__(self, lines: DataFrame):
        keys = "file_id", "line_pos"
        self._stored = materialize(
            lines.repartitionByRange(*keys).sortWithinPartitions(*keys)
        )
        self._places = materialize(
            self._stored.select("file_id", "_metadata.file_name").distinct()
        )

    def landing_of(self, files: DataFrame) -> Landing:
        """Return a landing area for `files` that scans only the part files holding their lines."""
        parts = (
            self._places.join(files, "file_id", "left_semi")
            .select("file_name")
            .distinct()
        )
        is_needed = F.col("_metadata.file_name").isin(
            [row.file_name for row in parts.collect()]
        )
        return Landing(files, self._stored.filter(is_needed))
