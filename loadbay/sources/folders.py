"""Read deliveries and configuration from raw files."""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay import filesystem, raw_files
from loadbay.operators.checksums import md5_of_paths
from loadbay.operators.frames import create_local_df
from loadbay.operators.joins import get_conf_bytes
from loadbay.operators.scratch import materialize, materialize_with_size
from loadbay.settings import EXTRACT_SUFFIX, LoadOptions
from loadbay.sources.config import LoadConfig
from loadbay.sources.landing import Landing
from loadbay.sources.tables import SCHEMAS

CATALOG_FILE = "catalog.csv"
OPTIONS_FILE = "options.json"
RANGES_PER_TASK = 16

_RANGE_COLUMNS = ("file_path", "bytes_on_disk", "start", "stop")
# Bits per Spark bitmap bucket; each bit represents one line number.
_BITMAP_BITS = 32_768
_ENTRIES_PER_BATCH = 10_000


def _probe(predicate: Callable[[str], bool], path_col: str) -> Column:
    @F.arrow_udf("boolean")
    def check_paths(paths: pa.Array) -> pa.Array:
        return pa.array(map(predicate, paths.to_pylist()), pa.bool_())

    return check_paths(path_col)


def _list_files_distributed(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list file_path, size_bytes and `modified` for all files in `paths`.

    No files are excluded by name. The listing is distributed across tasks by subfolder.
    """
    sc = spark.sparkContext
    if missing := [path for path in paths if not filesystem.exists(sc, path)]:
        raise FileNotFoundError(f"{missing[0]} doesn't exist")
    schema = "file_path string, is_folder boolean, size_bytes bigint, modified bigint"

    def expand(entries: DataFrame, recursive: bool) -> DataFrame:
        def list_entry(entry: tuple) -> Iterator[tuple]:
            path, is_folder, *_ = entry
            return (
                raw_files.list_entries(path, recursive) if is_folder else iter([entry])
            )

        def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                listing = (
                    row
                    for entry in zip(*batch.to_pydict().values())
                    for row in list_entry(entry)
                )
                while rows := list(islice(listing, _ENTRIES_PER_BATCH)):
                    yield pa.record_batch(
                        list(map(list, zip(*rows))), schema=batch.schema
                    )

        return entries.mapInArrow(walk, schema).repartition(
            sc.defaultParallelism, "file_path"
        )

    roots = [(filesystem.qualify_path(sc, path), True, 0, 0) for path in paths]
    entries = expand(
        expand(create_local_df(spark, roots, schema), recursive=False), recursive=True
    )
    return entries.filter(~F.col("is_folder")).drop("is_folder").distinct()


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list file_path and size_bytes of regular files, including empty or hidden ones."""
    return (
        _list_files_distributed(spark, [path])
        .filter(~_probe(raw_files.is_link, "file_path"))
        .drop("modified")
    )


def list_deliveries(
    spark: SparkSession,
    paths: str | Sequence[str],
    suffix: str = EXTRACT_SUFFIX,
    site_pattern: str | None = None,
) -> DataFrame:
    """Recursively list the non-empty files in `paths` that end in `suffix`, without opening them.

    A file redelivered to the same path gets a new file_id. The first capture group of the regex
    `site_pattern` extracts site_id from the path; site_id defaults to 0.
    """
    site_id = F.regexp_extract("file_path", site_pattern or "()", 1).try_cast("bigint")
    return (
        _list_files_distributed(spark, [paths] if isinstance(paths, str) else paths)
        .filter((F.col("size_bytes") > 0) & F.col("file_path").endswith(suffix))
        .select(
            F.xxhash64("file_path", "size_bytes", "modified").alias("file_id"),
            F.zeroifnull(site_id).alias("site_id"),
            "file_path",
            (~_probe(raw_files.is_link, "file_path")).alias("is_regular"),
            F.timestamp_micros("modified").cast("timestamp_ntz").alias("arrived_at"),
            F.col("size_bytes").alias("bytes_on_disk"),
        )
    )


def _repartition_for_read(df: DataFrame, num_ranges: int, *keys: str) -> DataFrame:
    """Repartition rows that each trigger heavy I/O, which Spark would treat as a small table."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(1, min(num_ranges, cores), num_ranges // RANGES_PER_TASK), *keys
    )


def _numbered_ranges(files: DataFrame) -> tuple[DataFrame, int]:
    """Split files into byte ranges with `lines_before` offsets; return the ranges and their count."""

    @F.arrow_udf("bigint")
    def count_lines(
        paths: pa.Array, sizes: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        ranges = zip(*(column.to_pylist() for column in (paths, sizes, starts, stops)))
        readers = (raw_files.read_line_blocks(*byte_range) for byte_range in ranges)
        return pa.array(
            [sum(block.count(b"\n") + 1 for block in reader) for reader in readers],
            pa.int64(),
        )

    split_size = get_conf_bytes(files.sparkSession, "spark.sql.files.maxPartitionBytes")
    starts = F.expr(f"explode(sequence(0L, bytes_on_disk - 1, {split_size}L)) AS start")
    splits = files.select("file_id", "file_path", "bytes_on_disk", starts)
    ranges = materialize_with_size(
        splits.withColumn("stop", F.col("start") + split_size)
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("start")
    )
    ranges_with_offsets = (
        _repartition_for_read(ranges.frame, ranges.rows, "file_id", "start")
        .withColumn("lines", count_lines(*_RANGE_COLUMNS))
        .withColumn("lines_before", cumulative_lines - F.col("lines"))
        .select(
            "file_id",
            F.struct(*_RANGE_COLUMNS, "lines_before", "lines").alias("byte_range"),
        )
    )
    return materialize(ranges_with_offsets), ranges.rows


class FolderLanding(Landing):
    """A landing area backed by raw files, built from the output of `list_deliveries`.

    Tasks read byte ranges directly from only the files a step needs, so lines are neither copied
    nor shuffled. line_pos is the line number within a file. Lines are split on LF only, and no
    other characters are stripped.
    """

    def __init__(self, deliveries: DataFrame):
        has_final_newline = _probe(raw_files.ends_with_newline, "file_path")
        self.files = materialize(
            deliveries.withColumn("final_newline", has_final_newline)
        )
        self._ranges, self._range_count = _numbered_ranges(self.files)
        self.lines = self._read(self._ranges)

    def _read(self, ranges: DataFrame) -> DataFrame:
        """Read the lines of each byte_range, passing through the row's other columns.

        If `ranges` has per-bucket `bitmaps` of line numbers, only those lines are returned.
        """
        spec_cols = [
            name for name in ("byte_range", "bitmaps") if name in ranges.columns
        ]

        def build_mask(line_nums: np.ndarray, bitmaps: dict[int, bytes]) -> np.ndarray:
            first, last = (line_nums[[0, -1]] - 1) // _BITMAP_BITS
            zeros = bytes(_BITMAP_BITS // 8)
            packed = b"".join(
                bitmaps.get(bucket + 1, zeros) for bucket in range(first, last + 1)
            )
            bits = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little")
            return bits[line_nums - 1 - first * _BITMAP_BITS].astype(bool)

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                passthrough = batch.drop_columns(spec_cols)
                for row_index, read_spec in enumerate(
                    batch.select(spec_cols).to_pylist()
                ):
                    *range_args, line_offset, _ = read_spec["byte_range"].values()
                    bitmaps = dict(read_spec.get("bitmaps", ()))
                    for block in raw_files.read_line_blocks(*range_args):
                        lines = pa.array(block.split(b"\n"), pa.binary()).view(
                            pa.string()
                        )
                        line_nums = line_offset + 1 + np.arange(len(lines))
                        rows = (
                            passthrough.take(np.full(len(lines), row_index))
                            .append_column("line_pos", pa.array(line_nums))
                            .append_column("line", lines)
                        )
                        yield (
                            rows.filter(build_mask(line_nums, bitmaps))
                            if bitmaps
                            else rows
                        )
                        line_offset += len(lines)

        line_schema = StructType.fromDDL("line_pos bigint, line string")
        schema = StructType([*ranges.drop(*spec_cols).schema, *line_schema])
        repartitioned = _repartition_for_read(
            ranges, self._range_count, "file_id", "byte_range.start"
        )
        return repartitioned.mapInArrow(read_ranges, schema)

    def lines_of(self, files: DataFrame, *columns: str) -> DataFrame:
        """Return the lines of `files`, with the given file-level columns."""
        return self._read(
            self._ranges.join(files.select("file_id", *columns), "file_id")
        )

    def with_text(self, line_refs: DataFrame) -> DataFrame:
        """Add the `line` text to any number of rows that are unique by file_id and line_pos.

        Line numbers are sent to the reader tasks as bitmaps, and byte ranges with no requested
        lines are skipped. Only requested lines are shuffled, and only to join extra columns.
        """
        join_keys = ["line_pos", "file_id"]
        has_extra_cols = len(line_refs.columns) > len(join_keys)
        line_refs = materialize(line_refs) if has_extra_cols else line_refs
        bucket = F.bitmap_bucket_number("line_pos").alias("bucket")
        bits = F.bitmap_construct_agg(F.bitmap_bit_position("line_pos")).alias("bits")
        offset = F.col("byte_range.lines_before")
        line_count = F.col("byte_range.lines")
        buckets = F.sequence(
            *map(F.bitmap_bucket_number, (offset + 1, offset + line_count))
        )
        lines = self._read(
            self._ranges.filter(line_count > 0)
            .withColumn("bucket", F.explode(buckets))
            .join(line_refs.groupBy("file_id", bucket).agg(bits), ["file_id", "bucket"])
            .groupBy("file_id", "byte_range")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("bucket", "bits"))).alias(
                    "bitmaps"
                )
            )
        )
        return (
            lines.join(line_refs, join_keys)
            if has_extra_cols
            else lines.select(*join_keys, "line")
        )

    def content_digests(self, files: DataFrame) -> DataFrame:
        """Compute content_md5 for each file_id from the bytes on disk."""
        digest = md5_of_paths(F.array("file_path"), F.col("bytes_on_disk")).alias(
            "content_md5"
        )
        return _repartition_for_read(files, self._range_count, "file_id").select(
            "file_id", digest
        )


def read_landing(
    spark: SparkSession,
    paths: str | Sequence[str],
    suffix: str = EXTRACT_SUFFIX,
    site_pattern: str | None = None,
) -> Landing:
    """Build a landing area from the files found by `list_deliveries` and their lines."""
    return FolderLanding(list_deliveries(spark, paths, suffix, site_pattern))


def read_numbered_lines(spark: SparkSession, path: str, pos_col: str) -> DataFrame:
    """Read each `line` of a text file, with its 1-based line number in `pos_col`.

    Byte order marks and trailing CRs, which editors may add, are stripped.
    """
    line = F.regexp_replace("line", "^\ufeff|\r\\z", "").alias("line")
    return read_landing(spark, path, suffix="").lines.select(
        F.col("line_pos").alias(pos_col), line
    )


def read_column_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Read the column maps in a folder as file_name and xml_text."""
    maps = spark.read.text(
        filesystem.literal_glob(folder), wholetext=True, pathGlobFilter="*.xml"
    )
    return maps.select(
        "_metadata.file_name", F.make_valid_utf8("value").alias("xml_text")
    )


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's `catalog.csv`. Its header must match the `table_columns` schema."""
    path = filesystem.literal_glob(f"{folder}/{CATALOG_FILE}")
    schema = SCHEMAS["table_columns"]
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def read_options(spark: SparkSession, folder: str) -> LoadOptions:
    """The options that a folder's `options.json` sets, if it has one."""
    path = f"{folder}/{OPTIONS_FILE}"
    if not filesystem.exists(spark.sparkContext, path):
        return LoadOptions()
    content = spark.read.text(filesystem.literal_glob(path), wholetext=True).first()
    try:
        return LoadOptions(**json.loads(content.value if content else ""))
    except (TypeError, ValueError) as error:
        raise ValueError(f"{path} is not a valid options file: {error}") from error


def read_config(
    spark: SparkSession,
    control_list: str,
    config_folder: str,
    field_separator: str | None = None,
) -> LoadConfig:
    """Resolve a control list against a folder's column maps, catalog and options.

    If given, `field_separator` overrides the separator in the options.
    """
    options = read_options(spark, config_folder)
    return LoadConfig.resolve(
        read_numbered_lines(spark, control_list, "line_no"),
        read_column_maps(spark, config_folder),
        read_catalog(spark, config_folder),
        replace(options, field_separator=field_separator or options.field_separator),
    )
