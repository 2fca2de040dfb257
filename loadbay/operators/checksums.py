"""Compute MD5 checksums of whole files.

Partial MD5 hashes can't be merged, so a single reader must process all bytes of a file in
order. For large files, the remaining work runs in parallel: the cluster sorts the lines into
numbered part files in shared storage, and the reader only streams those through the hash.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay import filesystem, raw_files
from loadbay.operators.scratch import scratch_folder

IN_MEMORY_BYTES = 8 << 20


def md5_of_paths(paths: Column, size_bytes: Column) -> Column:
    """Return the MD5 of `size_bytes` bytes of content split across an ordered array of files."""

    @F.arrow_udf("string")
    def stream_md5(path_lists: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array(
            map(raw_files.md5_of, path_lists.to_pylist(), sizes.to_pylist()), "string"
        )

    return stream_md5(paths, size_bytes)


def digest_in_memory(lines: DataFrame) -> DataFrame:
    """Hash each file's lines in memory and return file_id and content_md5.

    `lines` must include the final_newline column and contain only files no larger than
    IN_MEMORY_BYTES.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_pos", "line")))["line"]
    trailing_newline = F.when(F.col("final_newline"), "\n").otherwise("")
    return (
        lines.groupBy("file_id", "final_newline")
        .agg(
            F.md5(F.concat(F.array_join(sorted_lines, "\n"), trailing_newline)).alias(
                "content_md5"
            )
        )
        .drop("final_newline")
    )


def digest_streamed(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Hash each file's lines by streaming sorted part files and return file_id and content_md5.

    Supports files of any size. `files` must include the file_id and size_bytes columns.
    """
    spark = lines.sparkSession
    scratch_dir = scratch_folder(spark, "contents")
    (
        lines.repartitionByRange("file_id", "line_pos")
        .sortWithinPartitions("file_id", "line_pos")
        .select("file_id", "line")
        .write.partitionBy("file_id")
        .text(scratch_dir, compression="none", lineSep="\n")
    )
    part_file_pattern = r"/part-([0-9]+)-[^/]*c([0-9]+)\.txt\z"
    part_file = F.struct(
        F.regexp_extract("path", part_file_pattern, 1).cast("int").alias("task_no"),
        F.regexp_extract("path", part_file_pattern, 2).cast("int").alias("file_no"),
        "path",
    )
    part_paths = (
        spark.read.format("binaryFile")
        .load(filesystem.literal_glob(scratch_dir))
        .groupBy(F.col("file_id").cast("bigint").alias("file_id"))
        .agg(F.sort_array(F.collect_list(part_file))["path"].alias("paths"))
    )
    return (
        part_paths.join(files, "file_id")
        .repartition(spark.sparkContext.defaultParallelism, "file_id")
        .select(
            "file_id",
            md5_of_paths(F.col("paths"), F.col("size_bytes")).alias("content_md5"),
        )
    )
