"""Versioned Parquet tables with atomic writes.

A table is a folder of named parts, such as one per batch. Writing a part creates a new folder
`<table>/<part>/v<n>`, which is committed by Spark's `_SUCCESS` marker. Failed writes are never
visible, rewriting a part replaces only that part, and no data is ever deleted. Parts written in
one transaction use folders named `v<n>.<commit_id>` and share a single commit marker.
"""

import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay import filesystem
from loadbay.operators.frames import (
    conform_to_schema,
    exact_column,
    create_empty_df,
    union_all,
)
from loadbay.operators.scratch import run_concurrently

WHOLE = "all"

_CHANGES_FOLDER = "_changes"
_EMPTY_NAME_MARKER = "@"
# Parquet keeps the smallest of the candidate Bloom filters that meets the false positive rate.
_BLOOM_FILTER_CANDIDATES = "10"
_BLOOM_FILTER_FPP = "0.00001"


def folder_safe(name: str) -> str:
    """Encode a name as a single path segment that Spark won't treat as hidden."""
    escaped = quote(name, safe="") or _EMPTY_NAME_MARKER
    return (
        f"%{ord(escaped[0]):02X}{escaped[1:]}"
        if escaped.startswith((".", "_"))
        else escaped
    )


def decode_folder_name(segment: str) -> str:
    """Decode a path segment encoded by `folder_safe`."""
    return "" if segment == _EMPTY_NAME_MARKER else unquote(segment)


def _parse_version(folder: str) -> tuple[int, str]:
    """Return a folder's version number and its commit ID, if any."""
    version, _, commit_id = folder.rpartition("/v")[2].partition(".")
    return int(version), commit_id


def current_folders(
    spark: SparkSession, path: str, parts: Sequence[str] | None = None
) -> dict[str, str]:
    """Map each existing part to its latest committed folder, optionally filtered to `parts`."""
    sc = spark.sparkContext
    patterns = ["*"] if parts is None else map(folder_safe, parts)
    written_folders = [
        marker.rpartition("/")[0]
        for pattern in patterns
        for marker in filesystem.glob_paths(sc, path, f"{pattern}/v*/_SUCCESS")
    ]

    def is_committed(folder: str) -> bool:
        _, commit_id = _parse_version(folder)
        return not commit_id or filesystem.exists(
            sc, f"{path}/{_CHANGES_FOLDER}/{commit_id}"
        )

    committed_folders = sorted(
        filter(is_committed, written_folders), key=_parse_version
    )
    return {
        decode_folder_name(folder.split("/")[-2]): folder
        for folder in committed_folders
    }


def _write_version(
    rows: DataFrame,
    path: str,
    part: str,
    suffix: str = "",
    partition_by: Sequence[str] = (),
    searched_by: str | None = None,
) -> None:
    folder = f"{path}/{folder_safe(part)}"
    version_folders = filesystem.glob_paths(
        rows.sparkSession.sparkContext, folder, "v*"
    )
    latest_version, _ = max(map(_parse_version, version_folders), default=(0, ""))
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    if searched_by:
        rows = rows.sortWithinPartitions(searched_by)
        options[f"parquet.bloom.filter.enabled#{searched_by}"] = "true"
        options["parquet.bloom.filter.adaptive.enabled"] = "true"
        options[f"parquet.bloom.filter.candidates.number#{searched_by}"] = (
            _BLOOM_FILTER_CANDIDATES
        )
        options[f"parquet.bloom.filter.fpp#{searched_by}"] = _BLOOM_FILTER_FPP
    writer = rows.write.options(**options).partitionBy(*partition_by)
    writer.parquet(f"{folder}/v{latest_version + 1}{suffix}")


def replace_parts(
    spark: SparkSession, path: str, dfs_by_part: Mapping[str, DataFrame]
) -> None:
    """Overwrite several parts of a table in one atomic commit. Each keeps its own schema."""
    commit_id = uuid.uuid4().hex
    write_tasks = [
        partial(_write_version, df, path, part, f".{commit_id}")
        for part, df in dfs_by_part.items()
    ]
    run_concurrently(spark, write_tasks)
    filesystem.make_folder(spark.sparkContext, f"{path}/{_CHANGES_FOLDER}/{commit_id}")


def read_stored_table(
    spark: SparkSession, path: str, part: str | None = None
) -> DataFrame:
    """Read a job's output table, such as a staging table or the rejects, or one part of it.

    Parts may have different schemas. Missing columns are filled with nulls, and columns whose type
    differs between parts are cast to string.
    """
    part_dfs = [
        spark.read.parquet(filesystem.literal_glob(folder))
        for folder in current_folders(spark, path, part and [part]).values()
        if filesystem.glob_paths(spark.sparkContext, folder, "[^_.]*")
    ]
    if not part_dfs:
        raise FileNotFoundError(f"nothing is stored at {path}")
    type_counts = Counter(
        name for name, _ in {column for df in part_dfs for column in df.dtypes}
    )

    def cast_conflicting_columns(df: DataFrame) -> DataFrame:
        conflicting_columns = [name for name in df.columns if type_counts[name] > 1]
        return df.withColumns(
            {name: exact_column(name).cast("string") for name in conflicting_columns}
        )

    return union_all(map(cast_conflicting_columns, part_dfs))


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table. Only one job may write to it at a time.

    Files are sorted by the `searched_by` column and include a Bloom filter on it, so point lookups
    read only the pages with matching values.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: Sequence[str] = ()
    searched_by: str | None = None

    def parts(self, part_names: Sequence[str] | None = None) -> dict[str, str]:
        """Map each part to its current version folder, listing only `part_names` if given."""
        return current_folders(self.spark, self.path, part_names)

    def has(self, part: str) -> bool:
        """Return whether a part has a committed version."""
        return bool(self.parts([part]))

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of `parts` (default: all). Later writes don't change the result."""
        folders = list(map(filesystem.literal_glob, self.parts(parts).values()))
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        if self.partition_by:
            return conform_to_schema(
                union_all(map(reader.parquet, folders)), self.schema
            )
        return reader.parquet(*folders)

    def write(self, rows: DataFrame, part: str = WHOLE) -> None:
        """Overwrite a part with `rows`. Columns are matched by name."""
        layout = {"partition_by": self.partition_by, "searched_by": self.searched_by}
        _write_version(conform_to_schema(rows, self.schema), self.path, part, **layout)
