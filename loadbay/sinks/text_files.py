"""Text files with names of the job's choosing, written by the tasks."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay import filesystem, raw_files

MAX_NAME_BYTES = 255


def stored_name(name: Column) -> Column:
    """The name itself if a file can have it. Otherwise its digest, and its end without slashes."""
    is_illegal = name.rlike(r"[/\x00]|^\.{0,2}\z") | (
        F.octet_length(name) > MAX_NAME_BYTES
    )
    ending = F.regexp_replace(F.right(name, F.lit(50)), r"[/\x00]", "_")
    return F.when(is_illegal, F.concat_ws("-", F.md5(name), ending)).otherwise(name)


def write_named_files(pieces: DataFrame, order: Sequence[str], folder: str) -> None:
    """Write each `file_name` as its pieces of `text` in order, replacing a file of that name.

    Pieces are streamed, so a file needn't fit in memory. A name that no file can have gives way
    to its `stored_name`.
    """
    context = pieces.sparkSession.sparkContext
    filesystem.make_folder(context, folder)
    target = filesystem.qualify_path(context, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for name, texts in groupby(rows, itemgetter(0)):
            raw_files.write_text(target, name, map(itemgetter(1), texts))
        yield from ()

    (
        pieces.repartition("file_name")
        .sortWithinPartitions("file_name", *order)
        .select(stored_name(F.col("file_name")).alias("file_name"), "text")
        .mapInArrow(write, "file_name string")
        .write.save(format="noop", mode="append")
    )
