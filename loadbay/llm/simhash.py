"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Text is ASCII-lowercased and split into words on ASCII whitespace. Each space-joined word shingle,
including repeats, is hashed with XXH64 (seed 42); a text shorter than the shingle size forms a
single shingle. A fingerprint bit is set if it is set in more than half of the hashes, so ties give
0. Null texts and texts with no words have fingerprint 0. Groups are the connected components of
the graph that links fingerprints within a Hamming distance of `max_distance`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.functions.binding import bind
from loadbay.llm.batches import split_by_size
from loadbay.llm.pivot_search import spanning_edges
from loadbay.llm.rows import row_struct
from loadbay.llm.text import ascii_lower, map_windows, or_empty, words
from loadbay.operators.graphs import connected_components
from loadbay.operators.joins import lookup_join
from loadbay.operators.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
VOTES_PER_STEP = 1 << 17

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Compute the bitwise majority of each hash list, using one histogram per byte position."""
    sizes = hashes.value_lengths().to_numpy()
    result = np.zeros((len(hashes), 8), np.uint8)
    for start, length in split_by_size(sizes, VOTES_PER_STEP):
        chunk = slice(start, start + length)
        hash_bytes = hashes[chunk].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        bin_offsets = np.repeat(256 * np.arange(length), sizes[chunk])
        for byte_index in range(8):
            histogram = np.bincount(
                bin_offsets + hash_bytes[:, byte_index], minlength=256 * length
            )
            is_set = (
                2 * (histogram.reshape(length, 256) @ _BITS_OF_BYTE)
                > sizes[chunk, None]
            )
            result[chunk, byte_index] = np.packbits(is_set, bitorder="little")
    return pa.array(result.view(np.int64).ravel())


def _shingle_hashes(text: Column, shingle_words: int) -> Column:
    def hash_shingle(*parts: Column) -> Column:
        return F.xxhash64(F.concat_ws(" ", *parts))

    def hash_all_shingles(tokens: Column) -> Column:
        is_short = F.size(tokens).between(1, shingle_words - 1)
        hashes = map_windows(tokens, shingle_words, hash_shingle)
        return F.when(is_short, F.array(hash_shingle(tokens))).otherwise(hashes)

    return bind(words(ascii_lower(text)), hash_all_shingles)


def _document_key() -> Column:
    """Build a key that sorts by id, nulls last. A text hash disambiguates null or duplicate ids."""
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("document")


def _fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return each `document` key with its 64-bit `fingerprint` as a bigint."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = _majority_bits(batch["hashes"])
            yield batch.drop_columns("hashes").append_column(
                "fingerprint", fingerprints
            )

    hashes = _shingle_hashes(or_empty("text"), shingle_words).alias("hashes")
    hashed_df = docs_df.select(_document_key(), hashes)
    schema = StructType([hashed_df.schema["document"]]).add("fingerprint", "long")
    return hashed_df.mapInArrow(fingerprint_batches, schema)


def _with_representatives(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return `document`, `fingerprint` and `keeper`, the smallest document key in the group.

    Fingerprints are deduplicated before the similarity search. Only those shared by several rows
    or linked to another fingerprint are joined back.
    """
    fingerprints_df = materialize(_fingerprints(docs_df, shingle_words))
    aggregates = F.min("document").alias("first"), F.count("*").alias("rows")
    distinct_df = materialize(fingerprints_df.groupBy("fingerprint").agg(*aggregates))
    components_df = connected_components(
        spanning_edges(distinct_df.select("fingerprint"), max_distance)
    )
    grouped_df = materialize(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        .filter("rows > 1 OR component IS NOT NULL")
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives_df = grouped_df.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    lookup_df = lookup_join(
        grouped_df, representatives_df, ["component"], spread_by=["fingerprint"]
    )
    return lookup_join(
        fingerprints_df,
        lookup_df.select("fingerprint", "keeper"),
        ["fingerprint"],
        "left",
        spread_by=["document"],
    ).withColumn("keeper", F.coalesce("keeper", "document"))


def group_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint (16 hex digits) and component_id for each row.

    component_id is the smallest doc_id in the group, and is null only if all its ids are null.
    """
    return _with_representatives(docs_df, shingle_words, max_distance).select(
        "document.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest doc_id in each near-duplicate group.

    Rows with the same id and text are kept or dropped together.
    """
    duplicates_df = _with_representatives(docs_df, shingle_words, max_distance).filter(
        "document != keeper"
    )
    duplicate_keys_df = materialize(duplicates_df.select("document"))
    keyed_df = docs_df.select(row_struct(), _document_key())
    return keyed_df.join(duplicate_keys_df, "document", "left_anti").select("row.*")
