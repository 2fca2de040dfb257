"""Pack documents into fixed-length training sequences, splitting only those that are too long.

See Ding et al., "Fewer Truncations Improve Language Modeling", 2024.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.llm.batches import ranges, slice_text_batches
from loadbay.llm.best_fit import best_fit
from loadbay.llm.rows import materialize_with_metrics, row_struct
from loadbay.llm.text import or_empty
from loadbay.llm.tokens import Encoder, broadcast_tokenizer

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


def chunk_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    end_id: int = END_OF_DOCUMENT,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into chunks of at most `capacity` tokens.

    Returns doc_id, piece (zero-based chunk index), start (token offset in the document), length,
    ids_crc32 (over the ids as little-endian 32-bit integers) and, with `keep_ids`, the ids. Only a
    document's first chunk can be partial. A null or empty text yields one chunk containing just
    `end_id`. Rows aren't deduplicated, so a repeated document is packed once per occurrence.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*tokenizer.value)
        for batch in slice_text_batches(batches, "text"):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            n_tokens = np.diff(offsets) + 1
            n_chunks = -(-n_tokens // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_idx = ranges(0, n_chunks)
            end = n_tokens[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
            start = np.maximum(end - capacity, 0)
            bounds = np.append(offsets[doc_idx] + doc_idx + start, len(ids))
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids_crc32": [
                    zlib.crc32(ids[low:high]) for low, high in pairwise(bounds)
                ],
            }
            if keep_ids:
                columns["ids"] = pa.ListArray.from_arrays(bounds, ids.astype(np.int32))
            yield pa.record_batch(columns)

    texts = docs.select(F.col("doc_id").cast("bigint"), or_empty("text").alias("text"))
    return texts.mapInArrow(
        chunk_batches, _PIECE_SCHEMA + ", ids array<int>" * keep_ids
    )


def pack_pieces(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign rows to sequences using best-fit bin packing on `length`.

    Adds sequence_id and offset, replacing any existing columns with those names. Each sequence is
    filled contiguously from offset 0, longest chunk first. Packing uses only row ids and lengths;
    the other columns are joined back afterwards. Raises ValueError if a length is null or outside
    the range 1 to `capacity`.
    """
    indexed = chunks.drop("sequence_id", "offset").select(
        row_struct(),
        F.monotonically_increasing_id().alias("item"),
        F.col("length").cast("bigint").alias("size"),
    )
    is_valid_size = F.col("size").between(1, capacity).eqNullSafe(True)
    items, metrics = materialize_with_metrics(
        indexed, misfits=F.count_if(~is_valid_size)
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have no length from 1 to {capacity}"
        )
    bin_window = Window.partitionBy("bin").orderBy(F.desc("size"), "item")
    return items.join(best_fit(items.select("item", "size"), capacity), "item").select(
        "row.*",
        F.col("bin").alias("sequence_id"),
        (F.sum("size").over(bin_window) - F.col("size")).alias("offset"),
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    keep_ids: bool = False,
) -> DataFrame:
    """Split documents with `chunk_documents` and pack the chunks with `pack_pieces`."""
    return pack_pieces(
        chunk_documents(docs, capacity, tokenizer_path, keep_ids=keep_ids), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build training sequences from chunks that were packed with `keep_ids`.

    Returns sequence_id and ids, plus the chunks' doc_ids and offsets for the attention mask.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
