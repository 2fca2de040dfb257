"""Format conversations as training windows that fit a token budget, with a loss mask."""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from loadbay.llm.batches import slice_text_batches
from loadbay.llm.chat_template import (
    MARKER_TOKENS,
    TURN_END,
    TURN_START,
    escape,
    parse_turns,
    role_line,
    unescape,
)
from loadbay.llm.rows import materialize_with_metrics
from loadbay.llm.text import or_empty
from loadbay.llm.tokens import Encoder, broadcast_tokenizer
from loadbay.operators.joins import lookup_join
from loadbay.operators.scratch import materialize, materialize_with_size

SYSTEM, ASSISTANT = "system", "assistant"
ROWS_PER_BATCH = 512

_TURN_ORDER = ("turn", "role", "text")
_LAST_TURN = 2**63 - 1
# Row kinds within a segment, numbered in the order a task must process them.
_RETAINED, _HISTORY, _NEW = 0, 1, 2
_WINDOW_SCHEMA = """conv_id bigint, segment bigint, window int, text string, n_tokens bigint,
    n_repeated int, loss_spans array<struct<start: bigint, end: bigint>>, is_last boolean"""
_AUDIT_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
    loss_sha256 string, formatted_chars bigint, n_windows bigint"""


@dataclass(frozen=True)
class WindowLimits:
    """Token budget per window, and the maximum turns and tokens of repeated history.

    Conversations are split into segments of `segment_turns` turns, each formatted by a single task.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    segment_turns: int = 1024


class _Turn(NamedTuple):
    kind: int
    role: str
    head: str
    body: str
    tokens: int


def _renumber_turns(turns_df: DataFrame) -> DataFrame:
    """Renumber each conversation's turns from 0 using sorted range partitions and their offsets."""
    partitioned_df = materialize(
        turns_df.repartitionByRange(
            "conversation", "turn", "role", F.substring("text", 1, 64)
        )
        .sortWithinPartitions("conversation", *_TURN_ORDER)
        .withColumns(
            {"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    running_total = F.sum("turns").over(
        Window.partitionBy("conversation").orderBy("range")
    )
    offsets_df = (
        partitioned_df.groupBy("conversation", "range")
        .agg(F.count("*").alias("turns"), F.max("place").alias("last"))
        .select(
            "conversation", "range", (running_total - 1 - F.col("last")).alias("shift")
        )
    )
    joined_df = lookup_join(
        partitioned_df, offsets_df, ["conversation", "range"], spread_by=["place"]
    )
    return joined_df.selectExpr(
        "conversation", "place + shift AS turn", "role", "text", "turns"
    )


def _split_long_conversations(
    long_turns_df: DataFrame, limits: WindowLimits
) -> DataFrame:
    """Split into segments, each with its own turns, the preceding history and the system turn."""
    segment_size = limits.segment_turns
    turns_df = _renumber_turns(long_turns_df)
    is_history = F.col("turn") % segment_size >= segment_size - limits.history_turns
    kinds = F.when(is_history, F.lit([_NEW, _HISTORY])).otherwise(F.lit([_NEW]))
    with_history_df = turns_df.withColumn("kind", F.explode(kinds)).withColumn(
        "segment", F.expr(f"turn DIV {segment_size} + int(kind = {_HISTORY})")
    )
    system_turns_df = (
        turns_df.where(F.col("role") == SYSTEM)
        .groupBy("conversation", "turns")
        .agg(F.min(F.struct(*_TURN_ORDER)).alias("system"))
        .select("conversation", "turns", "system.*", F.lit(_RETAINED).alias("kind"))
        .withColumn(
            "segment", F.expr(f"explode(sequence(0, (turns - 1) DIV {segment_size}))")
        )
        .where(f"segment > turn DIV {segment_size}")
    )
    is_last_segment = F.expr(f"segment = (turns - 1) DIV {segment_size}")
    return (
        with_history_df.unionByName(system_turns_df)
        .withColumn("ends", is_last_segment)
        .drop("turns")
    )


def _assign_segments(turns_df: DataFrame, limits: WindowLimits) -> DataFrame:
    """Add each turn's kind, its segment, and an `ends` flag for the conversation's last segment.

    Most conversations fit in a single segment and need no splitting.
    """
    normalized_df = turns_df.select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias(
            "conversation"
        ),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(_LAST_TURN)).alias("turn"),
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    turn_counts_df = normalized_df.groupBy("conversation").agg(
        F.count("*").alias("turns")
    )
    long_convs = materialize_with_size(
        turn_counts_df.where(F.col("turns") > limits.segment_turns)
    )
    default_cols = {
        "segment": F.lit(0).cast("bigint"),
        "kind": F.lit(_NEW),
        "ends": F.lit(True),
    }
    if not long_convs.rows:
        return normalized_df.withColumns(default_cols)
    short_df = lookup_join(
        normalized_df, long_convs, ["conversation"], "left_anti", spread_by=_TURN_ORDER
    )
    long_df = materialize(
        lookup_join(normalized_df, long_convs, ["conversation"], spread_by=_TURN_ORDER)
    )
    return short_df.withColumns(default_cols).unionByName(
        _split_long_conversations(long_df, limits)
    )


def _iter_tokenized_turns(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[tuple, _Turn]]:
    """Yield each row's segment key and its escaped turn with a token count."""
    for batch in slice_text_batches(batches, "text"):
        cols = batch.to_pydict()
        headers = list(map(role_line, cols["role"]))
        bodies = list(map(escape, cols["text"]))
        _, offsets = encoder.encode(
            pa.array(map(str.__add__, headers, bodies), pa.large_string())
        )
        token_counts = (np.diff(offsets) + MARKER_TOKENS).tolist()
        segment_keys = zip(cols["conv_id"], cols["segment"], cols["ends"], strict=True)
        turns = map(_Turn, cols["kind"], cols["role"], headers, bodies, token_counts)
        yield from zip(segment_keys, turns, strict=True)


def _find_window_bounds(
    turns: list[_Turn],
    prefix_sums: list[int],
    start: int,
    token_budget: int,
    limits: WindowLimits,
) -> tuple[int, int]:
    """Return the history's start index and the new turns' end index, using token prefix sums."""
    history_budget = max(
        0, min(limits.history_tokens, token_budget - turns[start].tokens)
    )
    history_start = max(
        bisect_left(prefix_sums, prefix_sums[start] - history_budget),
        start - limits.history_turns,
    )
    end = max(
        bisect_right(prefix_sums, prefix_sums[history_start] + token_budget) - 1,
        start + 1,
    )
    if end < len(turns):
        # If a response doesn't fit, defer its prompt to the next window too.
        end = next(
            (i for i in range(end, start, -1) if turns[i - 1].role == ASSISTANT), end
        )
    return history_start, end


def _iter_windows(
    segment: list[_Turn], limits: WindowLimits
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield the repeated turns and the new turns of each window."""
    system_turns = [turn for turn in segment if turn.kind == _RETAINED]
    turns = segment[len(system_turns) :]
    prefix_sums = [0, *accumulate(turn.tokens for turn in turns)]
    start = sum(turn.kind == _HISTORY for turn in turns)
    while start < len(turns):
        token_budget = limits.tokens - sum(turn.tokens for turn in system_turns)
        history_start, end = _find_window_bounds(
            turns, prefix_sums, start, token_budget, limits
        )
        new_turns = turns[start:end]
        yield system_turns + [
            turn for turn in turns[history_start:start] if turn.role != SYSTEM
        ], new_turns
        system_turns = (
            system_turns or [turn for turn in new_turns if turn.role == SYSTEM][:1]
        )
        start = end


def _render_window(repeated_turns: list[_Turn], new_turns: list[_Turn]) -> dict:
    parts, loss_spans, length = [], [], 0
    for i, turn in enumerate(repeated_turns + new_turns):
        parts.append(TURN_START + turn.head + turn.body + TURN_END)
        length += len(parts[-1])
        if turn.role == ASSISTANT and i >= len(repeated_turns):
            end = length - len(TURN_END)
            loss_spans.append({"start": end - len(turn.body), "end": end})
    return {
        "text": "".join(parts),
        "n_tokens": sum(turn.tokens for turn in repeated_turns + new_turns),
        "n_repeated": len(repeated_turns),
        "loss_spans": loss_spans,
    }


def _map_rows(
    df: DataFrame, generate_rows: Callable[..., Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields rows as dictionaries."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = generate_rows(batches)
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def format_chats(
    turns_df: DataFrame,
    limits: WindowLimits = WindowLimits(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows into windows of whole turns, one row per window.

    Returns conv_id, segment and window (the sort key), plus text, n_tokens, n_repeated, loss_spans
    and is_last, which flags the conversation's last window. Each window starts with `n_repeated`
    turns repeated from earlier windows: the conversation's first system turn, then recent history.
    Every turn is new in exactly one window, and `loss_spans` (code point offsets, end exclusive)
    cover only the text of new assistant turns.

    Turns are ordered by turn number (nulls last), role and text; duplicate rows count as separate
    turns. A null role or text is treated as empty, and rows with a null conv_id form one
    conversation. Turns are never truncated: one that doesn't fit alongside the system turn gets a
    window whose n_tokens exceeds the limit. Text is shuffled once, or twice for multi-segment
    conversations.
    """
    tokenizer = broadcast_tokenizer(turns_df.sparkSession, tokenizer_path)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tokenized_turns = _iter_tokenized_turns(batches, Encoder(*tokenizer.value))
        for (conv_id, segment, is_last_segment), rows in groupby(
            tokenized_turns, itemgetter(0)
        ):
            windows = list(_iter_windows([turn for _, turn in rows], limits))
            for i, window in enumerate(windows):
                window_key = {"conv_id": conv_id, "segment": segment, "window": i}
                yield window_key | _render_window(*window) | {
                    "is_last": is_last_segment and i == len(windows) - 1
                }

    sorted_df = (
        _assign_segments(turns_df, limits)
        .select("conversation.conv_id", "segment", "ends", "kind", *_TURN_ORDER)
        .repartition("conv_id", "segment")
        .sortWithinPartitions("conv_id", "segment", "kind", *_TURN_ORDER)
    )
    return _map_rows(sorted_df, format_partition, _WINDOW_SCHEMA)


def _iter_window_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slice_text_batches(batches, "text"):
        yield from batch.to_pylist()


def _audit_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        counts["n_windows"] += 1
        counts["formatted_chars"] += len(window["text"])
        for role, text in parse_turns(window["text"])[window["n_repeated"] :]:
            counts["n_turns"] += 1
            turns_hasher.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(target)
            loss_hasher.update(target.encode())
    digests = {
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }
    return {"conv_id": conv_id} | counts | digests


def _audit_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield an `audit` per complete, contiguous conversation, and all other windows as `left`."""
    for (conv_id, segment), group in groupby(
        _iter_window_rows(batches), itemgetter("conv_id", "segment")
    ):
        windows = list(group)
        is_contiguous = all(window["window"] == i for i, window in enumerate(windows))
        if segment == 0 and is_contiguous and windows[-1]["is_last"]:
            yield {"audit": _audit_conversation(conv_id, windows)}
        else:
            yield from ({"left": window} for window in windows)


def _audit_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conv_id, windows in groupby(_iter_window_rows(batches), itemgetter("conv_id")):
        yield _audit_conversation(conv_id, windows)


def audit_windows(windows_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums to verify that formatting was lossless.

    Returns conv_id, n_turns, turns_sha256 (over role, LF, text, LF per turn), loss_chars and
    loss_sha256 (over the unescaped text in the loss spans), formatted_chars and n_windows.

    Windows may arrive in any order but must be unique. A single-segment conversation whose windows
    are contiguous, as `format_chats` outputs them, is audited map-side. Only the rest are shuffled:
    SHA-256 is sequential, so each is streamed through a single task in constant memory.
    """
    map_side_schema = f"audit struct<{_AUDIT_SCHEMA}>, left struct<{_WINDOW_SCHEMA}>"
    input_df = windows_df.select(StructType.fromDDL(_WINDOW_SCHEMA).names)
    map_side_df, metrics = materialize_with_metrics(
        _map_rows(input_df, _audit_map_side, map_side_schema), left=F.count("left")
    )
    audits_df = map_side_df.where(F.isnotnull("audit")).select("audit.*")
    if not metrics["left"]:
        return audits_df
    remaining_df = (
        map_side_df.where(F.isnotnull("left"))
        .select("left.*")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment", "window")
    )
    return audits_df.unionByName(_map_rows(remaining_df, _audit_sorted, _AUDIT_SCHEMA))
