"""Tests for chat formatting, using synthetic conversations."""

import hashlib
import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm.chat import WindowLimits, audit_windows, format_chats
from loadbay.llm.chat_template import (
    TURN_END,
    TURN_START,
    escape,
    parse_turns,
    role_line,
)
from loadbay.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    executed_plan,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = ["<", "|", "\\", "\n", "%0A", "%", "a", TURN_START, TURN_END]
adversarial_text = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def make_chats(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_clashing_columns(create_local_df(spark, rows, schema))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(adversarial_text, adversarial_text)))
def test_role_and_text_cannot_inject_turn_delimiters(turns):
    formatted = "".join(
        TURN_START + role_line(r) + escape(text) + TURN_END for r, text in turns
    )
    assert parse_turns(formatted) == turns
    assert formatted.count("<|") == 2 * len(turns)


def test_windows_keep_system_turn_and_mask_repeated_answers(spark):
    roles = ["system", *["user", "assistant"] * 3]
    rows = [(1, i, role, "sabcdef"[i]) for i, role in enumerate(roles)]
    windows = (
        format_chats(make_chats(spark, rows), WindowLimits(tokens=38))
        .orderBy("window")
        .collect()
    )
    assert ["".join(text for _, text in parse_turns(w.text)) for w in windows] == [
        "sabcd",
        "scdef",
    ]
    assert [w.n_repeated for w in windows] == [0, 3]
    targets = [[w.text[start:end] for start, end in w.loss_spans] for w in windows]
    assert targets == [["b", "d"], ["f"]]


def test_long_conversation_is_segmented_within_token_budget(spark, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(0)
    limits = WindowLimits(200, 2, 80, segment_turns=16)
    turns = [("system", "be brief")]
    turns += [
        (("user", "assistant")[n % 2], generate_text(n, rng.randint(1, 8)))
        for n in range(300)
    ]
    rows = [(1, 1000 * i, *turn) for i, turn in enumerate(turns)]
    windows = (
        format_chats(make_chats(spark, rows), limits)
        .orderBy("segment", "window")
        .collect()
    )
    assert len({window.segment for window in windows}) == 19
    n_seen = 0
    for window in windows:
        window_turns = parse_turns(window.text)
        assert window.n_tokens <= limits.tokens and window_turns[0] == turns[0]
        if n_seen:
            assert 2 <= window.n_repeated <= 3
            assert (
                window_turns[1 : window.n_repeated]
                == turns[n_seen - window.n_repeated + 1 : n_seen]
            )
        n_seen += len(window_turns) - window.n_repeated
    assert n_seen == len(turns)


def test_edge_case_conversations_round_trip(spark):
    rows = [
        (1, i, ("assistant", "user")[i % 2], text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (2, None, "assistant", "last"),
        (2, -9, None, TURN_END),
        (2, 2**62, "system", "late"),
    ]
    rows += [(3, 3, "assistant", f"tie {i % 20}") for i in range(50)] + [
        (3, 4, "a\nb", "")
    ]
    rows += [(None, 0, "user", "no conversation"), (None, 7, "assistant", "nor here")]
    expected = defaultdict(list)
    for conv_id, turn, role, text in rows:
        expected[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    windows_df = format_chats(
        make_chats(spark, rows), WindowLimits(64, segment_turns=4)
    )
    assert windows_df.filter("conv_id = 3").select("segment").distinct().count() == 13
    audits = audit_windows(windows_df).collect()
    assert len(audits) == len(expected)
    for audit in audits:
        turns = [turn[2:] for turn in sorted(expected[audit.conv_id])]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert audit.turns_sha256 == sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        )
        assert (audit.n_turns, audit.loss_chars) == (len(turns), len(loss_text))
        assert audit.loss_sha256 == sha256(loss_text)


def test_audit_avoids_shuffle_and_is_order_independent(spark):
    rows = [
        (conv_id, i, ("user", "assistant")[i % 2], generate_text(100 * conv_id + i, 6))
        for conv_id in range(12)
        for i in range(conv_id + 1)
    ]
    windows_df = format_chats(make_chats(spark, rows), WindowLimits(64))
    audit_df = audit_windows(windows_df)
    assert "Exchange" not in executed_plan(audit_df)
    audits = collect_sorted(audit_df, "conv_id")
    assert [audit["n_turns"] for audit in audits] == list(range(1, 13))
    assert audits[-1]["n_windows"] > 2
    for shuffled_df in (
        windows_df.repartition(3, "window"),
        windows_df.orderBy("conv_id", "is_last", "text"),
    ):
        assert collect_sorted(audit_windows(shuffled_df), "conv_id") == audits


def test_is_last_marks_only_final_window_of_final_segment(spark):
    rows = [
        (n_turns, i, "user", "hi") for n_turns in (3, 4, 5, 8) for i in range(n_turns)
    ]
    windows_df = format_chats(make_chats(spark, rows), WindowLimits(segment_turns=4))
    last_windows = collect_sorted(windows_df.filter("is_last"), "conv_id")
    assert [(row["conv_id"], row["segment"]) for row in last_windows] == [
        (3, 0),
        (4, 0),
        (5, 1),
        (8, 1),
    ]


def test_empty_input_produces_no_windows(spark):
    assert audit_windows(format_chats(make_chats(spark, []))).isEmpty()
