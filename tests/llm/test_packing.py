"""Tests for tokenization, chunking and best-fit packing."""

import random
import struct
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadbay.llm import tokens
from loadbay.llm.packing import assemble_sequences, pack_documents, pack_pieces
from loadbay.llm.queries import packed_pieces, read_table
from loadbay.llm.tokens import (
    DEFAULT_TOKENIZER,
    Encoder,
    broadcast_tokenizer,
    resolve_vocabulary_path,
)
from loadbay.operators.frames import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_documents

_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "a",
    "the",
    "'s",
    "é",
    "1",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(None, DEFAULT_TOKENIZER))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(spark) -> Encoder:
    return Encoder(*broadcast_tokenizer(spark).value)


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_gapless_sequences(pieces: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=500, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(_FRAGMENTS) | st.text(max_size=2)).map("".join)
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[offsets[n] : offsets[n + 1]].tolist() for n in range(len(texts))]
    assert actual == [ids_of(text) for text in texts]


def test_encoding_is_correct_after_lexicon_cache_reset(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "LEXICON_BYTES", 1)
    for text in ("some words", "some other words"):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_tokenizer(
            spark, str(resolve_vocabulary_path(None, "word_bpe_49k.json"))
        )


def test_edge_case_documents_round_trip_through_packing(spark, ids_of):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127]),
        (None, "no id"),
        (3, "one"),
    ]
    packed_df = pack_documents(make_documents(spark, rows), capacity=64, keep_ids=True)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    count_gapless_sequences(pieces, 64)
    restored = defaultdict(list)
    expected = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert piece.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert piece.piece == 0 or (piece.length, piece.start) == (
            64,
            len(restored[piece.doc_id]),
        )
        restored[piece.doc_id] += ids
    for doc_id, text in rows:
        expected[doc_id] += [*ids_of(text), 2]
    assert restored == expected


@pytest.mark.parametrize(
    "lengths",
    [
        [random.Random(n).randint(1, 100) for n in range(3000)],
        [1] * 5000 + [51] * 200 + [100] * 10,
        [51] * 300 + [25] + [16] * 900,
        [50] * 7,
    ],
    ids=["uniform", "hot size", "several per gap", "exact halves"],
)
def test_packing_is_as_efficient_as_sequential_best_fit(spark, set_option, lengths):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pieces_df = create_local_df(
        spark, [(length, -1) for length in lengths], "length int, offset int"
    )
    packed = pack_pieces(pieces_df, 100).collect()
    assert sorted(piece.length for piece in packed) == sorted(lengths)
    assert count_gapless_sequences(packed, 100) <= 1.005 * sequential_best_fit(
        lengths, 100
    )


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_local_df(spark, [(0,), (None,), (11,), (10,)], "length int"), 10
        )


def test_empty_input_produces_no_pieces(spark):
    assert pack_documents(documents(spark, [])).isEmpty()


def test_sample_corpus_packs_efficiently_without_losing_tokens(spark, data_dir, ids_of):
    pieces = packed_pieces(spark, data_dir).collect()
    token_counts = defaultdict(int)
    for piece in pieces:
        token_counts[piece.doc_id] += piece.length
    docs = read_table(spark, data_dir, "documents").collect()
    assert token_counts == {doc.doc_id: len(ids_of(doc.text)) + 1 for doc in docs}
    baseline_count = sequential_best_fit([piece.length for piece in pieces], 1024)
    assert count_gapless_sequences(pieces, 1024) <= 1.002 * baseline_count
