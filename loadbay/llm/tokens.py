"""Encode text as token ids using a public byte-level BPE vocabulary."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from loadbay.llm.batches import (
    WordIndex,
    split_texts,
    lengths_to_offsets,
    ranges,
    utf8_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
LEXICON_BYTES = 16 << 20
WORDS_PER_CALL = 256

# The UTF-8 leading bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_VISIBLE = np.array(
    [byte > 0x20 and byte not in _WIDE_SPACE_BYTES for byte in range(256)]
)


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return `path` if given, otherwise `default_name` in the TOKENIZER_DIR directory."""
    if path:
        return Path(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of {default_name}, or name its folder in TOKENIZER_DIR"
        )
    return Path(os.environ["TOKENIZER_DIR"], default_name)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the `Encoder` arguments, so that only the driver needs the tokenizer file."""
    tokenizer_json = resolve_vocabulary_path(path, DEFAULT_TOKENIZER).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    if (
        not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or not pre_tokenizer.use_regex
        or any(
            [pre_tokenizer.add_prefix_space, tokenizer.truncation, tokenizer.padding]
        )
        or tokenizer.normalizer is not None
        or any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens.values()
        )
    ):
        raise ValueError(
            f"{path} is no plain byte-level tokenizer, which keeps all of a text"
        )
    token_byte_lengths = np.zeros(tokenizer.get_vocab_size(), np.int32)
    for token, token_id in tokenizer.get_vocab().items():
        token_byte_lengths[token_id] = len(
            token.encode() if token_id in added_tokens else token
        )
    return spark.sparkContext.broadcast((tokenizer_json, token_byte_lengths))


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark spaces followed by a visible character in the same text. No token spans these splits."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == 0x20) & _IS_VISIBLE[data[1:]]
    is_word_start[offsets - 1] = False
    return is_word_start[:-1]


class Encoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)` several times faster.

    A byte-level tokenizer encodes each word independently, so each task caches ids by word and
    only tokenizes cache misses. The cache is cleared once its words exceed `LEXICON_BYTES`.
    """

    def __init__(self, tokenizer_json: str, token_byte_lengths: np.ndarray):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._token_bytes = token_byte_lengths
        self._forget()

    def _forget(self) -> None:
        self._lexicon = WordIndex()
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def _encode(self, utf8: np.ndarray) -> list[int]:
        text = utf8.tobytes().decode()
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _learn(self, words: pa.Array) -> None:
        """Encode words in batches and cache their ids, split per word using token byte lengths."""
        data, offsets = utf8_bytes(words)
        is_batch_start = ~_word_starts(data, offsets)[offsets[:-1]]
        is_batch_start[::WORDS_PER_CALL] = True
        batches = np.split(data, offsets[:-1][is_batch_start][1:])
        ids = np.fromiter(chain.from_iterable(map(self._encode, batches)), np.uint32)
        ends = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat uint32 id array and the offsets that delimit them."""
        if self._lexicon.words.nbytes > LEXICON_BYTES:
            self._forget()
        data, offsets = utf8_bytes(texts)
        words, text_offsets = split_texts(data, offsets, _word_starts(data, offsets))
        word_ids, new_words = self._lexicon.number(words)
        if len(new_words):
            self._learn(new_words)
        starts = self._offsets[word_ids]
        lengths = self._offsets[word_ids + 1] - starts
        return (
            self._ids[ranges(starts, lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )
