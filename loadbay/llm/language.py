"""Identify a text's language with unigram models over a fixed subword vocabulary.

Each language has its own probabilities for the same pieces. The forward algorithm sums a text's
likelihood over all segmentations, so no tokenizer's choice of segmentation biases the result toward
a language. The probabilities are trained by expectation maximisation (EM) over the same sums
(Kudo, "Subword Regularization", 2018).
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.batches import (
    SLICE_BYTES,
    WordIndex,
    split_texts,
    split_by_size,
    slice_text_batches,
    utf8_bytes,
)
from loadbay.llm.lattice import Lattice, PieceTrie
from loadbay.llm.rows import bounded_sample
from loadbay.llm.text import or_empty, words
from loadbay.llm.tokens import resolve_vocabulary_path
from loadbay.operators.frames import create_local_df
from loadbay.operators.scratch import materialize

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Probability mass that each language distributes uniformly over all pieces, including unseen ones.
SMOOTHING = 0.01
# Per-task memory limits, in array elements, for the word likelihood cache and for one lattice.
LEXICON_CELLS = 4 << 20
LATTICE_CELLS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models: `log_probs` is pieces x languages, `log_priors` has one entry per language."""

    trie: PieceTrie
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probs: np.ndarray


def read_vocabulary(path: str | None = None) -> PieceTrie:
    """Load a vocabulary from a rank file whose lines each start with a Base64-encoded piece."""
    lines = resolve_vocabulary_path(path, DEFAULT_VOCABULARY).read_bytes().splitlines()
    return PieceTrie(base64.b64decode(line.partition(b" ")[0]) for line in lines)


def _broadcast_pickled(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value pickled with its class definitions, which executors may not have."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def _normalize_words(text: Column) -> Column:
    """Lowercase the text and keep only its letter sequences, each prefixed with one space."""
    return F.rtrim(
        F.regexp_replace(F.concat(F.lit(" "), F.lower(text)), r"[^\p{L}\p{M}]+", " ")
    )


def _run_em_step(
    word_counts_df: DataFrame, trie_bc: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    """Run one EM iteration, collecting at most pieces x languages sums to the driver."""
    log_probs_bc = word_counts_df.sparkSession.sparkContext.broadcast(log_probs)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = cloudpickle.loads(trie_bc.value)
        for batch in slice_text_batches(batches, "word", LATTICE_CELLS):
            for language in batch["language"].unique().to_pylist():
                language_batch = batch.filter(pc.equal(batch["language"], language))
                counts = Lattice(trie, language_batch["word"]).expected_counts(
                    log_probs_bc.value[:, language].copy(),
                    language_batch["count"].to_numpy(),
                )
                piece_ids = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "piece": piece_ids,
                        "language": np.full(len(piece_ids), language),
                        "uses": counts[piece_ids],
                    }
                )

    expected_counts_df = word_counts_df.mapInArrow(
        run_e_step, "piece bigint, language bigint, uses double"
    )
    totals = (
        expected_counts_df.groupBy("piece", "language")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    log_probs_bc.unpersist()
    counts = np.zeros(log_probs.shape)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    return np.log((1 - SMOOTHING) * probs + SMOOTHING / len(counts)).astype(np.float32)


def train_language_model(
    docs_df: DataFrame,
    vocabulary: PieceTrie | None = None,
    max_docs_per_language: int = 4000,
    iterations: int = 3,
) -> LanguageModel:
    """Train on the `text` and `lang` of up to `max_docs_per_language` document IDs per language.

    IDs are sampled by hash. Rows with a null lang or doc_id are ignored; if no rows remain, the
    model has no languages. Raises ValueError if there are more than `MAX_LANGUAGES` languages.
    """
    spark = docs_df.sparkSession
    trie = vocabulary or read_vocabulary()
    labelled_df = docs_df.select("doc_id", "lang", "text").dropna(
        subset=["doc_id", "lang"]
    )
    lang_counts = sorted(
        map(
            tuple,
            labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect(),
        )
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    lang_rows = [(lang_id, *row) for lang_id, row in enumerate(lang_counts)]
    languages_df = F.broadcast(
        create_local_df(spark, lang_rows, "language int, lang string, docs bigint")
    )
    ids_df = labelled_df.drop("text").join(languages_df, "lang")
    sampled_ids_df = bounded_sample(
        ids_df, max_docs_per_language, F.col("docs"), per=["language"]
    )
    word_counts_df = materialize(
        labelled_df.join(F.broadcast(sampled_ids_df), ["doc_id", "lang"])
        .select(
            "language",
            F.explode(words(_normalize_words(or_empty("text")), " [^ ]+")).alias(
                "word"
            ),
        )
        .groupBy("language", "word")
        .count()
    )

    trie_bc = _broadcast_pickled(spark, trie)
    log_probs = np.full(
        (len(trie.pieces), len(lang_counts)), -np.log(len(trie.pieces)), np.float32
    )
    for _ in range(iterations):
        log_probs = _run_em_step(word_counts_df, trie_bc, log_probs)
    trie_bc.unpersist()
    doc_counts = np.array([count for _, count in lang_counts], float)
    labels = tuple(lang for lang, _ in lang_counts)
    return LanguageModel(
        trie, labels, np.log(doc_counts / max(doc_counts.sum(), 1)), log_probs
    )


class _Scorer:
    """Score texts, caching each word's likelihoods per task since pieces never span words."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._forget()

    def _forget(self) -> None:
        self._lexicon = WordIndex()
        self._of_word = np.zeros((0, len(self._model.languages)), np.float32)

    def _learn(self, new_words: pa.Array) -> None:
        trie = self._model.trie
        log_probs = self._model.log_probs
        byte_lengths = pc.binary_length(new_words).to_numpy()
        new_scores = [
            Lattice(trie, new_words.slice(*span)).log_likelihoods(log_probs)
            for span in split_by_size(byte_lengths, LATTICE_CELLS // log_probs.shape[1])
        ]
        self._of_word = np.concatenate([self._of_word, *new_scores])

    def log_joint(self, texts: pa.Array) -> np.ndarray:
        """Return log(prior * likelihood) as a texts x languages array."""
        if (
            self._of_word.size > LEXICON_CELLS
            or self._lexicon.words.nbytes > 8 * SLICE_BYTES
        ):
            self._forget()
        data, offsets = utf8_bytes(texts)
        batch_words, text_offsets = split_texts(data, offsets, data == ord(" "))
        word_ids, new_words = self._lexicon.number(batch_words)
        self._learn(new_words)
        text_ids = np.repeat(np.arange(len(texts)), np.diff(text_offsets))
        log_likelihoods = [
            np.bincount(text_ids, scores[word_ids], len(texts))
            for scores in self._of_word.T
        ]
        return np.column_stack(log_likelihoods) + self._model.log_priors


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred and score (the prediction's posterior probability) for every row.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no
    languages. Ties are broken by language name in ascending order. No shuffle is required.
    """
    doc_id = F.col("doc_id").cast("bigint")
    if not model.languages:
        return docs_df.select(
            doc_id, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    model_bc = _broadcast_pickled(docs_df.sparkSession, model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = cloudpickle.loads(model_bc.value)
        scorer = _Scorer(local_model)
        labels = pa.array(local_model.languages)
        for batch in slice_text_batches(batches, "text"):
            log_joint = scorer.log_joint(batch["text"])
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_words = pc.not_equal(batch["text"], "")
            predictions = labels.take(log_joint.argmax(axis=1))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pc.if_else(has_words, predictions, UNDETERMINED),
                    "score": pc.if_else(has_words, posterior, 0.0),
                }
            )

    text = or_empty("text")
    normalized_text = F.when(text.rlike(r"\p{L}"), _normalize_words(text)).otherwise("")
    return docs_df.select(doc_id, normalized_text.alias("text")).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double"
    )
