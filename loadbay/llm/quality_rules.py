"""Keep the documents that read like trusted ones, with built-in functions only.

Two multinomials over hashed tokens and token pairs describe the trusted documents and the raw
corpus (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). A
document's score is its log-likelihood ratio between them per n-gram, and a fixed threshold decides.
Before that, base rules turn away texts that are too short or mostly repeat themselves.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.binding import bind
from loadbay.llm.rows import bounded_sample
from loadbay.llm.text import (
    count_matches,
    non_blank_lines,
    map_windows,
    or_empty,
    words,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL = r"[#*$%&|<>]"

BUCKETS = 1 << 15
# Added to both counts of a bucket, so that a rare one says little.
PSEUDO_COUNT = 2.0
# Text that is as common among the trusted as in the corpus scores about 0; this leaves a margin.
MIN_LOG_RATIO = -0.3
# A text with many copies counts as one in this many documents at most.
DOMINANT_TEXTS = 10_000
MAX_TRUSTED = 1_000_000

# Runs of letters and digits, and runs of other visible characters.
_TOKEN_REGEX = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"


def _ngram_hashes(text: Column) -> Column:
    """The hashes of all tokens, in their case, and of all pairs of neighbours."""
    tokens = F.transform(words(text, _TOKEN_REGEX), lambda token: F.xxhash64(token))
    return bind(
        tokens, lambda hashes: F.concat(hashes, map_windows(hashes, 2, F.xxhash64))
    )


def _dominant_text_weights(texts: DataFrame) -> DataFrame:
    """text_hash and the weight of each copy, for fewer than `DOMINANT_TEXTS` texts.

    Otherwise the copies of one clean text could make its n-grams look typical of raw data.
    """
    most_copies = max(1.0, texts.count() / DOMINANT_TEXTS)
    return (
        texts.groupBy("text_hash")
        .count()
        .filter(F.col("count") > most_copies)
        .select("text_hash", (most_copies / F.col("count")).alias("weight"))
    )


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    max_trusted: int = 200_000,
    buckets: int = BUCKETS,
) -> list[float]:
    """Each bucket's log probability among the `trusted` doc_ids, less that in all `docs`.

    The corpus is counted whole. Of the trusted ids, at most `max_trusted` are used, chosen by hash.
    Without any trusted text all ratios are 0, which leaves the verdict to the base rules. Tasks
    add up their counts before the shuffle, and `buckets` rows are collected.
    """
    if max_trusted > MAX_TRUSTED:
        raise ValueError(
            f"more than {MAX_TRUSTED} trusted ids are too many to broadcast"
        )
    chosen = bounded_sample(
        trusted.select("doc_id"), max_trusted, F.lit(trusted.count())
    )
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    weight = F.coalesce("weight", F.lit(1.0))
    counts = (
        texts.join(F.broadcast(_dominant_text_weights(texts)), "text_hash", "left")
        .join(
            F.broadcast(chosen.withColumn("is_trusted", F.lit(True))), "doc_id", "left"
        )
        .select(
            "weight",
            "is_trusted",
            F.explode(_ngram_hashes(or_empty("text"))).alias("hash"),
        )
        .groupBy(F.pmod("hash", F.lit(buckets)))
        .agg(F.sum(weight), F.sum(F.when(F.col("is_trusted"), weight).otherwise(0.0)))
        .collect()
    )
    trusted_share = sum(row[2] for row in counts) / (sum(row[1] for row in counts) or 1)
    log_ratios = [0.0] * buckets
    for bucket, raw, target in counts:
        ratio = (target + PSEUDO_COUNT) / (raw * trusted_share + PSEUDO_COUNT)
        log_ratios[bucket] = round(math.log(ratio), 4)
    return log_ratios


def mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    """The text's log-likelihood ratio per n-gram; 0 without any."""
    table = F.split(F.lit(",".join(map(str, log_ratios))), ",").cast("array<double>")

    def add(total: Column, gram: Column) -> Column:
        return total + F.get(table, F.pmod(gram, F.lit(len(log_ratios))).cast("int"))

    return bind(
        _ngram_hashes(text),
        lambda grams: F.aggregate(grams, F.lit(0.0), add)
        / F.greatest(F.size(grams), F.lit(1)),
    )


def _count_repeated_words(found: Column) -> Column:
    """How many words lie in a window that occurs twice. Windows are compared by a 64-bit hash."""

    def covered(in_order: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["hash"].isin(
                *[F.get(in_order, at + side)["hash"] for side in (-1, 1)]
            )

        places = F.transform(
            F.filter(in_order, has_twin),
            lambda window: F.sequence(
                window["start"], window["start"] + (REPEAT_WINDOW - 1)
            ),
        )
        return F.size(F.array_distinct(F.flatten(places)))

    def count(hashes: Column) -> Column:
        windows = F.transform(
            hashes, lambda value, at: F.struct(value.alias("hash"), at.alias("start"))
        )
        all_differ = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_differ, 0).otherwise(bind(F.sort_array(windows), covered))

    return bind(map_windows(found, REPEAT_WINDOW, F.xxhash64), count)


def base_metrics(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""

    def measures(found: Column) -> Column:
        values = {
            "n_words": F.size(found),
            "word_chars": F.length(F.array_join(found, "")),
            "n_symbols": count_matches(text, SYMBOL),
            "n_dup_lines": bind(
                non_blank_lines(text),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(found),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in values.items()]
        )

    return bind(words(text), measures)


def _fails_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    repeats = (
        n_repeat_words.cast("bigint") * 100
        > n_words.cast("bigint") * MAX_REPEAT_PERCENT
    )
    return (n_words < MIN_WORDS) | repeats


def evaluate_quality(
    docs: DataFrame, log_ratios: Sequence[float], threshold: float = MIN_LOG_RATIO
) -> DataFrame:
    """doc_id, the `base_measures`, base_failed, kept and log_ratio, for every row.

    word_chars counts the code points of words, and n_dup_lines the lines with a word that equal an
    earlier line. The base rules fail a text of under 50 words, so a null or empty one too, and one
    with over half its words in 3-word windows that it repeats. Any other is kept if its log_ratio
    reaches the threshold, so equal texts fare alike. Nothing is shuffled.
    """
    text = or_empty("text")
    failed = _fails_base_rules(F.col("base.n_words"), F.col("base.n_repeat_words"))
    return docs.select(
        "doc_id",
        base_metrics(text).alias("base"),
        mean_log_ratio(text, log_ratios).alias("log_ratio"),
    ).select(
        "doc_id",
        "base.*",
        failed.alias("base_failed"),
        (~failed & (F.col("log_ratio") >= threshold)).alias("kept"),
        "log_ratio",
    )


def drop_low_quality(
    docs: DataFrame, log_ratios: Sequence[float], threshold: float = MIN_LOG_RATIO
) -> DataFrame:
    """The rows that `judge_quality` keeps."""
    text = or_empty("text")
    failed = bind(
        words(text),
        lambda found: _fails_base_rules(F.size(found), _count_repeated_words(found)),
    )
    return docs.filter(~failed & (mean_log_ratio(text, log_ratios) >= threshold))
