"""Detect license text in documents by diagonal voting, using only built-in Spark functions.

Each word k-gram is hashed and joined to its positions in the templates. A match votes for its
diagonal: its position in the text minus its position in the template. An exact copy puts all votes
on one diagonal, and each inserted or deleted word shifts later votes to an adjacent one. Nearby
diagonals are merged into a span, which is verified against the actual words.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.llm.license_templates import TEMPLATES, Template
from loadbay.llm.rows import literal_table
from loadbay.llm.text import ascii_lower, or_empty, words

# Digits, lowercase ASCII letters and all non-ASCII characters. The JVM matches this many times
# faster than the equivalent negated character class.
LICENSE_WORD = "[a-z0-9\x80-\U0010ffff]+"
MAX_TEMPLATE_WORDS = 200_000

_DOCUMENT = ["doc_id", "text_hash", "n_words"]
_TEMPLATE = ["template", "label", "template_words", "min_similarity"]


def _template_ngrams(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> DataFrame:
    """Validate template sizes and build a broadcast table of their word k-grams and hashes."""
    ngrams = []
    for template_id, template in enumerate(templates):
        text = template.text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        tokens = re.findall(LICENSE_WORD, text)
        if len(tokens) < k:
            raise ValueError(f"the template {template.text!r} has fewer than {k} words")
        values = template_id, template.label, len(tokens), template.min_similarity
        metadata = dict(zip(_TEMPLATE, values, strict=True))
        ngrams += [
            metadata | {"at": i, "wanted": tokens[i : i + k]}
            for i in range(len(tokens) - k + 1)
        ]
    if len(ngrams) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates have more than {MAX_TEMPLATE_WORDS} words")
    schema = """template: int, label: string, template_words: int, min_similarity: double,
        at: int, wanted: array<string>"""
    ngram_hash = F.xxhash64(*[F.get("wanted", n) for n in range(k)])
    return F.broadcast(
        literal_table(spark, ngrams, schema).withColumn("hash", ngram_hash)
    )


def _text_ngrams(docs_df: DataFrame, k: int) -> DataFrame:
    """Explode texts into hashed word k-grams. Shorter texts get one row with a null `place`."""
    tokenized_df = docs_df.select(
        "doc_id",
        F.xxhash64(or_empty("text")).alias("text_hash"),
        words(ascii_lower(or_empty("text")), LICENSE_WORD).alias("words"),
    )
    ngram_count = F.greatest(F.size("words") - (k - 1), F.lit(0))
    shifted_words = [
        F.slice("words", n + 1, ngram_count).alias(f"w{n}") for n in range(k)
    ]
    return (
        tokenized_df.select(
            "doc_id",
            "text_hash",
            F.size("words").cast("bigint").alias("n_words"),
            F.arrays_zip(*shifted_words).alias("grams"),
        )
        .select(*_DOCUMENT, F.posexplode_outer("grams").alias("place", "gram"))
        .withColumn("hash", F.xxhash64(*[f"gram.w{n}" for n in range(k)]))
    )


def _count_diagonal_votes(
    docs_df: DataFrame, templates: Sequence[Template], k: int
) -> DataFrame:
    """Collect votes per diagonal, keeping each text's first row so unmatched texts aren't lost."""
    words_match = F.array(*[f"gram.w{n}" for n in range(k)]) == F.col("wanted")
    return (
        _text_ngrams(docs_df, k)
        .join(_template_ngrams(docs_df.sparkSession, templates, k), "hash", "left")
        .filter("template IS NOT NULL OR coalesce(place, 0) = 0")
        .select(*_DOCUMENT, *_TEMPLATE, "place", "at", words_match.alias("is_true"))
        .repartition("doc_id", "text_hash")
        .groupBy(
            *_DOCUMENT, *_TEMPLATE, (F.col("place") - F.col("at")).alias("diagonal")
        )
        .agg(F.collect_set(F.struct("place", "at", "is_true")).alias("votes"))
    )


def _merge_adjacent_diagonals(diagonals_df: DataFrame, max_drift: int) -> DataFrame:
    """Merge votes into spans. Consecutive copies are a template length apart, so stay separate."""
    diagonal_window = Window.partitionBy(*_DOCUMENT, "template").orderBy("diagonal")
    allowed_edits = F.floor((1 - F.col("min_similarity")) * F.col("template_words"))
    gap = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    return (
        diagonals_df.withColumn(
            "breaks", gap > F.least(allowed_edits, F.lit(max_drift))
        )
        .withColumn("span_no", F.count_if("breaks").over(diagonal_window))
        .groupBy(*_DOCUMENT, *_TEMPLATE, "span_no")
        .agg(F.flatten(F.collect_list("votes")).alias("votes"))
    )


def _verify_spans(spans_df: DataFrame, k: int) -> DataFrame:
    """Drop votes caused by hash collisions, then compute each span's bounds and similarity."""
    matched_positions = F.flatten(
        F.transform("votes.at", lambda pos: F.sequence(pos, pos + (k - 1)))
    )
    max_length = F.greatest("template_words", F.col("end") - F.col("start"))
    return (
        spans_df.withColumn("votes", F.filter("votes", lambda vote: vote["is_true"]))
        .withColumn("start", F.array_min("votes.place").cast("bigint"))
        .withColumn("end", F.array_max("votes.place").cast("bigint") + k)
        .withColumn(
            "similarity", F.size(F.array_distinct(matched_positions)) / max_length
        )
    )


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Return doc_id, n_words and spans, each document's template matches sorted by start.

    A span has start and end (0-based word offsets, end exclusive), template (its index), label and
    similarity: the number of aligned template words divided by the template or span length,
    whichever is longer. Up to `max_drift` words may be inserted or deleted at any one position.

    Matching ignores ASCII case and punctuation. Null, empty or short texts have no spans.
    Overlapping spans are all reported. Rows are deduplicated by doc_id and text. Text is read
    once, and only matches and one row per document are shuffled.
    """
    verified_df = _verify_spans(
        _merge_adjacent_diagonals(
            _count_diagonal_votes(docs_df, templates, k), max_drift
        ),
        k,
    )
    span = F.struct("start", "end", "template", "label", "similarity")
    accepted_span = F.when(F.col("similarity") >= F.col("min_similarity"), span)
    return (
        verified_df.groupBy(*_DOCUMENT)
        .agg(F.sort_array(F.collect_list(accepted_span)).alias("spans"))
        .drop("text_hash")
    )
