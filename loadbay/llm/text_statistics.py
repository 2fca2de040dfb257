"""Language-independent statistics on text structure."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions.binding import bind
from loadbay.llm.text import count_matches, non_blank_lines, map_windows, words

# The match count of each pattern is normalized by the text's word count.
_RUNS_PER_WORD = {
    "capital_runs": r"\p{Lu}{2,}",
    "numbers": r"[0-9]+",
    "symbol_runs": r"[#*$%&|<>=~^_@\\{}\[\]]+",
    "exclamations": r"[!?]+",
    "pauses": r"[.,;:]+",
}
STATISTICS = (
    "words",
    "word_length",
    "line_words",
    "distinct_words",
    "distinct_pairs",
    "distinct_lines",
    *_RUNS_PER_WORD,
)


def _per_item_rate(count: Column, items: Column) -> Column:
    return count / F.greatest(F.size(items), F.lit(1))


def _distinct_ratio(items: Column) -> Column:
    return F.coalesce(
        F.try_divide(F.size(F.array_distinct(items)), F.size(items)), F.lit(1.0)
    )


def text_statistics(text: Column) -> Column:
    """Compute `STATISTICS` for a non-null text and return them as a struct of doubles."""

    def compute_statistics(parts: Column) -> Column:
        hashes = parts["word_hashes"]
        lines = parts["lines"]
        values = {
            "words": F.size(hashes).cast("double"),
            "word_length": _per_item_rate(F.length(text), hashes),
            "line_words": _per_item_rate(F.size(hashes), lines),
            "distinct_words": _distinct_ratio(hashes),
            "distinct_pairs": bind(map_windows(hashes, 2, F.xxhash64), _distinct_ratio),
            "distinct_lines": _distinct_ratio(lines),
        } | {
            name: _per_item_rate(count_matches(text, pattern), hashes)
            for name, pattern in _RUNS_PER_WORD.items()
        }
        return F.struct(*[values[name].alias(name) for name in STATISTICS])

    word_hashes = F.transform(words(text), lambda word: F.xxhash64(word)).alias(
        "word_hashes"
    )
    return bind(
        F.struct(word_hashes, non_blank_lines(text).alias("lines")), compute_statistics
    )
