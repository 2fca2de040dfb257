"""Column expressions for text normalization and word tokenization."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# These are the JVM's fastest regex classes. Only U+0020 and U+0009 to U+000D count as whitespace.
WHITE_SPACE = r"\s"
WORD_CHARACTER = r"\S"
WORD = WORD_CHARACTER + "+"


def or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column, pattern: str = WORD) -> Column:
    """Extract all matches of `pattern`, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Return the number of matches of `pattern` as a bigint."""
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def non_blank_lines(text: Column) -> Column:
    """Split the text on LF and drop empty or whitespace-only lines."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))


def map_windows(items: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply `combine(*window)` to each sliding window of `width` array elements, in order."""
    first_items = F.slice(items, 1, F.greatest(F.size(items) - (width - 1), F.lit(0)))
    return F.transform(
        first_items,
        lambda first, i: combine(
            first, *[F.get(items, i + n) for n in range(1, width)]
        ),
    )
