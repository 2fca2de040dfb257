"""Mix sources by temperature, with built-in functions only.

A source's weight is its share of the tokens to a power from 0 (all alike) to 1 (as they are),
normalised. The power is lowered until the mix is diverse enough, or until a small source would be
repeated too often. Each source then supplies its weight's part of the token budget: whole epochs,
and the start of one more.

An epoch's order comes from permuting blocks of documents, and the documents in each block. With
about the square root of all documents as the number of blocks, neither a block nor a source's list
of blocks is large, and no source is sorted as a whole.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.llm.rows import row_struct
from loadbay.llm.text import WORD, count_matches, or_empty
from loadbay.operators.scratch import materialize

BISECTION_STEPS = 50
# A source is rare if it runs out in the most even draw of this share of the corpus.
RARE_DRAW = 0.1
# Without a budget, the entropy gives way before the quotas fall below this share of the tokens.
MIN_DRAW = 0.5


@dataclass(frozen=True)
class MixTarget:
    """What a mix aims at.

    `entropy` is that of the weights, as a share of the entropy of equal weights. No document is
    drawn more often than `max_epochs`, rounded up. `budget` is the tokens to draw, as a multiple of
    the corpus; where the limit on epochs can't fill it otherwise, the entropy gives way.

    Without a budget, the weights share out the tokens of the corpus, and a source that runs out
    gives all it may without holding the others back. `entropy` then compares the tokens drawn with
    those that equal weights would draw. It gives way where, with one epoch or more, the quotas
    would cover less than half of the corpus.
    """

    entropy: float = 0.98
    max_epochs: float = 4.0
    budget: float | None = 1.0
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.entropy <= 1 or self.max_epochs <= 0:
            raise ValueError("entropy must lie in 0 to 1, and max_epochs above 0")
        if self.budget is not None and not 0 < self.budget <= self.max_epochs:
            raise ValueError("the budget must lie above 0 and within max_epochs")


@dataclass(frozen=True)
class Temperature:
    """A source of n tokens has the weight n ** exponent / normaliser, in `tokens` overall.

    One below `full_size` counts as the fraction n / full_size of a source of that size.
    """

    exponent: float
    normaliser: float
    tokens: float
    full_size: float = 1.0


def _bisect(holds: Callable[[float], bool], start: float, goal: float) -> float:
    """The point nearest to `goal` at which a condition that `start` meets still holds."""
    if holds(goal):
        return goal
    for _ in range(BISECTION_STEPS):
        middle = (start + goal) / 2
        start, goal = (middle, goal) if holds(middle) else (start, middle)
    return start


def _source_token_cap(sizes: Sequence[tuple[int, int]], tokens: float) -> float:
    """The most that a source gives to the most even draw of `tokens`, given ascending sizes."""
    sources = sum(n for _, n in sizes)
    for size, n in sizes:
        if size * sources >= tokens:
            break
        tokens, sources = tokens - size * n, sources - n
    return tokens / sources


def _solve_without_budget(
    sizes: Sequence[tuple[int, int]], target: MixTarget
) -> Temperature:
    """The highest exponent at which the tokens that the sources can supply are diverse enough.

    A rare source counts as a fraction of a source. So the quota that it couldn't fill goes to the
    others, and it barely raises the entropy that is asked of them.
    """
    corpus = sum(size * n for size, n in sizes)
    tokens = corpus * min(1.0, target.max_epochs)
    full_size = _source_token_cap(sizes, RARE_DRAW * corpus)
    counted = [
        (max(size, full_size), n * min(1, size / full_size)) for size, n in sizes
    ]

    def normaliser(exponent: float) -> float:
        return sum(n * size**exponent for size, n in counted)

    def quotas(exponent: float) -> list[tuple[float, float]]:
        scale = tokens / normaliser(exponent)
        return [
            (min(scale * size**exponent, size * target.max_epochs), n)
            for size, n in counted
        ]

    def drawn(exponent: float) -> float:
        return sum(n * quota for quota, n in quotas(exponent))

    def entropy(exponent: float) -> float:
        total = drawn(exponent)
        return (
            sum(n * quota * math.log(total / quota) for quota, n in quotas(exponent))
            / total
        )

    wanted = target.entropy * entropy(0.0) - 1e-12
    exponent = _bisect(lambda power: entropy(power) >= wanted, 0.0, 1.0)
    exponent = _bisect(lambda power: drawn(power) >= MIN_DRAW * tokens, 1.0, exponent)
    return Temperature(exponent, normaliser(exponent), tokens, full_size)


def solve_temperature(
    sources_by_size: Mapping[int, int], target: MixTarget
) -> Temperature:
    """Meet the target, given how many sources have each positive number of tokens."""
    if not sources_by_size:
        return Temperature(1.0, 1.0, 0.0)
    sizes = sorted(sources_by_size.items())
    if target.budget is None:
        return _solve_without_budget(sizes, target)
    corpus = sum(size * n for size, n in sizes)
    smallest = sizes[0][0]

    def normaliser(exponent: float) -> float:
        return sum(n * size**exponent for size, n in sizes)

    def entropy(exponent: float) -> float:
        total = normaliser(exponent)
        mean_log = sum(n * size**exponent * math.log(size) for size, n in sizes) / total
        return math.log(total) - exponent * mean_log

    def most_tokens(exponent: float) -> float:
        """The smallest source is the first to run out."""
        return target.max_epochs * smallest ** (1 - exponent) * normaliser(exponent)

    wanted = target.entropy * math.log(sum(sources_by_size.values())) - 1e-12
    exponent = _bisect(lambda power: entropy(power) >= wanted, 0.0, 1.0)
    tokens = target.budget * corpus
    exponent = _bisect(lambda power: most_tokens(power) >= tokens, 1.0, exponent)
    return Temperature(exponent, normaliser(exponent), float(tokens))


def _sample_blocks(blocks: DataFrame, target: MixTarget) -> DataFrame:
    """One row for each block and epoch that starts within its source's quota."""
    source = F.col("block.source")
    # There are fewer distinct sizes than the square root of twice the tokens, for any sources.
    sizes = blocks.groupBy(source).agg(F.sum("tokens").alias("size")).filter("size > 0")
    found = solve_temperature(dict(sizes.groupBy("size").count().collect()), target)

    size = F.col("size")
    counted_size = F.greatest(size, F.lit(found.full_size))
    weight = (
        size / counted_size * F.pow(counted_size, found.exponent) / found.normaliser
    )
    quota = F.least(F.round(weight * found.tokens), F.floor(size * target.max_epochs))
    shuffled = F.xxhash64("block", "epoch", F.lit(target.seed))
    permuted = Window.partitionBy(source, "epoch").orderBy(shuffled, "block")
    block_start = (
        F.col("epoch") * size + F.sum("tokens").over(permuted) - F.col("tokens")
    )
    return (
        blocks.withColumn("size", F.sum("tokens").over(Window.partitionBy(source)))
        .withColumns({"weight": weight, "quota": quota.cast("bigint")})
        .filter("quota > 0")
        .withColumn(
            "epoch", F.explode(F.expr("sequence(0, int((quota - 1) DIV size))"))
        )
        .withColumns({"block_start": block_start, "exponent": F.lit(found.exponent)})
        .filter("block_start <= quota")
        .drop("tokens", "size")
    )


def _sample_documents(
    docs: DataFrame, target: MixTarget, tokens: Column | None, keep_rows: bool
) -> DataFrame:
    counted = count_matches(or_empty("text"), WORD) if tokens is None else tokens
    n_tokens = F.greatest(counted.cast("bigint"), F.lit(0)).alias("n_tokens")
    spread = F.xxhash64("doc_id", "n_tokens", F.lit(target.seed))
    number = F.pmod(spread, F.lit(math.isqrt(docs.count()) + 1))
    rows = docs.select(row_struct(), "doc_id", "source", n_tokens).withColumn(
        "block", F.struct("source", number.alias("number"))
    )
    sized = rows if keep_rows else materialize(rows.drop("row"))
    blocks = materialize(sized.groupBy("block").agg(F.sum("n_tokens").alias("tokens")))
    so_far = (
        Window.partitionBy("block", "epoch")
        .orderBy(F.xxhash64(spread, "epoch"), "doc_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sized.join(_sample_blocks(blocks, target), "block")
        .withColumn("end", F.col("block_start") + F.sum("n_tokens").over(so_far))
        .filter("end <= quota")
    )


def plan_mix(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """One row per draw of a document, from rows (doc_id, source, text).

    Returns doc_id, source, epoch (from 0), n_tokens, the source's weight and quota of tokens, the
    exponent, and progress: the share of the quota that is drawn with this document. Reading in
    order of progress interleaves the sources at their weights. A source never exceeds its quota,
    and misses it by less than the next document.

    `tokens` counts a row's tokens; by default these are its words. A null count is 0. Null is a
    source like any other, a source without tokens isn't drawn, and repeated rows are separate
    documents. The same seed gives the same draws under any partitioning.
    """
    return _sample_documents(docs, target, tokens, keep_rows=False).select(
        "doc_id",
        "source",
        "epoch",
        "n_tokens",
        "weight",
        "quota",
        "exponent",
        (F.col("end") / F.col("quota")).alias("progress"),
    )


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Each row as often as `plan_mix` draws it. The texts are read twice and shuffled once."""
    return _sample_documents(docs, target, tokens, keep_rows=True).select("row.*")
