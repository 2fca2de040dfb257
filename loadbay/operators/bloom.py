"""A table-backed Bloom filter that can be built, stored and probed at any scale.

Each key sets two bits in each of the four 64-bit words of one block, and each block is one row (a
blocked Bloom filter: Putze, Sanders and Singler, 2007). At 12 keys per block, it uses under
3.5 bytes per key and has a false positive rate of about 1 in 2,000.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.filesystem import literal_glob
from loadbay.operators.joins import broadcast_limit, lookup_join
from loadbay.operators.scratch import Measured, scratch_folder

KEYS_PER_BLOCK = 12
# At this load, the filter still rejects two out of three absent keys.
MAX_KEYS_PER_BLOCK = 64
_WORDS = ("word_0", "word_1", "word_2", "word_3")
_BLOCK_BYTES = 8 * (len(_WORDS) + 3)


def _mask(key_hash: Column, word_index: int) -> Column:
    word_hash = F.hash(key_hash, F.lit(word_index))
    one = F.lit(1).cast("bigint")
    first_bit, second_bit = (
        F.call_function("shiftleft", one, F.shiftright(word_hash, shift).bitwiseAND(63))
        for shift in (0, 6)
    )
    return first_bit.bitwiseOR(second_bit)


@dataclass(frozen=True)
class BloomTable:
    """A persisted Bloom filter over 64-bit key hashes."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(
        cls, keys_df: DataFrame, hash_col: str, key_count: int, path: str
    ) -> "BloomTable":
        """Build a filter sized for `key_count` distinct keys and write it to `path`."""
        block_count = key_count // KEYS_PER_BLOCK + 1
        words = [
            F.bit_or(_mask(F.col(hash_col), i)).alias(word)
            for i, word in enumerate(_WORDS)
        ]
        blocks_df = keys_df.groupBy(
            F.pmod(hash_col, F.lit(block_count)).alias("block_no")
        ).agg(*words)
        blocks_df.withColumn(
            "block_count", F.lit(block_count).cast("bigint")
        ).write.parquet(path)
        return cls.load(keys_df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomTable":
        """Load a previously written filter from `path`."""
        schema = ", ".join(
            f"{name} bigint" for name in ("block_no", *_WORDS, "block_count")
        )
        blocks_df = spark.read.schema(schema).parquet(literal_glob(path))
        first_row = blocks_df.select("block_count").first()
        return cls(
            blocks_df.drop("block_count"), first_row.block_count if first_row else 1
        )

    def probe(
        self, df: DataFrame, hash_col: str, output_col: str, spread_by: Sequence[str]
    ) -> DataFrame:
        """Add `output_col`, true for every key in the filter and for rare false positives."""
        joined_df = lookup_join(
            df.withColumn("block_no", F.pmod(hash_col, F.lit(self.block_count))),
            self.blocks,
            ["block_no"],
            "left",
            spread_by=spread_by,
            size_bound=self.block_count * _BLOCK_BYTES,
        )
        missing_bits = [
            _mask(F.col(hash_col), i).bitwiseAND(F.bitwise_not(word))
            for i, word in enumerate(_WORDS)
        ]
        might_contain = reduce(
            lambda left, right: left.bitwiseOR(right), missing_bits
        ).eqNullSafe(0)
        return joined_df.select(*df.columns, might_contain.alias(output_col))


def bloom_prefilter(
    df: DataFrame, build_side: Measured, keys: Sequence[str]
) -> DataFrame:
    """Keep all rows whose `keys` are in `build_side`, plus some false positives.

    Use this to prune wide rows before a join. `df` isn't shuffled, because the filter never exceeds
    `broadcast_limit`. If that size is too small for a selective filter, all rows are returned.
    """
    spark = df.sparkSession
    max_blocks = broadcast_limit(spark) // _BLOCK_BYTES - 1
    if build_side.rows > max_blocks * MAX_KEYS_PER_BLOCK:
        return df
    key_hash = F.xxhash64(*[F.col(key).cast(df.schema[key].dataType) for key in keys])
    hashes_df = build_side.frame.select(key_hash.alias("_hash"))
    capacity = min(build_side.rows, max_blocks * KEYS_PER_BLOCK)
    bloom_filter = BloomTable.build(
        hashes_df, "_hash", capacity, scratch_folder(spark, "filter")
    )
    probed_df = bloom_filter.probe(
        df.withColumn("_hash", key_hash), "_hash", "_is_likely", keys
    )
    return probed_df.filter("_is_likely").drop("_hash", "_is_likely")
