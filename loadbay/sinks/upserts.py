"""A keyed table for streaming upserts, with write cost proportional to each increment's size."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.operators.frames import conform_to_schema
from loadbay.operators.joins import MAX_PUSHDOWN_VALUES, lookup_join
from loadbay.sinks.stored import StoredTable

COMPACT_EVERY = 8


def _span(increment: int) -> int:
    """Return the number of increments stored in this increment's part, up to and including it."""
    span = 1
    while (increment + 1) % (span * COMPACT_EVERY) == 0:
        span *= COMPACT_EVERY
    return span


def _parts_between(first: int, last: int) -> Iterator[str]:
    while last >= first:
        yield str(last)
        last -= _span(last)


class UpsertTable:
    """A merge-on-read table: increments store only changed keys, and reads return the latest rows.

    Increments are numbered from 0. Every `COMPACT_EVERY`-th one compacts that many parts into its
    own, and compacted parts are merged the same way, so read and write amplification both grow
    logarithmically with the number of increments. Rewriting an increment replaces it, which makes
    replays after a failure idempotent. Rows are stored sorted by the first key column.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.stored = StoredTable(spark, path, f"{schema}, increment bigint")
        self.keys = keys

    def _between(self, first: int, last: int) -> DataFrame:
        return self.stored.read(list(_parts_between(first, last)))

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_increment = F.max("increment").over(Window.partitionBy(*self.keys))
        return (
            rows.withColumn("newest", latest_increment)
            .filter("increment = newest")
            .drop("newest")
        )

    def upsert(self, rows: DataFrame, increment: int) -> None:
        """Upsert `rows`, replacing all stored rows with a matching key."""
        rows = conform_to_schema(
            rows.withColumn("increment", F.lit(increment)), self.stored.schema
        )
        if (span := _span(increment)) > 1:
            previous_df = self._between(increment + 1 - span, increment - 1)
            rows = self._newest(rows.union(previous_df)).repartitionByRange(*self.keys)
        self.stored.write(rows.sortWithinPartitions(self.keys[0]), str(increment))

    def read(self) -> DataFrame:
        """Return the latest rows for each key."""
        latest_increment = max(map(int, self.stored.parts()), default=-1)
        return self._newest(self._between(0, latest_increment)).drop("increment")

    def read_touched(self, increment: int) -> DataFrame:
        """Return the rows as of `increment` that share a non-null first key with its upserts."""
        key_column = self.keys[0]
        df = self._between(0, increment)
        if increment:
            updates_df = self.stored.read([str(increment)]).filter(
                F.col("increment") == increment
            )
            updated_keys_df = updates_df.select(key_column).distinct()
            key_values = [
                value
                for (value,) in updated_keys_df.limit(MAX_PUSHDOWN_VALUES + 1).collect()
            ]
            if len(key_values) <= MAX_PUSHDOWN_VALUES:
                df = df.filter(F.col(key_column).isin(key_values))
            else:
                df = lookup_join(
                    df, updated_keys_df, [key_column], "left_semi", spread_by=self.keys
                )
        return self._newest(df).drop("increment")
