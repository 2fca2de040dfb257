"""Registry of loaded files, with one row per content digest."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.joins import prune_by_keys
from loadbay.operators.scratch import run_concurrently
from loadbay.sinks.stored import StoredTable
from loadbay.sources.digests import is_registry_entry, registered_digests

_SCHEMA = "content_md5 string, file_path string, origin string, registry_lines bigint, part string"
_IMPORTED_PART = "imported"


class Registry:
    """The `<folder>/registry` table, plus a table of the invalid lines rejected on import."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(
            spark, f"{folder}/registry", _SCHEMA, searched_by="content_md5"
        )
        self.invalid_lines = StoredTable(
            spark, f"{folder}/invalid_registry_lines", "entry_id bigint, line string"
        )

    def start_from(self, lines_df: DataFrame) -> None:
        """Import a text registry (entry_id, line), unless this registry is already initialized."""
        if self.table.parts():
            return
        lineage_columns = {"origin": F.lit("registry"), "part": F.lit(_IMPORTED_PART)}
        entries_df = registered_digests(lines_df).withColumns(lineage_columns)
        invalid_df = lines_df.filter(~is_registry_entry(F.col("line")))
        write_tasks = [
            partial(self.invalid_lines.write, invalid_df),
            partial(self.table.write, entries_df, _IMPORTED_PART),
        ]
        run_concurrently(self.table.spark, write_tasks)

    def entries(self) -> DataFrame:
        """Return every registered content_md5, with the `part` that registered it."""
        return self.table.read()

    def digests_outside(self, part: str) -> DataFrame:
        """Return the digests in all other parts, the baseline for every attempt to write `part`."""
        return (
            self.entries().filter(~F.col("part").eqNullSafe(part)).select("content_md5")
        )

    def add(self, files_df: DataFrame, part: str) -> None:
        """Register the new files in `files_df`, which must be materialized and unique on content_md5."""
        registered_df = prune_by_keys(
            self.digests_outside(part), files_df, "content_md5"
        )
        new_files_df = files_df.join(registered_df, "content_md5", "left_anti")
        lineage_columns = {
            "origin": F.lit("landing"),
            "registry_lines": F.lit(0),
            "part": F.lit(part),
        }
        self.table.write(new_files_df.withColumns(lineage_columns), part)
