"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of Parquet tables, and
processes the previous stage's output. All but the last only filter `docs`. Null text is treated as
empty, other columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from loadbay.llm.exact_dedup import drop_exact_duplicates
from loadbay.llm.mixing import MixTarget, mix_sources
from loadbay.llm.packing import pack_documents
from loadbay.llm.quality_rules import drop_low_quality, fit_log_ratios
from loadbay.llm.queries import read_table, trusted_ids
from loadbay.llm.simhash import drop_near_duplicates
from loadbay.operators.scratch import output_folder, write_and_read

# Cap at one epoch so that source mixing doesn't reintroduce duplicates by upsampling.
SINGLE_EPOCH_MIX = MixTarget(entropy=0.95, max_epochs=1.0, budget=None)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or dissimilar to the trusted set in `labels`."""
    return drop_low_quality(docs, fit_log_ratios(docs, trusted_ids(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (first on ties)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources to reach the target entropy. A balanced corpus is unchanged."""
    return mix_sources(docs, SINGLE_EPOCH_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 1024 tokens."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the packed chunks.

    Each stage's output is written to `<output_dir>/<stage name>` and read back by the next stage.
    Without `output_dir`, these tables are temporary and are deleted when the application exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    base_dir = output_folder(spark, output_dir)
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
