"""Run the operators with their production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality) and `pages`
(page_id, url). The SQL next to a job is a DuckDB reference query for cross-checking its result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.filesystem import literal_glob
from loadbay.llm.exact_dedup import mark_exact_duplicates
from loadbay.llm.language import identify_languages, train_language_model
from loadbay.llm.license_templates import BASE_PHRASES, TEMPLATES
from loadbay.llm.licenses import scan_licenses
from loadbay.llm.mixing import plan_mix
from loadbay.llm.packing import pack_documents
from loadbay.llm.quality_classifier import fit_rule_ensemble, score_quality
from loadbay.llm.quality_rules import fit_log_ratios, evaluate_quality
from loadbay.llm.simhash import group_near_duplicates
from loadbay.llm.urls import apply_url_rules
from loadbay.operators.frames import create_local_df
from loadbay.operators.joins import get_conf_bytes

# Host, path and verdict.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Repartition only if the task count grows by this factor, with at least this many bytes per task.
MIN_REPARTITION_FACTOR = 4
MIN_TASK_BYTES = 1 << 20


def _table_path(data_dir: str, name: str) -> str:
    return literal_glob(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(_table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents` for CPU-bound processing, repartitioning if parallelism is too low.

    A row group is read by a single task, so a few files with one row group each would leave most
    cores idle. Such tables are repartitioned. Tables with many files or large files aren't shuffled.
    """
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    files = spark.read.load(_table_path(data_dir, "documents"), "binaryFile")
    sizes = [file.length for file in files.select("length").take(n_cores)]
    n_tasks = min(n_cores, sum(sizes) // MIN_TASK_BYTES)
    n_splits = len(sizes) + sum(sizes) // get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    return (
        docs.repartition(n_tasks)
        if n_tasks >= MIN_REPARTITION_FACTOR * n_splits
        else docs
    )


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the doc_ids labelled as good quality."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's sequence and offset."""
    return pack_documents(read_documents(spark, data_dir))


BASE_LICENSE_PLACES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
phrases(label, phrase) AS (VALUES
    ('mit', 'under the mit license '),
    ('apache-2', 'apache license version 2 '),
    ('cc-by-nc', 'cc by nc ')),
runs AS (
    SELECT doc_id, start, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward,
        lead(word, 3) OVER onward, '') AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM split)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY start)),
places AS (SELECT doc_id, label, start FROM runs JOIN phrases ON starts_with(run, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base,
    min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, base phrase positions and highest span similarity."""

    def concat_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_spans = F.filter(
        "spans", lambda span: span["template"].isin(base_template_ids)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("bigint").alias("n_base"),
        F.array_min(base_spans["start"]).alias("first_word"),
        F.array_max(base_spans["start"]).alias("last_word"),
        concat_labels(base_spans).alias("base_labels"),
        concat_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to allow or block each page. Pages that match no rule are allowed."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


EXACT_COPIES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id)
        AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM digests
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the document to keep in each group."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix targeting 98% of the maximum entropy, with at most 4 epochs."""
    return plan_mix(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return group_near_duplicates(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    ensemble = fit_rule_ensemble(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, ensemble).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics and whether it resembles those labelled as good."""
    docs = read_documents(spark, data_dir)
    return evaluate_quality(docs, fit_log_ratios(docs, trusted_ids(spark, data_dir)))
