"""Validate audit columns and deduplicate staging rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.arrays import names_where
from loadbay.functions.audit import row_key
from loadbay.operators.joins import lookup_join
from loadbay.operators.scratch import output_folder, write_and_read
from loadbay.plans.warehouse.rollback import LOAD_KEY
from loadbay.settings import LOAD_USER, NEW_ROW_CODE, PROCESSED_ROW_CODE, SOURCE_SYSTEM
from loadbay.sources.tables import StagingArea


def check_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staging rows with invalid audit columns, which make their lineage unreliable.

    `faults` lists the failed checks: a malformed key or batch id, an unknown process code, user or
    source, and missing or out-of-order timestamps.
    """
    inserted_at = F.col("etl_insrt_dttm")
    extracted_at = F.col("fork_extract_dttm")
    data_date = F.col("fork_data_date")
    rules = {
        "bad_key": F.octet_length("etl_unique_key") == 16,
        "bad_process_code": F.col("etl_prcs_cd").isin(NEW_ROW_CODE, PROCESSED_ROW_CODE),
        "bad_user": F.col("etl_insrt_user_id") == LOAD_USER,
        "bad_source": F.col("etl_src_sys_cd") == SOURCE_SYSTEM,
        "bad_batch": F.col("etl_batch_id").rlike(r"^[0-9]{14}\z"),
        "missing_time": inserted_at.isNotNull()
        & extracted_at.isNotNull()
        & data_date.isNotNull(),
    }
    violations = {name: ~is_valid.eqNullSafe(True) for name, is_valid in rules.items()}
    violations["time_order"] = (inserted_at < extracted_at) | (extracted_at < data_date)
    return (
        StagingArea(spark, data_dir)
        .read("staged_rows")
        .filter(F.greatest(*violations.values()))
        .select(
            "table_name",
            row_key().alias("row_key"),
            names_where(violations).alias("faults"),
        )
    )


def with_kept_keys(staged_rows: DataFrame) -> DataFrame:
    """Add kept_key, the key of the first inserted copy, to each duplicate row within a load.

    Rows are grouped by a content digest to avoid shuffling the cells.
    """
    content = F.to_json(
        F.struct("cells", *[F.col(name).cast("string") for name in LOAD_KEY])
    )
    hashed_rows = staged_rows.withColumn("content", F.unhex(F.sha2(content, 256)))
    sort_key = F.struct(F.isnull("etl_insrt_dttm"), "etl_insrt_dttm", "etl_unique_key")
    first_keys = (
        hashed_rows.groupBy("content")
        .agg(
            F.min(sort_key)["etl_unique_key"].alias("first_key"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    kept_key = row_key(F.nullif("first_key", "etl_unique_key")).alias("kept_key")
    joined = lookup_join(
        hashed_rows, first_keys, ["content"], "left", spread_by=["etl_unique_key"]
    )
    return joined.select(*staged_rows.columns, kept_key)


def deduplicate_staged_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove and return duplicate rows that a retry inserted under new keys.

    Among rows with identical cells from the same load, the first inserted is kept. One pass writes
    the retained rows to `staged_rows/removed=false` and the audit table `staged_rows/removed=true`.
    """
    flagged_rows = with_kept_keys(StagingArea(spark, data_dir).read("staged_rows"))
    written_rows = write_and_read(
        flagged_rows.withColumn("removed", F.col("kept_key").isNotNull()),
        f"{output_folder(spark, output_dir)}/staged_rows",
        "removed",
    )
    return written_rows.filter("removed").select(
        "table_name", row_key().alias("row_key"), "etl_batch_id", "kept_key"
    )
