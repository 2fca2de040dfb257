"""The eight audit columns added to every staging row."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, TimestampNTZType

from loadbay.settings import NEW_ROW_CODE, LoadOptions

AUDIT_FIELDS = (
    StructField("etl_unique_key", BinaryType()),
    StructField("etl_prcs_cd", StringType()),
    StructField("etl_insrt_user_id", StringType()),
    StructField("etl_src_sys_cd", StringType()),
    StructField("etl_batch_id", StringType()),
    StructField("etl_insrt_dttm", TimestampNTZType()),
    StructField("fork_extract_dttm", TimestampNTZType()),
    StructField("fork_data_date", TimestampNTZType()),
)
AUDIT_COLUMNS = tuple(field.name for field in AUDIT_FIELDS)


def audit_values(batch_id: str, options: LoadOptions) -> list[Column]:
    """Build the audit columns. Rows must include their file's extract_time and data_date.

    The keys are non-deterministic UUIDs, so materialize the rows before using them.
    """
    return [
        F.expr("unhex(replace(uuid(), '-')) AS etl_unique_key"),
        F.lit(NEW_ROW_CODE).alias("etl_prcs_cd"),
        F.lit(options.load_user).alias("etl_insrt_user_id"),
        F.lit(options.source_system).alias("etl_src_sys_cd"),
        F.lit(batch_id).alias("etl_batch_id"),
        F.expr("localtimestamp() AS etl_insrt_dttm"),
        F.expr("extract_time AS fork_extract_dttm"),
        F.expr("CAST(data_date AS TIMESTAMP_NTZ) AS fork_data_date"),
    ]


def row_key(unique_key: Column | str = "etl_unique_key") -> Column:
    """Format a row's unique key as lowercase hex, as shown in reports."""
    return F.lower(F.hex(unique_key))
