"""Typed claim columns shared by several jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.binding import evaluate_once
from loadbay.functions.cells import spark_type
from loadbay.operators.layouts import insertable_lines, select_typed
from loadbay.sources.config import LoadConfig
from loadbay.sources.landing import SOURCE_ORDER

CLAIM_TABLE = "CLAIM"
CLAIM_COLUMNS = {
    "CLAIM_ID": "INTEGER",
    "MEMBER_ID": "INTEGER",
    "PROVIDER_ID": "INTEGER",
    "PRIOR_CLAIM_ID": "INTEGER",
    "SERVICE_DATE": "DATE",
    "STATUS_CD": "TEXT",
    "BILLED_AMT": "DECIMAL",
    "REMARK": "TEXT",
    "UPDATE_DATE": "DATE",
}


def claim_columns(staged_rows: DataFrame) -> list[Column]:
    """Return the typed claim columns with lowercase names, filling missing columns with null."""

    def column_or_null(name: str) -> Column:
        return F.col(name) if name in staged_rows.columns else F.lit(None)

    return [
        column_or_null(name).try_cast(spark_type(data_type)).alias(name.lower())
        for name, data_type in CLAIM_COLUMNS.items()
    ]


def claim_versions(checked_lines: DataFrame, config: LoadConfig) -> DataFrame:
    """Return typed claims with source_order for the insertable CLAIM lines that have a claim_id."""
    source_order = F.struct(*SOURCE_ORDER, "line_pos", "file_id").alias("source_order")
    insertable = insertable_lines(checked_lines)
    layout = config.layout(CLAIM_TABLE)
    typed_rows = (
        select_typed(insertable, layout, source_order)
        if layout
        else insertable.select(source_order)
    )
    claims = typed_rows.select(*claim_columns(typed_rows), "source_order")
    return claims.withColumn("claim_id", evaluate_once(F.col("claim_id"))).filter(
        "claim_id IS NOT NULL"
    )
