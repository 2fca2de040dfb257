"""Utilities for building DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

Schema = StructType | str


def _to_struct_type(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def quote_identifier(name: str) -> str:
    """Quote an identifier with backticks so that Spark interprets it literally."""
    return "`" + name.replace("`", "``") + "`"


def exact_column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return F.col(quote_identifier(name))


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    target_dtypes = [
        (field.name, field.dataType.simpleString()) for field in _to_struct_type(schema)
    ]
    if df.dtypes == target_dtypes:
        return df
    return df.selectExpr(
        *[f"CAST({quote_identifier(name)} AS {dtype})" for name, dtype in target_dtypes]
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow so that the optimizer knows its size."""
    struct = _to_struct_type(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_local_df(spark, [], schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
