"""Materialize intermediate results as tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage and gives the optimizer accurate
size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, replace
from functools import cache
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from loadbay import filesystem
from loadbay.operators.frames import quote_identifier

CONCURRENT_ACTIONS = 8

_Result = TypeVar("_Result")
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _checkpoint_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="loadbay-"))
    return context.getCheckpointDir()


@cache
def _application_folder(context: SparkContext, checkpoint_folder: str) -> str:
    return filesystem.TemporaryFolder(context, checkpoint_folder).path


def _scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    return _current_scope.get() or _application_folder(
        context, _checkpoint_folder(spark)
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared storage path, deleted when the application or `scratch_scope` ends."""
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so a long-running job doesn't fill the disk.

    DataFrames materialized inside the block can't be read after it exits.
    """
    temp_dir = filesystem.TemporaryFolder(spark.sparkContext, _scratch_root(spark))
    token = _current_scope.set(temp_dir.path)
    try:
        yield
    finally:
        _current_scope.reset(token)
        temp_dir.remove()


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new scratch path."""
    return output_dir or scratch_folder(spark, "output")


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(filesystem.literal_glob(path))


def write_and_read(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `df` to a new Parquet table and read it back, with partition columns last."""
    df.write.partitionBy(*partition_by).parquet(path)
    return _read_back(df, path)


def _scratch_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer without dictionary encoding, which isn't worthwhile for one or two reads."""
    return df.write.option("parquet.enable.dictionary", False)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, so downstream steps don't recompute it."""
    path = scratch_folder(df.sparkSession, "step")
    _scratch_writer(df).parquet(path)
    return _read_back(df, path)


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count and estimated in-memory size."""

    frame: DataFrame
    rows: int
    size_bytes: int

    def select(self, *columns: Column | str) -> "Measured":
        """Select or rename existing columns, keeping the original size as an upper bound."""
        return replace(self, frame=self.frame.select(*columns))


def _row_size_sql(schema: StructType) -> str:
    size_exprs = [f"{8 * (len(schema) + 2)}L"]
    for field in schema:
        name = quote_identifier(field.name)
        dtype = field.dataType
        if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, IntegralType):
            size_exprs.append(f"8 * coalesce(array_size({name}), 0)")
        elif isinstance(
            dtype, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size_exprs.append(f"coalesce(octet_length(CAST({name} AS STRING)), 0)")
    return " + ".join(size_exprs)


def materialize_with_size(df: DataFrame) -> Measured:
    """Materialize `df` and collect its row count and estimated size in the same pass."""
    observation = Observation()
    metrics = F.expr("count(*) AS rows"), F.expr(
        f"sum({_row_size_sql(df.schema)}) AS bytes"
    )
    materialized = materialize(df.observe(observation, *metrics))
    stats = observation.get
    return Measured(materialized, stats["rows"], stats["bytes"] or 0)


def route(df: DataFrame, route_id: Column) -> dict[int, DataFrame]:
    """Split `df` in one pass by a small integer key, such as the index of the target table."""
    base_dir = scratch_folder(df.sparkSession, "routed")
    _scratch_writer(df.withColumn("route", route_id)).partitionBy("route").parquet(
        base_dir
    )
    paths = filesystem.glob_paths(df.sparkSession.sparkContext, base_dir, "route=*")
    return {int(path.rpartition("=")[2]): _read_back(df, path) for path in paths}


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], _Result]],
    max_workers: int = CONCURRENT_ACTIONS,
) -> list[_Result]:
    """Run independent Spark actions concurrently, so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
