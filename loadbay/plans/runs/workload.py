"""Load volume, throughput and concurrency metrics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.aggregates import sum_where
from loadbay.functions.times import micros_between, timestamp_literal, add_micros
from loadbay.operators.joins import lookup_join
from loadbay.operators.ordering import running_total
from loadbay.operators.scratch import materialize_with_size
from loadbay.sources.runs import run_duration_micros, with_totals
from loadbay.sources.tables import StagingArea

_HOUR_MICROS = 3_600_000_000


def load_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load volume, run outcomes and throughput per table and day.

    Throughput and the exact p95 duration cover only timed runs, which completed successfully. The
    percentile uses a cumulative count, so no task has to hold a full day's durations in memory.
    """
    group_keys = ["table_name", "load_date"]
    runs = (
        StagingArea(spark, data_dir)
        .read("load_runs")
        .withColumns(
            {
                "load_date": F.col("started_at").cast("date"),
                "micros": run_duration_micros(),
            }
        )
    )
    is_timed = F.col("micros").isNotNull()
    records = sum_where(is_timed, "rec_count")
    seconds = F.sum(F.col("micros").cast("decimal(20,0)")) / 1e6
    totals = materialize_with_size(
        with_totals(runs)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("runs"),
            F.count_if("is_clean").alias("clean_runs"),
            F.count("micros").alias("timed_runs"),
            records.alias("records"),
            (records / seconds).alias("records_per_second"),
        )
    )
    duration_counts = runs.filter(is_timed).groupBy(*group_keys, "micros").count()
    cumulative_counts = running_total(
        duration_counts, group_keys, "micros", "count", "not_longer"
    )
    percentiles = (
        lookup_join(cumulative_counts, totals, group_keys, spread_by=["micros"])
        .filter(100 * F.col("not_longer") >= 95 * F.col("timed_runs"))
        .groupBy(*group_keys)
        .agg((F.min("micros") / 1e6).alias("p95_seconds"))
    )
    return totals.frame.join(percentiles, group_keys, "left")


def load_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of concurrent warehouse loads per hour.

    Returns each hour's active runs, peak concurrency and the time the peak was first reached. Uses
    a sweep line to avoid pairwise comparisons: each run emits +1 at its start and -1 at its end,
    and the running sum of these deltas is the number of active runs.
    """
    origin = timestamp_literal(datetime.min)
    runs = (
        StagingArea(spark, data_dir)
        .read("load_runs")
        .filter(F.col("finished_at") > F.col("started_at"))
        .select(
            micros_between(origin, F.col("started_at")).alias("start"),
            micros_between(origin, F.col("finished_at")).alias("end"),
        )
    )
    start = F.col("start")
    end = F.col("end")
    hour = F.col("hour")

    def make_event(event_time: Column, delta: int) -> Column:
        return F.struct(event_time.alias("at"), F.lit(delta).alias("step"))

    next_hour = hour + _HOUR_MICROS
    events = F.array(
        make_event(F.greatest(start, hour), 1), make_event(F.least(end, next_hour), -1)
    )
    hours = F.sequence(start - start % _HOUR_MICROS, end - 1, F.lit(_HOUR_MICROS))
    deltas = (
        runs.withColumn("hour", F.explode(hours))
        .select(hour, F.inline(events))
        .groupBy("hour", "at")
        .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("starts"))
    )
    peak_at = F.min_by("at", F.struct(-F.col("active"), "at"))
    return (
        running_total(deltas, ["hour"], "at", "step", "active")
        .groupBy(add_micros(origin, hour).alias("hour_start"))
        .agg(
            F.sum("starts").alias("active_runs"),
            F.max("active").alias("peak_runs"),
            add_micros(origin, peak_at).alias("peak_at"),
        )
    )
