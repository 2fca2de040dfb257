"""Predict file load durations for planning the nightly batch window."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    Interaction,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.times import timestamp_literal
from loadbay.operators.frames import union_all
from loadbay.operators.models import fit_and_save
from loadbay.operators.scratch import output_folder, write_and_read
from loadbay.sources.runs import run_duration_micros
from loadbay.sources.tables import StagingArea


def build_duration_pipeline() -> Pipeline:
    """Build a pipeline that models start-up time plus a per-record cost adjusted by known table."""
    return Pipeline(
        stages=[
            StringIndexer(
                inputCol="table_name", outputCol="table_no", handleInvalid="keep"
            ),
            OneHotEncoder(inputCol="table_no", outputCol="table"),
            Interaction(inputCols=["table", "rec_count"], outputCol="table_records"),
            VectorAssembler(
                inputCols=["rec_count", "table_records"], outputCol="features"
            ),
            LinearRegression(
                labelCol="actual_seconds", weightCol="weight", regParam=0.01
            ),
        ]
    )


def predict_load_seconds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_cutoff: datetime = datetime(2024, 2, 25),
) -> DataFrame:
    """Predict each file's load duration, for planning the nightly batch window.

    Trains a linear model on the timed runs that started before `training_cutoff`, and scores all
    later runs from their table and record count. Writes `model`, `predictions` and `errors`, which
    compares the model's mean absolute error with a baseline that always predicts the median.
    """
    folder = output_folder(spark, output_dir)
    actual = F.col("actual_seconds")
    runs = StagingArea(spark, data_dir).read("load_runs")
    runs = runs.withColumn("actual_seconds", run_duration_micros() / 1e6)
    is_before_cutoff = F.col("started_at") < timestamp_literal(training_cutoff)
    # Variance grows with duration and a few runs stall, so down-weight long runs in the fit.
    training = runs.filter(is_before_cutoff & actual.isNotNull()).withColumn(
        "weight", 1 / (actual + 1) ** 2
    )

    (median,) = training.agg(F.percentile_approx(actual, 0.5)).first()
    if median is None:
        scored = runs.filter(~is_before_cutoff).withColumn(
            "predicted_seconds", F.lit(None).cast("double")
        )
    else:
        # Add a copy of each run without its table name, to fit the base rate for unseen tables.
        augmented = union_all([training, training.drop("table_name")])
        model = fit_and_save(build_duration_pipeline(), augmented, f"{folder}/model")
        scored = model.transform(runs.filter(~is_before_cutoff))
        scored = scored.withColumn(
            "predicted_seconds", F.greatest("prediction", F.lit(0.0))
        )

    predictions = write_and_read(
        scored.select("run_id", "predicted_seconds", actual), f"{folder}/predictions"
    )
    predictions.agg(
        F.count(actual).alias("timed_runs"),
        F.avg(F.abs(actual - F.col("predicted_seconds"))).alias("model_error"),
        F.avg(F.abs(actual - F.lit(median))).alias("median_error"),
    ).write.parquet(f"{folder}/errors")
    return predictions
