"""Predict failure from log text for attempts whose outcome is missing from the job history."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.pages import event_time
from loadbay.functions.times import timestamp_literal
from loadbay.operators.models import fit_and_save
from loadbay.operators.scratch import materialize, output_folder, write_and_read
from loadbay.sources.logs import attempts, page_lines
from loadbay.sources.tables import StagingArea


def _distinct_words(lines: Column) -> Column:
    """Tokenize a page into distinct words, excluding numbers (timestamps, counts and ids)."""
    return F.array_distinct(
        F.regexp_extract_all(F.array_join(lines, " "), F.lit(r"\p{L}{2,}"), 0)
    )


def labelled_pages(job_history: DataFrame, log_pages: DataFrame) -> DataFrame:
    """Return url, fetched_at, words and actual_failed (null if unknown) for pages with an event."""
    status = F.col("status")
    labels = (
        attempts(job_history)
        .filter(status.isin("FAILED", "SUCCESS", "KILLED"))
        .groupBy(F.col("log_url").alias("url"))
        .agg(F.bool_or(status == "FAILED").alias("actual_failed"))
    )
    return (
        page_lines(log_pages)
        .filter(F.exists("lines", lambda line: event_time(line).isNotNull()))
        .select("url", "fetched_at", _distinct_words(F.col("lines")).alias("words"))
        .join(labels, "url", "left")
    )


def _with_failure_score(
    train_df: DataFrame, pages: DataFrame, model_path: str
) -> DataFrame:
    label = F.col("actual_failed").cast("double")
    (failure_rate,) = train_df.agg(F.avg(label)).first()
    if failure_rate in (None, 0.0, 1.0):
        return pages.withColumn("failure_score", F.lit(failure_rate or 0.0))
    # Failures are rare, so balance the class weights to keep the model from ignoring them.
    class_weight = F.when(F.col("actual_failed"), 1 - failure_rate).otherwise(
        failure_rate
    )
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=1 << 14, binary=True
            ),
            LogisticRegression(weightCol="weight", regParam=0.01, maxIter=15),
        ]
    )
    weighted_df = train_df.withColumns({"label": label, "weight": class_weight})
    model = fit_and_save(pipeline, weighted_df, model_path)
    return model.transform(pages).withColumn(
        "failure_score", vector_to_array("probability")[1]
    )


def classify_attempt_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_cutoff: datetime = datetime(2024, 2, 25),
) -> DataFrame:
    """Predict failure from log text for attempts whose outcome is missing from the job history.

    Trains a logistic regression on labelled pages fetched before `train_cutoff` and scores all
    other pages. Writes `model`, `predictions` and per-class `recall`. If the training set lacks
    either class, no model is fitted: every page gets the only class seen, or success if none was.
    """
    area = StagingArea(spark, data_dir)
    folder = output_folder(spark, output_dir)
    label = F.col("actual_failed")
    pages = materialize(
        labelled_pages(area.read("job_history"), area.read("log_pages"))
    )
    is_train = label.isNotNull() & (
        F.col("fetched_at") < timestamp_literal(train_cutoff)
    )
    scored = _with_failure_score(
        pages.filter(is_train), pages.filter(~is_train), f"{folder}/model"
    )
    predicted_label = (F.col("failure_score") >= 0.5).alias("predicted_failed")
    predictions = write_and_read(
        scored.select("url", label, "failure_score", predicted_label),
        f"{folder}/predictions",
    )
    is_correct = (F.col("predicted_failed") == label).cast("double")
    predictions.filter(label.isNotNull()).groupBy(label).agg(
        F.count("*").alias("pages"), F.avg(is_correct).alias("recall")
    ).write.parquet(f"{folder}/recall")
    return predictions
