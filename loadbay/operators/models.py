"""Shared helpers for jobs that train models on historical loads."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame


def fit_and_save(
    pipeline: Pipeline, training_df: DataFrame, path: str
) -> PipelineModel:
    """Fit, save and reload the model, so this run produces the same scores as later runs."""
    pipeline.fit(training_df).save(path)
    return PipelineModel.load(path)
