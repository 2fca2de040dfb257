"""Classify files by target table from their content, to route misnamed extracts."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.functions.text import field_count
from loadbay.functions.times import timestamp_literal
from loadbay.operators.models import fit_and_save
from loadbay.operators.scratch import materialize, output_folder, write_and_read
from loadbay.plans.profiling.values import field_values
from loadbay.sources.landing import (
    Landing,
    bare_lines,
    all_lines_match_width,
    has_valid_name,
)
from loadbay.sources.tables import StagingArea

# Weight of a feature that occurs in every line of a file, regardless of file size.
FULL_WEIGHT = 20
NUM_FEATURES = 1 << 13


def _value_features(value: Column) -> list[Column]:
    """Return features that distinguish ids, amounts, dates, codes and names. Length is capped."""
    first_char_code = F.ascii(value)
    return [
        first_char_code.between(ord("0"), ord("9")),
        first_char_code.between(ord("A"), ord("Z")),
        value.contains("/"),
        value.contains("."),
        F.least(F.octet_length(value), F.lit(6)),
    ]


def extract_file_features(landing: Landing) -> DataFrame:
    """Return file_id and `traits`, the sparse feature weights of each file.

    Value features are hashed together with the line's field count and the field's position. Each
    weight is proportional to the feature's frequency in the file's non-empty lines, with no minimum
    frequency.
    """
    lines = bare_lines(landing.lines).withColumn("fields", field_count(F.col("line")))
    feature_index = F.pmod(
        F.hash("fields", "field_no", *_value_features(F.col("value"))),
        F.lit(NUM_FEATURES),
    )
    feature_counts = (
        field_values(lines, "file_id", "fields")
        .groupBy("file_id", feature_index.alias("trait"))
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("field_no") == 1).alias("lines"),
        )
        .groupBy("file_id")
        .agg(F.sort_array(F.collect_list(F.struct("trait", "count"))), F.sum("lines"))
        .toDF("file_id", "counts", "lines")
    )
    weights = F.transform(
        "counts.count", lambda count: FULL_WEIGHT * count / F.col("lines")
    )
    features = F.struct(F.col("counts.trait").alias("indices"), weights.alias("values"))
    return feature_counts.select("file_id", features.alias("traits"))


def _to_sparse_vector(features: Column) -> Column:
    """Build a sparse vector via JSON, since Spark has no SQL function to construct one."""
    arrays = [
        F.coalesce(features[name], F.array()).alias(name)
        for name in ("indices", "values")
    ]
    vector_struct = F.struct(
        F.lit(0).alias("type"), F.lit(NUM_FEATURES).alias("size"), *arrays
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _with_prediction(
    training: DataFrame, unlabeled: DataFrame, model_path: str
) -> DataFrame:
    if training.isEmpty():
        return unlabeled.withColumn("predicted_table", F.lit(None).cast("string"))
    label_indexer = StringIndexer(inputCol="known_table", outputCol="label")
    pipeline = Pipeline(stages=[label_indexer, NaiveBayes(smoothing=0.1)])
    model = fit_and_save(pipeline, training, model_path)
    table_names = F.lit(list(model.stages[0].labels))
    scored = model.transform(unlabeled.drop("known_table"))
    return scored.withColumn(
        "predicted_table", table_names[F.col("prediction").cast("int")]
    )


def classify_extract_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_before: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Predict each file's table from its content alone, to route misnamed or unnamed extracts.

    Trains a naive Bayes model on the valid extracts that arrived before `learn_before` and scores
    all others. A file is `suspect` if the prediction differs from the table in its name. Writes
    `model` and `predictions`, whose `suspect=true` partition lists the files to review.
    """
    area = StagingArea(spark, data_dir)
    folder = output_folder(spark, output_dir)
    is_before_cutoff = F.col("arrived_at") < timestamp_literal(learn_before)
    is_training_file = has_valid_name() & all_lines_match_width() & is_before_cutoff
    files = materialize(
        area.landing.extracts.join(area.control, "table_name", "left")
        .join(extract_file_features(area.landing), "file_id", "left")
        .select(
            "file_id",
            F.col("table_name").alias("named_table"),
            F.when(is_training_file, F.col("table_name")).alias("known_table"),
            _to_sparse_vector(F.col("traits")).alias("features"),
        )
    )
    is_labeled = F.col("known_table").isNotNull()
    predictions = _with_prediction(
        files.filter(is_labeled), files.filter(~is_labeled), f"{folder}/model"
    )
    is_suspect = (F.col("predicted_table") != F.col("named_table")).eqNullSafe(True)
    report = predictions.select(
        "file_id", "named_table", "predicted_table", is_suspect.alias("suspect")
    )
    return write_and_read(report, f"{folder}/predictions", "suspect")
