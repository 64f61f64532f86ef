"""Predict an event's type from its payload to recover messages with a missing or incorrect type.

The model is naive Bayes over a payload's shape: its field names and JSON types. There are few
distinct shapes, so it is trained on deduplicated shapes weighted by their counts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, expr

from sluiceway.functions import jsons
from sluiceway.operators.reuse import evaluate_once, materialize
from sluiceway.operators.validation import deduplicate_messages, with_envelope

SHAPE_FEATURES = 4096

PREDICTION_SCHEMA = (
    "message_id string, declared_type string, predicted_type string, confidence double"
)


def train(events: DataFrame) -> PipelineModel | None:
    """Train on stored events whose payload is a JSON object; return None if there are none."""
    shape_counts = materialize(
        _with_shape_features(events, "payload").groupBy("event_type", "shape").count()
    )
    labels = sorted(
        name for (name,) in shape_counts.select("event_type").distinct().collect()
    )
    if not labels:
        return None
    indexer = StringIndexerModel.from_labels(
        labels, inputCol="event_type", outputCol="label"
    )
    stages = [
        HashingTF(
            inputCol="shape",
            outputCol="features",
            numFeatures=SHAPE_FEATURES,
            binary=True,
        ),
        NaiveBayes(weightCol="count", smoothing=0.001),
        IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(shape_counts))


def predict_event_types(model: PipelineModel, deliveries: DataFrame) -> DataFrame:
    """Return the predicted and declared types for each message whose body is a JSON object."""
    features_df = _with_shape_features(with_envelope(deliveries), "body").selectExpr(
        "message_id", "event_type AS declared_type", "shape"
    )
    predictions = model.transform(features_df).select(
        "message_id",
        "declared_type",
        "predicted_type",
        array_max(vector_to_array("probability")).alias("confidence"),
    )
    return deduplicate_messages(predictions)


def _with_shape_features(df: DataFrame, json_col: str) -> DataFrame:
    """Filter to JSON objects and add ``shape``: their field names, with and without types."""
    typed_name = f"concat({jsons.kind('one.value')}, ' ', one.key)"
    terms = f"concat(map_keys(members), transform(map_entries(members), one -> {typed_name}))"
    parsed_df = evaluate_once(df, members=jsons.parse_object(json_col)).where(
        "members IS NOT NULL"
    )
    return parsed_df.withColumn(
        "shape", expr(f"if(size(members) = 0, array('{{}}'), {terms})")
    )
