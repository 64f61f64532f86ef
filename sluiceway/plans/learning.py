"""ML queries: event types, load forecasts, client segments, error templates and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.learning import anomalies, event_types, load_forecast, segments
from sluiceway.learning.error_templates import mine_templates
from sluiceway.operators import banking
from sluiceway.plans.inputs import DataFolder
from sluiceway.sources.tables import create_empty_df


def infer_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on stored payloads and predict each message's event type from its body."""
    data = DataFolder(spark, data_dir)
    model = event_types.train(data.for_parsing("stored_events"))
    if model is None:
        return create_empty_df(spark, event_types.PREDICTION_SCHEMA)
    return event_types.predict_event_types(model, data.deliveries())


def forecast_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly volume for the log's last week from earlier data, alongside the actuals."""
    return load_forecast.backtest(DataFolder(spark, data_dir).log())


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into four segments by their distribution of stored event types."""
    return segments.segment_clients(DataFolder(spark, data_dir).table("stored_events"))


def error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine recurring templates from logged errors, with counts and examples, and flag new ones."""
    return mine_templates(DataFolder(spark, data_dir).for_parsing("handler_logs"))


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction's amount, method and hour are for its account."""
    return anomalies.score_transactions(
        banking.get_transactions(DataFolder(spark, data_dir).silver())
    )
