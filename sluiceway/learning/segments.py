"""Segment clients using k-means on the distribution of their stored event types."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, count, expr, lit

from sluiceway.operators import banking
from sluiceway.operators.reuse import materialize

NUM_SEGMENTS = 4
SEEDS = (1, 2, 3, 4, 5)

SHARE_FEATURES = {
    "account_share": banking.ACCOUNT_CREATED,
    "transaction_share": banking.TRANSACTION_AUTHORIZED,
    "card_share": banking.CARD_ISSUED,
    "credit_share": banking.CREDIT_ANALYSIS_APPROVED,
}


def segment_clients(events: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each client's shares of the four main event types and its zero-based ``segment``."""
    share_exprs = (
        expr(f"count_if(event_type = '{event_type}') / count(*) AS {share_col}")
        for share_col, event_type in SHARE_FEATURES.items()
    )
    clients = materialize(
        events.groupBy("client_id").agg(count("*").alias("event_count"), *share_exprs)
    )
    feature_array = array(*SHARE_FEATURES)
    distinct_points = (
        clients.select(feature_array).distinct().limit(num_segments + 1).collect()
    )
    if len(distinct_points) <= num_segments:
        centroids = lit(sorted(row[0] for row in distinct_points)).cast(
            "array<array<double>>"
        )
        return clients.withColumn(
            "segment", (array_position(centroids, feature_array) - 1).cast("int")
        )

    features_df = VectorAssembler(
        inputCols=list(SHARE_FEATURES), outputCol="features"
    ).transform(clients)
    kmeans = KMeans(k=num_segments, maxIter=100, tol=1e-3, predictionCol="segment")
    # Poor initialization can leave a cluster empty; if so, retry with the next seed.
    for seed in SEEDS:
        model = kmeans.setSeed(seed).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            break
    return model.transform(features_df).drop("features")
