"""Score transactions by how far they deviate from their account's baseline.

An account's baseline consists of a normal distribution of log amounts and the frequencies of each
payment method, time of day and amount sign (positive or not). Each is smoothed towards the global
baseline, so accounts with little history are scored mostly against the overall population.
Account baselines are leave-one-out; otherwise one very large payment would skew its own baseline
and appear normal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if

from sluiceway.functions.sql import double
from sluiceway.operators.keyed import lookup
from sluiceway.operators.reuse import materialize

# Weight of the global baseline, as an equivalent number of the account's own transactions.
PRIOR_WEIGHT = 5

# Variance floor: assume amounts vary by at least about 10%, even on a perfectly regular account.
MIN_LOG_VARIANCE = 0.01

# Scores are negative log-likelihoods; this threshold is a likelihood of about 1 in 20,000.
ANOMALY_THRESHOLD = 10.0

# Fixed-cardinality features: name -> (number of classes, SQL for the zero-based class index).
_CATEGORICAL_FEATURES = {
    "hour": (8, "int(hour(occurred_at) DIV 3)"),
    "sign": (2, "int(amount_cents > 0)"),
}

_OUTPUT_COLUMNS = (
    "id",
    "client_id",
    "account_id",
    "method",
    "amount_cents",
    "occurred_at",
)


def score_transactions(transactions: DataFrame) -> DataFrame:
    """Compute each transaction's per-feature scores, total score and highest-scoring feature."""
    features_df = materialize(
        transactions.selectExpr(
            *_OUTPUT_COLUMNS,
            "if(amount_cents = 0, NULL, ln(abs(amount_cents))) AS size",
            *(
                f"{expr} AS {feature}_class"
                for feature, (_, expr) in _CATEGORICAL_FEATURES.items()
            ),
        )
    )
    global_stats = features_df.agg(*_baseline_aggregates()).first()
    account_method_counts = features_df.groupBy("account_id", "method").agg(
        count("*").alias("method_count")
    )
    global_method_counts = features_df.groupBy("method").agg(
        count("*").alias("general_method_count")
    )
    enriched_df = lookup(
        features_df,
        features_df.groupBy("account_id").agg(*_baseline_aggregates()),
        ["account_id"],
    )
    enriched_df = lookup(enriched_df, account_method_counts, ["account_id", "method"])
    enriched_df = lookup(enriched_df, global_method_counts, ["method"])

    scores = _score_exprs(global_stats)
    score_structs = ", ".join(
        f"struct({name}_score AS score, '{name}' AS aspect)" for name in scores
    )
    return (
        enriched_df.selectExpr(
            *_OUTPUT_COLUMNS,
            *(f"{sql} AS {name}_score" for name, sql in scores.items()),
        )
        .withColumn("anomaly_score", sum(col(f"{name}_score") for name in scores))
        .withColumn("main_reason", F.expr(f"greatest({score_structs}).aspect"))
        .withColumn("is_unusual", col("anomaly_score") >= ANOMALY_THRESHOLD)
    )


def _baseline_aggregates() -> list[Column]:
    class_counts = (
        array(
            *(count_if(col(f"{feature}_class") == i) for i in range(num_classes))
        ).alias(f"{feature}_counts")
        for feature, (num_classes, _) in _CATEGORICAL_FEATURES.items()
    )
    return [
        F.expr("count(*) AS payments"),
        F.expr("count(size) AS sizes"),
        F.expr("coalesce(sum(size), 0) AS size_sum"),
        F.expr("coalesce(sum(size * size), 0) AS square_sum"),
        *class_counts,
    ]


def _score_exprs(global_stats: Row) -> dict[str, str]:
    """Build each feature's SQL score expression for rows joined with their account's baseline."""

    def smoothed_mean(leave_one_out_sum: str, global_sum: str, count_col: str) -> str:
        prior = f"{PRIOR_WEIGHT} * {global_sum} / {max(global_stats[count_col], 1)}"
        return f"(({leave_one_out_sum} + {prior}) / ({count_col} - 1 + {PRIOR_WEIGHT}))"

    mean_log_amount = smoothed_mean(
        "size_sum - size", double(global_stats.size_sum), "sizes"
    )
    mean_square = smoothed_mean(
        "square_sum - size * size", double(global_stats.square_sum), "sizes"
    )
    variance = f"greatest({mean_square} - pow({mean_log_amount}, 2), {double(MIN_LOG_VARIANCE)})"
    scores = {
        "amount": f"coalesce(pow(size - {mean_log_amount}, 2) / (2 * {variance}), 0)",
        "method": f"-ln({smoothed_mean('method_count - 1', 'general_method_count', 'payments')})",
    }
    for feature in _CATEGORICAL_FEATURES:
        counts_col = f"{feature}_counts"
        subscript = f"[{feature}_class]"
        global_count = (
            f"array({', '.join(map(double, global_stats[counts_col]))}){subscript}"
        )
        scores[feature] = (
            f"-ln({smoothed_mean(f'{counts_col}{subscript} - 1', global_count, 'payments')})"
        )
    return scores
