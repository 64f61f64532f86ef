"""Forecast the handler's hourly load from its weekly seasonality.

The baseline is a weekday factor times an hour-of-day profile. Each hour of the week is shrunk
towards it, more strongly when it has few records, to avoid overfitting sparse logs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, count, date_trunc, expr, lit, to_date

from sluiceway.operators.reuse import materialize

FORECAST_DAYS = 7

# Weight of the baseline profile, as an equivalent number of records for one hour of the week.
PROFILE_WEIGHT = 25

_HOUR_OF_WEEK = ("weekday(hour_start) AS weekday", "hour(hour_start) AS hour")


def weekly_profile(hourly_counts: DataFrame) -> DataFrame:
    """Forecast load per ``weekday`` and ``hour`` from gapless ``(hour_start, actual)`` rows."""
    weekday_window = Window.partitionBy("weekday")
    hour_window = Window.partitionBy("hour")
    adjustment = (
        f"(weeks * mean + {PROFILE_WEIGHT}) / (weeks * smooth + {PROFILE_WEIGHT})"
    )
    return (
        hourly_counts.groupBy(*map(expr, _HOUR_OF_WEEK))
        .agg(expr("avg(actual) AS mean"), expr("count(*) AS weeks"))
        .withColumn("weekday_mean", avg("mean").over(weekday_window))
        .withColumn("hour_mean", avg("mean").over(hour_window))
        .withColumn("overall_mean", avg("weekday_mean").over(hour_window))
        .withColumn(
            "smooth", expr("try_divide(weekday_mean * hour_mean, overall_mean)")
        )
        .selectExpr(
            "weekday", "hour", f"coalesce(smooth * {adjustment}, 0) AS forecast"
        )
    )


def backtest(log_df: DataFrame) -> DataFrame:
    """Forecast the log's last week from earlier data and return it with the actual counts.

    Return an empty DataFrame if the log spans less than two weeks.
    """
    hourly_counts = materialize(
        log_df.groupBy(date_trunc("hour", "logged_at").alias("hour_start")).agg(
            count("*").alias("actual")
        )
    )
    start_date, end_date = hourly_counts.selectExpr(
        "to_date(min(hour_start))", "to_date(max(hour_start))"
    ).first()
    num_days = (end_date - start_date).days + 1 if start_date else 0
    if num_days < 2 * FORECAST_DAYS:
        return hourly_counts.withColumn("forecast", lit(0.0)).limit(0)

    gap_filled_df = (
        log_df.sparkSession.range(num_days * 24)
        .selectExpr(f"TIMESTAMP '{start_date}' + id * INTERVAL 1 HOUR AS hour_start")
        .join(hourly_counts, "hour_start", "left")
        .fillna(0)
    )
    is_holdout = to_date("hour_start") > end_date - timedelta(days=FORECAST_DAYS)
    return (
        gap_filled_df.where(is_holdout)
        .selectExpr("*", *_HOUR_OF_WEEK)
        .join(weekly_profile(gap_filled_df.where(~is_holdout)), ["weekday", "hour"])
        .select("hour_start", "actual", "forecast")
    )
