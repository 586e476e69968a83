"""Forecast entity mention counts for the coming week.

A linear regression on log-transformed counts is trained on earlier weeks to estimate how much
recent spikes and baseline levels each carry over.
"""

from __future__ import annotations

import math
import sys
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionmill.analytics.trends import mention_counts
from mentionmill.sources.scratch import materialize

WEEK = 7
HISTORY_WEEKS = 4
# Cap on log-scale predictions, so that they do not overflow when exponentiated.
MAX_LOG_VALUE = math.floor(math.log(sys.float_info.max))


def daily_history(
    news: DataFrame, entity: DataFrame, links: DataFrame, cutoff: date
) -> DataFrame:
    """Count mentions per entity and day, for all dates up to one week after the cutoff."""
    counts = mention_counts(
        news.filter(F.col("news_date") <= cutoff + timedelta(days=WEEK)),
        entity,
        links,
        "news_date",
    )
    return counts.select("entity_id", "news_date", "mention_qnt")


def _build_examples(history: DataFrame, cutoff: date) -> DataFrame:
    """Build lag features and the next week's actual count per entity and ``weeks_back`` offset from the cutoff.

    Each offset includes only the entities mentioned within its lookback window.
    """
    weeks_before_cutoff = F.floor(F.datediff(F.lit(cutoff), "news_date") / WEEK)
    lag_days = F.datediff(F.lit(cutoff), "news_date") - F.col("weeks_back") * WEEK
    max_history_lag = HISTORY_WEEKS * WEEK - 1

    def sum_mentions(min_lag: int, max_lag: int):
        return F.sum(
            F.when(lag_days.between(min_lag, max_lag), F.col("mention_qnt")).otherwise(
                0
            )
        )

    weekly_counts = [
        sum_mentions(week * WEEK, week * WEEK + WEEK - 1)
        for week in range(HISTORY_WEEKS)
    ]
    log_total = F.log1p(sum_mentions(0, max_history_lag))
    log_active_days = F.log1p(F.count_if(lag_days.between(0, max_history_lag)))
    features = {
        **{f"week_{week}": F.log1p(count) for week, count in enumerate(weekly_counts)},
        "last_days": F.log1p(sum_mentions(0, 1)),
        "quietest_week": F.log1p(F.least(*weekly_counts)),
        "total": log_total,
        "total_squared": log_total * log_total,
        "active_days": log_active_days,
        "active_days_squared": log_active_days * log_active_days,
    }
    examples = (
        history.withColumn(
            "weeks_back",
            F.explode(
                F.sequence(
                    weeks_before_cutoff - HISTORY_WEEKS + 1, weeks_before_cutoff + 1
                )
            ),
        )
        .groupBy("entity_id", "weeks_back")
        .agg(
            weekly_counts[0].alias("last_week_qnt"),
            sum_mentions(-WEEK, -1).alias("actual_qnt"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples.filter("total > 0")
    )


def train(history: DataFrame, cutoff: date, model_dir: str) -> None:
    """Train on all weeks completed by the cutoff, and save the model to a new directory."""
    examples = (
        _build_examples(history, cutoff)
        .filter("weeks_back > 0")
        .withColumn("label", F.log1p("actual_qnt"))
    )
    examples = materialize(examples.select("features", "label"))
    if examples.isEmpty():
        raise ValueError(
            f"There are no mentions from the weeks before {cutoff} to learn from"
        )
    LinearRegression(solver="normal", regParam=1e-4).fit(examples).save(
        f"{model_dir}/regression"
    )


def predict(history: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Return the saved model's forecast for the week after the cutoff, with last week's counts and actuals to date."""
    model = (
        LinearRegressionModel.read()
        .session(history.sparkSession)
        .load(f"{model_dir}/regression")
    )
    clipped_prediction = F.greatest(
        F.least("prediction", F.lit(MAX_LOG_VALUE)), F.lit(0.0)
    )
    forecast = model.transform(
        _build_examples(history, cutoff).filter("weeks_back = 0")
    )
    return forecast.select(
        "entity_id",
        "last_week_qnt",
        "actual_qnt",
        F.expm1(clipped_prediction).alias("predicted_qnt"),
    )


def score(forecast: DataFrame) -> DataFrame:
    """Compute the mean squared log error (MSLE) of the forecast and of a naive baseline that repeats last week."""

    def compute_msle(prediction_col: str):
        return F.avg((F.log1p(prediction_col) - F.log1p("actual_qnt")) ** 2)

    return forecast.agg(
        compute_msle("predicted_qnt").alias("forecast_error"),
        compute_msle("last_week_qnt").alias("last_week_error"),
    )
