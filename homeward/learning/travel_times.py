"""Predict a route's travel time from its edges and departure hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expm1,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    when,
)

from homeward.functions.clock import hour_of_day
from homeward.functions.weights import is_finite
from homeward.learning.regression import Learned, fit_robust, is_held_out
from homeward.operators.trips import weighed_steps
from homeward.runtime.lineage import frees_tables, pin, store

# Long edges are either faster roads or data entry errors, so route length is summed once per bucket, with
# each edge capped at that multiple of the typical edge length. Each sum gets its own coefficient.
LENGTH_BUCKETS = (1, 2, 4, 16, 128)
FEATURES = [
    "known_steps",
    "missing_steps",
    "no_route",
    *[f"length_{bucket}" for bucket in LENGTH_BUCKETS],
]
RELATIVE_TOLERANCE = 0.1
# Each trip's actual-to-predicted ratio is clipped to [1 / MAX_RATIO, MAX_RATIO] when fitting the hourly factors.
MAX_RATIO = 2.0
# Each hourly factor is shrunk towards 1 by a prior of this many trips with a ratio of 1.
HOUR_PRIOR_TRIPS = 5


@frees_tables
def learn_travel_times(edges: DataFrame, trips: DataFrame) -> Learned:
    """Predict ``(trip_id, held_out, predicted_s)`` for every trip, including trips with an invalid route.

    A robust linear model predicts seconds from a route's step counts and lengths, and a factor per UTC
    hour accounts for traffic. The evaluation metric is the median absolute error relative to the true duration.
    """
    features_df = store(_build_trip_features(edges, trips))
    train_df = features_df.filter(
        "NOT held_out AND actual IS NOT NULL"
    ).withColumnRenamed("actual", "label")
    median_duration, geometric_mean, min_duration = train_df.agg(
        percentile_approx("label", 0.5), exp(avg(log("label"))), F.min("label")
    ).first()
    if median_duration is None:
        prediction = lit(1.0)
    else:
        # Near-zero durations are clock errors. Floor the tolerance so they do not dominate the fit.
        tolerance = RELATIVE_TOLERANCE * greatest(
            "label", lit(geometric_mean / MAX_RATIO)
        )
        free_flow_time = greatest(
            fit_robust(train_df, FEATURES, tolerance), lit(min_duration)
        )
        prediction = free_flow_time * _fit_hour_factor(train_df, free_flow_time)

    predictions = features_df.withColumn("predicted_s", prediction)
    evaluation = predictions.filter("held_out AND actual IS NOT NULL").agg(
        count("*").alias("held_out_rows"),
        _median_relative_error(col("predicted_s")).alias("model_error"),
        _median_relative_error(lit(median_duration)).alias("baseline_error"),
    )
    return Learned(
        pin(predictions.select("trip_id", "held_out", "predicted_s")), pin(evaluation)
    )


def _build_trip_features(edges: DataFrame, trips: DataFrame) -> DataFrame:
    typical_length = edges.agg(expm1(avg(log1p("weight")))).first()[0] or 1.0
    duration = col("duration_s")
    weight = col("weight")
    actual = when((duration > 0) & is_finite(duration), duration)
    labeled_trips = trips.select(
        "trip_id",
        "route",
        hour_of_day("started_at").alias("hour"),
        actual.alias("actual"),
    )
    capped_lengths = [
        F.sum(least(coalesce(weight, lit(0.0)), lit(bucket * typical_length))).alias(
            f"length_{bucket}"
        )
        for bucket in LENGTH_BUCKETS
    ]
    return (
        weighed_steps(edges, labeled_trips)
        .groupBy("trip_id", "hour", "actual")
        .agg(
            count(weight).alias("known_steps"),
            (count("step_no") - count(weight)).alias("missing_steps"),
            (count("step_no") == 0).cast("int").alias("no_route"),
            *capped_lengths,
        )
        .withColumn("held_out", is_held_out("trip_id"))
    )


def _fit_hour_factor(train_df: DataFrame, free_flow_time: Column) -> Column:
    ratio = least(
        greatest(col("label") / free_flow_time, lit(1 / MAX_RATIO)), lit(MAX_RATIO)
    )
    by_hour = train_df.groupBy("hour").agg(
        exp(F.sum(log(ratio)) / (count("*") + HOUR_PRIOR_TRIPS))
    )
    factors = dict(by_hour.collect())
    return coalesce(
        get(lit([factors.get(hour, 1.0) for hour in range(24)]), "hour"), lit(1.0)
    )


def _median_relative_error(prediction: Column) -> Column:
    return percentile_approx(F.abs(prediction - col("actual")) / col("actual"), 0.5)
