"""Predict the length of an edge from its neighboring edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    try_divide,
    when,
)

from homeward.functions.weights import has_endpoints, is_valid_length
from homeward.learning.regression import Learned, fit_robust, is_held_out
from homeward.operators.edges import with_reversed_edges, join_endpoint_attributes
from homeward.runtime.lineage import frees_tables, pin, store
from homeward.runtime.skew import KeyDistribution

# Log-scale residuals above this threshold are penalized linearly.
TOLERANCE = 0.05


@frees_tables
def learn_edge_lengths(edges: DataFrame) -> Learned:
    """Predict a weight for every distinct ``(edge_id, src, dst)``, including edges without a valid weight.

    The model is linear in ``ln(1 + weight)``. Features come from the reverse edge and the other edges
    at both endpoints, never from the edge being predicted, which avoids label leakage and train/serve
    skew. Held-out weights are masked before any feature is built. The evaluation metric is the mean
    absolute error on the same log scale.
    """
    examples = edges.filter(has_endpoints()).select(
        "edge_id",
        "src",
        "dst",
        is_held_out("edge_id").alias("held_out"),
        when(is_valid_length(col("weight")), log1p("weight")).alias("actual"),
    )
    label = when(~col("held_out"), col("actual"))
    median_label, max_label = examples.agg(
        percentile_approx(label, 0.5), F.max(label)
    ).first()
    neighbor_stats = store(
        _with_neighbor_stats(examples.select("src", "dst", label.alias("label")))
    )
    if median_label is None:
        estimates = neighbor_stats.withColumn("estimate", lit(0.0))
    else:
        features = _feature_columns()
        features_df = neighbor_stats.withColumns(features)
        fitted = fit_robust(
            features_df.filter("label IS NOT NULL"), list(features), lit(TOLERANCE)
        )
        estimates = features_df.withColumn(
            "estimate", least(greatest(fitted, lit(0.0)), lit(max_label))
        )
    estimates = estimates.select("src", "dst", "estimate")

    key_distribution = KeyDistribution.measure(examples, ["src", "dst"])
    predictions = key_distribution.join(
        examples.drop("actual").distinct(), estimates
    ).select(
        "edge_id", "src", "dst", "held_out", expm1("estimate").alias("predicted_weight")
    )
    evaluation = key_distribution.join(
        examples.filter("held_out AND actual IS NOT NULL"), estimates
    ).agg(
        F.count("*").alias("held_out_rows"),
        avg(F.abs(col("actual") - col("estimate"))).alias("model_error"),
        avg(F.abs(col("actual") - lit(median_label))).alias("baseline_error"),
    )
    return Learned(pin(predictions), pin(evaluation))


def _with_neighbor_stats(labeled_edges: DataFrame) -> DataFrame:
    """Return each edge's ``label``, its reverse edge's label (``back``), and the label sum and count per endpoint."""
    symmetric_edges = store(
        with_reversed_edges(labeled_edges)
        .groupBy("src", "dst")
        .agg(
            expr("avg(IF(flipped, NULL, label)) AS label"),
            expr("avg(IF(flipped AND src <> dst, label, NULL)) AS back"),
            expr("bool_or(NOT flipped) AS delivered"),
        )
        .selectExpr("*", "coalesce((label + back) / 2, label, back) AS street")
    )
    node_stats = symmetric_edges.groupBy(col("src").alias("node")).agg(
        expr("coalesce(sum(street), 0D) AS total"), F.count("street").alias("count")
    )
    return join_endpoint_attributes(symmetric_edges.filter("delivered"), node_stats)


def _feature_columns() -> dict[str, Column]:
    """Build features from the reverse edge's label, falling back to statistics of the other edges at both endpoints."""
    own_total = coalesce("street", lit(0.0))
    own_count = col("street").isNotNull().cast("int")
    totals = [col(f"{endpoint}_total") - own_total for endpoint in ("src", "dst")]
    counts = [col(f"{endpoint}_count") - own_count for endpoint in ("src", "dst")]
    means = [try_divide(total, count) for total, count in zip(totals, counts)]
    neighbor_features = {
        "both_ends": try_divide(totals[0] + totals[1], counts[0] + counts[1]),
        "shorter_end": least(*means),
        "busyness": log1p(counts[0] + counts[1]),
    }
    has_reverse = col("back").isNotNull()
    features = {
        "has_back": has_reverse.cast("double"),
        "back_length": coalesce("back", lit(0.0)),
    }
    for name, feature in neighbor_features.items():
        features[name] = when(has_reverse, 0.0).otherwise(coalesce(feature, lit(0.0)))
    features["isolated"] = (
        ~has_reverse & neighbor_features["both_ends"].isNull()
    ).cast("double")
    return features
