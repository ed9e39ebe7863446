"""Rank documents by quality from pairwise preferences, and filter them at a quantile threshold.

In the Bradley-Terry model each document has a *strength*, here a weighted sum of its features, and is preferred to
another with probability ``sigmoid(strength - other strength)``. The weights are fitted by logistic loss on the feature
differences of preferred and rejected documents (Bradley and Terry, "Rank Analysis of Incomplete Block Designs", 1952).

Text is the only model input, and null text is scored as an empty string. Every row is scored, including duplicates and
rows with a null id, and identical texts are kept or rejected together. Preferences and labels containing nulls are
ignored. If there are no usable preferences, all documents tie and are kept. Texts are never truncated for feature
extraction, and an empty input produces an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, exp, explode, struct

from homeward.llm.descent import minimize_adam, logit, sigmoid
from homeward.llm.rows import bounded_sample, column, lookup_texts
from homeward.llm.text_profile import NUM_FEATURES, profiles
from homeward.runtime.lineage import pin

MAX_LABELS = 12_000
MAX_PAIRS = 6_000
OPPONENTS = 4
RIDGE = 0.01
# Strengths are quantised and clipped to bound the size of their histogram.
STEPS_PER_UNIT, MAX_STRENGTH = 256, 128
PROFILES_AT_ONCE = 2_048


@dataclass(frozen=True)
class QualityRanker:
    """Feature weights and a linear calibration that maps a strength to the log odds of being a preferred document."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = np.inf

    def strength(self, text: Column | str) -> Column:
        weights = self.weights

        @arrow_udf("double")
        def quality_strength(texts: pa.Array) -> pa.Array:
            strengths = np.zeros(len(texts))
            for start in range(0, len(texts), PROFILES_AT_ONCE):
                features = profiles(texts.slice(start, PROFILES_AT_ONCE))
                strengths[start : start + len(features)] = (features * weights).sum(
                    axis=1
                )
            return pa.array(
                np.round(strengths.clip(-MAX_STRENGTH, MAX_STRENGTH) * STEPS_PER_UNIT)
                / STEPS_PER_UNIT
            )

        return quality_strength(text)


def fit_on_preferences(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS, seed: int = 0
) -> QualityRanker:
    """Fit a ranker on a sample of at most ``max_pairs`` ``(winner, loser)`` document id pairs."""
    sample = bounded_sample(pairs.select("winner", "loser").dropna(), max_pairs, seed)
    row_by_id, features = _collect_features(
        docs, sample.select(explode(array("winner", "loser")).alias("doc_id"))
    )
    index_pairs = [
        (row_by_id[winner], row_by_id[loser])
        for winner, loser in sorted(sample.collect())
        if winner in row_by_id and loser in row_by_id
    ]
    return _fit_ranker(features, *np.array(index_pairs, int).reshape(-1, 2).T)


def fit_on_labels(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS, seed: int = 0
) -> QualityRanker:
    """Fit a ranker on a sample of at most ``max_labels`` ``(doc_id, quality)`` rows, where 1 is preferred to 0.

    Each sampled document is paired with ``OPPONENTS`` random documents of the opposite label.
    """
    sample = bounded_sample(
        labels.select("doc_id", "quality").dropna(), max_labels, seed
    )
    row_by_id, features = _collect_features(docs, sample)
    examples = sorted(
        (row_by_id[doc_id], label)
        for doc_id, label in sample.collect()
        if doc_id in row_by_id
    )
    positives, negatives = (
        np.repeat([i for i, label in examples if label == target], OPPONENTS)
        for target in (1, 0)
    )
    if not (len(positives) and len(negatives)):
        return QualityRanker(np.zeros(NUM_FEATURES))
    choice = np.random.default_rng(seed).choice
    return _fit_ranker(
        features,
        np.append(positives, choice(positives, len(negatives))),
        np.append(choice(negatives, len(positives)), negatives),
    )


def score_quality(
    docs: DataFrame,
    ranker: QualityRanker,
    reject_fraction: float | None = None,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Return ``(doc_id, strength, score)`` per row. Scores are in [0, 1], and below ``pass_mark`` for rejected rows.

    The lowest-ranked ``reject_fraction`` of rows is rejected, as closely as ties allow. It defaults to the fraction
    the ranker estimates to be low quality, so almost nothing is rejected from a clean corpus.
    """
    strengths = pin(docs.select("doc_id", ranker.strength("text").alias("strength")))
    margin = ranker.slope * (
        col("strength") - _rejection_threshold(strengths, ranker, reject_fraction)
    )
    return strengths.withColumn("score", 1 / (1 + exp(-margin - logit(pass_mark))))


def filter_by_quality(
    docs: DataFrame, ranker: QualityRanker, reject_fraction: float | None = None
) -> DataFrame:
    """Return the rows that pass :func:`score_quality`, preserving all columns.

    Rows are checkpointed with their strength before the threshold is computed, so each text is featurised once and
    never shuffled.
    """
    doc_struct = struct(*map(column, docs.columns)).alias("document")
    ranked = pin(docs.select(doc_struct, ranker.strength("text").alias("strength")))
    return ranked.filter(
        col("strength") > _rejection_threshold(ranked, ranker, reject_fraction)
    ).select("document.*")


def _collect_features(
    docs: DataFrame, sampled_ids: DataFrame
) -> tuple[dict[int, int], np.ndarray]:
    """Return a mapping from document id to row index, and the feature matrix of the sampled documents."""

    @arrow_udf("binary")
    def quality_profile(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in profiles(texts)], pa.binary())

    rows = sorted(
        lookup_texts(docs, sampled_ids)
        .select("doc_id", quality_profile("text"))
        .collect()
    )
    features = np.frombuffer(
        b"".join(profile for _, profile in rows), np.float32
    ).reshape(-1, NUM_FEATURES)
    return {doc_id: i for i, (doc_id, _) in enumerate(rows)}, features


def _fit_ranker(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> QualityRanker:
    if not len(winners):
        return QualityRanker(np.zeros(NUM_FEATURES))
    num_docs = len(features)

    def gradient(weights: np.ndarray) -> np.ndarray:
        strengths = features @ weights.astype(np.float32)
        pair_errors = sigmoid(strengths[losers] - strengths[winners]) / len(winners)
        # Compute sum(pair_errors * (loser features - winner features)) without materialising a row per pair.
        strength_grad = np.bincount(losers, pair_errors, num_docs) - np.bincount(
            winners, pair_errors, num_docs
        )
        return strength_grad.astype(np.float32) @ features + RIDGE / num_docs * weights

    weights = minimize_adam(gradient, np.zeros(NUM_FEATURES), rate=0.5)
    net_wins = np.bincount(winners, minlength=num_docs) - np.bincount(
        losers, minlength=num_docs
    )
    strengths = features @ weights.astype(np.float32)
    return QualityRanker(
        weights, *_calibrate(strengths[net_wins != 0], net_wins[net_wins != 0] > 0)
    )


def _calibrate(strengths: np.ndarray, is_preferred: np.ndarray) -> tuple[float, float]:
    """Fit a Platt scaling slope and intercept on the documents with net wins or losses (Platt, 1999)."""
    if not len(strengths):
        return 1.0, np.inf
    num_positive = is_preferred.sum()
    num_negative = (~is_preferred).sum()
    targets = np.where(
        is_preferred, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    midpoint = (strengths[is_preferred].mean() + strengths[~is_preferred].mean()) / 2
    inputs = np.column_stack([strengths - midpoint, np.ones(len(strengths))])

    def gradient(params: np.ndarray) -> np.ndarray:
        return (sigmoid(inputs @ params) - targets) @ inputs / len(targets)

    slope, offset = minimize_adam(
        gradient, np.array([1.0, 0.0]), rate=0.1, floor=np.array([0.01, -np.inf])
    )
    return float(slope), float(offset - slope * midpoint)


def _rejection_threshold(
    strengths: DataFrame, ranker: QualityRanker, reject_fraction: float | None
) -> float:
    """Compute the exact quantile threshold, midway between the highest rejected and lowest kept strength."""
    if reject_fraction is not None and not 0 <= reject_fraction <= 1:
        raise ValueError("reject_share must lie between 0 and 1")
    histogram = sorted(strengths.groupBy("strength").count().collect())
    if not histogram:
        return 0.0
    values, counts = np.array(histogram).T
    reject_prob = (
        1 - sigmoid(ranker.slope * values + ranker.intercept)
        if reject_fraction is None
        else reject_fraction
    )
    num_rejected_bins = np.abs(
        np.append(0, counts.cumsum()) - (counts * reject_prob).sum()
    ).argmin()
    bin_edges = np.concatenate(
        [values[:1] - 1, (values[:-1] + values[1:]) / 2, values[-1:] + 1]
    )
    return float(bin_edges[num_rejected_bins])
