"""Train a toxicity classifier with positive-unlabelled (PU) learning, which needs no confirmed clean documents.

Unlabelled text is a mixture in which a fraction ``prior`` is toxic. The loss on clean text can therefore be estimated
as the loss on unlabelled text minus ``prior`` times the loss on toxic text. Overfitting drives this estimate below
zero, in which case its gradient is reversed (Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017).

A *window* is two adjacent chunks (see :mod:`~homeward.llm.text_terms`), so windows overlap and cover the whole text. A
window's score is linear in its terms, and a text's score is max-pooled over its windows in both training and inference.
Weights are non-negative, so clean text cannot offset a toxic paragraph.

Scores depend only on the text, and null texts are scored as empty. Every row is scored, including duplicates and rows
with a null id. If there are no confirmed examples (for instance, with empty input), every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count_if,
    expr,
    lit,
    log,
)

from homeward.llm.descent import minimize_adam, logit, sigmoid
from homeward.llm.rows import bounded_sample, lookup_texts
from homeward.llm.text_terms import CHUNK_BYTES, TERM_BITS, extract_terms
from homeward.runtime.lineage import pin

MAX_CONFIRMED = 3_000
MAX_UNLABELLED = 12_000

# A term enters the vocabulary only if it raises P(toxic) by at least this fraction of the gap between the prior and 1.
MIN_LIFT = 0.4
# Cap on a term's count per document during vocabulary selection.
MAX_SIGHTINGS = 3
RIDGE = 0.3
# Exponent and smoothing constant of the length normalisation that upweights terms in texts shorter than a window.
LENGTH_POWER, EXTRA_BYTES = 0.75, 600
# Weights are quantised to multiples of this step so that their sums are exact regardless of summation order.
WEIGHT_STEP = 2.0**-16
TEXTS_AT_ONCE = 128

_STRETCH_BITS = 24


@dataclass(frozen=True)
class ToxicityModel:
    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1, where higher means more likely toxic."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.scores(texts))

        return toxicity(text)

    def scores(self, texts: pa.Array) -> np.ndarray:
        text_idx, chunk_idx, vocab_idx = _find_occurrences(texts, self.terms)
        pooled_scores = _SlidingWindows(text_idx, chunk_idx, len(texts)).pool(
            self.weights[vocab_idx]
        )[0]
        return sigmoid(
            pooled_scores
            * _length_factor(pc.binary_length(texts).fill_null(0).to_numpy())
            + self.bias
        )


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = MAX_CONFIRMED,
    max_unlabelled: int = MAX_UNLABELLED,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on bounded samples of ``docs`` and of the subset whose ``doc_id`` is in ``confirmed``.

    ``prior`` is the fraction of ``docs`` that is toxic. The samples contain at most ``max_unlabelled`` and
    ``max_confirmed`` whole documents, respectively. Vocabulary selection runs in Spark, and only occurrences of the
    selected terms are collected to the driver for fitting.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must lie between 0 and 1")
    positives = bounded_sample(confirmed.select("doc_id").dropna(), max_confirmed, seed)
    unlabelled = bounded_sample(docs.select("doc_id").dropna(), max_unlabelled, seed)
    sampled_ids = positives.withColumn("positive", lit(True)).union(
        unlabelled.withColumn("positive", lit(False))
    )
    examples = pin(
        lookup_texts(docs, sampled_ids).join(broadcast(sampled_ids), "doc_id")
    )

    class_counts = dict(examples.groupBy("positive").count().collect())
    if len(class_counts) < 2 or prior in (0, 1):
        return ToxicityModel(
            np.zeros(0, int),
            np.zeros(0),
            np.inf if len(class_counts) == 2 and prior else -np.inf,
        )
    terms, llr = _collect_sorted_columns(
        _select_vocabulary(examples, class_counts[True], class_counts[False], prior)
    )
    weights, bias = _minimise_risk(_TrainingSample.gather(examples, terms), llr, prior)
    weights = np.round(weights / WEIGHT_STEP) * WEIGHT_STEP
    return ToxicityModel(terms[weights > 0], weights[weights > 0], bias)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model from ``(doc_id, toxic)``. Rows labelled 0 are used only to estimate the prior; nulls are ignored."""
    valid_labels = labels.select("doc_id", "toxic").dropna()
    prior = valid_labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0]
    return fit_toxicity(docs, valid_labels.filter("toxic = 1"), prior or 0.0)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all their columns."""
    return docs.filter(model.score("text") < threshold)


class _SlidingWindows:
    """Maps each term occurrence to the two windows that contain it, given its text index and chunk index."""

    def __init__(self, text: np.ndarray, chunk_idx: np.ndarray, texts: int):
        first_window = text << _STRETCH_BITS | chunk_idx
        windows, self._window = np.unique(
            np.append(first_window, first_window + 1), return_inverse=True
        )
        self._text = windows >> _STRETCH_BITS
        self._texts = texts

    def pool(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum window sum of each text and its gradient with respect to each value."""
        window_sums = np.bincount(self._window, np.tile(values, 2))
        max_sums = np.zeros(self._texts)
        np.maximum.at(max_sums, self._text, window_sums)
        is_max = window_sums > max_sums[self._text] - 1e-9
        window_grad = is_max / np.bincount(self._text, is_max)[self._text]
        return max_sums, window_grad[self._window].reshape(2, -1).sum(axis=0)


def _length_factor(text_bytes: np.ndarray) -> np.ndarray:
    return (
        np.maximum((2 * CHUNK_BYTES + EXTRA_BYTES) / (text_bytes + EXTRA_BYTES), 1)
        ** LENGTH_POWER
    )


def _find_occurrences(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, chunk index and vocabulary index of every occurrence of the sorted ``terms``."""
    in_vocabulary = np.zeros(1 << TERM_BITS, bool)
    matches = [np.zeros((3, 0), np.int64)]
    in_vocabulary[terms] = True
    for occurrences in extract_terms(texts):
        match_idx = np.flatnonzero(in_vocabulary[occurrences.term])
        matches.append([column[match_idx] for column in occurrences])
    text_idx, chunk_idx, term = np.hstack(matches)
    return text_idx, chunk_idx, np.searchsorted(terms, term)


def _term_counts(text: str) -> Column:
    @arrow_udf("struct<terms: array<int>, counts: array<int>>")
    def term_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch.slice(i, TEXTS_AT_ONCE)
            for batch in batches
            for i in range(0, len(batch), TEXTS_AT_ONCE)
        ):
            keys = [
                np.zeros(0, np.int64),
                *(
                    occurrences.text << TERM_BITS | occurrences.term
                    for occurrences in extract_terms(texts)
                ),
            ]
            keys, counts = np.unique(np.concatenate(keys), return_counts=True)
            yield _group_by_text(
                keys >> TERM_BITS,
                len(texts),
                terms=keys % (1 << TERM_BITS),
                counts=counts,
            )

    return term_counts(text)


def _group_by_text(text: np.ndarray, texts: int, **columns: np.ndarray) -> pa.Array:
    """Group ``columns`` by the text indices in ``text``, returning one struct of lists per text."""
    order = np.argsort(text, kind="stable")
    offsets = np.append(0, np.bincount(text, minlength=texts).cumsum())
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values[order].astype(np.int32))
        for values in columns.values()
    ]
    return pa.StructArray.from_arrays(list_arrays, list(columns))


def _select_vocabulary(
    examples: DataFrame, num_positives: int, num_unlabelled: int, prior: float
) -> DataFrame:
    """Return ``(term, surprise)``: the terms over-represented in toxic examples and their log-likelihood ratios."""
    observed = col("seen")
    expected = (col("elsewhere") + 2) * num_positives / num_unlabelled
    llr = observed * log(observed / expected) - observed + expected
    capped_count = f"least(times, {MAX_SIGHTINGS})"
    return (
        examples.select("positive", _term_counts("text").alias("held"))
        .selectExpr(
            "positive", "inline(arrays_zip(held.terms, held.counts)) AS (term, times)"
        )
        .groupBy("term")
        .agg(
            count_if("positive").alias("witnesses"),
            expr(f"sum(IF(positive, {capped_count}, 0)) AS seen"),
            expr(f"sum(IF(positive, 0, {capped_count})) AS elsewhere"),
        )
        .filter(
            (col("witnesses") > 1)
            & (prior * observed / expected >= prior + MIN_LIFT * (1 - prior))
        )
        .select("term", llr.alias("surprise"))
    )


@dataclass(frozen=True)
class _TrainingSample:
    """Per-example labels and length factors, plus every term occurrence with its vocabulary index (``slot``)."""

    positive: np.ndarray
    length_factor: np.ndarray
    example: np.ndarray
    stretch: np.ndarray
    slot: np.ndarray

    @classmethod
    def gather(cls, examples: DataFrame, terms: np.ndarray) -> _TrainingSample:
        @arrow_udf("struct<stretches: array<int>, slots: array<int>>")
        def match_vocabulary(texts: pa.Array) -> pa.Array:
            text_idx, chunk_idx, vocab_idx = _find_occurrences(texts, terms)
            return _group_by_text(
                text_idx, len(texts), stretches=chunk_idx, slots=vocab_idx
            )

        with_terms = examples.withColumn("held", match_vocabulary("text"))
        occurrences = with_terms.selectExpr(
            "doc_id", "positive", "inline(arrays_zip(held.stretches, held.slots))"
        )
        doc_id, positive, chunk_idx, vocab_idx = _collect_sorted_columns(occurrences)
        example_sizes = examples.selectExpr(
            "doc_id", "positive", "coalesce(octet_length(text), 0) AS bytes"
        )
        ids, is_positive, text_bytes = _collect_sorted_columns(example_sizes)
        # A document can appear in both samples, in which case its unlabelled row sorts before its confirmed row.
        example_idx = np.where(
            positive,
            np.searchsorted(ids, doc_id, "right") - 1,
            np.searchsorted(ids, doc_id),
        )
        return cls(
            is_positive, _length_factor(text_bytes), example_idx, chunk_idx, vocab_idx
        )


def _collect_sorted_columns(rows: DataFrame) -> list[np.ndarray]:
    return [
        column.to_numpy()
        for column in rows.toArrow().sort_by(
            [(name, "ascending") for name in rows.columns]
        )
    ]


def _minimise_risk(
    sample: _TrainingSample, llr: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Return the term weights and bias that minimise the non-negative PU risk under the sigmoid loss."""
    # Terms with a low log-likelihood ratio learn more slowly and are penalised more for the same weight.
    term_scale = np.sqrt(llr / llr.max(initial=1e-9))
    features = sample.length_factor[sample.example] * term_scale[sample.slot]
    num_unlabelled = (~sample.positive).sum()
    windows = _SlidingWindows(sample.example, sample.stretch, len(sample.positive))
    toxic_weights = prior * sample.positive / sample.positive.sum()
    clean_weights = ~sample.positive / num_unlabelled - toxic_weights

    def gradient(params: np.ndarray) -> np.ndarray:
        pooled_scores, pool_grad = windows.pool(features * params[sample.slot])
        scores = sigmoid(pooled_scores + params[-1])
        is_overfitting = clean_weights @ scores < 0
        logit_grad = (
            scores
            * (1 - scores)
            * (-clean_weights if is_overfitting else clean_weights - toxic_weights)
        )
        term_grad = np.bincount(
            sample.slot,
            pool_grad * features * logit_grad[sample.example],
            len(term_scale),
        )
        return np.append(
            term_grad + RIDGE / num_unlabelled * params[:-1], logit_grad.sum()
        )

    zeros = np.zeros(len(term_scale))
    fitted_params = minimize_adam(
        gradient,
        np.append(zeros, logit(prior)),
        rate=0.1,
        floor=np.append(zeros, -np.inf),
    )
    return fitted_params[:-1] * term_scale, float(fitted_params[-1])
