"""Prefix-filter signatures for set similarity joins. Any two similar sets are guaranteed to share a signature.

A rare token is a signature on its own. Frequent tokens would generate too many candidate pairs, so they are only used
in combinations of ``k``: two for the frequent class, three for the most frequent. If two sets share no combination, all
but ``k - 1`` tokens of a class are missing from the other set. The prefix is therefore extended until that would imply
more missing tokens than the threshold allows (Wang et al., "Local Similarity Search for Unstructured Text", 2016).

To limit the number of combinations, each class is hash-partitioned into groups and tokens are only combined within a
group. Both sets must use the same groups, so the group count is derived from the smaller set's size, rounded down to a
power of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from homeward.llm.passages import expand_counts

# Maximum frequency magnitudes for tokens used singly and in pairs. More frequent tokens are used in triples.
CLASS_LIMITS = (4, 10)


def compute_signatures(
    tokens: np.ndarray, magnitudes: np.ndarray, size: int, min_percent: int
) -> tuple[np.ndarray, ...]:
    """Compute the distinct signatures of a set of ``size`` elements from its potentially shared tokens, rarest first.

    Also returns, per signature, how many of those tokens another set must be missing if it is the first one they share.
    """
    min_overlap = _min_overlap(size, min_percent)
    classes = 1 + np.searchsorted(CLASS_LIMITS, magnitudes)
    slack_per_group = sum(range(len(CLASS_LIMITS) + 1))
    batches = []
    for exponent in range(min_overlap.bit_length() - 1, size.bit_length()):
        # Limit the group count so that, by the pigeonhole principle, any sufficient overlap yields a shared signature.
        num_groups = (_min_overlap(1 << exponent, min_percent) - 1) // slack_per_group
        arity = classes if num_groups else np.ones_like(classes)
        batches += _combinations(
            tokens,
            arity,
            arity * num_groups + tokens % max(num_groups, 1),
            len(tokens) - min_overlap,
        )
    signatures, missing_counts = map(np.concatenate, zip(*batches))
    order = np.argsort(missing_counts, kind="stable")
    signatures, first_indices = np.unique(signatures[order], return_index=True)
    return signatures, missing_counts[order][first_indices]


def _min_overlap(size: int, min_percent: int) -> int:
    return -(-size * min_percent // 100)


def _combinations(
    tokens: np.ndarray, arity: np.ndarray, group_ids: np.ndarray, max_missing: int
) -> Iterator[tuple]:
    """Yield all combinations of each prefix token that can complete a signature with earlier tokens in its group.

    Until a signature is shared, each such token implies one more missing token, so ``max_missing`` bounds the prefix.
    """
    group_order = np.argsort(group_ids, kind="stable")
    sorted_positions = np.argsort(group_order)
    rank_in_group = sorted_positions - np.searchsorted(
        group_ids[group_order], group_ids
    )
    indices = np.flatnonzero(rank_in_group >= arity - 1)[: max_missing + 1]
    keys = tokens[indices]
    missing_counts = np.arange(len(indices))
    remaining = arity[indices] - 1
    while len(indices):
        yield keys[remaining == 0], missing_counts[remaining == 0]
        parents, offsets = expand_counts(rank_in_group[indices] * (remaining > 0))
        indices = group_order[sorted_positions[indices[parents]] - 1 - offsets]
        keys = keys[parents] + tokens[indices]
        missing_counts = missing_counts[parents]
        remaining = remaining[parents] - 1
