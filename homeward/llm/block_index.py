"""A single shard of a top-k index, searched with block-max pruning.

Vector components are term weights. Documents are reordered so that similar ones are adjacent, then split into blocks
of ``block_size``, each with a forward index and the max and min weight of every term. Summed over a query's terms,
these give an upper bound on every score in the block. A query visits blocks in descending bound order until the bound
falls below its k-th best score (Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning",
2024). Queries are batched in waves, so all that visit a block in a wave are scored with one matrix multiplication.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
FIRST_WAVE, WAVE_GROWTH = 2, 8


def select_exact_dtype(documents: np.ndarray, queries: np.ndarray) -> type:
    """Return the fastest dtype that represents all scores and bounds of these integer vectors exactly."""
    max_bound = (
        np.abs(queries, dtype=float) @ np.abs(documents, dtype=float).max(axis=0)
    ).max()
    if max_bound >= 2**63 * (1 - 1e-9):
        raise OverflowError("inner products of these vectors may not fit into 64 bits")
    return (
        np.float32
        if max_bound < 2**24
        else np.float64 if max_bound < 2**52 else np.int64
    )


@dataclass(frozen=True)
class BlockIndex:
    """A non-empty set of documents in block order, with block offsets (``borders``) and per-block term bounds."""

    ids: np.ndarray
    forward: np.ndarray
    borders: np.ndarray
    highest: np.ndarray
    lowest: np.ndarray
    least_id: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, block_size: int) -> BlockIndex:
        order = np.concatenate(
            list(
                _partition_by_variance(
                    vectors, np.argsort(ids, kind="stable"), block_size
                )
            )
        )
        min_dtype = np.min_scalar_type(min(int(vectors.min()), -1 - int(vectors.max())))
        ids = ids[order]
        forward = vectors[order].astype(min_dtype)
        starts = np.arange(0, len(order), block_size)
        bounds = np.maximum.reduceat(forward, starts), np.minimum.reduceat(
            forward, starts
        )
        return cls(
            ids,
            forward,
            np.append(starts, len(order)),
            *bounds,
            np.minimum.reduceat(ids, starts),
        )

    @classmethod
    def from_row(cls, row: Mapping[str, bytes]) -> BlockIndex:
        return cls(**{name: np.load(io.BytesIO(data)) for name, data in row.items()})

    def to_row(self) -> dict[str, bytes]:
        return {name: _serialize_array(array) for name, array in vars(self).items()}

    @property
    def blocks(self) -> int:
        return len(self.least_id)

    def improve(
        self, queries: np.ndarray, top_ids: np.ndarray, top_scores: np.ndarray
    ) -> int:
        """Update each query's top-k ids and scores in place. Return the number of (query, block) pairs scored."""
        dim = self.forward.shape[1]
        queries = np.pad(
            queries[:, :dim], [(0, 0), (0, max(0, dim - queries.shape[1]))]
        )
        dtype = select_exact_dtype(np.vstack([self.highest, self.lowest]), queries)
        queries, max_weights, min_weights = (
            array.astype(dtype) for array in (queries, self.highest, self.lowest)
        )
        bounds = (
            queries.clip(min=0) @ max_weights.T + queries.clip(max=0) @ min_weights.T
        ).astype(np.int64)
        block_order = np.argsort(-bounds, axis=1)
        active = np.arange(len(queries))
        num_visited = 0
        num_scored = 0
        while num_visited < self.blocks:
            active = active[
                bounds[active, block_order[active, num_visited]]
                >= top_scores[active, -1]
            ]
            wave = block_order[
                active, num_visited : max(FIRST_WAVE, num_visited * WAVE_GROWTH)
            ]
            num_visited += wave.shape[1]
            wave_bounds = bounds[active[:, None], wave]
            unpruned = _outranks_kth(
                wave_bounds,
                self.least_id[wave],
                top_scores[active, -1:],
                top_ids[active, -1:],
            )
            for block, batch in _group_queries_by_block(
                wave[unpruned], active[unpruned.nonzero()[0]]
            ):
                rows = slice(*self.borders[block : block + 2])
                scores = queries[batch] @ self.forward[rows].astype(dtype).T
                num_scored += len(batch)
                can_improve = (
                    scores.max(axis=1).astype(np.int64) >= top_scores[batch, -1]
                )
                if can_improve.any():
                    batch = batch[can_improve]
                    scores = scores[can_improve].astype(np.int64)
                    top_ids[batch], top_scores[batch] = _merged(
                        top_ids[batch], top_scores[batch], self.ids[rows], scores
                    )
        return num_scored


def _serialize_array(array: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), array)
    return buffer.getvalue()


def _outranks_kth(
    score: np.ndarray, doc_id: np.ndarray, kth_score: np.ndarray, kth_doc_id: np.ndarray
) -> np.ndarray:
    return (score > kth_score) | ((score == kth_score) & (doc_id < kth_doc_id))


def _group_queries_by_block(
    blocks: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(blocks)
    offsets = np.flatnonzero(np.diff(blocks[order], prepend=-1, append=-1))
    return (
        (blocks[order[start]], queries[order[start:end]])
        for start, end in pairwise(offsets)
    )


def _merged(
    top_ids: np.ndarray, top_scores: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    all_ids = np.hstack([top_ids, np.broadcast_to(ids, scores.shape)])
    all_scores = np.hstack([top_scores, scores])
    # Sort descending with bitwise NOT, because negation overflows for the minimum int64.
    top_k = (
        np.arange(len(top_scores))[:, None],
        np.lexsort((all_ids, ~all_scores))[:, : top_scores.shape[1]],
    )
    return all_ids[top_k], all_scores[top_k]


def _partition_by_variance(
    vectors: np.ndarray, rows: np.ndarray, block_size: int
) -> Iterator[np.ndarray]:
    """Recursively bisect the rows on their highest-variance term until each partition fits in one block."""
    if len(rows) <= block_size:
        yield rows
        return
    split_term = vectors[rows].var(axis=0).argmax()
    rows = rows[np.argsort(vectors[rows, split_term], kind="stable")]
    middle = max(1, len(rows) // block_size // 2) * block_size
    yield from _partition_by_variance(vectors, rows[:middle], block_size)
    yield from _partition_by_variance(vectors, rows[middle:], block_size)
