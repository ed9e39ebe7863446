"""Per-block task functions. Spark partitions the graph into blocks and shuffles messages between them.

Every element of a partition is ``(block, (kind, payload))``:

* ``exits``: the block's sorted ``nodes`` and their outgoing edges, grouped by destination. The edges into
  ``heads[slot]`` span ``first[slot]`` up to ``first[slot + 1]``. ``listeners`` holds, for each block with edges into
  this one, the local indices of those edges' destinations and their slots in that block.
* ``labels``: arrays with a row per search and a column per node. A ``dist`` of NaN means "not reached".
* ``news``: an update message with the slots of some destination nodes and their labels.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BlockMessage = tuple[int, tuple[str, Any]]

# Origins are batched until their subtrees have this many outgoing edges, which bounds the labels held by a task.
TURN_BATCH_SIZE = 1_000_000
_NO_VALUE = np.iinfo(np.int64).max


def index_exits(batches: Iterable[pa.RecordBatch]) -> Iterator[BlockMessage]:
    """Index one block's ``(src, dst, weight, block, dst_block)`` and subscribe to updates for its destination nodes."""
    if not (batches := list(batches)):
        return
    src, dst, weights, src_blocks, dst_blocks = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    nodes, tails = np.unique(src, return_inverse=True)
    block = int(src_blocks[0])
    order = np.lexsort((dst, dst_blocks))
    dst = dst[order]
    offsets = np.flatnonzero(np.r_[True, dst[1:] != dst[:-1], True]).astype(np.int32)
    heads, tails = dst[offsets[:-1]], tails[order].astype(np.int32)
    yield block, (
        "exits",
        [
            _byte_shuffle(array)
            for array in (nodes, heads, offsets, tails, weights[order])
        ],
    )
    for dst_block, start, count in zip(
        *np.unique(
            dst_blocks[order[offsets[:-1]]], return_index=True, return_counts=True
        )
    ):
        yield int(dst_block), (
            "request",
            (block, start, _byte_shuffle(heads[start : start + count])),
        )


def add_listeners(parts: Iterable[BlockMessage]) -> Iterator[BlockMessage]:
    for block, payloads in _group_by_block(parts):
        nodes, heads, offsets, tails, weights = map(
            _byte_unshuffle, payloads["exits"][0]
        )
        out_edges = SimpleNamespace(
            nodes=nodes,
            heads=heads,
            first=offsets,
            tails=tails,
            weights=weights,
            listeners=[],
        )
        for listener, start, requested_ids in payloads["request"]:
            node_idx, request_idx = _match_node_ids(
                nodes, _byte_unshuffle(requested_ids)
            )
            out_edges.listeners.append(
                (
                    listener,
                    node_idx.astype(np.int32),
                    (start + request_idx).astype(np.int32),
                )
            )
        yield block, ("exits", out_edges)


def seed(
    targets: Sequence[int],
    with_via: bool,
    parts: Iterable[BlockMessage],
    slack: float | None = None,
) -> Iterator[BlockMessage]:
    """Initialize the labels for the first round. ``via`` is the smallest of the neighbours that last lowered a distance.

    If ``slack`` is set, labels that are improved by no more than that amount are retained in ``replaced``.
    """
    for block, (_, out_edges) in parts:
        dist = np.full((len(targets), len(out_edges.nodes)), np.nan)
        node_idx, search_idx = _match_node_ids(
            out_edges.nodes, np.array(targets, np.int64)
        )
        dist[search_idx, node_idx] = 0.0
        hops = np.zeros(dist.shape, np.uint8)
        via = np.full(dist.shape, _NO_VALUE) if with_via else None
        messages = _build_messages(out_edges, dist == 0, dist)
        yield block, (
            "labels",
            SimpleNamespace(
                dist=dist, hops=hops, via=via, news=messages, slack=slack, replaced=[]
            ),
        )


def relax(number: int, parts: Iterable[BlockMessage]) -> Iterator[BlockMessage]:
    """Run relaxation round ``number`` and yield the labels, with messages for the distances that decreased."""
    for block, payloads in _group_by_block(parts):
        [out_edges], [labels] = payloads["exits"], payloads["labels"]
        labels.news = []
        if payloads["news"]:
            message_idx, heads, tails, weights, [received_dist] = _match_boundary_edges(
                out_edges, payloads["news"]
            )
            is_updated = np.zeros(labels.dist.shape, bool)
            for search, dist in enumerate(labels.dist.view(np.float64)):
                candidates = received_dist[search][message_idx] + weights
                valid_edges = np.flatnonzero(~np.isnan(candidates))
                relaxed_edges = valid_edges[
                    ~(candidates[valid_edges] >= dist[tails[valid_edges]])
                ]
                updated_idx = tails[relaxed_edges]
                previous_dist = dist[updated_idx]
                np.fmin.at(dist, updated_idx, candidates[relaxed_edges])
                is_updated[search, updated_idx] = True
                if labels.slack is not None:
                    near_ties = np.unique(
                        updated_idx[previous_dist - dist[updated_idx] <= labels.slack]
                    )
                    labels.replaced.append(
                        (
                            near_ties,
                            labels.hops[search, near_ties],
                            labels.via[search, near_ties],
                        )
                    )
                if labels.via is not None:
                    best_edges = relaxed_edges[
                        candidates[relaxed_edges] == dist[updated_idx]
                    ]
                    labels.via[search, updated_idx] = _scatter_min(
                        len(dist), tails[best_edges], heads[best_edges]
                    )[updated_idx]
            labels.hops = labels.hops.astype(np.min_scalar_type(number))
            labels.hops[is_updated] = number
            labels.news = _build_messages(out_edges, is_updated, labels.dist)
        yield block, ("labels", labels)


def latest_news(parts: Iterable[BlockMessage]) -> Iterator[BlockMessage]:
    for _, (_, labels) in parts:
        yield from labels.news


def full_news(parts: Iterable[BlockMessage]) -> Iterator[BlockMessage]:
    """Yield messages with every known distance and its hop count, as input to :func:`settle`."""
    for _, payloads in _group_by_block(parts):
        [out_edges], [labels] = payloads["exits"], payloads["labels"]
        yield from _build_messages(
            out_edges, ~np.isnan(labels.dist), labels.dist, labels.hops
        )


def settle(parts: Iterable[BlockMessage]) -> Iterator[BlockMessage]:
    """Set ``via`` to a closer neighbour that gives a node its final distance, breaking ties by fewest hops, then id."""
    for block, payloads in _group_by_block(parts):
        [out_edges], [labels] = payloads["exits"], payloads["labels"]
        labels.via = np.full(labels.dist.shape, _NO_VALUE)
        if payloads["news"]:
            message_idx, heads, tails, weights, received = _match_boundary_edges(
                out_edges, payloads["news"]
            )
            for dist, hops, via, head_dist, head_hops in zip(
                labels.dist, labels.hops, labels.via, *received
            ):
                tail_dist = dist[tails]
                head_dist = head_dist[message_idx]
                head_hops = head_hops[message_idx]
                is_closer = (head_dist < tail_dist) | (head_hops < hops[tails])
                tight = np.flatnonzero((head_dist + weights == tail_dist) & is_closer)
                best_edges = tight[
                    head_hops[tight]
                    == _scatter_min(len(dist), tails[tight], head_hops[tight])[
                        tails[tight]
                    ]
                ]
                via[:] = _scatter_min(len(dist), tails[best_edges], heads[best_edges])
        yield block, ("exits", out_edges)
        yield block, ("labels", labels)


def reached(
    names: Sequence[str], parts: Iterable[BlockMessage]
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes reached by any search. ``names`` selects ``node`` and per-search columns such as ``dist_0``."""
    for _, payloads in _group_by_block(parts):
        [out_edges], [labels] = payloads["exits"], payloads["labels"]
        is_unreached = np.isnan(labels.dist)
        columns = {"node": pa.array(out_edges.nodes)}
        for search, hops in enumerate(labels.hops):
            columns[f"dist_{search}"] = pa.array(
                labels.dist[search], mask=is_unreached[search]
            )
            columns[f"hops_{search}"] = pa.array(
                hops.astype(np.int32), mask=is_unreached[search]
            )
            if labels.via is not None:
                columns[f"next_hop_{search}"] = pa.array(
                    labels.via[search], mask=hops == 0
                )
        yield pa.record_batch(columns).select(list(names)).filter(
            ~is_unreached.all(axis=0)
        )


def route_steps(parts: Iterable[BlockMessage]) -> Iterator[pa.RecordBatch]:
    """Yield ``(node, dist, hops, next_hop)`` for the labels of a single search. Replaced labels have a null ``dist``."""
    for _, payloads in _group_by_block(parts):
        [out_edges], [labels] = payloads["exits"], payloads["labels"]
        reached_idx = np.flatnonzero(~np.isnan(labels.dist[0]))
        groups = [
            (
                labels.dist[0, reached_idx],
                reached_idx,
                labels.hops[0, reached_idx],
                labels.via[0, reached_idx],
            )
        ]
        groups += [
            (pa.nulls(len(node_idx), pa.float64()), node_idx, *rest)
            for node_idx, *rest in labels.replaced
        ]
        for dist, node_idx, hops, via in groups:
            columns = [
                out_edges.nodes[node_idx],
                dist,
                hops.astype(np.int32),
                pa.array(via, mask=hops == 0),
            ]
            yield pa.record_batch(columns, ["node", "dist", "hops", "next_hop"])


def cheapest_escapes(origins: pa.Table, turns: pa.Table) -> pa.Table:
    """Return ``(origin, extra)``: the minimum cost from each origin to a node numbered outside ``[origin, last]``.

    ``turns`` holds every outgoing edge ``(src, dst, weight, on_route)`` of the nodes in those ranges. Each origin's own
    ``on_route`` edge is treated as closed.
    """
    turns, origin, last = (
        turns.sort_by("src"),
        origins["origin"].to_numpy(),
        origins["last"].to_numpy(),
    )
    src, dst, weights, on_route = (
        turns[name].to_numpy() for name in ("src", "dst", "weight", "on_route")
    )
    min_extra = np.full(len(origin), np.inf)
    batch_ids = (
        np.cumsum(np.searchsorted(src, last, "right") - np.searchsorted(src, origin))
        // TURN_BATCH_SIZE
    )
    for origin_idx in np.split(
        np.arange(len(origin)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        node, extra, active = (
            origin[origin_idx],
            np.zeros(len(origin_idx)),
            np.arange(len(origin_idx)),
        )
        while len(active):
            active_idx, edge_idx = _expand_ranges(
                np.searchsorted(src, node[active]),
                np.searchsorted(src, node[active], "right"),
            )
            new_origin_idx, new_node, new_extra = (
                origin_idx[active[active_idx]],
                dst[edge_idx],
                extra[active[active_idx]] + weights[edge_idx],
            )
            new_extra[
                on_route[edge_idx] & (src[edge_idx] == origin[new_origin_idx])
            ] = np.inf
            is_outside = (new_node < origin[new_origin_idx]) | (
                new_node > last[new_origin_idx]
            )
            np.fmin.at(min_extra, new_origin_idx[is_outside], new_extra[is_outside])
            keep_new = new_extra < min_extra[new_origin_idx]
            keep_old = np.isin(origin_idx, new_origin_idx[keep_new]) & (
                extra < min_extra[origin_idx]
            )
            origin_idx, node, extra = (
                np.r_[old[keep_old], new[keep_new]]
                for old, new in (
                    (origin_idx, new_origin_idx),
                    (node, new_node),
                    (extra, new_extra),
                )
            )
            # The sort is stable, so deduplication keeps an existing label over a new one of equal cost.
            order = np.lexsort((extra, node, origin_idx))
            order = order[
                (np.diff(origin_idx[order], prepend=-1) != 0)
                | (np.diff(node[order], prepend=-1) != 0)
            ]
            origin_idx, node, extra, active = (
                origin_idx[order],
                node[order],
                extra[order],
                np.flatnonzero(order >= keep_old.sum()),
            )
    return pa.table(
        {"origin": origin[min_extra < np.inf], "extra": min_extra[min_extra < np.inf]}
    )


def range_min_depths(
    block_size: int, block_min_depths: np.ndarray, ranges: pa.Table, nodes: pa.Table
) -> pa.Table:
    """Return ``(node, least)``: the minimum depth of the nodes numbered from ``start`` to ``end``.

    If a range spans several blocks, the part in its last block is excluded. ``nodes`` is the block of ``block_size``
    numbers in which the ranges start. ``block_min_depths`` holds the minimum depth of each block.
    """
    depths = nodes.sort_by("number")["depth"]
    start = ranges["start"].to_numpy()
    end = ranges["end"].to_numpy()
    block = start // block_size
    first_block_min = _range_minima(
        depths.to_numpy(),
        start % block_size,
        np.minimum(end + 1 - block * block_size, block_size),
    )
    middle_blocks_min = _range_minima(block_min_depths, block + 1, end // block_size)
    return pa.table(
        {
            "node": ranges["node"],
            "least": np.minimum(first_block_min, middle_blocks_min),
        }
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries by covering each range with two windows of the largest power-of-two width that fits."""
    minima, width = np.full(len(starts), _NO_VALUE), 1
    while (fits := ends - starts >= width).any():
        minima[fits] = np.minimum(values[starts[fits]], values[ends[fits] - width])
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima


def _group_by_block(
    parts: Iterable[BlockMessage],
) -> Iterable[tuple[int, dict[str, list]]]:
    """Group a partition's payloads by block and kind, skipping blocks that have no nodes."""
    blocks = defaultdict(lambda: defaultdict(list))
    for block, (kind, payload) in parts:
        blocks[block][kind].append(payload)
    return [
        (block, payloads) for block, payloads in blocks.items() if payloads["exits"]
    ]


def _match_node_ids(
    nodes: np.ndarray, requested_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the shared ids in the sorted ``nodes`` and in ``requested_ids``."""
    node_idx = np.searchsorted(nodes, requested_ids).clip(max=len(nodes) - 1)
    request_idx = np.flatnonzero(nodes[node_idx] == requested_ids)
    return node_idx[request_idx], request_idx


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode half-open ranges into parallel arrays of range index and value."""
    range_idx = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (ends - np.cumsum(ends - starts))[range_idx],
    )


def _scatter_min(size: int, indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    minima = np.full(size, _NO_VALUE)
    np.minimum.at(minima, indices, values.astype(np.int64))
    return minima


def _build_messages(
    out_edges: SimpleNamespace,
    send_mask: np.ndarray,
    dist: np.ndarray,
    *extra_arrays: np.ndarray,
) -> list[BlockMessage]:
    """Build one message for each block with an edge into a node selected by ``send_mask``."""
    has_update, messages = send_mask.any(axis=0), []
    for listener, node_idx, slots in out_edges.listeners:
        if len(selected := np.flatnonzero(has_update[node_idx])):
            should_send, values, *extra_values = (
                array.take(node_idx[selected], axis=1)
                for array in (send_mask, dist, *extra_arrays)
            )
            arrays = (
                np.diff(slots[selected], prepend=0),
                np.where(should_send, values, np.nan),
                *extra_values,
            )
            messages.append(
                (listener, ("news", [_byte_shuffle(array) for array in arrays]))
            )
    return messages


def _match_boundary_edges(out_edges: SimpleNamespace, messages: list) -> tuple:
    """Decode ``messages`` and look up the edges into the nodes they update.

    Returns each edge's column index in the decoded arrays, head, tail and weight, followed by the decoded arrays.
    """
    slots = np.concatenate(
        [np.cumsum(_byte_unshuffle(message[0])) for message in messages]
    )
    received = [
        np.concatenate([*map(_byte_unshuffle, arrays)], axis=1)
        for arrays in list(zip(*messages))[1:]
    ]
    message_idx, edge_idx = _expand_ranges(
        out_edges.first[slots], out_edges.first[slots + 1]
    )
    return (
        message_idx,
        out_edges.heads[slots][message_idx],
        out_edges.tails[edge_idx].astype(np.intp),
        out_edges.weights[edge_idx],
        received,
    )


def _byte_shuffle(array: np.ndarray) -> tuple:
    """Byte-shuffle an array and compress it with zstd. Numbers compress far better when grouped by byte position."""
    planes = (
        np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T.copy()
    )
    return (
        array.dtype.str,
        array.shape,
        pa.compress(planes.ravel(), "zstd", asbytes=True),
    )


def _byte_unshuffle(squeezed: tuple) -> np.ndarray:
    dtype, shape, data = squeezed
    array = np.empty(shape, dtype)
    planes = np.frombuffer(pa.decompress(data, array.nbytes, "zstd"), np.uint8).reshape(
        array.itemsize, -1
    )
    for byte_offset, plane in enumerate(planes):
        array.reshape(-1).view(np.uint8)[byte_offset :: array.itemsize] = plane
    return array
