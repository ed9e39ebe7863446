"""Brute-force reference implementations for validating the graph operators on small networks."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict, deque

from tests.networks import Edges

InAdjacency = dict[int, list[tuple[int, float]]]


def get_nodes(edges: Edges) -> set[int]:
    return {node for src, dst, _ in edges for node in (src, dst)}


def lightest(edges: Edges) -> dict[tuple[int, int], float]:
    weights: dict[tuple[int, int], float] = {}
    for src, dst, weight in edges:
        weights[src, dst] = min(weight, weights.get((src, dst), math.inf))
    return weights


def entering(edges: Edges) -> InAdjacency:
    by_dst = defaultdict(list)
    for (src, dst), weight in lightest(edges).items():
        by_dst[dst].append((src, weight))
    return by_dst


def path_length(path: list[int], edges: Edges) -> float:
    weights = lightest(edges)
    return sum(weights[edge] for edge in zip(path, path[1:]))


def enumerate_simple_paths(
    edges: Edges, target: int
) -> dict[int, list[tuple[float, list[int]]]]:
    """Return each node's simple paths to the target, ordered by weight, then hop count, then node ids."""
    by_dst = entering(edges)
    routes = defaultdict(list)
    stack = [(0.0, [target])]
    while stack:
        dist, path = stack.pop()
        routes[path[0]].append((dist, path))
        stack += [
            (dist + weight, [src, *path])
            for src, weight in by_dst[path[0]]
            if src not in path
        ]
    return {
        node: sorted(paths, key=lambda r: (r[0], len(r[1]), r[1]))
        for node, paths in routes.items()
    }


def best_routes(edges: Edges, target: int) -> list[tuple[int, float, list[int]]]:
    return [
        (node, *routes[0])
        for node, routes in sorted(enumerate_simple_paths(edges, target).items())
    ]


def routes_by_round(
    edges: Edges, target: int
) -> list[dict[int, tuple[float, list[int]]]]:
    """Return each node's distance and path initially and after each round that finds a shorter simple path."""
    by_dst = entering(edges)
    rounds = [{target: (0.0, [target])}]
    improved = rounds[0]
    while True:
        candidates = [
            (dist + weight, [src, *path])
            for dist, path in improved.values()
            for src, weight in by_dst[path[0]]
        ]
        best = {
            path[0]: (dist, path)
            for dist, path in sorted(candidates, reverse=True)
            if path[0] not in path[1:]
        }
        improved = {
            node: route
            for node, route in best.items()
            if route[0] < rounds[-1].get(node, [math.inf])[0]
        }
        if not improved:
            return rounds
        rounds.append(rounds[-1] | improved)


def tied_best_routes(routes: list[tuple[float, list[int]]]) -> list[list[int]]:
    """Return the paths in a node's sorted routes that tie with the first on weight and hop count."""
    return [
        path
        for dist, path in routes
        if (dist, len(path)) == (routes[0][0], len(routes[0][1]))
    ]


def distances(edges: Edges, target: int) -> dict[int, float]:
    return _relax_until_converged(entering(edges), target)


def hop_distances(edges: Edges, target: int) -> dict[int, float]:
    return distances([(src, dst, 1.0) for src, dst, _ in edges], target)


def k_shortest_paths(
    edges: Edges, origin: int, target: int, k: int
) -> list[tuple[float, list[int]]]:
    """Return up to ``k`` shortest simple paths, using best-first search over partial paths."""
    by_src = entering([(dst, src, weight) for src, dst, weight in edges])
    dist_to_target = distances(edges, target)
    paths, heap = [], [(0.0, 0, [origin], 0.0)]
    while heap and len(paths) < k:
        _, hops, path, dist = heapq.heappop(heap)
        if path[-1] == target:
            paths.append((dist, path))
            continue
        for node, weight in by_src[path[-1]]:
            if node in dist_to_target and node not in path:
                heapq.heappush(
                    heap,
                    (
                        dist + weight + dist_to_target[node],
                        hops + 1,
                        [*path, node],
                        dist + weight,
                    ),
                )
    return paths


def count_reachable(by_dst: InAdjacency, node: int, max_hops: int) -> int:
    visited = frontier = {node}
    for _ in range(max_hops):
        frontier = {src for dst in frontier for src, _ in by_dst[dst]} - visited
        visited = visited | frontier
    return len(visited)


def strong_components(edges: Edges) -> dict[int, set[int]]:
    """Map each node to the members of its strongly connected component."""
    in_edges = entering([(src, dst, 0.0) for src, dst, _ in edges])
    out_edges = entering([(dst, src, 0.0) for src, dst, _ in edges])
    components: dict[int, set[int]] = {}
    for node in get_nodes(edges):
        if node not in components:
            members = (
                _relax_until_converged(in_edges, node).keys()
                & _relax_until_converged(out_edges, node).keys()
            )
            components.update(dict.fromkeys(members, members))
            for member in members:
                in_edges[member] = out_edges[member] = []
    return components


def label_components(components: dict[int, set[int]]) -> list[tuple[int, int, int]]:
    """Return ``(node, smallest node id in its component, component size)`` for each node."""
    rows = {}
    for node in sorted(components):
        if node not in rows:
            rows |= {
                member: (member, node, len(components[node]))
                for member in components[node]
            }
    return sorted(rows.values())


def has_negative_cycle(edges: Edges) -> bool:
    dist = dict.fromkeys(get_nodes(edges), 0.0)
    for _ in range(len(dist) + 1):
        if all(dist[src] <= dist[dst] + weight for src, dst, weight in edges):
            return False
        for src, dst, weight in edges:
            dist[src] = min(dist[src], dist[dst] + weight)
    return True


def negative_cycle_component_nodes(edges: Edges) -> list[tuple[int, int]]:
    """Return ``(node, component)`` for nodes in strongly connected components that contain a negative cycle."""
    component = {
        node: label for node, label, _ in label_components(strong_components(edges))
    }
    edges_by_component = defaultdict(list)
    for src, dst, weight in edges:
        if component[src] == component[dst]:
            edges_by_component[component[src]].append((src, dst, weight))
    negative_components = {
        label
        for label, subgraph in edges_by_component.items()
        if has_negative_cycle(subgraph)
    }
    return [
        (node, label)
        for node, label in component.items()
        if label in negative_components
    ]


def dominators_by_removal(edges: Edges, target: int) -> list[tuple[int, int, int]]:
    """Return ``(node, immediate dominator, dominator count)``, computed by removing each node in turn."""
    reachable = hop_distances(edges, target).keys() - {target}
    dominators = {node: {target} for node in reachable} | {target: set()}
    for removed in reachable:
        still_reachable = hop_distances(
            [edge for edge in edges if removed not in edge[:2]], target
        )
        for node in reachable - still_reachable.keys() - {removed}:
            dominators[node].add(removed)
    return _immediate_dominators(dominators, target)


def dominators_by_intersection(edges: Edges, target: int) -> list[tuple[int, int, int]]:
    """Like ``dominators_by_removal``, but scales to larger networks by intersecting successors' dominator sets."""
    by_dst = entering(edges)
    dominators = {target: set()}
    queue = deque([target])
    while queue:
        dst = queue.popleft()
        candidates = dominators[dst] | {dst}
        for src, _ in by_dst[dst]:
            if src not in dominators or not dominators[src] <= candidates:
                dominators[src] = dominators.get(src, candidates) & candidates
                queue.append(src)
    return _immediate_dominators(dominators, target)


def _immediate_dominators(
    dominators: dict[int, set[int]], target: int
) -> list[tuple[int, int, int]]:
    nodes = sorted(dominators.keys() - {target})
    return [
        (
            node,
            max(dominators[node], key=lambda n: len(dominators[n])),
            len(dominators[node]),
        )
        for node in nodes
    ]


def _relax_until_converged(by_dst: InAdjacency, target: int) -> dict[int, float]:
    dist, queue = {target: 0.0}, deque([target])
    while queue:
        dst = queue.popleft()
        for src, weight in by_dst[dst]:
            if dist[dst] + weight < dist.get(src, math.inf):
                dist[src] = dist[dst] + weight
                queue.append(src)
    return dist
