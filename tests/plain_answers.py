"""Pure-Python reference implementations that compute expected query results for small tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, pairwise
from statistics import fmean, median_low

from tests.brute_force import distances, lightest, get_nodes, routes_by_round


def filter_valid_edges(rows, min_weight=0.0):
    return [
        row
        for row in rows
        if None not in row and math.isfinite(row[2]) and row[2] >= min_weight
    ]


def flipped(edges):
    return [(dst, src, weight) for src, dst, weight in edges]


def text(path):
    return "->".join(map(str, path))


class ReferenceQueries:
    """Each public method produces the expected rows for the query of the same name."""

    def __init__(self, tables: dict[str, list[tuple]]):
        self._tables = tables
        self._finite = filter_valid_edges(
            [row[1:4] for row in tables["edges"]], -math.inf
        )
        self._roads = filter_valid_edges(self._finite)
        self._weights = lightest(self._roads)
        self._radius = dict(tables["targets"])
        self._main = min(self._radius)
        self._routes = {
            target: routes_by_round(self._roads, target)[-1] for target in self._radius
        }
        self._to = {target: distances(self._roads, target) for target in self._radius}
        self._from = {
            target: distances(flipped(self._roads), target) for target in self._radius
        }
        self._requests = {row[0]: row[1:3] for row in tables["route_requests"]}
        self._trips = {row[0]: row[1] or [] for row in tables["trips"]}

    def search_round_offers(self):
        rounds = routes_by_round(self._finite, self._main)
        candidates_by_node = defaultdict(list)
        for src, dst, weight in self._finite:
            if rounds[3].get(dst) != rounds[2].get(dst):
                candidates_by_node[src].append((rounds[3][dst][0] + weight, dst))
        for node, candidates in candidates_by_node.items():
            old_dist = rounds[3][node][0] if node in rounds[3] else None
            yield node, len(candidates), *min(
                candidates
            ), old_dist, old_dist is None or min(candidates)[0] < old_dist

    def update_counts(self):
        for round_number, (before, after) in enumerate(
            pairwise(routes_by_round(self._finite, self._main)), 1
        ):
            yield round_number, sum(
                before.get(node) != route for node, route in after.items()
            )

    def paths_from_source(self):
        for node, (dist, path) in routes_by_round(flipped(self._finite), self._main)[
            -1
        ].items():
            yield node, dist, text(reversed(path))

    def round_trip_distances(self):
        outbound = self._from[self._main]
        inbound = self._to[self._main]
        for node in outbound | inbound:
            yield node, outbound.get(node), inbound.get(node), (
                outbound[node] + inbound[node]
                if node in outbound and node in inbound
                else None
            )

    def fewest_hops(self):
        rounds = routes_by_round(self._roads, self._main)
        for node, dist in self._to[self._main].items():
            hops = min(
                round_number
                for round_number, state in enumerate(rounds)
                if node in state
            )
            yield node, hops, rounds[hops][node][0], rounds[hops][node][0] - dist

    def next_hop_table(self):
        routes = self._routes[self._main]
        for node, (dist, path) in self._others(routes):
            alt_edges = [
                (dst, weight)
                for src, dst, weight in self._roads
                if src == node and dst != path[1]
            ]
            alt_routes = [
                (dst, weight, *routes[dst])
                for dst, weight in alt_edges
                if dst in routes
            ]
            costs = [
                (remaining_dist + weight, dst)
                for dst, weight, remaining_dist, route in alt_routes
                if node not in route
            ]
            yield node, dist, path[1], *reversed(min(costs, default=(None, None)))

    def route_tree_load(self):
        routes = self._routes[self._main]
        for node, (_, path) in routes.items():
            yield node, [*path, None][1], sum(
                node in other_path[1:] for _, other_path in routes.values()
            )

    def node_edge_profile(self):
        for node in get_nodes(self._finite):
            out_weights, in_weights = (
                [edge[2] for edge in self._finite if edge[endpoint] == node]
                for endpoint in (0, 1)
            )
            neighbours = get_nodes(
                [edge for edge in self._finite if node in edge[:2]]
            ) - {node}
            means = [
                fmean(weights) if weights else None
                for weights in (out_weights, in_weights)
            ]
            yield node, len(out_weights), len(in_weights), len(neighbours), *means, min(
                out_weights, default=None
            ), max(out_weights, default=None)

    def long_edge_outliers(self):
        rows = filter_valid_edges(
            [(*row[1:4], row[0]) for row in self._tables["edges"]]
        )
        for i, row in enumerate(rows):
            peer_weights = [
                [
                    other[2]
                    for other in rows[:i] + rows[i + 1 :]
                    if other[endpoint] == row[endpoint]
                ]
                for endpoint in (0, 1)
            ]
            if all(
                weights and row[2] > 16 * fmean(weights) for weights in peer_weights
            ):
                yield row[3], *row[:3], *map(fmean, peer_weights)

    def asymmetric_links(self):
        for (src, dst), weight in self._weights.items():
            if self._weights.get((dst, src)) != weight:
                yield src, dst, weight, self._weights.get((dst, src))

    def weekly_distance_history(self):
        change_dates = {
            row[6].date()
            for row in self._tables["edge_changes"]
            if row[2] in ("upsert", "delete")
        }
        for week_start in {day - timedelta(day.weekday()) for day in change_dates}:
            for node, dist in distances(
                self._merged(week_start + timedelta(7)), self._main
            ).items():
                yield week_start, node, dist

    def repair_distances_after_changes(self):
        old_dists = self._to[self._main]
        new_dists = distances(self._merged(None), self._main)
        return [
            (node, old_dists.get(node), new_dists.get(node))
            for node in old_dists | new_dists
        ]

    def hub_closure_impact(self):
        in_degrees = Counter(dst for _, dst, _ in self._roads if dst != self._main)
        closed_hub = min(in_degrees, key=lambda node: (-in_degrees[node], node))
        new_dists = distances(
            [edge for edge in self._roads if closed_hub not in edge[:2]], self._main
        )
        for node, dist in self._to[self._main].items():
            if node != closed_hub and new_dists.get(node) != dist:
                yield node, closed_hub, dist, new_dists.get(node)

    def planned_links_gain(self):
        planned_links = self._tables["planned_links"]
        new_edges = [
            (entry["src"], node, entry["weight"])
            for node, entries in planned_links
            for entry in entries or []
            if entry
        ]
        for node, dist in distances(
            self._roads + filter_valid_edges(new_edges), self._main
        ).items():
            if self._to[self._main].get(node) != dist:
                yield node, self._to[self._main].get(node), dist

    def backup_targets(self):
        for node in get_nodes(self._roads) | self._to.keys():
            ranked = sorted(
                (dists[node], target)
                for target, dists in self._to.items()
                if node in dists
            )
            yield from (
                (node, rank, target, dist)
                for rank, (dist, target) in enumerate(ranked[:3], 1)
            )

    def farthest_nodes(self):
        farthest = sorted(
            (-dist, node, target)
            for node, rank, target, dist in self.backup_targets()
            if rank == 1
        )
        return [
            (rank, node, target, -neg_dist)
            for rank, (neg_dist, node, target) in enumerate(farthest[:100], 1)
        ]

    def service_areas(self):
        radii = {
            target: radius
            for target, radius in self._radius.items()
            if radius is not None and radius < math.inf
        }
        areas = [
            (target, *row)
            for target in radii
            for row in self._to[target].items()
            if row[1] <= radii[target]
        ]
        coverage_counts = Counter(node for _, node, _ in areas)
        return [
            (target, node, dist, int(dist // 100), coverage_counts[node])
            for target, node, dist in areas
        ]

    def target_distance_matrix(self):
        for target, routes in self._routes.items():
            for origin in self._routes:
                dist, path = routes.get(origin, (None, None))
                yield origin, target, dist, path and len(path) - 1

    def target_accessibility(self):
        for target, dists in self._to.items():
            other_dists = [dist for node, dist in dists.items() if node != target]
            yield target, len(other_dists), *(
                agg(other_dists) if other_dists else None
                for agg in (fmean, median_low, max)
            )

    def choose_targets(self):
        def total_cost(targets):
            dists_per_node = [
                [self._to[target][n] for target in targets if n in self._to[target]]
                for n in get_nodes(self._roads)
            ]
            return math.fsum(min(dists, default=10_000) for dists in dists_per_node)

        selected = []
        for rank in (1, 2, 3):
            selected.append(
                min(
                    self._to.keys() - selected,
                    key=lambda target: (total_cost([*selected, target]), target),
                )
            )
            yield rank, selected[-1], total_cost(selected)

    def answer_route_requests(self):
        for request_id, (origin, target) in self._requests.items():
            if origin in self._to.get(target, {}):
                yield request_id, "ok", self._to[target][origin], text(
                    self._routes[target][origin][1]
                )
            else:
                status = (
                    "invalid"
                    if None in (origin, target)
                    else "no_route" if target in self._to else "not_served"
                )
                yield request_id, status, None, None

    def request_link_load(self):
        targets_by_link = defaultdict(list)
        for origin, target in self._requests.values():
            for link in pairwise(self._routes.get(target, {}).get(origin, (0, []))[1]):
                targets_by_link[link].append(target)
        return [
            (*link, len(targets), len(set(targets)))
            for link, targets in targets_by_link.items()
        ]

    def landmark_distance_bounds(self):
        for origin, target in {
            pair for pair in self._requests.values() if None not in pair
        }:
            lower_bounds = [
                inbound[origin] - inbound[target]
                for inbound in self._to.values()
                if origin in inbound and target in inbound
            ]
            lower_bounds += [
                outbound[target] - outbound[origin]
                for outbound in self._from.values()
                if origin in outbound and target in outbound
            ]
            landmark_legs = [
                (self._to[landmark].get(origin), self._from[landmark].get(target))
                for landmark in self._to
            ]
            yield origin, target, max([0.0, *lower_bounds]), min(
                (sum(legs) for legs in landmark_legs if None not in legs), default=None
            )

    def measure_trips(self):
        for trip_id, route in self._trips.items():
            step_weights = [self._weights.get(step) for step in pairwise(route)]
            first_gap = step_weights.index(None) + 1 if None in step_weights else None
            yield trip_id, len(step_weights), step_weights.count(
                None
            ), first_gap, math.fsum(filter(None, step_weights))

    def trip_detours(self):
        for trip_id, num_steps, num_missing, _, driven_dist in self.measure_trips():
            route = self._trips[trip_id]
            if num_steps and not num_missing and route[-1] in self._to:
                shortest_dist = self._to[route[-1]][route[0]]
                yield trip_id, route[0], route[
                    -1
                ], driven_dist, shortest_dist, driven_dist - shortest_dist

    def unreachable_nodes(self):
        weakly_connected = distances(self._roads + flipped(self._roads), self._main)
        for node in get_nodes(self._roads) - self._to[self._main].keys():
            is_dead_end = all(dst == node for src, dst, _ in self._roads if src == node)
            yield node, "one_way" if node in weakly_connected else "island", is_dead_end

    def fill_trip_gaps(self):
        for trip_id, raw_route in self._trips.items():
            route = [
                node
                for node, _ in groupby(node for node in raw_route if node is not None)
            ]
            gaps = [step for step in pairwise(route) if step not in self._weights]
            gap_routes = {
                (src, dst): routes_by_round(self._roads, dst)[-1].get(src)
                for src, dst in gaps
            }
            if not route or None in gap_routes.values():
                yield trip_id, "broken" if route else "empty", len(gaps), None, None
                continue
            path = route[:1] + [
                node
                for step in pairwise(route)
                for node in gap_routes.get(step, (0, step))[1][1:]
            ]
            length = math.fsum(self._weights[step] for step in pairwise(path))
            yield trip_id, "filled" if gaps else "intact", len(gaps), text(path), length

    def link_closure_detours(self):
        for node, (dist, path) in self._others(self._routes[self._main]):
            detour = distances(
                [edge for edge in self._roads if edge[:2] != (node, path[1])],
                self._main,
            ).get(node)
            yield node, path[1], dist, detour, None if detour is None else detour - dist

    def spanning_backbone(self):
        components = {node: {node} for node in get_nodes(self._roads)}
        forest = []
        for weight, low, high in sorted(
            (weight, *sorted(endpoints)) for *endpoints, weight in self._roads
        ):
            if components[low] is not components[high]:
                components.update(
                    dict.fromkeys(merged := components[low] | components[high], merged)
                )
                forest.append((low, high, weight))
        return [(*link, min(components[link[0]])) for link in forest]

    def _others(self, routes):
        return [(node, route) for node, route in routes.items() if node != self._main]

    def _merged(self, cutoff_date):
        changes = sorted(self._tables["edge_changes"], key=lambda row: (row[6], row[0]))
        applicable = [
            row
            for row in changes
            if row[2] in ("upsert", "delete")
            and not (cutoff_date and row[6].date() >= cutoff_date)
        ]
        latest_changes = {row[1]: row for row in applicable}
        unchanged_edges = [
            row[1:4] for row in self._tables["edges"] if row[0] not in latest_changes
        ]
        return filter_valid_edges(
            unchanged_edges
            + [row[3:6] for row in latest_changes.values() if row[2] == "upsert"]
        )
