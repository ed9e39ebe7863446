"""Small networks for tests, as lists of ``(src, dst, weight)``."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from homeward.runtime.lineage import literal_table
from homeward.sources import tables

Edges = list[tuple[int, int, float]]


def parse(text: str) -> Edges:
    """Parse edges written as ``"src dst weight; src dst weight"``."""
    fields = [edge.split() for edge in text.split(";") if edge.strip()]
    return [(int(src), int(dst), float(weight)) for src, dst, weight in fields]


# Has cycles, a node whose distance improves twice, and two tied shortest paths from node 1 to node 0.
FIVE_NODES = parse(
    "0 1 10; 1 2 3; 1 3 1; 2 0 5; 2 1 3; 2 3 9; 2 4 2; 3 4 4; 4 0 2; 4 3 6"
)

# Routes of up to 41 edges to nodes 116 and 69958, whose floating-point sums depend on the order of addition.
LONG_ROADS = parse("""
    0 5 40.4; 5 6 3.9; 6 7 5.7; 6 8 6.7; 7 10 30.3; 7 15 93.2; 8 12 79.9; 10 11 47.3;
    11 13 5.9; 12 28 58.6; 13 16 11.4; 15 26 44.0; 16 18 3.3; 18 20 4.6; 20 29 42.8;
    26 28 51.0; 28 38 18.3; 29 74 58.9; 36 38 16.9; 38 44 3.6; 44 33227 104.4; 74 80 5.2;
    80 116 22.3; 33227 33228 3.7; 33228 33229 134.0; 33229 33230 45.8; 33230 33232 62.1;
    33232 33241 75.9; 33241 33244 2.7; 33244 33247 13.3; 33247 33251 18.1; 33251 33255 16.8;
    33255 33261 33.7; 33261 33262 14.5; 33262 33263 0.9; 33263 33265 20.5; 33265 59464 72.0;
    59464 59465 20.1; 59465 59466 21.2; 59466 59467 22.6; 59467 59468 8.3; 59468 59469 11.1;
    59469 59470 10.9; 59470 59473 30.1; 59473 59475 10.8; 59475 59476 9.9; 59476 59489 22.0;
    59483 59493 10.9; 59489 59499 13.8; 59493 59495 3.9; 59495 59506 12.9; 59499 59514 10.6;
    59502 59508 3.9; 59506 59513 4.6; 59507 59508 2.6; 59508 59514 4.4; 59513 59523 4.8;
    59514 59519 3.6; 59519 59524 2.8; 59523 59524 4.8; 59524 59531 4.2; 59531 59549 10.6;
    59549 59567 6.5; 59567 59578 3.6; 59578 69958 19.8; 69955 69956 10.9; 69956 69957 6.4;
    69957 69958 3.9
""")


def edge_table(spark: SparkSession, edges: Edges | str) -> DataFrame:
    return literal_table(
        spark,
        parse(edges) if isinstance(edges, str) else edges,
        "src long, dst long, weight double",
    )


def node_table(spark: SparkSession, nodes) -> DataFrame:
    return literal_table(spark, [(node,) for node in nodes], "node long")


def request_table(spark: SparkSession, pairs) -> DataFrame:
    rows = [(request_id, *pair) for request_id, pair in enumerate(pairs)]
    return literal_table(
        spark, rows + rows[:2], "request_id long, origin long, target long"
    )


def random_network(
    seed: int, nodes: int = 14, edges: int = 34, weights=(0.0, 1.0, 1.0, 2.0, 3.5)
) -> Edges:
    """Generate a small graph with few distinct weights, so ties, zero-weight cycles, self-loops and parallel edges are common."""
    rng = random.Random(seed)
    return [
        (rng.randrange(nodes), rng.randrange(nodes), rng.choice(weights))
        for _ in range(edges)
    ]


def street_grid(side: int, seed: int = 0, weights=(8.0, 10.0, 12.5, 20.0)) -> Edges:
    """Generate a square grid of bidirectional edges with node 0 in a corner."""
    rng = random.Random(seed)
    streets = [(node, node + 1) for node in range(side * side) if (node + 1) % side]
    streets += [(node, node + side) for node in range(side * (side - 1))]
    lengths = [rng.choice(weights) for _ in streets]
    return [
        edge
        for (a, b), length in zip(streets, lengths)
        for edge in ((a, b, length), (b, a, length))
    ]


def write_edge_file(path: Path, edges: Edges, extra_lines=()) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        f"{edge_id} {src} {dst} {weight}"
        for edge_id, (src, dst, weight) in enumerate(edges)
    ]
    path.write_text("\n".join([*lines, *extra_lines]) + "\n")
    return str(path.parent)


def write_tables(
    spark: SparkSession, data_dir: Path, **rows_by_table: list[tuple]
) -> str:
    """Write all input tables as Parquet; omitted tables are written empty."""
    for name in (
        "edge_lines",
        "edges",
        "targets",
        "edge_changes",
        "planned_links",
        "route_requests",
        "trips",
    ):
        df = literal_table(
            spark, rows_by_table.get(name, []), getattr(tables, name.upper())
        )
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def messy_tables(
    seed: int = 1, lengths=(0.0, 1.0, 2.5, 40.0, 64.0)
) -> dict[str, list[tuple]]:
    """Generate rows for every input table, with nulls, duplicates, extreme values and a heavily skewed key."""
    rng = random.Random(seed)
    min_long, max_long, hub = -(2**63), 2**63 - 1, 7
    node_ids = [min_long, -3, *range(16), 5_000_000_000, max_long]
    sunday_night = datetime(2024, 3, 10, 23, 59, 59, tzinfo=timezone.utc)

    def random_node():
        return None if rng.random() < 0.05 else rng.choice(node_ids)

    def random_weight():
        return rng.choice(
            [None, math.nan, math.inf, -math.inf, 2.0**-12, 2.0**24, *lengths * 3]
        )

    def random_time():
        return sunday_night + timedelta(
            seconds=rng.choice([0, 1, -3600, 1800, 86_400, 21 * 86_400])
        )

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)

    base_edges = (
        [(1, -3, 1.0)]
        + [(random_node(), random_node(), random_weight()) for _ in range(70)]
        + [(n, hub, 2.5) for n in node_ids[3:]]
    )
    base_edges += parse(
        "7 2 1; 2 -3 40; 30 2 -41; 31 30 1; 40 41 1; 41 42 1; 42 40 -3; 43 43 1; 2 50 1; 50 51 1; 51 3 1"
    )
    edges = [(rng.randrange(80), *edge, rng.randrange(1, 6)) for edge in base_edges]
    ops = ["upsert", "upsert", "upsert", "delete", "UPSERT", None]
    changes = [
        (
            n,
            rng.randrange(60, 90),
            rng.choice(ops),
            random_node(),
            random_node(),
            random_weight(),
            random_time(),
            random_time(),
        )
        for n in range(60)
    ]
    entries = [
        None,
        *[{"src": random_node(), "weight": random_weight()} for _ in range(12)],
        {"src": 99, "weight": 1.0},
    ]
    planned_links = [
        (-3, entries),
        (4, None),
        (5, []),
        *[(random_node(), rng.choices(entries, k=2)) for _ in range(6)],
    ]
    request_targets = [-3, -3, 0, 9, 999, 4, None]
    requests = [
        (
            n,
            rng.choice([random_node(), 999]),
            rng.choice(request_targets),
            rng.choice([random_time(), random_time(), None]),
            random_time(),
        )
        for n in range(60)
    ]
    routes = [
        [5, 7, 2, -3],
        None,
        [],
        [-3],
        [None, -3],
        [1, -3],
        [43, 43],
        [9, 9],
        [7, 2, 7, 2, -3],
        [5, None, 2, -3],
    ]
    routes += [[random_node() for _ in range(3)] for _ in range(10)]
    trips = [
        (n, route, random_time(), rng.choice([None, 0.0, math.nan, 60.0, 90.0]))
        for n, route in enumerate(routes)
    ]
    # Synthetic lines that are deliberately malformed or unusual.
    raw_lines = [
        None,
        "",
        " \t\r",
        "id src dst weight",
        "1 2 3",
        "1,2,0,4",
        "1 2\xa00 4 5",
        "e7\t+02  000 1e1 extra\r",
    ]
    raw_lines += [
        "1 9223372036854775808 0 1",
        "1 2 0 1d",
        "1 2 0 0x10",
        "1 2 0 1e999",
        "1 2.0 0 1",
        "1 3 0 .5",
        "1 4 0 5.",
    ]
    lines = [("broken.txt", n + 1, text) for n, text in enumerate(raw_lines)]
    lines += [
        ("mixed.txt", n + 1, " ".join(map(str, edge[:4])))
        for n, edge in enumerate(with_duplicates(edges))
    ]
    lines += [
        ("clean.txt", 1, "1 60 0 -1"),
        ("clean.txt", 2, ""),
        ("clean.txt", 3, "2 61 60 0.1"),
    ]
    return {
        "edge_lines": lines,
        "edges": with_duplicates(edges),
        "targets": [
            (-3, 45.0),
            (0, None),
            (9, 0.0),
            (12, math.nan),
            (999, 10.0),
            (max_long, 120.0),
        ],
        "edge_changes": with_duplicates(changes),
        "planned_links": with_duplicates(planned_links),
        "route_requests": with_duplicates(requests),
        "trips": with_duplicates(trips),
    }
