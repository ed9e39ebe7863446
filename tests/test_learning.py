from __future__ import annotations

import math
import random
from datetime import datetime, timezone
from statistics import mean, median

import numpy as np
import pytest

from homeward.learning.edge_lengths import learn_edge_lengths
from homeward.learning.travel_times import learn_travel_times
from homeward.runtime.lineage import literal_table
from homeward.sources.tables import EDGES, TRIPS
from tests.comparison import rows_of
from tests.networks import edge_table, parse, street_grid


def make_edges_with_duplicates():
    rng = random.Random(0)
    edges = street_grid(14, weights=(3.0, 8.0, 20.0, 60.0)) + [
        (n, 900, rng.uniform(600, 900)) for n in range(120)
    ]
    edges += [
        (1, 2, None),
        (2, 3, math.nan),
        (5, 6, -4.0),
        (7, 7, 0.0),
        (950, 951, None),
        (None, 4, 1.0),
    ]
    rng.shuffle(edges)
    rows = [(edge_id, *edge, 1) for edge_id, edge in enumerate(edges)]
    return rows + rows[:20]


def make_trips():
    """Generate trips along a chain of edges of length 10. Trips at 08:00 take 50% longer."""
    rng = random.Random(0)
    trips = []
    for trip_id in range(600):
        hops = rng.randint(1, 30)
        hour = rng.choice([3, 8, 14])
        seconds = (
            (20 + 45 * hops) * (1.5 if hour == 8 else 1.0) * rng.uniform(0.97, 1.03)
        )
        seconds = rng.choice([None, 0.0, math.inf, seconds * 50, *[seconds] * 40])
        trips.append(
            (
                trip_id,
                list(range(hops + 1)),
                datetime(2024, 3, 5, hour, tzinfo=timezone.utc),
                seconds,
            )
        )
    malformed_routes = [None, [], [4], [1, None, 3], [1, 25]]
    return (
        trips
        + trips[:10]
        + [(700 + n, route, None, 100.0) for n, route in enumerate(malformed_routes)]
    )


def test_travel_time_model_fits_length_and_hour_without_holdout_leakage(spark):
    edges_df = edge_table(spark, [(node, node + 1, 10.0) for node in range(30)])
    trips = make_trips()
    result = learn_travel_times(edges_df, literal_table(spark, trips, TRIPS))
    output = rows_of(result.output)
    assert [row[:2] for row in output] == sorted(
        {(trip[0], trip[0] % 5 == 0) for trip in trips}
    )
    predicted = {trip_id: seconds for trip_id, _, seconds in output}
    assert all(0 < seconds < math.inf for seconds in predicted.values())

    held_out = {
        n: seconds
        for n, _, _, seconds in trips
        if n % 5 == 0 and seconds and seconds < math.inf
    }
    error = median(
        abs(predicted[n] - seconds) / seconds for n, seconds in held_out.items()
    )
    metrics = result.evaluation.first()
    assert metrics.model_error == pytest.approx(error, rel=0.1)
    assert error < 0.05 < 0.3 < metrics.baseline_error

    altered_trips = [
        (*trip[:3], 7.0 if trip[0] % 5 == 0 else trip[3]) for trip in trips
    ]
    retrained_df = learn_travel_times(
        edges_df, literal_table(spark, altered_trips, TRIPS)
    ).output
    assert dict(
        rows_of(retrained_df.select("trip_id", "predicted_s"))
    ) == pytest.approx(predicted, rel=1e-9)


@pytest.mark.parametrize("label", [None, 4.0])
def test_models_predict_with_little_or_no_training_data(spark, label):
    edges_df = literal_table(spark, [(1, 1, 2, label, 1), (5, 2, 3, 9.0, 1)], EDGES)
    assert [
        row[-1] for row in rows_of(learn_edge_lengths(edges_df).output)
    ] == pytest.approx([label or 0.0] * 2)
    trips_df = literal_table(
        spark, [(1, [1, 2], None, label), (5, None, None, 9.0)], TRIPS
    )
    predictions_df = learn_travel_times(edge_table(spark, []), trips_df).output
    assert [row[-1] for row in rows_of(predictions_df)] == pytest.approx(
        [label or 1.0] * 2
    )
