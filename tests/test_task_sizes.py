"""Task size must stay bounded, even when the caller's session is configured with few partitions."""

from __future__ import annotations

import uuid
from types import SimpleNamespace

import pytest

from homeward.operators import propagation
from tests.comparison import rows_of

SPOKES, PER_TASK = 6_000, 1_000


def measure_largest_task(spark, job) -> tuple:
    """Run ``job`` and return its rows and the per-task maxima of shuffle records read and peak memory in bytes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = rows_of(job())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker, status_store, task_metrics = (
        sc.statusTracker(),
        spark._jsc.sc().statusStore(),
        [],
    )
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    for stage in filter(tracker.getStageInfo, stages):
        stage_tasks = status_store.taskList(stage, 0, 1_000)
        task_metrics += [
            stage_tasks.apply(i).taskMetrics().get() for i in range(stage_tasks.size())
        ]
    max_rows = max(
        metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics
    )
    return result, SimpleNamespace(
        rows=max_rows,
        memory=max(metrics.peakExecutionMemory() for metrics in task_metrics),
    )


def test_partitioning_edges_buffers_each_edge_once(spark):
    num_links = 100_000
    edges_df = spark.range(2 * num_links).selectExpr(
        "id DIV 2 AS src", "id DIV 2 + 1 AS dst", "double(2 - id % 2) AS weight"
    )
    with propagation.Network(edges_df) as network:
        edge_stats, peak = measure_largest_task(
            spark, lambda: network.edges.selectExpr("count(*)", "max(weight)")
        )
    assert edge_stats == [(num_links, 1.0)]
    assert peak.memory < 120 * peak.rows
