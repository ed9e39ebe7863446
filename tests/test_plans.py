from __future__ import annotations

import os
from datetime import datetime, timezone
from pathlib import Path

import pytest

from homeward import NotConvergedError, WrongTargetError
from homeward.cli import main
from homeward.plans.edge_averages import BatchSummaries
from homeward.plans.stored_search import StoredSearch
from homeward.plans.upkeep import StoredAverages, StoredDistances, StoredEdges
from homeward.runtime.lineage import literal_table
from homeward.sources.tables import EDGE_CHANGES, EDGES
from tests import brute_force
from tests.comparison import rows_of
from tests.networks import FIVE_NODES, edge_table, parse, write_edge_file

FIVE_NODE_REPORT = (
    "0\t0.0\t0\n1\t7.0\t1->2->4->0\n2\t4.0\t2->4->0\n3\t6.0\t3->4->0\n4\t2.0\t4->0\n"
)


def read_report(out_dir: Path, target: int) -> str:
    return "".join(
        part.read_text()
        for part in sorted(out_dir.glob(f"FinalOutput_QueryNode_{target}/part-*"))
    )


def numbered_edges(spark, edges, batch=1):
    return literal_table(
        spark, [(edge_id, *edge, batch) for edge_id, edge in enumerate(edges)], EDGES
    )


def make_change_feed(spark, *changes):
    """Build a change feed from ``(change_id, day, edge_id)`` deletes and ``(change_id, day, edge_id, *edge)`` upserts."""
    rows = []
    for change_id, day, edge_id, *edge in changes:
        timestamp = datetime(2024, 3, day, tzinfo=timezone.utc)
        rows.append(
            (
                change_id,
                edge_id,
                "upsert" if edge else "delete",
                *(edge or [None] * 3),
                timestamp,
                timestamp,
            )
        )
    return literal_table(spark, rows, EDGE_CHANGES)


def test_report_command_end_to_end(spark, tmp_path, capsys):
    source = write_edge_file(
        tmp_path / "in" / "edges.txt", FIVE_NODES, ["", "10 1 0 far"]
    )
    out_dir = tmp_path / "out"
    assert main(["report", source, str(out_dir), "0"]) == 0
    assert read_report(out_dir, 0) == FIVE_NODE_REPORT
    assert rows_of(
        spark.read.parquet(f"{out_dir}/quarantine").select("line", "status")
    ) == [("10 1 0 far", "bad_weight")]
    assert sorted(os.listdir(tmp_path)) == ["in", "out"] and os.listdir(source) == [
        "edges.txt"
    ]
    assert main(["report", source, str(out_dir), "0"]) == 1
    assert "already" in capsys.readouterr().err
    assert main(["report", f"{source}/missing", str(out_dir), "1"]) == 1
    assert "does not exist" in capsys.readouterr().err


def test_rerun_writes_only_missing_reports(spark, tmp_path):
    source = write_edge_file(tmp_path / "in" / "edges.txt", FIVE_NODES)
    out_dir = tmp_path / "out [2]"
    assert main(["reports", source, str(out_dir), "0"]) == 0
    first_run_files = sorted(out_dir.glob("FinalOutput_QueryNode_0/*"))
    assert main(["reports", source, str(out_dir), "0", "77"]) == 0
    assert sorted(out_dir.glob("FinalOutput_QueryNode_0/*")) == first_run_files
    assert read_report(out_dir, 0) == FIVE_NODE_REPORT
    assert read_report(out_dir, 77) == "77\t0.0\t77\n"


def test_stages_run_as_separate_commands(spark, tmp_path, capsys):
    source = write_edge_file(tmp_path / "in" / "edges.txt", FIVE_NODES)
    state_dir = str(tmp_path / "state")
    assert main(["search", state_dir, "0"]) == 1
    assert main(["prepare", source, state_dir, "0"]) == 0
    assert main(["search", state_dir, "0", "--stop-after", "2"]) == 0
    assert main(["search", state_dir, "0"]) == 0
    assert main(["finish", state_dir, str(tmp_path), "0"]) == 0
    assert capsys.readouterr().out.splitlines()[1:3] == [
        "stopped after round 2",
        "converged after round 4",
    ]
    assert read_report(tmp_path, 0) == FIVE_NODE_REPORT


def test_search_resumes_from_last_committed_round(spark, tmp_path):
    search = StoredSearch(spark, str(tmp_path), 0)
    search.prepare(edge_table(spark, FIVE_NODES))
    assert not search.run(stop_after=2)
    with pytest.raises(NotConvergedError):
        search.write_report(str(tmp_path))
    with pytest.raises(WrongTargetError):
        StoredSearch(spark, str(tmp_path), 4)
    with pytest.raises(FileExistsError):
        search.prepare(edge_table(spark, FIVE_NODES))

    # Simulate partial output from a write that was interrupted before it committed.
    uncommitted_dir = tmp_path / "rounds" / "version=00000003-0"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    resumed = StoredSearch(spark, str(tmp_path), 0)
    assert resumed.last_round() == 2
    assert resumed.run()
    assert len(list(tmp_path.glob("rounds/version=0000000[012]-*"))) == 3
    assert rows_of(resumed.state().drop("active")) == brute_force.best_routes(
        FIVE_NODES, 0
    )
    assert rows_of(resumed.improvements().filter("node = 1")) == [
        (2, 1, 8.0, 2),
        (3, 1, 7.0, 2),
    ]
    assert resumed.state(after_round=1).filter("dist IS NULL").count() == 2


def test_averages_command(spark, tmp_path):
    source = write_edge_file(
        tmp_path / "in" / "edges.txt",
        parse("1 2 1; 1 2 1; 1 1 -5; 3 1 0.5"),
        ["broken"],
    )
    assert main(["averages", source, str(tmp_path)]) == 0
    assert rows_of(spark.read.parquet(f"{tmp_path}/averages")) == [(1, -1.0), (3, 0.5)]


def test_batch_is_summarised_only_once(spark, tmp_path):
    first_df = numbered_edges(spark, parse("1 2 1; 1 3 2; 1 4 3"))
    second_df = numbered_edges(spark, parse("1 2 10"), batch=2)
    BatchSummaries(spark, str(tmp_path)).add(first_df)
    summaries = BatchSummaries(spark, str(tmp_path))
    summaries.add(first_df.union(second_df))
    assert rows_of(summaries.averages()) == [(1, 16.0, 4, 2, 4.0)]


def test_audit_excludes_all_edges_from_rejected_files(spark, tmp_path, capsys):
    write_edge_file(tmp_path / "in" / "good.txt", parse("1 2 3"), [""])
    source = write_edge_file(tmp_path / "in" / "bad.txt", parse("4 5 6"), ["7 8"])
    assert main(["audit", source, str(tmp_path)]) == 0
    assert capsys.readouterr().out == "accepted 1 of 2 files\n"
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/edges").select("src", "dst", "weight")
    ) == [(1, 2, 3.0)]


def test_change_feed_merge_is_order_independent_and_idempotent(spark, tmp_path):
    newer_df = make_change_feed(spark, (1, 9, 0), (2, 9, 1, 5, 6, 7.0))
    older_df = make_change_feed(
        spark, (3, 4, 0, 8, 8, 8.0), (4, 4, 1), (5, 4, 9, 1, None, None), (6, 4, 44)
    )
    store = StoredEdges(spark, str(tmp_path))
    store.build(numbered_edges(spark, parse("1 2 3; 2 3 4; 3 4 5")))
    for changes_df in (newer_df, older_df, older_df):
        store.merge(changes_df)
    assert rows_of(store.read()) == [
        (1, 5, 6, 7.0, 2),
        (2, 3, 4, 5.0, None),
        (9, 1, None, None, 5),
    ]


def test_refreshing_averages_is_idempotent(spark, tmp_path):
    edges_df = numbered_edges(spark, parse("1 2 3; 1 3 5; 2 3 4; 3 4 5"))
    changes_df = make_change_feed(spark, (1, 9, 2), (2, 9, 0, 7, 2, 1.0))
    store = StoredAverages(spark, str(tmp_path))
    store.build(edges_df)
    for _ in range(2):
        store.refresh(edges_df, changes_df)
        assert rows_of(store.read()) == [
            (1, 5.0, 1, 5.0),
            (3, 5.0, 1, 5.0),
            (7, 1.0, 1, 1.0),
        ]


def test_repair_increases_decreases_inserts_and_deletes_distances(spark, tmp_path):
    # Nodes 4 and 5 form a zero-weight cycle, which must not retain stale distances once it is disconnected.
    edges_df = numbered_edges(
        spark, parse("1 0 1; 2 1 1; 2 0 9; 4 0 1; 5 4 0; 4 5 0; 6 0 8")
    )
    changes_df = make_change_feed(
        spark,
        (1, 9, 0, 1, 0, 20.0),
        (2, 9, 3),
        (3, 9, 6, 6, 0, 2.0),
        (4, 9, 50, 7, 2, 1.0),
    )
    store = StoredDistances(spark, str(tmp_path))
    store.build(edges_df, 0)
    for _ in range(2):
        store.repair(edges_df, changes_df)
        assert rows_of(store.read()) == [
            (0, 0.0, None),
            (1, 20.0, 0),
            (2, 9.0, 0),
            (6, 2.0, 0),
            (7, 10.0, 2),
        ]
