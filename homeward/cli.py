"""Command-line interface for the batch jobs. See ``python -m homeward --help``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from homeward.errors import NotConvergedError, WrongTargetError
from homeward.plans.edge_averages import run_edge_averages
from homeward.plans.intake import EdgeFileStore, accept_edge_files, publish_clean_files
from homeward.plans.route_reports import run_route_report, write_missing_reports
from homeward.plans.stored_search import StoredSearch
from homeward.runtime.lineage import literal_table, working_tables
from homeward.session import build_session
from homeward.sources.edge_files import read_numbered_lines


def report(spark: SparkSession, source: str, out: str, target: int) -> str:
    """Write every node's shortest distance and route to a target."""
    return run_route_report(spark, source, out, target)


def reports(spark: SparkSession, source: str, out: str, targets: Sequence[int]) -> str:
    """Write the reports that are still missing for several targets, from one search."""
    targets_df = literal_table(spark, [(node,) for node in set(targets)], "node long")
    write_missing_reports(accept_edge_files(spark, source, out), targets_df, out)
    return out


def averages(spark: SparkSession, source: str, out: str) -> str:
    """Write the mean length of each node's outgoing edges."""
    run_edge_averages(spark, source, out)
    return out


def prepare(spark: SparkSession, source: str, state: str, target: int) -> str:
    """Store the edges and the starting state of a search."""
    StoredSearch(spark, state, target).prepare(accept_edge_files(spark, source, state))
    return state


def search(
    spark: SparkSession,
    state: str,
    target: int,
    stop_after: int | None,
    save_every: int,
) -> str:
    """Run or resume a prepared search."""
    stored_search = StoredSearch(spark, state, target)
    status = "converged" if stored_search.run(stop_after, save_every) else "stopped"
    return f"{status} after round {stored_search.last_round()}"


def finish(spark: SparkSession, state: str, out: str, target: int) -> str:
    """Write the report of a search that has converged."""
    return StoredSearch(spark, state, target).write_report(out)


def load(spark: SparkSession, source: str, out: str) -> str:
    """Add new edge files to a typed table, and their bad lines to its quarantine."""
    EdgeFileStore(spark, out).load(read_numbered_lines(spark, source))
    return out


def audit(spark: SparkSession, source: str, out: str) -> str:
    """Publish only the edge files that have no bad line, with a report on each file."""
    audit_df = publish_clean_files(read_numbered_lines(spark, source), out)
    return f"accepted {audit_df.filter('accepted').count()} of {audit_df.count()} files"


ARGUMENTS = {
    "source": {"help": "file or folder with 'edge_id src dst weight' lines"},
    "out": {"help": "folder for the output"},
    "state": {"help": "folder that holds the search between its stages"},
    "target": {"type": int, "help": "node that the routes lead to"},
    "targets": {"type": int, "nargs": "+", "help": "nodes that the routes lead to"},
    "--stop-after": {"type": int, "metavar": "ROUND", "help": "stop after this round"},
    "--save-every": {
        "type": int,
        "metavar": "N",
        "default": 1,
        "help": "save the state every N rounds",
    },
}
COMMANDS = {
    report: ["source", "out", "target"],
    reports: ["source", "out", "targets"],
    averages: ["source", "out"],
    prepare: ["source", "state", "target"],
    search: ["state", "target", "--stop-after", "--save-every"],
    finish: ["state", "out", "target"],
    load: ["source", "out"],
    audit: ["source", "out"],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="homeward", description="Shortest routes and edge statistics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    try:
        with working_tables():
            print(job(build_session(), **args))
    except (
        NotConvergedError,
        WrongTargetError,
        FileExistsError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        print(f"homeward: {error}", file=sys.stderr)
        return 1
    return 0
