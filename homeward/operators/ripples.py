"""Incrementally update a converged search from a few edges, at a cost proportional to the size of the change.

While the frontier is small, each round reads only its incoming edges through a pushed-down filter, and nothing else is
shuffled. If the change spreads over much of the network, the edges are partitioned and cached as for a full search.
Both strategies run the same rounds and produce the same labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from homeward.operators.propagation import Network, propagate
from homeward.operators.rules import PropagationRule
from homeward.runtime.lineage import counting, frees_tables, pin, store
from homeward.runtime.skew import MAX_LISTED_KEYS, skew_join, with_keys

# Partitioning and caching all edges pays off once there is one active node per this many edges.
EDGES_PER_ACTIVE_NODE = 2_000


@frees_tables
def improved_labels(
    edges: DataFrame, known: DataFrame, fresh: DataFrame, rule: PropagationRule
) -> DataFrame:
    """Resume the search from the ``known`` labels across the ``fresh`` edges, and return new or improved labels.

    ``edges`` must be a stored table that includes ``fresh``. ``known`` must already be converged over all other edges.
    """
    max_frontier_size = min(MAX_LISTED_KEYS, edges.count() // EDGES_PER_ACTIVE_NODE)

    def lookup_known_labels(nodes: DataFrame) -> DataFrame:
        return rule.held(with_keys(known, "node", nodes))

    labelled_edges = skew_join(
        fresh,
        lookup_known_labels(fresh.select("dst")).withColumnRenamed("node", "dst"),
        ["dst"],
    )
    affected_labels = rule.held(known.limit(0))
    while True:
        messages = store(rule.offers(labelled_edges))
        current_labels = affected_labels.unionByName(
            lookup_known_labels(messages.select("node"))
        )
        affected_labels, observation = counting(
            rule.choose(current_labels, messages), active="active"
        )
        affected_labels = store(affected_labels)
        if not observation.get["active"]:
            return rule.cheaper(
                affected_labels,
                rule.old_costs(lookup_known_labels(affected_labels.select("node"))),
            ).drop("active")
        if observation.get["active"] > max_frontier_size:
            break
        frontier = affected_labels.filter("active").withColumnRenamed("node", "dst")
        labelled_edges = with_keys(edges, "dst", frontier.select("dst")).join(
            broadcast(frontier), "dst"
        )

    known = pin(known)
    with Network(edges) as network:
        final_labels = propagate(network, rule.overlay(known, affected_labels), rule)
    return rule.cheaper(rule.held(final_labels), rule.old_costs(known)).drop("active")
