"""PageRank by residual propagation (Brin and Page, 1998).

A random walk follows an outgoing edge with probability ``damping``. Otherwise, and at a dangling node, it teleports to
a random node. Because teleportation is uniform, scores are proportional to the expected visits of one walk per node
that stops at its first teleport. Each node stores its accumulated ``visits`` and the residual it has yet to propagate
(``unsent``). A node only sends its residual while it exceeds a threshold, so converged regions send no messages.

The residual always accounts for the entire error and may be negative, so two optimisations cost no accuracy. Messages
are rounded to compress well, with the rounding error kept in the residual. After each pass, all nodes extrapolate
along that pass's update (Kamvar et al., "Extrapolation Methods for Accelerating PageRank Computations", 2003).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lit, try_divide

from homeward.operators.edges import select_edge_columns, links, nodes, reverse_edges
from homeward.operators.propagation import ROUNDS_PER_PASS, Network, iterate_passes
from homeward.operators.rules import PropagationRule
from homeward.operators.side_by_side import WIDE_ROW
from homeward.runtime.lineage import discard, frees_tables, store

DAMPING, TOLERANCE = 0.85, 0.001
MESSAGE_PRECISION_BITS = 5

# The message sent along each edge, rounded to its leading bits (Dekker, "A Floating-Point Technique", 1971).
_SCALED_MESSAGE_SQL = f"unsent * chance * {2 ** (53 - MESSAGE_PRECISION_BITS) + 1}D"
_ROUNDED_MESSAGE_SQL = (
    f"({_SCALED_MESSAGE_SQL} - ({_SCALED_MESSAGE_SQL} - unsent * chance))"
)
_MASS_COLUMNS = ("visits", "unsent")
# Messages leave these unchanged: the node's per-edge transition probability and its values before the pass.
_PASSTHROUGH_COLUMNS = ("chance", "earlier_visits", "earlier_unsent")


@dataclass(frozen=True)
class _PageRankRule(PropagationRule):
    negligible_share: float = 0.0
    may_rest = False

    def combine(self, messages: GroupedData) -> DataFrame:
        zero_columns = dict.fromkeys(_PASSTHROUGH_COLUMNS, lit(0.0))
        return messages.agg(F.sum("unsent").alias("unsent")).withColumns(
            {"visits": col("unsent"), **zero_columns}
        )

    def choose(self, labels: DataFrame, messages: DataFrame) -> DataFrame:
        retained = labels.withColumn(
            "unsent",
            expr(f"IF(active, unsent - {_ROUNDED_MESSAGE_SQL} / chance, unsent)"),
        )
        return self.judged(
            retained.union(messages)
            .groupBy("node")
            .agg(*[F.sum(name).alias(name) for name in self.cost])
        )

    def judged(self, labels: DataFrame) -> DataFrame:
        return labels.withColumn(
            "active", F.abs("unsent") > self.negligible_share * col("visits")
        )


@frees_tables
def node_pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    max_rounds: int | None = None,
) -> DataFrame:
    """Return ``(node, score)``, with scores normalised to a mean of 1 and a relative error of at most ``tolerance``.

    Ignores weights, parallel edges and self-loops. Raises if it does not converge within ``max_rounds``.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie strictly between 0 and 1, and the tolerance must be positive"
        )
    unique_edges = store(links(select_edge_columns(edges)).drop("weight"))
    all_nodes = store(nodes(select_edge_columns(edges)))
    out_degrees = all_nodes.join(
        unique_edges.groupBy(col("src").alias("node")).count(), "node", "left"
    ).fillna({"count": 1})
    transition_probs = store(
        out_degrees.select("node", (damping / col("count")).alias("chance"))
    )
    # The remaining residual adds at most its relative size to a node per step, and decays within this many steps.
    decay_steps = (
        math.log(max(all_nodes.count(), 1) / (1 - damping), 1 / damping)
        + 1
        + 1 / (1 - damping)
    )
    message_exprs = dict.fromkeys(_MASS_COLUMNS, _ROUNDED_MESSAGE_SQL) | dict.fromkeys(
        _PASSTHROUGH_COLUMNS, "0D"
    )
    # A node's visits and the mean can have errors of opposite sign, so each gets half of the tolerance.
    rule = _PageRankRule(
        cost=message_exprs,
        negligible_share=tolerance / 2 / (1 + tolerance) / decay_steps,
    )
    with Network(reverse_edges(unique_edges), searches=WIDE_ROW) as network:
        visits = _walk(
            network,
            transition_probs.selectExpr("*", "1D AS visits", "1D AS unsent"),
            rule,
            damping,
            max_rounds,
        )
    return visits.select(
        "node",
        (col("visits") / (visits.agg(avg("visits")).first()[0] or 1)).alias("score"),
    )


def _walk(
    network: Network,
    labels: DataFrame,
    rule: _PageRankRule,
    damping: float,
    max_rounds: int | None,
) -> DataFrame:
    """Iterate until no residual exceeds the threshold, and return the final labels."""
    # A pass leaves at most this fraction of the residual. Even a bad extrapolation undoes only part of that progress.
    decay = damping**ROUNDS_PER_PASS
    max_step_size = 0.8 * (1 - decay) / (1 + decay)
    rounds_done = 0
    previous = None
    while True:
        rounds = (
            ROUNDS_PER_PASS
            if max_rounds is None
            else min(ROUNDS_PER_PASS, max_rounds - rounds_done)
        )
        labels = labels.withColumns(
            {f"earlier_{name}": col(name) for name in _MASS_COLUMNS}
        )
        *_, progress = iterate_passes(network, labels, rule, rounds)
        if previous:
            discard(previous.labels)
        rounds_done = rounds_done + rounds
        previous = progress
        if not progress.active or rounds_done == max_rounds:
            return replace(progress, rounds=rounds_done).final_labels()
        labels = rule.judged(_extrapolate(progress.labels, max_step_size))


def _extrapolate(labels: DataFrame, max_step_size: float) -> DataFrame:
    """Extrapolate the last pass, choosing the step size by least squares to minimise the residual per visit."""
    delta = col("unsent") - col("earlier_unsent")
    scale = greatest("visits", lit(1.0)) ** 2
    best_step = labels.agg(
        try_divide(F.sum(-col("unsent") * delta / scale), F.sum(delta * delta / scale))
    ).first()[0]
    # Round the step size so that floating-point summation order does not make reruns diverge.
    step_size = max(-max_step_size, min(max_step_size, round(best_step or 0.0, 2)))
    return labels.withColumns(
        {
            name: expr(f"{name} + {step_size}D * ({name} - earlier_{name})")
            for name in _MASS_COLUMNS
        }
    )
