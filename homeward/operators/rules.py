"""Propagation rules, which define the per-node state of a search and the messages sent along edges.

A *label* is a row holding a node's state, such as its distance and route to the target. In each round, every
node whose label has just changed (``active``) sends a *message* (an offer of a new label) to the source of each
incoming edge. Each node then keeps the best of its current label and the messages it received.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, isnotnull, lit, struct, when


@dataclass(frozen=True)
class PropagationRule:
    """The schema of a label and the message it sends across an edge.

    Each mapping goes from a label column to the SQL expression for its message value, evaluated over the
    label and edge columns. Messages are sent from the edge's ``dst`` to its ``src``.

    Attributes:
        cost: Columns compared in order. A message replaces a label only if it is strictly lower, so among
            equal costs the route with the fewest edges wins. A null cost means "not reached".
        detail: Payload columns carried with the cost. The lowest value breaks ties between messages.
        summed: Columns summed over the messages tied for the best cost.
        keys: Columns that distinguish independent searches batched into one run.
        allow: A SQL predicate that must hold for a message to be sent.
        defend: Overrides for an existing label's cost when it is compared with incoming messages.
        prune: A function applied after each round to drop labels that can no longer affect the result.
        separately: Minimise each cost column independently, so that one row serves several searches.
            Such a rule may only have cost columns.
        stamped: Record in ``<cost>_round`` the round in which each cost last decreased, which equals the number
            of edges in its route. Only for rules without detail columns.
        tallied: Keep a ``history`` bitmask whose bit ``k`` is set if the label changed ``k`` rounds ago.
        flagged: Keep a ``stale`` bitmask of the costs that did not decrease in the last round and need not be resent.
            Costs that are 64 positions apart share a bit. Only for rules that set ``separately``.
    """

    cost: Mapping[str, str]
    detail: Mapping[str, str] = field(default_factory=dict)
    summed: Mapping[str, str] = field(default_factory=dict)
    keys: tuple[str, ...] = ()
    allow: str | None = None
    defend: Mapping[str, str] = field(default_factory=dict)
    prune: Callable[[DataFrame], DataFrame] | None = None
    separately: bool = False
    stamped: bool = False
    tallied: bool = False
    flagged: bool = False

    @property
    def identity(self) -> list[str]:
        """The key columns that uniquely identify a label."""
        return ["node", *self.keys]

    @property
    def placement(self) -> list[str]:
        """The partition columns for labels. Pruning needs all labels of a node in the same partition."""
        return ["node"] if self.prune else self.identity

    @property
    def may_rest(self) -> bool:
        """Whether the rule supports delta iteration: running on active labels only, then comparing with the rest."""
        return not self.prune

    @property
    def values(self) -> dict[str, str]:
        return {**self.cost, **self.detail, **self.summed, **self.records}

    @property
    def records(self) -> dict[str, str]:
        """The change-tracking columns and their message expressions. All are initialised to 0."""
        round_exprs = (
            {**{f"{cost}_round": "0L" for cost in self.cost}, "round": "round + 1"}
            if self.stamped
            else {}
        )
        return {
            **round_exprs,
            **({"history": "0L"} if self.tallied else {}),
            **({"stale": "0L"} if self.flagged else {}),
        }

    @property
    def columns(self) -> list[str]:
        return [*self.identity, *self.values, "active"]

    @property
    def _is_numeric(self) -> bool:
        return self.separately or (
            len(self.cost) == 1 and not self.detail and not self.summed
        )

    def held(self, labels: DataFrame) -> DataFrame:
        """Prepare labels for comparison with new messages: apply the ``defend`` overrides and mark them inactive."""
        value_exprs = [
            f"{self.defend[name]} AS {name}" if name in self.defend else name
            for name in self.values
        ]
        return labels.selectExpr(*self.identity, *value_exprs, "false AS active")

    def offers(self, labelled_edges: DataFrame) -> DataFrame:
        """Build messages from labels that have been joined to their nodes' incoming edges."""
        allowed_edges = (
            labelled_edges.filter(self.allow) if self.allow else labelled_edges
        )
        value_exprs = [f"{expr} AS {name}" for name, expr in self.values.items()]
        messages = allowed_edges.selectExpr(
            "src AS node", *self.keys, *value_exprs, "true AS active"
        )
        if not self.summed:
            return messages
        sums = [F.sum(name).alias(name) for name in self.summed]
        min_detail = F.min(struct(*self.detail, "active")).alias("first")
        return (
            messages.groupBy(*self.identity, *self.cost)
            .agg(min_detail, *sums)
            .select("*", "first.*")
            .select(*self.columns)
        )

    def delivered(self, messages: DataFrame) -> DataFrame:
        """Reduce the messages to one equivalent message per label, co-partitioned with the labels."""
        combined = self.combine(messages.groupBy(*self.identity))
        defaults = {
            name: lit(0).cast("long")
            for name in self.records
            if name not in combined.columns
        }
        combined = combined.withColumns({**defaults, "active": lit(True)}).select(
            *self.columns
        )
        return (
            combined
            if self.placement == self.identity
            else combined.repartition(*self.placement)
        )

    def combine(self, messages: GroupedData) -> DataFrame:
        """Return the best message for each label."""
        if self._is_numeric:
            round_aggs = [F.max("round").alias("round")] if self.stamped else []
            return messages.agg(
                *[F.expr(f"min({cost}) AS {cost}") for cost in self.cost], *round_aggs
            )
        return messages.agg(
            _min_by_ranking([*self.cost, *self.detail, *self.summed])
        ).select(*self.identity, "best.*")

    def choose(self, labels: DataFrame, messages: DataFrame) -> DataFrame:
        """Merge the messages into the labels, marking updated labels as active."""
        candidates = self.held(labels).union(messages).groupBy(*self.identity)
        history_aggs = [bit_or("history").alias("history")] if self.tallied else []
        if self._is_numeric:
            # Numeric columns use hash aggregation, while the structs below need sort-based aggregation.
            improved_exprs = [
                f"NOT (min({cost}) <=> min(IF(active, NULL, {cost})))"
                for cost in self.cost
            ]
            aggs = [F.expr(f"min({cost}) AS {cost}") for cost in self.cost]
            if self.stamped:
                for cost, is_improved in zip(self.cost, improved_exprs):
                    aggs.append(
                        F.expr(
                            f"IF({is_improved}, max(round), max({cost}_round)) AS {cost}_round"
                        )
                    )
                aggs.append(F.max("round").alias("round"))
            improved_mask = " | ".join(
                f"shiftleft(bigint({is_improved}), {index % 64})"
                for index, is_improved in enumerate(improved_exprs)
            )
            stale_aggs = (
                [F.expr(f"~({improved_mask}) AS stale")] if self.flagged else []
            )
            best = candidates.agg(
                *aggs,
                *history_aggs,
                *stale_aggs,
                F.expr(f"{' OR '.join(improved_exprs)} AS active"),
            )
        else:
            # False sorts before true, so the existing label wins a tie with a message.
            sort_columns = [*self.cost, "active", *self.detail, *self.summed]
            fields = [
                f"best.{name}" if name in sort_columns else name for name in self.values
            ]
            best = candidates.agg(_min_by_ranking(sort_columns), *history_aggs)
            best = best.selectExpr(
                *self.identity, *fields, "best.active IS TRUE AS active"
            )
        if self.tallied:
            best = best.withColumn(
                "history", F.expr("shiftleft(history, 1) | bigint(active)")
            )
        return self.prune(best) if self.prune else best

    def old_costs(self, labels: DataFrame) -> DataFrame:
        """Select the label keys and costs, with costs renamed to ``old_<cost>`` for :meth:`cheaper`."""
        return self.held(labels).selectExpr(
            *self.identity, *[f"{cost} AS old_{cost}" for cost in self.cost]
        )

    def cheaper(self, labels: DataFrame, old_costs: DataFrame) -> DataFrame:
        """Return the labels that have no old cost or improve on it."""
        cost_groups = (
            [[cost] for cost in self.cost] if self.separately else [list(self.cost)]
        )
        improved_exprs = [
            f"({costs[0]} IS NOT NULL AND (old_{costs[0]} IS NULL"
            f" OR ({', '.join(costs)}) < ({', '.join(f'old_{cost}' for cost in costs)})))"
            for costs in cost_groups
        ]
        return (
            labels.join(old_costs, self.identity, "left")
            .filter(" OR ".join(improved_exprs))
            .selectExpr(*self.columns)
        )

    def overlay(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        """Upsert the lower-cost ``updates`` into the ``existing`` labels."""
        if not self.separately:
            return (
                self.held(existing)
                .join(updates, self.identity, "left_anti")
                .unionByName(updates)
            )
        aggs = [F.min(cost).alias(cost) for cost in self.cost]
        if self.stamped:
            for cost in self.cost:
                earliest_best = F.min(
                    when(isnotnull(cost), struct(cost, f"{cost}_round"))
                )
                aggs.append(earliest_best[f"{cost}_round"].alias(f"{cost}_round"))
            aggs.append(F.max("round").alias("round"))
        if self.flagged:
            aggs.append(F.expr("bit_and(IF(active, stale, -1L)) AS stale"))
        return (
            self.held(existing)
            .union(updates)
            .groupBy(*self.identity)
            .agg(*aggs, F.max("active").alias("active"))
        )


class BitmaskRule(PropagationRule):
    """A rule whose single cost column is a bitmask. Messages are merged into a label with bitwise OR."""

    def combine(self, messages: GroupedData) -> DataFrame:
        [mask_col] = self.cost
        return messages.agg(bit_or(mask_col).alias(mask_col))

    def choose(self, labels: DataFrame, messages: DataFrame) -> DataFrame:
        [mask_col] = self.cost
        has_new_bits = F.expr(
            f"NOT (bit_or({mask_col}) <=> bit_or(IF(active, NULL, {mask_col}))) AS active"
        )
        return (
            self.held(labels)
            .union(messages)
            .groupBy(*self.identity)
            .agg(bit_or(mask_col).alias(mask_col), has_new_bits)
        )

    def cheaper(self, labels: DataFrame, old_costs: DataFrame) -> DataFrame:
        [mask_col] = self.cost
        with_new_bits = labels.join(old_costs, self.identity, "left").filter(
            f"{mask_col} & ~coalesce(old_{mask_col}, 0) <> 0"
        )
        return with_new_bits.select(*self.columns)

    def overlay(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        [mask_col] = self.cost
        grouped = self.held(existing).union(updates).groupBy(*self.identity)
        return grouped.agg(
            bit_or(mask_col).alias(mask_col), F.max("active").alias("active")
        )


def _min_by_ranking(sort_columns: list[str]) -> Column:
    return F.expr(
        f"min(IF({sort_columns[0]} IS NULL, NULL, struct({', '.join(sort_columns)}))) AS best"
    )
