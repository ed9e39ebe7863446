"""The iteration loop shared by all searches: propagate labels backwards along edges until convergence.

A round is one join and one aggregation, defined by a :class:`~homeward.operators.rules.PropagationRule`. After
``k`` rounds a label describes the best route of at most ``k`` edges (Bellman, "On a Routing Problem", 1958).

Optimisations for large networks:

* Edges are shuffled, sorted and cached once. Only labels are shuffled afterwards.
* A hub's incoming edges are salted across many tasks, and messages are pre-aggregated before the shuffle.
* Labels are also salted at nodes that many searches reach at once.
* Several rounds run as one job, a *pass*, which ends in one reliable checkpoint.
* In a large search each pass releases its shuffle files, and labels without routes stay in their partitions: only
  messages are shuffled, at the cost of one job per round.
* Once few labels are still active, only those are shuffled and written.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, closing, contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    when,
    xxhash64,
)

from homeward.errors import NotConvergedError
from homeward.functions.weights import has_endpoints, is_finite
from homeward.operators.rules import PropagationRule
from homeward.runtime.lineage import (
    LoopCheckpoints,
    counting,
    checkpoint_lazily,
    release_shuffles,
)
from homeward.runtime.settings import (
    get_hot_key_threshold,
    bind_to_session,
    overriding,
    partitions_for,
    get_session_lock,
    get_companion_session,
)
from homeward.runtime.skew import SHARD, KeyDistribution

ROUNDS_PER_PASS = 6
# Switch to delta iteration when there are at least this many labels and at most this fraction is active.
MIN_RESTING_LABELS = 150_000
MAX_ACTIVE_SHARE = 0.2
# Estimated number of edges traversed by a local search.
LOCAL_CROSSINGS = 200
# From this many edge traversals on, shuffling all labels in every round costs more than running one job per round.
LARGE_CROSSINGS = 500_000
# A task sorts up to this many edges and may hold a message for each. A node with a higher in-degree is a hub.
MAX_EDGES_PER_TASK = 1_000_000

LOOP_SETTINGS = {
    # Adaptive execution would hide the partitioning of checkpoints and cause them to be reshuffled.
    "spark.sql.adaptive.enabled": "false",
    # Force sort-merge joins, which can spill and do not depend on size estimates.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # The first-level hash table holds too few keys to help, and every task would allocate it.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Avoid another shuffle after the union of co-partitioned labels and messages.
    "spark.sql.unionOutputPartitioning": "true",
    # Every round is planned from scratch, so skip planning work that has no effect.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

# A label's cost only decreases, so a route that visits a node twice contains a negative cycle.
LOOPED = "active AND size(array_distinct(path)) < size(path)"


class Network:
    """Edges partitioned, sorted and cached for repeated joins on ``dst``. Use as a context manager to free the cache.

    All columns remain available to rules. Rows that differ only in ``weight`` are deduplicated to the lowest weight.
    A null endpoint or non-finite weight fails the search, as does a negative weight unless ``signed`` is set.
    The ``matching`` columns are additional join keys between labels and edges.

    Two sizing hints affect only the physical layout: the number of ``searches`` that each cover much of the network,
    and of ``local_searches`` that each cover a small part of it. Rounds are planned in a separate session.
    """

    def __init__(
        self,
        edges: DataFrame,
        searches: int = 1,
        matching: Sequence[str] = (),
        signed: bool = False,
        local_searches: int = 0,
    ):
        self.spark = edges.sparkSession
        self._loop_session = get_companion_session(self.spark, LOOP_SETTINGS)
        self._spread = KeyDistribution.measure(
            edges, ["dst", *matching], MAX_EDGES_PER_TASK
        )
        estimated_traversals = (
            self._spread.rows * searches + LOCAL_CROSSINGS * local_searches
        )
        edge_partitions = partitions_for(
            self.spark, self._spread.rows, MAX_EDGES_PER_TASK
        )
        self._partitions = max(
            edge_partitions, partitions_for(self.spark, estimated_traversals)
        )
        self.may_crowd = local_searches > get_hot_key_threshold(self.spark)
        self.is_large = estimated_traversals >= LARGE_CROSSINGS
        edges = self.adopt(edges)
        distribution = self._spread
        if distribution.shards:
            # Partition hub edges separately, so that all other labels stay co-partitioned with their edges.
            hub_edges = edges.filter(distribution.shard_count() > 1)
            non_hub_edges = edges.filter(distribution.shard_count() == 1)
            self._hub_edges = self._laid_out(
                distribution.scatter(_validate_edges(hub_edges, signed)),
                distribution.join_keys,
            )
            self._plain_edges = self._laid_out(
                _validate_edges(non_hub_edges, signed), distribution.keys
            )
            self.edges = self._plain_edges.unionByName(self._hub_edges.drop(SHARD))
        else:
            self.edges = self._plain_edges = self._laid_out(
                _validate_edges(edges, signed), distribution.keys
            )

    def __enter__(self) -> Network:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._plain_edges.unpersist()
        if self._spread.shards:
            self._hub_edges.unpersist()

    def adopt(self, rows: DataFrame) -> DataFrame:
        """Bind ``rows`` to the session in which rounds are planned."""
        return bind_to_session(self._loop_session, rows)

    def entering(self, labels: DataFrame) -> DataFrame:
        """Join each label to its node's incoming edges, renaming ``node`` to ``dst``.

        If labels may be skewed, ``labels`` is scanned an extra time to detect hot keys. The labels of a hot key are
        salted, and its edges are replicated for each salt value.
        """
        spark = labels.sparkSession
        distribution = self._spread
        dst_labels = labels.withColumnRenamed("node", "dst")
        label_skew, hub_joins = (
            KeyDistribution.measure(dst_labels, distribution.keys)
            if self.may_crowd
            else None
        ), []
        if distribution.shards:
            hub_labels = dst_labels.filter(distribution.shard_count() > 1)
            dst_labels = dst_labels.filter(distribution.shard_count() == 1)
            hub_joins = _join_with_salting(
                bind_to_session(spark, self._hub_edges),
                distribution.replicate(hub_labels),
                distribution.join_keys,
                label_skew,
            )
        non_hub_joins = _join_with_salting(
            bind_to_session(spark, self._plain_edges),
            dst_labels,
            list(distribution.keys),
            label_skew,
        )
        return reduce(
            DataFrame.unionByName,
            [*non_hub_joins, *(df.drop(SHARD) for df in hub_joins)],
        )

    @contextmanager
    def fixed_layout(self, labels: int = 0) -> Iterator[None]:
        """Fix the shuffle partition count for planning rounds. A lock serialises searches that share a session."""
        overrides = {
            "spark.sql.shuffle.partitions": str(
                max(self._partitions, partitions_for(self.spark, labels))
            )
        }
        with get_session_lock(self._loop_session), overriding(
            self._loop_session, overrides
        ):
            yield

    def _laid_out(self, edges: DataFrame, keys: Sequence[str]) -> DataFrame:
        # Deduplicate using the sort that the joins need anyway. A groupBy would also hold the edges in two hash tables.
        dedup_window = Window.partitionBy(*keys, *edges.drop(*keys, "weight").columns)
        rank = row_number().over(
            dedup_window.orderBy("weight" if "weight" in edges.columns else "src")
        )
        deduplicated = (
            edges.repartition(self._partitions, *keys)
            .withColumn("_rank", rank)
            .filter("_rank = 1")
            .drop("_rank")
        )
        with self.fixed_layout():
            return deduplicated.sortWithinPartitions(*keys).persist()


@dataclass(frozen=True)
class PropagationProgress:
    """The state after a pass: the labels, the rounds completed, and how many labels are active or contain a cycle.

    If the rule is ``tallied``, ``updates`` holds the number of labels that changed in each round.
    """

    labels: DataFrame
    rounds: int
    active: int
    looped: int
    updates: tuple[int, ...]

    def final_labels(self) -> DataFrame:
        if self.active:
            raise NotConvergedError(
                f"{self.active} labels still changed in round {self.rounds}"
            )
        return self.labels.drop("active")


def propagate(network: Network, seeds: DataFrame, rule: PropagationRule) -> DataFrame:
    """Propagate from the ``seeds`` until convergence and return the final labels."""
    *_, progress = iterate_passes(network, seeds, rule)
    return progress.final_labels()


def advance(
    network: Network, labels: DataFrame, rule: PropagationRule, rounds: int
) -> DataFrame:
    """Return the labels after exactly ``rounds`` more rounds, with ``active`` set by the last round."""
    *_, progress = iterate_passes(network, labels, rule, rounds)
    return progress.labels


def iterate_passes(
    network: Network,
    seeds: DataFrame,
    rule: PropagationRule,
    max_rounds: int | None = None,
    rounds_per_pass: int = ROUNDS_PER_PASS,
) -> Iterator[PropagationProgress]:
    """Yield the progress after each pass, until the labels converge or ``max_rounds`` is reached.

    Seeds without an ``active`` column are all active. The labels of a pass remain readable only until
    the next pass has run.
    """
    if rounds_per_pass < 1 or (max_rounds or 0) < 0:
        raise ValueError(
            "a pass needs at least one round, and the number of rounds cannot be negative"
        )
    if network.may_crowd:
        rounds_per_pass = 1
    with closing(_LabelState(network, seeds, rule)) as state:
        rounds_done, finished = 0, False
        while not finished:
            rounds = (
                rounds_per_pass
                if max_rounds is None
                else min(rounds_per_pass, max_rounds - rounds_done)
            )
            state.run(rounds)
            rounds_done += rounds
            finished = not state.active or rounds_done == max_rounds
            if finished:
                state.gather()
            yield PropagationProgress(
                bind_to_session(network.spark, state.all()),
                rounds_done,
                state.active,
                state.looped,
                state.updates,
            )


class _LabelState:
    """The labels of a running search, split into a working set and a base snapshot.

    The working set (``_moving``) is compared with the messages of every round. Once few labels still change, its
    checkpoint becomes the snapshot (``_resting``) and the search continues as a delta iteration over the active
    labels. A label then stays in the working set only while its cost is lower than in the snapshot.
    """

    def __init__(self, network: Network, seeds: DataFrame, rule: PropagationRule):
        self._network, self._rule = network, rule
        self._checkpoints = LoopCheckpoints()
        self._caches = ExitStack()
        self._seeds = ExitStack()
        if "active" not in seeds.columns:
            seeds = seeds.withColumn("active", lit(True))
        seeds = seeds.selectExpr("*", *[f"0L AS {name}" for name in rule.records])
        with network.fixed_layout():
            self._moving = checkpoint_lazily(
                network.adopt(seeds).select(*rule.columns).repartition(*rule.placement)
            )
            if network.is_large:
                # Caching also stops the first pass from releasing the upstream shuffles that produced the seeds.
                self._moving = _cache_scoped(self._moving, self._seeds)
        self._resting: DataFrame | None = None
        self._resting_costs: DataFrame | None = None
        self._moving_count = self._resting_count = self.active = self.looped = 0
        self.updates: tuple[int, ...] = ()

    def all(self) -> DataFrame:
        return (
            self._moving
            if self._resting is None
            else self._rule.overlay(self._resting, self._moving)
        )

    def run(self, rounds: int) -> None:
        """Run the given number of rounds and checkpoint the result."""
        rule = self._rule
        large_enough_to_snapshot = self._moving_count >= max(
            MIN_RESTING_LABELS, self._resting_count / 2
        )
        if (
            large_enough_to_snapshot
            and self.active <= MAX_ACTIVE_SHARE * self._moving_count
            and rule.may_rest
        ):
            self._rest()
        has_large_working_set = self._network.is_large and (
            self._resting is None or self.active >= MIN_RESTING_LABELS
        )
        # A shuffle compresses routes, while a cache would hold them at their full size. A single round needs no cache.
        skip_label_shuffle = has_large_working_set and (
            rounds == 1 or "path" not in rule.detail
        )
        with self._layout(), ExitStack() as cache_scope:
            labels = self._moving
            for round_index in range(rounds):
                if round_index:
                    labels = (
                        _materialize_labels(labels, cache_scope)
                        if skip_label_shuffle
                        else checkpoint_lazily(labels)
                    )
                messages = rule.offers(self._network.entering(labels.filter("active")))
                labels = self._improving(
                    rule.choose(
                        labels,
                        rule.delivered(messages) if skip_label_shuffle else messages,
                    )
                )
            cycle_condition = LOOPED if "path" in rule.detail else "false"
            update_conditions = {
                f"ago_{lag}": f"getbit(history, {lag}) = 1"
                for lag in reversed(range(rounds * rule.tallied))
            }
            labels, observation = counting(
                labels,
                moving="true",
                active="active",
                looped=cycle_condition,
                **update_conditions,
            )
            self._moving = self._checkpoints.pin(labels, keeping=self._resting)
            cache_scope.close()
            if self._network.is_large:
                release_shuffles(labels)
        self._seeds.close()
        counts = observation.get
        self._moving_count, self.active, self.looped = (
            counts["moving"],
            counts["active"],
            counts["looped"],
        )
        self.updates += tuple(counts[name] for name in update_conditions)

    def gather(self) -> None:
        """Merge the working set and the snapshot into a single checkpoint."""
        if self._resting is not None:
            with self._layout():
                self._moving = self._checkpoints.pin(self.all())
            self._resting = self._resting_costs = None
            self.close()

    def close(self) -> None:
        self._caches.close()
        self._seeds.close()

    def _rest(self) -> None:
        self.gather()
        self._resting, self._moving = self._moving, self._moving.filter("active")
        costs = self._rule.old_costs(
            self._resting.filter("NOT active")
        ).sortWithinPartitions(*self._rule.identity)
        with self._layout():
            self._caches.callback(costs.persist().unpersist)
            self._resting_count = costs.count()
            # Spark would miss the cache in a join with the labels it was derived from. As a leaf of the plan
            # it is always used, and reports its actual size instead of an estimate that keeps growing.
            self._resting_costs = checkpoint_lazily(costs.select("*"))

    def _improving(self, labels: DataFrame) -> DataFrame:
        return (
            labels
            if self._resting_costs is None
            else self._rule.cheaper(labels, self._resting_costs)
        )

    def _layout(self) -> AbstractContextManager[None]:
        # A single search uses the partition count of the edges. Batched searches may need more partitions.
        return self._network.fixed_layout(
            max(self._moving_count, self._resting_count) if self._rule.keys else 0
        )


def _join_with_salting(
    edges: DataFrame,
    heads: DataFrame,
    keys: list[str],
    label_skew: KeyDistribution | None,
) -> list[DataFrame]:
    if not (label_skew and label_skew.shards):
        return [edges.join(heads, keys)]
    num_salts = label_skew.shard_count()
    salted_labels = heads.filter(num_salts > 1).withColumn(
        "_lane", pmod(xxhash64("*"), num_salts)
    )
    replicated_edges = edges.filter(num_salts > 1).withColumn(
        "_lane", explode(sequence(lit(0), num_salts - 1))
    )
    return [
        edges.join(heads.filter(num_salts == 1), keys),
        replicated_edges.join(salted_labels, [*keys, "_lane"]).drop("_lane"),
    ]


def _cache_scoped(rows: DataFrame, cache_scope: ExitStack) -> DataFrame:
    """Cache ``rows`` until ``cache_scope`` is closed, and return them as a leaf of the query plan."""
    cache_scope.callback(rows.persist().unpersist)
    return checkpoint_lazily(rows.select("*"))


def _materialize_labels(labels: DataFrame, cache_scope: ExitStack) -> DataFrame:
    """Materialise a round's labels, which the next round reads twice, replacing those cached in ``cache_scope``."""
    with cache_scope.pop_all():
        cached = _cache_scoped(labels, cache_scope)
        # Unlike a blocking action, countAsync does not trigger the previous round's lazy checkpoint.
        labels.select()._jdf.javaRDD().countAsync().get()
    return cached


def _validate_edges(edges: DataFrame, signed: bool) -> DataFrame:
    """Fail on invalid rows. The check is a projection because a filter could be pushed ahead of the caller's filters."""
    weight = col("weight") if "weight" in edges.columns else lit(0.0)
    src = col("src")
    if not signed:
        src = when(weight >= 0, src).otherwise(
            raise_error("this search needs weights of at least zero")
        )
    invalid_edge_error = raise_error(
        "an edge has a null end or a weight that is not finite"
    )
    return edges.withColumn(
        "src",
        when(has_endpoints() & is_finite(weight), src).otherwise(invalid_edge_error),
    )
