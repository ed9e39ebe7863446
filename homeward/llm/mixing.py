"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled every epoch. A document's *virtual finish time* is the cumulative word
count of its queue up to and including that document, divided by the source's target. Sorting all queues by finish time
and stopping at the word budget produces a mix in which every contiguous range has the target proportions (Demers,
Keshav and Shenker, "Analysis and Simulation of a Fair Queueing Algorithm", 1989).

Documents are never split and the budget is never exceeded, so a source falls short of its target by less than one
document. A null text has size 0, and a null source is treated like any other source. Every row counts as a separate
document, even if it is a duplicate or has no id. The mix depends only on the rows and the seed, not on row order or
partitioning. Empty input produces an empty mix.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from homeward.llm.rows import column, row_key
from homeward.runtime.lineage import pin
from homeward.runtime.numbering import add_running_totals
from homeward.runtime.settings import MAX_PARTITIONS
from homeward.runtime.skew import KeyDistribution, skew_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Broadcast schedules with up to this many fixed-size rows, so texts are shuffled only for the final sort.
MAX_BROADCAST_POSITIONS = 500_000
WORDS_PER_RANGE = 20_000_000

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weight sources by name, using ``default`` for unlisted ones. Sources with weight 0 are excluded from the mix."""
    _validate_weights([default, *weights.values()])
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", isnull("source"))
        ranked = add_running_totals(flagged, [], ["unnamed", "source"], place=lit(1))
        weight = lit([float(weight) for weight in weights])[
            (col("place") - 1) % len(weights)
        ]
        return ranked.withColumn("weight", weight).drop("unnamed", "place")

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix. The planning tables contain no document text.

    Attributes:
        entries: One row per document with its ``size``, and the ``source_size`` and ``target`` of its source.
        schedule: One row per occurrence of a document in the mix, with its ``epoch`` and ``position``.
    """

    docs: DataFrame
    entries: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, repeats, source)`` per document; ``taken`` is in words."""
        repeat_counts = self.schedule.groupBy("entry").agg(count("*").alias("repeats"))
        with_counts = self.entries.join(repeat_counts, "entry", "left").fillna(
            {"repeats": 0}
        )
        return with_counts.selectExpr(
            "row.doc_id",
            "size",
            "source_size",
            "target",
            "size * repeats AS taken",
            "repeats",
            "queue.source",
        )

    def documents(self, position_col: str | None = None) -> DataFrame:
        """Return the input rows in mix order, once per scheduled occurrence.

        Any contiguous range of a table written from the result has the target proportions, and repeats of a document
        are an epoch apart. If ``position_col`` is given, that column holds each row's position in the mix.
        """
        doc_struct = struct(*map(column, self.docs.columns)).alias("document")
        rows = self.docs.select(row_key(self.docs).alias("row"), doc_struct)
        positions = pin(self.schedule.select("row", "position", "size"))
        if not self.entries.groupBy("row").count().filter("count > 1").isEmpty():
            rows = rows.dropDuplicates(["row"])
        num_rows, num_words = positions.agg(count("*"), F.sum("size")).first()
        if num_rows <= MAX_BROADCAST_POSITIONS:
            sampled = rows.join(broadcast(positions), "row")
        else:
            sampled = skew_join(positions, rows, ["row"])
        # Positions are contiguous, so range partition boundaries can be computed without sampling.
        min_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = min(
            max(min_partitions, (num_words or 0) // WORDS_PER_RANGE), MAX_PARTITIONS
        )
        partitioned = sampled.repartitionById(
            num_partitions,
            expr(f"int((position - 1) * {num_partitions} DIV {max(num_rows, 1)})"),
        )
        document = (
            col("document").withField(position_col, col("position"))
            if position_col
            else col("document")
        )
        return (
            partitioned.sortWithinPartitions("position")
            .select(document.alias("document"))
            .select("document.*")
        )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``(doc_id, text, source)`` rows with a budget of ``budget_ratio`` times their total word count.

    Each document is used at most ``max_epochs`` times. The budget is allocated to sources by weight. If a source is too
    small to fill its allocation, the shortfall is redistributed among the other sources by weight.
    """
    if budget_ratio < 0 or max_epochs < 1:
        raise ValueError("a mix needs a volume of at least 0 and at least one epoch")
    doc_sizes = pin(
        docs.select(
            monotonically_increasing_id().alias("entry"),
            row_key(docs).alias("row"),
            struct("source").alias("queue"),
            word_count("text").alias("size"),
        )
    )
    sources = pin(
        doc_sizes.groupBy("queue.source").agg(F.sum("size").alias("source_size"))
    )
    targets = _with_targets(pin(weighting(sources)), budget_ratio, max_epochs)
    queues = targets.select(struct("source").alias("queue"), "source_size", "target")
    entries = pin(KeyDistribution.measure(doc_sizes, ["queue"]).join(doc_sizes, queues))
    budget = budget_ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)

    # ``entry`` only breaks ties between exact duplicates, which are interchangeable.
    tie_breakers = ["draw", "row", "entry"]
    queued = (
        entries.filter("target > 0")
        .select(
            "entry",
            "row",
            "queue",
            "size",
            "target",
            explode(lit(list(range(max_epochs)))).alias("epoch"),
        )
        .withColumn("draw", xxhash64(lit(seed), "epoch", "row.doc_id", "size"))
    )
    running_totals = add_running_totals(
        queued, ["queue"], ["epoch", *tie_breakers], served=col("size")
    )
    finish_times = pin(
        running_totals.selectExpr(
            "served / target AS finish", "size", "epoch", *tie_breakers
        )
    )
    merged = add_running_totals(
        finish_times,
        [],
        ["finish", "epoch", *tie_breakers],
        spent=col("size"),
        position=lit(1),
    )
    schedule = merged.filter(col("spent") <= budget).select(
        "entry", "row", "epoch", "position", "size"
    )
    return MixPlan(docs, entries, schedule)


def word_count(text: Column | str) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until unexhausted sources fill the budget."""
    capacity = when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0)
    words_per_weight, prev_num_exhausted = 0.0, -1
    while True:
        is_exhausted = capacity <= col("weight") * words_per_weight
        total_words, num_exhausted, exhausted_words, active_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_exhausted),
            F.sum(when(is_exhausted, capacity).otherwise(0)),
            # Sum as decimals so the result does not depend on row order.
            F.sum(when(~is_exhausted, col("weight").cast("decimal(38, 18)"))),
        ).first()
        if num_exhausted <= prev_num_exhausted or not active_weight:
            return sources.withColumn(
                "target",
                least(capacity.cast("double"), col("weight") * words_per_weight),
            )
        words_per_weight = (budget_ratio * total_words - exhausted_words) / float(
            active_weight
        )
        prev_num_exhausted = num_exhausted


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("weights must be given and cannot be negative")
