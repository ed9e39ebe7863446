"""Repair conversation structure with a minimum-cost edit script, and keep an audit trail of every edit.

Turns are ordered by ``turn`` (nulls first), then by role and text. Each turn is flagged with the first fault that
applies: *blank* if it is only whitespace, *duplicate* if its role and text appeared earlier, or *truncated* if it does
not end in ``.``, ``!`` or ``?``. Blank and duplicate turns are deleted. :mod:`~homeward.llm.turn_edits` then keeps,
relabels, deletes or inserts turns until the roles alternate. Roles are identified by their first letter, and inserted
turns have empty text.

A null role or text is treated as a single space, and rows with a null ``conv_id`` form one conversation. Texts and
conversations are never truncated. Empty input produces empty results, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from homeward.llm.turn_blocks import diagnose_blocks
from homeward.llm.turn_edits import EditPlanner, EditCosts

# Conversations with more turns than this are split across multiple tasks.
TURNS_PER_BLOCK = 1_024
FAULT_TYPES = ("blank", "duplicate", "truncated")
REPORT_BATCH_SIZE = 4_096

_METRIC_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
_EDIT_SCRIPT_TYPE = pa.list_(
    pa.struct(
        {
            "edit": pa.string(),
            "cost": pa.int64(),
            "role": pa.string(),
            "place": pa.int32(),
        }
    )
)


@dataclass(frozen=True)
class RepairPlan:
    """Planned edits for all conversations, stored as one row per block of turns."""

    blocks: DataFrame

    def conversations(self) -> DataFrame:
        """Return the repaired ``(conv_id, turn, role, text)`` rows, with turns renumbered from 0."""
        turns = self.blocks.select(
            "conversation",
            "turns_before",
            posexplode(_non_deleted_steps()).alias("place", "kept"),
        )
        return turns.selectExpr(
            "conversation.conv_id",
            "turns_before + place AS turn",
            "kept.role",
            "kept.text",
        )

    def edits(self) -> DataFrame:
        """Return ``(conv_id, block, step, edit, cost, old_turn, old_role, fault, role, text)`` in block, step order."""
        steps = self.blocks.select(
            "conversation", "block", posexplode("steps").alias("step", "made")
        )
        return steps.select("conversation.conv_id", "block", "step", "made.*")

    def report(self) -> DataFrame:
        """Return ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)`` per conversation.

        ``gaps`` counts missing turn numbers and is null on 64-bit overflow. ``illegal`` counts invalid transitions
        between adjacent roles. ``audit`` concatenates the edit codes. The digest covers the repaired ``role:text``
        lines. Hashing is sequential, so a single task streams each conversation's blocks, one at a time.
        """
        fault_counts = [
            expr(f"size(filter(turns.fault, fault -> fault = '{name}'))")
            for name in FAULT_TYPES
        ]
        metrics = [
            expr(
                "aggregate(turns.skipped, 0::DECIMAL(38), (sum, skipped) -> sum + skipped)"
            ),
            *(
                count.cast("long")
                for count in [*fault_counts, size(array_remove("turns.illegal", False))]
            ),
            expr("aggregate(steps.cost, 0L, (sum, cost) -> sum + cost)"),
        ]
        lines = transform(
            _non_deleted_steps(),
            lambda step: concat(step["role"], lit(":"), step["text"]),
        )
        partials = self.blocks.select(
            "conversation",
            "block",
            "whole",
            *(metric.alias(name) for name, metric in zip(_METRIC_COLUMNS, metrics)),
            array_join("steps.edit", "").alias("audit"),
            array_join(lines, "\n").cast("binary").alias("lines"),
        )
        schema = partials.select(
            "conversation", *_METRIC_COLUMNS, "audit", lit("").alias("repaired_sha256")
        ).schema
        arrow_schema = to_arrow_schema(schema)

        def merge_reports(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            reports = (
                _merge_block_reports(*group)
                for group in groupby(rows, itemgetter("conversation"))
            )
            while chunk := list(islice(reports, REPORT_BATCH_SIZE)):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

        multi_block = (
            partials.where("NOT whole")
            .repartition("conversation")
            .sortWithinPartitions("conversation", "block")
        )
        reports = (
            partials.where("whole")
            .mapInArrow(merge_reports, schema)
            .union(multi_block.mapInArrow(merge_reports, schema))
        )
        metric_cols = [
            col(name).try_cast("long").alias(name) for name in _METRIC_COLUMNS
        ]
        return reports.select(
            "conversation.conv_id", *metric_cols, "audit", "repaired_sha256"
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), block_turns: int = TURNS_PER_BLOCK
) -> RepairPlan:
    """Build a repair plan for ``(conv_id, turn, role, text)`` rows. ``block_turns`` only affects partitioning."""
    planner = EditPlanner(costs)

    @arrow_udf(from_arrow_type(_EDIT_SCRIPT_TYPE))
    def plan_edits(
        codes: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        # Most conversations share a few patterns, so deduplicate the batch and solve each pattern once.
        blocks = zip(
            codes.to_pylist(), entry_states.to_pylist(), exit_states.to_pylist()
        )
        patterns = {}
        indices = pa.array(
            [patterns.setdefault(block, len(patterns)) for block in blocks], pa.int64()
        )
        return pa.array(
            [list(_iter_edit_script(planner, *pattern)) for pattern in patterns],
            _EDIT_SCRIPT_TYPE,
        ).take(indices)

    def apply_edit(edit: Column) -> Column:
        old_turn = get("turns", edit["place"])
        return struct(
            edit["edit"].alias("edit"),
            edit["cost"].alias("cost"),
            old_turn["turn"].alias("old_turn"),
            old_turn["role"].alias("old_role"),
            old_turn["fault"].alias("fault"),
            coalesce(edit["role"], old_turn["role"]).alias("role"),
            coalesce(old_turn["text"], lit("")).alias("text"),
        )

    blocks = diagnose_blocks(turns, planner, block_turns).withColumn(
        "script", plan_edits("codes", "entry", "exit")
    )
    return RepairPlan(blocks.withColumn("steps", transform("script", apply_edit)))


def _iter_edit_script(
    planner: EditPlanner, codes: str, entry_state: int, exit_state: int
) -> Iterator[tuple]:
    """Yield each edit with the index of the turn it applies to, or ``None`` for an insertion."""
    turn_index = 0
    for edit in planner.script(codes, entry_state, exit_state):
        yield edit.letter, edit.cost, edit.role, (
            None if edit.letter == "I" else turn_index
        )
        turn_index += edit.letter != "I"


def _non_deleted_steps() -> Column:
    return F.filter("steps", lambda step: step["edit"] != "D")


def _merge_block_reports(conversation: dict, block_reports: Iterator[dict]) -> dict:
    totals, audit, digest, separator = (
        dict.fromkeys(_METRIC_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for report in block_reports:
        totals = {name: total + report[name] for name, total in totals.items()}
        audit.append(report["audit"])
        if report["lines"]:
            digest.update(separator + report["lines"])
            separator = b"\n"
    return {
        "conversation": conversation,
        **totals,
        "audit": "".join(audit),
        "repaired_sha256": digest.hexdigest(),
    }
