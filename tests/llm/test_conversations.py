"""Tests for conversation repair. All conversations are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
import tracemalloc
from collections import defaultdict
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homeward.llm.conversations import repair_conversations
from homeward.llm.corpus import CONVERSATIONS
from homeward.llm.turn_edits import (
    MUST_GO,
    THE_END,
    EditPlanner,
    EditCosts,
    select_block_transitions,
)
from homeward.runtime.lineage import literal_table
from tests.comparison import sort_rows, get_executed_plan, rows_of
from tests.llm.corpora import make_prose, read_sample_rows, with_clashing_columns

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
ROLES = ["user", "assistant"] * 3 + ["system", "tool", "agent", "User", "", None]
TEXTS = [
    "Yes.",
    "Why?",
    "No! \n",
    "and then",
    "so. \x00",
    "",
    " \t\x0b",
    None,
    "é.",
    "\xa0",
]


def brute_force_edit_script(turns, costs=EditCosts()):
    """Return the first edit script, by cost then lexicographically, that repairs the ``(role, text, defect)`` turns."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, script, pos, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if pos == len(turns) and VALID_ROLE_PATTERN.fullmatch(initials):
            return cost, script, repaired
        if (pos, initials[-1:]) in visited or not any(
            VALID_ROLE_PATTERN.fullmatch(initials + suffix)
            for suffix in ("", "a", "ua")
        ):
            continue
        visited.add((pos, initials[-1:]))
        edits = [
            (costs.insert, "I", 0, ((role, ""),)) for role in ("user", "assistant")
        ]
        for role, text, defect in turns[pos : pos + 1]:
            edits.append((costs.delete, "D", 1, ()))
            if defect not in ("blank", "duplicate"):
                penalty = costs.truncated * (defect == "truncated")
                edits.append((penalty, "K", 1, ((role, text),)))
                edits += [
                    (costs.rerole + penalty, "R", 1, ((new_role, text),))
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, op, consumed, emitted in edits:
            heapq.heappush(
                queue,
                (cost + edit_cost, script + op, pos + consumed, repaired + emitted),
            )


def reference_repairs(rows):
    """Yield the expected report row and repaired turns for each conversation."""
    chats = defaultdict(list)
    for conv_id, turn, *role_and_text in rows:
        chats[conv_id].append(
            (turn, *(" " if value is None else value for value in role_and_text))
        )
    for conv_id, chat in chats.items():
        turns, turn_numbers = [], {turn for turn, _, _ in chat} - {None}
        for _, role, text in sort_rows(chat):
            trimmed = text.rstrip(" \t\n\x0b\x0c\r")
            is_duplicate = (role, text) in [turn[:2] for turn in turns]
            defects = {
                "blank": not trimmed,
                "duplicate": is_duplicate,
                "truncated": trimmed[-1:] not in ".!?",
                None: True,
            }
            turns.append(
                (role, text, next(name for name, applies in defects.items() if applies))
            )
        cost, audit, repaired = brute_force_edit_script(turns)
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        counts = [
            [turn[2] for turn in turns].count(name)
            for name in ("blank", "duplicate", "truncated")
        ]
        invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        )
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        yield (
            conv_id,
            gaps if gaps < 2**63 else None,
            *counts,
            invalid_transitions,
            cost,
            audit,
            digest,
        ), repaired


def edge_case_conversations():
    rng = random.Random(0)
    sizes = {conv_id: rng.randint(1, 9) for conv_id in range(150)} | {None: 12, -1: 300}
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-1, size)]),
            rng.choice(ROLES),
            rng.choice(TEXTS + [f"Turn {n}."] * 20),
        )
        for conv_id, size in sizes.items()
        for n in range(size)
    ]
    boundary_rows = [
        (900, -(2**63), "user", make_prose(1, 60_000)),
        (900, 2**63 - 1, "assistant", "x" * 300_000),
    ]
    return (
        rows
        + rows[:40]
        + boundary_rows
        + [(901, 0, "user", "Again.")] * 60
        + [(902, None, None, None)] * 20
    )


def turn_of(code):
    return (
        code.lower(),
        "",
        "blank" if code == MUST_GO else "truncated" if code.isupper() else None,
    )


@pytest.mark.parametrize(
    "prices", [EditCosts(), EditCosts(rerole=2, delete=1, insert=1, truncated=1)]
)
def test_short_conversations_get_lexicographically_first_min_cost_script(prices):
    planner = EditPlanner(prices)
    for codes in (
        "".join(codes)
        for length in range(5)
        for codes in product("suaoUA" + MUST_GO, repeat=length)
    ):
        script = list(planner.script(codes + THE_END))
        actual = sum(edit.cost for edit in script), "".join(
            edit.letter for edit in script
        )
        assert actual == brute_force_edit_script(list(map(turn_of, codes)), prices)[:2]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("suaoSUAO" + MUST_GO, min_size=1, max_size=7), min_size=1, max_size=6
    )
)
def test_blockwise_script_matches_whole_conversation_script(blocks):
    planner, blocks = EditPlanner(EditCosts()), [*blocks[:-1], blocks[-1] + THE_END]
    transitions = select_block_transitions(
        [planner.crossings(codes) for codes in blocks]
    )
    blockwise_script = [
        edit
        for codes, transition in zip(blocks, transitions)
        for edit in planner.script(codes, transition.entry, transition.exit)
    ]
    assert blockwise_script == list(planner.script("".join(blocks)))


def test_planner_does_not_store_costs_per_turn():
    planner = EditPlanner(EditCosts())
    codes = "uuaA-o" * 2_000 + THE_END
    tracemalloc.start()
    num_edits = sum(1 for _ in planner.script(codes))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert num_edits >= 12_000 and peak_bytes < 20 * len(codes)


@pytest.mark.parametrize("block_turns", [4, 1_024])
def test_repairs_match_reference_on_edge_cases(spark, data_dir, salted, block_turns):
    rows = edge_case_conversations() + [
        (1_000 + conv_id, *rest)
        for conv_id, *rest in read_sample_rows(data_dir, "conversations")
    ]
    turns_df = with_clashing_columns(literal_table(spark, rows, CONVERSATIONS))
    repair = repair_conversations(turns_df, block_turns=block_turns)
    expected = list(reference_repairs(rows))
    assert rows_of(repair.report()) == sort_rows(report for report, _ in expected)
    expected_turns = [
        (report[0], turn_number, *turn)
        for report, chat in expected
        for turn_number, turn in enumerate(chat)
    ]
    assert rows_of(repair.conversations()) == sort_rows(expected_turns)
    audits = defaultdict(str)
    for conv_id, _, _, edit in rows_of(
        repair.edits().select("conv_id", "block", "step", "edit")
    ):
        audits[conv_id] += edit
    assert audits == {report[0]: report[7] for report, _ in expected}
    assert repair.blocks.agg(F.max(F.size("turns"))).first()[0] == (
        18 if block_turns == 4 else 300
    )


def test_short_conversations_are_shuffled_once(spark):
    report_df = repair_conversations(
        literal_table(spark, [(1, 0, "assistant", "Hello")], CONVERSATIONS)
    ).report()
    assert get_executed_plan(report_df).count("Exchange") == 1
    assert rows_of(report_df.select("cost", "audit")) == [(4, "D")]


def test_empty_table(spark):
    repair = repair_conversations(literal_table(spark, [], CONVERSATIONS))
    assert (
        rows_of(repair.report())
        == rows_of(repair.conversations())
        == rows_of(repair.edits())
        == []
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError):
        EditPlanner(EditCosts(insert=0))
