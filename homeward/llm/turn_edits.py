"""Find the minimum-cost edit script that makes turns alternate, using dynamic programming with sqrt checkpointing.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs. A four-state machine
models this rule. A backward pass computes the minimum remaining cost from each state, but stores the cost vectors only
at every ``sqrt(n)``-th turn. The forward pass recomputes one chunk at a time and picks the first edit in ASCII order
that is *tight*: its cost plus the minimum cost after it equals the minimum cost before it. An edit's letter determines
the next state, so the result is the lexicographically smallest minimum-cost script.

Each turn is encoded as a one-character *code*: ``s``, ``u``, ``a`` or ``o`` for a system, user, assistant or other
role, in upper case if the turn is truncated. ``MUST_GO`` marks a turn that must be deleted, and ``THE_END`` marks the
end of the conversation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

MUST_GO, THE_END = "-", "$"
_TURN_CODES = "suaoSUAO" + MUST_GO + THE_END

STATES = OPENING, BRIEFED, ASKED, ANSWERED = range(4)
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_STATE_AFTER_EXPECTED_ROLE = (ASKED, ASKED, ANSWERED, ASKED)


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Edit(NamedTuple):
    """One edit. ``letter`` is D (delete), I (insert), K (keep) or R (rerole). ``role`` is the assigned role, if any."""

    letter: str
    cost: int
    state: int
    role: str | None = None


class BlockTransition(NamedTuple):
    """The minimum cost of repairing a block between an entry and an exit state, and the resulting turn count."""

    entry: int
    exit: int
    cost: int
    turns: int


class EditPlanner:
    def __init__(self, costs: EditCosts):
        if min(costs) < 0 or costs.insert < 1:
            raise ValueError(
                "prices cannot be negative, and inserting must cost something"
            )
        self._insert = costs.insert
        self._edits = {
            code: [_edits(code, state, costs) for state in STATES]
            for code in _TURN_CODES
        }

    def script(
        self, codes: str, entry_state: int = OPENING, exit_state: int = OPENING
    ) -> Iterator[Edit]:
        """Return the minimum-cost script between two states, ties in ASCII order. ``THE_END`` resets to ``OPENING``."""
        return self._walk(codes, entry_state, self._checkpoints(codes, exit_state))

    def crossings(self, codes: str) -> list[BlockTransition]:
        """Return every feasible state transition for a block, sorted by edit script."""
        candidates = []
        for exit_state in STATES:
            checkpoints = self._checkpoints(codes, exit_state)
            for entry_state, cost in enumerate(checkpoints[0]):
                if cost < math.inf:
                    script = "".join(
                        edit.letter
                        for edit in self._walk(codes, entry_state, checkpoints)
                    )
                    candidates.append(
                        (
                            script,
                            BlockTransition(
                                entry_state,
                                exit_state,
                                cost,
                                len(script) - script.count("D"),
                            ),
                        )
                    )
        return [transition for _, transition in sorted(candidates)]

    def _checkpoints(self, codes: str, exit_state: int) -> list[list[float]]:
        """Compute the minimum remaining cost per state at the start of each chunk and after the last."""
        checkpoints = [[0 if state == exit_state else math.inf for state in STATES]]
        for chunk in reversed(_chunk_codes(codes)):
            checkpoints.append(self._costs(chunk, checkpoints[-1])[0])
        return checkpoints[::-1]

    def _walk(
        self, codes: str, state: int, checkpoints: list[list[float]]
    ) -> Iterator[Edit]:
        for chunk, checkpoint in zip(_chunk_codes(codes), checkpoints[1:]):
            cost_table = self._costs(chunk, checkpoint)
            pos = 0
            while pos < len(chunk):
                for edit in self._edits[chunk[pos]][state]:
                    next_pos = pos + (edit.letter != "I")
                    if (
                        edit.cost + cost_table[next_pos][edit.state]
                        == cost_table[pos][state]
                    ):
                        break
                if edit.letter:
                    yield edit
                pos, state = next_pos, edit.state

    def _costs(self, codes: str, remaining: list[float]) -> list[list[float]]:
        """Compute the minimum remaining cost per state before each turn and after the last."""
        cost_table = [remaining]
        for code in reversed(codes):
            no_insert = [
                min(
                    [
                        edit.cost + remaining[edit.state]
                        for edit in edits
                        if edit.letter != "I"
                    ],
                    default=math.inf,
                )
                for edits in self._edits[code]
            ]
            # Two insertions from ASKED or ANSWERED return to the same state, so these states need at most one.
            asked_cost = min(no_insert[ASKED], self._insert + no_insert[ANSWERED])
            remaining = [
                (
                    asked_cost
                    if state == ASKED
                    else min(no_insert[state], self._insert + asked_cost)
                )
                for state in STATES
            ]
            cost_table.append(remaining)
        return cost_table[::-1]


def select_block_transitions(
    blocks: Sequence[Sequence[BlockTransition]],
) -> Iterator[BlockTransition]:
    """Yield each block's transition in the globally optimal script, using block boundaries as checkpoints."""
    checkpoints = [[0] * len(STATES)]
    for block in reversed(blocks):
        totals = [(t.entry, t.cost + checkpoints[-1][t.exit]) for t in block]
        checkpoints.append(
            [
                min([cost for entry, cost in totals if entry == s], default=math.inf)
                for s in STATES
            ]
        )
    state = OPENING
    for block in blocks:
        min_cost = checkpoints.pop()[state]
        selected = next(
            t
            for t in block
            if t.entry == state and t.cost + checkpoints[-1][t.exit] == min_cost
        )
        yield selected
        state = selected.exit


def _chunk_codes(codes: str) -> list[str]:
    chunk_size = math.isqrt(len(codes)) + 1
    return [
        codes[start : start + chunk_size] for start in range(0, len(codes), chunk_size)
    ]


def _edits(code: str, state: int, costs: EditCosts) -> list[Edit]:
    """List the allowed edits at a turn, in ASCII order. Ending the conversation is an edit with an empty letter."""
    expected_role = _EXPECTED_ROLE[state]
    next_state = _STATE_AFTER_EXPECTED_ROLE[state]
    insert = Edit("I", costs.insert, next_state, expected_role)
    if code == THE_END:
        return (
            [Edit("", 0, OPENING), insert] if state in (OPENING, ANSWERED) else [insert]
        )
    edits = [Edit("D", costs.delete, state), insert]
    penalty = costs.truncated * code.isupper()
    if code.lower() == expected_role[0]:
        edits.append(Edit("K", penalty, next_state))
    elif code.lower() == "s" and state == OPENING:
        edits.append(Edit("K", penalty, BRIEFED))
    return (
        edits
        if code == MUST_GO
        else [*edits, Edit("R", costs.rerole + penalty, next_state, expected_role)]
    )
