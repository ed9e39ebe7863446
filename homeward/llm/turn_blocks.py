"""Split conversations into blocks of validated turns, each with its entry and exit state in the minimum-cost repair.

A conversation of typical length forms one block and needs a single shuffle. A longer one is range-sorted and split into
about ``sqrt(n)`` blocks. Block costs are computed in parallel, and only those costs are gathered in one task.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    isnull,
    lag,
    left,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from homeward.llm.rows import adaptive_left_join
from homeward.llm.turn_edits import (
    MUST_GO,
    OPENING,
    THE_END,
    BlockTransition,
    EditPlanner,
    select_block_transitions,
)
from homeward.runtime.lineage import pin
from homeward.runtime.numbering import add_row_numbers
from homeward.runtime.skew import skew_join

WHITESPACE = " \t\n\x0b\x0c\r"
SENTENCE_TERMINATORS = (".", "!", "?")
# Allowed pairs of consecutive roles, by role initial.
VALID_TRANSITIONS = ("su", "ua", "au")

_SORT_COLUMNS = ["turn", "role", "text"]
_TRANSITIONS_TYPE = pa.list_(pa.list_(pa.int64()))
_STATE_PATH_TYPE = pa.list_(
    pa.struct({"entry": pa.int32(), "exit": pa.int32(), "turns_before": pa.int64()})
)


def diagnose_blocks(
    turns: DataFrame, planner: EditPlanner, turns_per_block: int
) -> DataFrame:
    """Validate ``(conv_id, turn, role, text)`` rows and group them into blocks.

    Returns ``(conversation, block, turns, codes, entry, exit, turns_before, whole)``. ``conversation`` is a non-null
    struct wrapping ``conv_id``. ``turns_before`` is the number of turns in earlier blocks after repair. Each element
    of ``turns`` has its ``fault``, the count of turn numbers ``skipped`` before it, and an ``illegal`` flag for an
    invalid transition from the previous role.
    """
    filled_cols = [coalesce(name, lit(" ")).alias(name) for name in ("role", "text")]
    turns = turns.select(
        struct("conv_id").alias("conversation"), col("turn").cast("long"), *filled_cols
    )
    long_conversations = pin(
        turns.groupBy("conversation").count().where(col("count") > turns_per_block)
    )
    if long_conversations.isEmpty():
        return _diagnose_single_block(turns)
    turns = adaptive_left_join(turns, long_conversations, "conversation")
    multi_block = _diagnose_multi_block(
        turns.where("count IS NOT NULL"), planner, turns_per_block
    )
    return _diagnose_single_block(turns.where("count IS NULL")).unionByName(multi_block)


def _diagnose_single_block(turns: DataFrame) -> DataFrame:
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "turn"
    )
    turn_window = Window.partitionBy("conversation").orderBy(*_SORT_COLUMNS, "seen")
    annotated = (
        turns.repartition("conversation")
        .withColumn("seen", row_number().over(duplicate_window) > 1)
        .withColumn("position", row_number().over(turn_window).cast("long"))
        .withColumn("previous", lag(_turn_summary()).over(turn_window))
    )
    blocks = _aggregate_into_blocks(
        annotated.selectExpr("*", "0L AS block", "true AS last")
    )
    return blocks.selectExpr(
        "*",
        f"{OPENING} AS entry",
        f"{OPENING} AS exit",
        "0L AS turns_before",
        "true AS whole",
    )


def _diagnose_multi_block(
    turns: DataFrame, planner: EditPlanner, turns_per_block: int
) -> DataFrame:
    content_hash = unhex(sha2(concat(sha2("role", 256), "text"), 256))
    numbered = pin(
        add_row_numbers(turns, ["conversation"], _SORT_COLUMNS).withColumn(
            "content", content_hash
        )
    )
    first_seen = numbered.groupBy("conversation", "content").agg(
        F.min("position").alias("first")
    )
    lagged = numbered.select(
        "conversation",
        (col("position") + 1).alias("position"),
        _turn_summary().alias("previous"),
    )
    annotated = skew_join(numbered, first_seen, ["conversation", "content"]).join(
        lagged, ["conversation", "position"], "left"
    )
    with_block_ids = annotated.selectExpr(
        "*",
        "position > first AS seen",
        f"(position - 1) DIV greatest({turns_per_block}, ceil(sqrt(group_size))) AS block",
        "position = group_size AS last",
    )
    blocks = pin(_aggregate_into_blocks(with_block_ids))

    @arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def transitions_udf(codes: pa.Array) -> pa.Array:
        return pa.array(map(planner.crossings, codes.to_pylist()), _TRANSITIONS_TYPE)

    @arrow_udf(from_arrow_type(_STATE_PATH_TYPE))
    def state_path_udf(conversations: pa.Array) -> pa.Array:
        return pa.array(
            (_resolve_state_path(transitions.as_py()) for transitions in conversations),
            _STATE_PATH_TYPE,
        )

    state_paths = (
        blocks.select(
            "conversation",
            struct("block", transitions_udf("codes").alias("crossings")).alias(
                "priced"
            ),
        )
        .groupBy("conversation")
        .agg(sort_array(collect_list("priced")).alias("priced"))
        .select(
            "conversation",
            posexplode(state_path_udf("priced.crossings")).alias("block", "course"),
        )
    )
    return blocks.join(state_paths, ["conversation", "block"]).selectExpr(
        *blocks.columns, "course.*", "false AS whole"
    )


def _resolve_state_path(
    block_transitions: list[list[list[int]]],
) -> list[tuple[int, int, int]]:
    path = list(
        select_block_transitions(
            [[BlockTransition(*row) for row in block] for block in block_transitions]
        )
    )
    turns_before = accumulate((transition.turns for transition in path), initial=0)
    return [
        (transition.entry, transition.exit, offset)
        for transition, offset in zip(path, turns_before)
    ]


def _turn_summary() -> Column:
    """Return a struct of the turn number and role initial, used to validate the next turn."""
    return expr("(turn, left(role, 1) AS initial)")


def _aggregate_into_blocks(turns: DataFrame) -> DataFrame:
    last_char = right(rtrim("text", lit(WHITESPACE)), lit(1))
    initial = left("role", lit(1))
    is_truncated = ~last_char.isin(*SENTENCE_TERMINATORS)
    fault = (
        when(last_char == "", "blank")
        .when(col("seen"), "duplicate")
        .when(is_truncated, "truncated")
    )
    role_code = when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = (
        when(isnull("fault"), role_code)
        .when(col("fault") == "truncated", upper(role_code))
        .otherwise(MUST_GO)
    )
    skipped = expr(
        "greatest(CAST(turn AS DECIMAL(19)) - previous.turn - 1, 0) AS skipped"
    )
    is_illegal = (
        ~concat("previous.initial", initial).isin(*VALID_TRANSITIONS)
    ).eqNullSafe(True)
    turn = struct(
        "position",
        *_SORT_COLUMNS,
        "fault",
        skipped,
        is_illegal.alias("illegal"),
        code.alias("code"),
    )
    return (
        turns.withColumn("fault", fault)
        .groupBy("conversation", "block")
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            F.max(when(col("last"), THE_END)).alias("end"),
        )
        .select(
            "conversation",
            "block",
            "turns",
            concat_ws("", "turns.code", "end").alias("codes"),
        )
    )
