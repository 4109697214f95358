"""Repair invalid turn sequences at minimum cost and render the conversations for training.

Dynamic programming over an automaton of valid turns chooses where to merge a turn into the previous
message, relabel its role, or insert an empty message. No text is ever dropped.

Very long conversations are split into parts. Each part is reduced to a small matrix of minimum
costs between states, the matrices are combined in a tree reduction, and the parts are then rendered
independently. The repair is still optimal for the whole conversation, but no task holds all of its
text.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.llm.kernels import roles
from reviewloom.llm.kernels.roles import (
    START_STATE,
    ChatTemplate,
    TurnRepairer,
    TurnRules,
)
from reviewloom.llm.rows import Groups, text_or_empty
from reviewloom.operators.numbering import add_group_row_numbers
from reviewloom.session import task_count
from reviewloom.sources.scratch import materialize

TURNS_PER_PART = 1_000
PARTS_PER_RUN = 10_000

_PART_SCHEMA = "conversation struct<conv_id: bigint>, part bigint"
_COSTS_SCHEMA = f"{_PART_SCHEMA}, costs array<array<double>>"
_STATES_SCHEMA = f"{_PART_SCHEMA}, entry string, exit string"
_RENDERED_SCHEMA = (
    "conv_id bigint, part bigint, rendered struct<text: string, "
    "messages: array<struct<name: string, start: bigint, end: bigint, n_turns: bigint>>, "
    "n_turns: bigint, n_merged: bigint, n_relabelled: bigint, n_inserted: bigint, cost: bigint>"
)


def format_chats(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Each conversation produces one row with ``part`` 0. One with more than ``turns_per_part`` turns
    produces several, whose texts concatenate in ``part`` order. Rows have the rendered ``text``,
    the counts ``n_turns``, ``n_merged``, ``n_relabelled`` and ``n_inserted``, the repair ``cost``,
    and ``messages``. Each message has its role as ``name``, its content span in code points, and
    ``n_turns`` (0 if inserted). The spans can be used as loss masks or for per-section token counts.

    Turns are ordered by number (nulls last), then by role and text. Roles are matched ignoring case
    and surrounding whitespace; the repair assigns a role where it is null or unknown. Null text is
    treated as empty. Turns with a null ``conv_id`` form one conversation, and duplicate rows count
    as separate turns. Cost ties go to the role listed first in the rules. Other columns are
    ignored, and empty input gives an empty result.
    """
    if turns_per_part < 1:
        raise ValueError("A part needs at least one turn.")
    repairer = TurnRepairer(rules)
    turn_number = F.col("turn").cast("bigint")
    turns = turns.select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias(
            "conversation"
        ),
        F.struct(
            turn_number.isNull().alias("unnumbered"),
            turn_number.alias("number"),
            F.col("role").cast("string").alias("role"),
            text_or_empty(),
        ).alias("turn"),
    )
    turn_counts = turns.groupBy("conversation").agg(F.count("*").alias("n_rows"))
    long_convs = Groups.store(
        turn_counts.filter(F.col("n_rows") > turns_per_part), "conversation"
    )

    short_conv_turns = long_convs.attach(turns, "left").filter("n_rows IS NULL")
    parts = _with_conversation_states(
        _collect_turns(short_conv_turns, "conversation").withColumn(
            "part", F.lit(0).cast("bigint")
        )
    )
    if long_convs.count:
        long_conv_parts = _split_long_conversations(
            long_convs.attach(turns), long_convs.n_rows, repairer, turns_per_part
        )
        parts = parts.unionByName(long_conv_parts)
    return (
        parts.select("conversation.conv_id", "part", "turns", "entry", "exit")
        .mapInArrow(
            partial(roles.render_parts, repairer=repairer, template=template),
            _RENDERED_SCHEMA,
        )
        .select("conv_id", "part", "rendered.*")
    )


def _collect_turns(turns: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and collect each group's turns into a sorted ``turns`` array."""
    repartitioned = turns.repartition(task_count(turns.sparkSession), *keys)
    return repartitioned.groupBy(*keys).agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )


def _split_long_conversations(
    turns: DataFrame, count: int, repairer: TurnRepairer, turns_per_part: int
) -> DataFrame:
    """Split long conversations (``count`` turns in all) into parts with entry and exit states."""
    numbered = add_group_row_numbers(turns, ["conversation"], ["turn"], "place")
    part = F.expr(f"(place - 1) DIV {turns_per_part:d}")
    parts = _collect_turns(numbered.withColumn("part", part), "conversation", "part")
    parts = materialize(parts, "chat-parts")
    costs = parts.select(
        "conversation", "part", F.col("turns.role").alias("roles")
    ).mapInArrow(partial(roles.part_costs, repairer=repairer), _COSTS_SCHEMA)
    states = _resolve_boundary_states(
        costs, math.ceil(count / turns_per_part), repairer
    )
    return parts.join(states, ["conversation", "part"])


def _resolve_boundary_states(
    costs: DataFrame, max_parts: int, repairer: TurnRepairer
) -> DataFrame:
    """Resolve the states at part boundaries, after recursively resolving those between runs."""
    run_keys = ["conversation", "run"]
    runs = materialize(
        costs.withColumn("run", F.expr(f"part DIV {PARTS_PER_RUN:d}")), "part-costs"
    )
    if max_parts <= PARTS_PER_RUN:
        runs = _with_conversation_states(runs)
    else:
        run_costs = runs.groupBy(*run_keys).applyInArrow(
            roles.join_parts, _COSTS_SCHEMA
        )
        run_states = _resolve_boundary_states(
            run_costs, math.ceil(max_parts / PARTS_PER_RUN), repairer
        )
        runs = runs.join(run_states.withColumnRenamed("part", "run"), run_keys)
    return runs.groupBy(*run_keys).applyInArrow(
        lambda run: roles.resolve_part_states(run, repairer), _STATES_SCHEMA
    )


def _with_conversation_states(rows: DataFrame) -> DataFrame:
    """Add the ``entry`` and ``exit`` states of a whole conversation."""
    return rows.withColumns(
        {"entry": F.lit(START_STATE), "exit": F.lit(None).cast("string")}
    )
