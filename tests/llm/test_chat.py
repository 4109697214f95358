"""Test role repair against a brute-force search over all labellings. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from reviewloom.llm import chat
from reviewloom.llm.chat import ChatTemplate, TurnRules, format_chats
from tests.comparing import collect_sorted_rows
from tests.llm.samples import table, with_clashing_columns

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
BRACKET_TEMPLATE = ChatTemplate(opening="[{role}:", closing="]", joiner="+")

# Hand-computed minimum number of empty turns between two roles ("^" is the start, "$" the end).
FILLER_TURN_COUNTS = {
    "^": {"s": 0, "u": 0, "a": 1, "t": 2},
    "s": {"u": 0, "a": 1, "t": 2, "$": 2},
    "u": {"a": 0, "t": 1, "$": 1},
    "a": {"u": 0, "t": 0, "$": 0},
    "t": {"a": 0, "u": 1, "$": 1},
}


def make_turns_df(spark, rows: list[tuple]):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_clashing_columns(table(spark, rows, schema))


def make_conversations_df(spark, sequences: list[str]):
    rows = [
        (n, i, ROLES[r], f"t{i}")
        for n, roles in enumerate(sequences)
        for i, r in enumerate(roles)
    ]
    return make_turns_df(spark, rows)


def min_repair_cost(input_roles: str) -> int:
    def repair_cost(candidate: tuple[str, ...]) -> int:
        relabel_cost = sum(
            (1 if old == "?" else 4) * (old != new)
            for old, new in zip(input_roles, candidate)
        )
        transitions = pairwise(("^", *candidate, "$"))
        return relabel_cost + sum(
            2 if a == b else 3 * FILLER_TURN_COUNTS[a].get(b, 99)
            for a, b in transitions
        )

    return min(map(repair_cost, product("suat", repeat=len(input_roles))))


def test_repairs_all_short_conversations_at_minimum_cost(spark):
    sequences = [
        "".join(roles)
        for length in (1, 2, 3, 4)
        for roles in product(ROLES, repeat=length)
    ]
    rendered = format_chats(
        make_conversations_df(spark, sequences), template=BRACKET_TEMPLATE
    ).collect()
    assert len(rendered) == len(sequences)
    for row in rendered:
        input_roles = sequences[row.conv_id]
        assert row.cost == min_repair_cost(input_roles), input_roles
        assert re.fullmatch(
            "s?ua([ut]a)*", "".join(message.name[0] for message in row.messages)
        )
        spans = [
            (message.name, row.text[message.start : message.end])
            for message in row.messages
        ]
        assert row.text == "".join(f"[{role}:{text}]" for role, text in spans)
        assert re.findall(r"t\d", row.text) == [
            f"t{i}" for i in range(len(input_roles))
        ]


def test_splitting_long_conversations_preserves_total_cost(spark, monkeypatch):
    monkeypatch.setattr(chat, "PARTS_PER_RUN", 4)
    rng = random.Random(9)
    sequences = [
        "".join(rng.choices("suuuaaat?", k=length)) for length in (3, 7, 8, 15, 200)
    ]
    turns_df = make_conversations_df(spark, sequences)
    unsplit_costs = dict(collect_sorted_rows(format_chats(turns_df), "conv_id", "cost"))
    parts_by_conv = defaultdict(list)
    for part in (
        format_chats(turns_df, template=BRACKET_TEMPLATE, turns_per_part=7)
        .orderBy("part")
        .collect()
    ):
        parts_by_conv[part.conv_id].append(part)
    for conv_id, parts in parts_by_conv.items():
        text = "".join(part.text for part in parts)
        assert sum(part.cost for part in parts) == unsplit_costs[conv_id]
        assert re.fullmatch("s?ua([ut]a)*", re.sub(r"\[(.)\w+:[t\d+]*\]", r"\1", text))
        assert re.findall(r"t\d+", text) == [
            f"t{i}" for i in range(len(sequences[conv_id]))
        ]
    assert [len(parts_by_conv[n]) for n in range(5)] == [1, 1, 2, 3, 29]


def test_handles_edge_case_turns(spark):
    long_text = "é" * 2_000_000
    rows = [
        *[(1, 0, "user", "hi")] * 2,
        (1, None, "assistant", "last"),
        (1, 5, " Bot", None),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 1, "narrator", long_text),
        (None, None, None, None),
    ]
    rendered_df = format_chats(make_turns_df(spark, rows), template=BRACKET_TEMPLATE)
    assert collect_sorted_rows(
        rendered_df, "conv_id", "text", "n_merged", "n_relabelled", "n_inserted"
    ) == [
        (None, "[user:][assistant:]", 0, 1, 1),
        (1, "[user:hi+hi][assistant:+last]", 2, 0, 0),
        (2, f"[user:a+b][assistant:{long_text}]", 1, 1, 0),
    ]
    assert format_chats(make_turns_df(spark, [])).isEmpty()


def test_repair_respects_custom_costs_and_final_roles(spark):
    rules = TurnRules(final=("user", "assistant"), merge=9, insert=9, relabel=1)
    rendered = format_chats(
        make_conversations_df(spark, ["uuu"]), rules, BRACKET_TEMPLATE
    ).first()
    assert rendered.text == "[user:t0][assistant:t1][user:t2]"
    with pytest.raises(ValueError, match="each role"):
        format_chats(
            make_conversations_df(spark, ["u"]), TurnRules(final=("narrator",))
        )
