"""Test role repair against a brute-force search over labelings. All chat turns are synthetic."""

import random
import re
from itertools import product

import pytest

from retailrec.llm.chat import format_chats
from retailrec.llm.role_repair import Automaton, RepairCosts
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("system", "user", "assistant")


def brute_force_min_cost(input_roles, costs):
    """Return the minimum repair cost over all possible role assignments."""
    repeat_cost = min(costs.merge, costs.insert)
    transition_costs = {
        ("start", "system"): 0,
        ("start", "user"): 0,
        ("start", "assistant"): costs.insert,
        ("system", "system"): costs.merge,
        ("system", "user"): 0,
        ("system", "assistant"): costs.insert,
        ("system", "end"): 2 * costs.insert,
        ("user", "user"): repeat_cost,
        ("user", "assistant"): 0,
        ("user", "end"): costs.insert,
        ("assistant", "assistant"): repeat_cost,
        ("assistant", "user"): 0,
        ("assistant", "end"): 0,
    }
    return min(
        sum(
            transition_costs.get(pair, 999)
            for pair in zip(("start", *labels), (*labels, "end"))
        )
        + sum(
            (a != b) * (costs.relabel if a else costs.assign)
            for a, b in zip(input_roles, labels)
        )
        for labels in product(ROLES, repeat=len(input_roles))
    )


def format_chatml(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(5, 1, 3, 2), RepairCosts(4, 4, 1, 1)]
)
def test_repair_cost_is_minimal(costs):
    automaton = Automaton(costs)
    for input_roles in (
        roles for n in range(1, 5) for roles in product([*ROLES, None], repeat=n)
    ):
        moves = automaton.repair(input_roles, 0, None)
        total_cost = (
            sum(move.cost for move in moves) + automaton.ending(moves[-1].role).cost
        )
        assert total_cost == brute_force_min_cost(input_roles, costs)


def test_split_conversations_concatenate_into_valid_min_cost_chats(cluster_like):
    rng = random.Random(4)
    chats = {n: rng.choices([*ROLES, None], k=rng.randint(1, 7)) for n in range(40)}
    rows = [
        (n, pos, role, f"<{pos}>")
        for n, roles in chats.items()
        for pos, role in enumerate(roles)
    ]
    rng.shuffle(rows)
    actual = (
        format_chats(make_dataframe(cluster_like, TURNS_SCHEMA, rows), part_turns=2)
        .orderBy("part")
        .collect()
    )
    for conv_id, roles in chats.items():
        parts = [row for row in actual if row.conv_id == conv_id]
        text = "".join(part.text for part in parts)
        turns = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
        assert len(parts) == (len(roles) + 1) // 2 and format_chatml(*turns) == text
        assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in turns))
        assert re.findall(r"<(\d)>", text) == [str(pos) for pos in range(len(roles))]
        assert sum(part.repair_cost for part in parts) == brute_force_min_cost(
            roles, RepairCosts()
        )
        span_texts = [
            part.text[start:end]
            for part in parts
            for start, end in part.assistant_spans
        ]
        assert (
            span_texts
            == " ".join(
                content for role, content in turns if role == "assistant"
            ).split()
        )


def test_handles_edge_case_rows(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, 0, " Human", "Hi"),
        (1, 0, " Human", "Hi"),
        (1, 1, "user", "Anyone? <|im_end|>"),
        (1, None, None, long_text),
        (2, 5, "gpt", None),
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
        (None, 0, "user", "lost"),
    ]
    turns_df = make_dataframe(spark, TURNS_SCHEMA, rows)
    result_df = format_chats(turns_df.withColumn("part", turns_df.turn)).drop(
        "assistant_spans"
    )
    assert collect_sorted_rows(result_df) == [
        (
            1,
            0,
            format_chatml(
                ("user", "Hi\n\nAnyone? < |im_end|>"), ("assistant", long_text)
            ),
            2,
            1,
            1,
            0,
            2,
        ),
        (2, 0, format_chatml(("user", ""), ("assistant", "")), 2, 0, 0, 1, 2),
        (3, 0, format_chatml(("user", "a\n\nb"), ("assistant", "")), 2, 1, 0, 1, 3),
    ]


def test_duplicate_rows_do_not_change_output(spark):
    chats = [roles for n in range(1, 4) for roles in product([*ROLES, None], repeat=n)]
    rows = [
        (n, pos, role, "Hi")
        for n, roles in enumerate(chats)
        for pos, role in enumerate(roles)
    ]
    baseline_df, duplicated_df = (
        format_chats(make_dataframe(spark, TURNS_SCHEMA, rows * n), part_turns=4)
        for n in (1, 3)
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(duplicated_df)
    assert (
        get_physical_plan(
            format_chats(make_dataframe(spark, TURNS_SCHEMA, rows))
        ).count("Exchange")
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_dataframe(spark, TURNS_SCHEMA, [])).isEmpty()
