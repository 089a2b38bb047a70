"""Test that repair finds the minimum-cost edits however a conversation is split. All chat turns are synthetic."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows
from tremorgrid.llm import branch_and_bound
from tremorgrid.llm.branch_and_bound import find_min_cost_path, cheapest_paths
from tremorgrid.llm.conversation_repair import (
    ISSUE_COUNT_COLUMNS,
    repair_conversations,
    explode_repaired_messages,
)
from tremorgrid.llm.turn_edits import DONE, START, EditCosts, build_edit_steps

LOW_INSERT_COSTS = EditCosts(rerole=3, delete=2, insert=1, truncated=1)


def brute_force_min_cost_edits(pattern: str, costs: EditCosts) -> tuple[int, str, str]:
    """Return the cost, audit string and resulting role initials, by exhaustive search in (cost, audit) order."""
    queue, visited = [(0, "", "", 0)], set()
    while True:
        cost, audit, initials, position = heapq.heappop(queue)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        visited.add((position, initials[-1:]))
        if position == len(pattern) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, initials
        edits = [(costs.insert, "I", role, 0) for role in "ua"]
        for symbol in pattern[position : position + 1]:
            edits.append((costs.delete, "D", "", 1))
            if symbol != "x":
                penalty = costs.truncated * symbol.isupper()
                edits += [
                    (penalty, "K", symbol.lower(), 1),
                    *[(penalty + costs.rerole, "R", role, 1) for role in "ua"],
                ]
        for edit_cost, edit_code, initial, advance in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    initials + initial,
                    position + advance,
                ),
            )


def brute_force_repair(messages: list[tuple], costs: EditCosts = EditCosts()) -> tuple:
    """Return the issue counts, cost, audit string and repaired messages for a conversation of (turn, role, text) rows."""
    filled = [(turn, role or "", text or "") for turn, role, text in messages]
    rows = sorted(filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    issues, pattern = [], ""
    for position, (_, role, text) in enumerate(rows):
        is_duplicate = (role, text) in [row[1:] for row in rows[:position]]
        last_char = text.strip(" \t\n\v\f\r")[-1:]
        issues.append(
            "blank"
            if not last_char
            else (
                "duplicate"
                if is_duplicate
                else "" if last_char in ".!?" else "truncated"
            )
        )
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        pattern += {"": initial, "truncated": initial.upper()}.get(issues[-1], "x")
    cost, audit, initials = brute_force_min_cost_edits(pattern, costs)
    remaining, repaired = iter(rows), []
    for edit in audit:
        turn, role, text = (None, "", "") if edit == "I" else next(remaining)
        if edit != "D":
            expected_role = "user" if initials[len(repaired)] == "u" else "assistant"
            repaired.append((turn, role if edit == "K" else expected_role, text))
    turns = {turn for turn, *_ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    return (
        gaps,
        *map(issues.count, ("blank", "duplicate", "truncated")),
        invalid_transitions,
        cost,
        audit,
        repaired,
    )


def make_conversations_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def collect_by_conversation(repaired_df) -> dict:
    merged = defaultdict(lambda: (*[0] * len(ISSUE_COUNT_COLUMNS), 0, "", []))
    for part in sorted(repaired_df.collect(), key=lambda row: row.part):
        values = (
            *[part[name] for name in ISSUE_COUNT_COLUMNS],
            part.cost,
            part.audit,
            list(map(tuple, part.messages)),
        )
        merged[part.conv_id] = tuple(
            total + value for total, value in zip(merged[part.conv_id], values)
        )
    return dict(merged)


@pytest.mark.parametrize(
    "costs", [EditCosts(), LOW_INSERT_COSTS, EditCosts(1, 1, 1, 0)]
)
def test_cost_and_audit_match_brute_force_for_all_short_patterns(costs):
    steps = build_edit_steps(costs)
    for pattern in (
        "".join(symbols)
        for length in range(5)
        for symbols in product("suaoUAx", repeat=length)
    ):
        path = find_min_cost_path(
            [steps[symbol] for symbol in pattern + "$"], START, DONE
        )
        assert path[:2] == brute_force_min_cost_edits(pattern, costs)[:2], pattern


@pytest.mark.parametrize("block_steps", [2, 16, 1000])
def test_search_result_is_independent_of_block_size(monkeypatch, block_steps):
    monkeypatch.setattr(branch_and_bound, "BLOCK_STEPS", block_steps)
    rng = random.Random(block_steps)
    for costs in (EditCosts(), LOW_INSERT_COSTS) * 15:
        pattern = "".join(
            rng.choices(["ua", *"suaoSUAOx"], [12, *[1] * 9], k=rng.randint(1, 90))
        )
        (path,) = cheapest_paths(
            [build_edit_steps(costs)[symbol] for symbol in pattern + "$"], [START]
        )
        assert path[:2] == brute_force_min_cost_edits(pattern, costs)[:2], pattern


def test_issue_counts_and_edits_match_known_examples(spark):
    valid = [
        (0, "system", "Be brief."),
        (1, "user", "Why?\n"),
        (2, "agent", "Because!"),
    ]
    invalid = [
        (0, "user", "Hi."),
        (0, "user", "Hi."),
        (3, "assistant", " "),
        (4, "user", "Hello."),
        (5, "user", "And"),
    ]
    # Deleting the first or second message costs the same; the tie is broken by D sorting before K.
    tied = [(0, "user", "One."), (1, "user", "Two."), (2, "assistant", "Three.")]
    rows = [
        (conv_id, *row)
        for conv_id, messages in enumerate([valid, invalid, tied, valid[:1]])
        for row in messages
    ]
    repaired_df = repair_conversations(make_conversations_df(spark, rows[::-1]))
    assert collect_by_conversation(repaired_df) == {
        0: (0, 0, 0, 0, 0, 0, "KKK", valid),
        1: (
            2,
            1,
            1,
            1,
            2,
            7,
            "KDDRD",
            [(0, "user", "Hi."), (4, "assistant", "Hello.")],
        ),
        2: (0, 0, 0, 0, 1, 2, "DKK", tied[1:]),
        3: (0, 0, 0, 0, 0, 2, "D", []),
    }


@pytest.mark.parametrize(
    ("part_rows", "costs"), [(1024, EditCosts()), (5, LOW_INSERT_COSTS)]
)
def test_malformed_and_long_conversations_match_brute_force(cluster, part_rows, costs):
    rng = random.Random(2)

    def make_message(turn: int) -> tuple:
        role = rng.choice(
            [["user", "assistant"][turn % 2]] * 9 + ["system", "user", "User", "", None]
        )
        text = rng.choice(
            [f"Message {turn}."] * 6 + ["Again?", "cut of", "end.\xa0", "\t", "", None]
        )
        return rng.choice([turn] * 8 + [turn // 2, -turn, None]), role, text

    conversations = {
        conv_id: [make_message(turn) for turn in range(rng.randint(1, 9))]
        for conv_id in [None, *range(60)]
    }
    conversations[100] = [make_message(turn) for turn in range(200)]
    conversations[101] = [(0, "user", "Same.")] * 60 + [
        (1, "assistant", "long " * 200_000 + "end.")
    ]
    rows = [
        (conv_id, *row)
        for conv_id, messages in conversations.items()
        for row in messages
    ]
    repaired_df = repair_conversations(
        make_conversations_df(cluster, rows), costs, part_rows
    ).cache()
    expected = {
        conv_id: brute_force_repair(messages, costs)
        for conv_id, messages in conversations.items()
    }
    assert collect_by_conversation(repaired_df) == expected
    assert repaired_df.where("conv_id = 100").count() == -(-200 // part_rows)
    expected_turns = [
        (conv_id, turn, *row[1:])
        for conv_id, result in expected.items()
        for turn, row in enumerate(result[-1])
    ]
    assert_same_rows(explode_repaired_messages(repaired_df), expected_turns)


def test_handles_empty_input_and_rejects_zero_insert_cost(spark):
    assert repair_conversations(make_conversations_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        repair_conversations(make_conversations_df(spark, []), EditCosts(insert=0))
