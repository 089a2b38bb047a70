"""Edit operations that repair a malformed conversation, expressed as steps for :mod:`branch_and_bound`.

A well-formed conversation is either empty or has an optional system message followed by one or more user/assistant
pairs. The search operates on a *pattern* rather than the text, with one symbol per message: ``s``, ``u`` or ``a`` for
its role or ``o`` for any other role, uppercase if it is truncated, or ``x`` if it must be deleted. ``$`` marks the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from tremorgrid.llm.branch_and_bound import Move, Step

# The state tracks the role of the last retained message, if any.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(5)
_TRANSITIONS = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
_MISSING_AT_END = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}


class EditCosts(NamedTuple):
    """The cost of each edit and the extra penalty for retaining a truncated message. Keeping is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def build_edit_steps(costs: EditCosts) -> dict[str, Step]:
    """Build the moves for each pattern symbol, with audit codes K (keep), R (rerole), D (delete) and I (insert)."""
    if min(costs.rerole, costs.delete, costs.insert) < 1 or costs.truncated < 0:
        raise ValueError(
            "Every edit must cost something, and a truncated message no less than nothing."
        )
    final_moves = [
        Move(count * costs.insert, "I" * count, state, DONE)
        for state, count in _MISSING_AT_END.items()
    ]
    steps = {
        symbol: [
            move
            for state in _TRANSITIONS
            for move in _candidate_moves(symbol, state, costs)
        ]
        for symbol in "suaoSUAOx"
    }
    return {**steps, "$": final_moves}


def edited_messages(
    pattern: str, audit: str, state: int
) -> list[tuple[int | None, str | None]]:
    """Apply the edits in ``audit`` and return a (pattern index, new role) pair for each resulting message.

    The index is ``None`` for an inserted message, and the role is ``None`` for a message kept unchanged.
    """
    messages, index = [], 0
    for edit in audit:
        if edit != "D":
            role = None if edit == "K" else _expected_role(state)
            messages.append((None if edit == "I" else index, role))
            state = _TRANSITIONS[state][role[0] if role else pattern[index].lower()]
        index += edit != "I"
    return messages


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _candidate_moves(symbol: str, state: int, costs: EditCosts) -> Iterator[Move]:
    """Yield the candidate moves for ``symbol`` from ``state``.

    Insertions are only considered before a retained message: inserting before a deletion costs the same and sorts later.
    """

    def next_state(current_state: int) -> int:
        return _TRANSITIONS[current_state][_expected_role(current_state)[0]]

    yield Move(costs.delete, "D", state, state)
    for insertion, current_state in (
        [] if symbol == "x" else [("", state), ("I", next_state(state))]
    ):
        cost = len(insertion) * costs.insert + symbol.isupper() * costs.truncated
        state_if_kept = _TRANSITIONS[current_state].get(symbol.lower())
        if state_if_kept is not None:
            yield Move(cost, insertion + "K", state, state_if_kept)
        if state_if_kept != next_state(current_state):
            yield Move(
                cost + costs.rerole, insertion + "R", state, next_state(current_state)
            )
