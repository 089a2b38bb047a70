"""Depth-first branch-and-bound search for the minimum-cost path through a sequence of steps over a small state space."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

# The search may revisit a step once per preceding step, so longer sequences are searched in blocks of this size.
BLOCK_STEPS = 16


class Move(NamedTuple):
    """A state transition. Among a step's moves from the same state, no audit string may be a prefix of another."""

    cost: int
    audit: str
    source: int
    target: int


Step = Sequence[Move]


def find_min_cost_path(steps: Sequence[Step], source: int, target: int) -> Move | None:
    """Return the minimum-cost path, one move per step, combined into a single move, or None if no path exists.

    Ties go to the audit string that sorts first. A prefix is pruned if its cost plus a lower bound on the remaining
    cost cannot beat the incumbent, or if an equal or better prefix has reached the same state at the same depth. The
    incumbent is optimal once the stack is empty.
    """
    bounds, branches = _compute_suffix_bounds(steps, target)
    incumbent = (math.inf, "")
    best_prefixes = [{} for _ in bounds]
    stack = [(0, "", 0, source)] if source in branches[0] else []
    while stack:
        cost, audit, depth, state = stack.pop()
        if (cost + bounds[depth], audit) >= incumbent or (cost, audit) >= best_prefixes[
            depth
        ].get(state, incumbent):
            continue
        best_prefixes[depth][state] = cost, audit
        if depth == len(steps):
            incumbent = cost, audit
        for move in branches[depth][state]:
            stack.append((cost + move.cost, audit + move.audit, depth + 1, move.target))
    return Move(*incumbent, source, target) if incumbent[0] < math.inf else None


def cheapest_paths(
    steps: Sequence[Step], sources: Iterable[int] | None = None
) -> list[Move]:
    """Run :func:`find_min_cost_path` from each source (all states by default) to each reachable target.

    The result is itself a step, so a long sequence is searched block by block and then as a sequence of blocks.
    """
    if len(steps) > BLOCK_STEPS:
        blocks = [
            steps[start : start + BLOCK_STEPS]
            for start in range(0, len(steps), BLOCK_STEPS)
        ]
        return cheapest_paths(
            [cheapest_paths(blocks[0], sources), *map(cheapest_paths, blocks[1:])]
        )
    sources, targets = sources or {move.source for move in steps[0]}, {
        move.target for move in steps[-1]
    }
    return sorted(
        filter(
            None,
            (
                find_min_cost_path(steps, source, target)
                for source in sources
                for target in targets
            ),
        )
    )


def _compute_suffix_bounds(
    steps: Sequence[Step], target: int
) -> tuple[list[int], list[dict[int, list[Move]]]]:
    """Return, for each depth, a lower bound on the remaining cost and each state's moves by descending cost.

    Depths run from 0 to ``len(steps)`` inclusive. The bound assumes every step takes its cheapest move regardless of
    state. Moves that cannot reach ``target`` are excluded.
    """
    bounds, branches = [0], [{target: []}]
    for step in reversed(steps):
        feasible_moves = sorted(
            (move for move in step if move.target in branches[-1]), reverse=True
        )
        bounds.append(bounds[-1] + (feasible_moves[-1].cost if feasible_moves else 0))
        branches.append({})
        for move in feasible_moves:
            branches[-1].setdefault(move.source, []).append(move)
    return bounds[::-1], branches[::-1]
