"""Test the spilling priority queue under memory limits, and induced suffix order and LCPs against a naive sort."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text
from tremorgrid.llm import induced_sorting
from tremorgrid.llm.external_memory import SpillingPriorityQueue, Workspace
from tremorgrid.llm.induced_sorting import descending_suffixes

RUNS_STRATEGY = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 6) | st.sampled_from([20, 21, 60])),
    max_size=20,
)
WORKSPACE_STRATEGY = st.builds(
    Workspace, st.sampled_from([200, 1 << 20]), st.sampled_from([2, 7, 1000])
)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    RUNS_STRATEGY, st.integers(1, 4), st.sampled_from([1, 3, 400]), WORKSPACE_STRATEGY
)
def test_suffix_order_and_lcps_match_naive_sort(runs, copies, max_lcp, workspace):
    symbols = [symbol for symbol, length in runs for _ in range(length)] * copies + [0]
    expected_order = sorted(
        range(len(symbols)), key=lambda start: symbols[start:], reverse=True
    )
    expected_lcps = [
        min(len(os.path.commonprefix([symbols[a:], symbols[b:]])), max_lcp)
        for a, b in zip(expected_order, expected_order[1:])
    ]
    positions, lcps = map(
        np.concatenate,
        zip(*descending_suffixes(np.array(symbols), 5, max_lcp, workspace)),
    )
    assert (positions.tolist(), lcps.tolist()) == (expected_order, [0, *expected_lcps])


@pytest.mark.parametrize("ending", [b"!", b"z"])
def test_suffixes_of_long_runs_are_induced_in_batches(monkeypatch, ending):
    calls = []
    original = induced_sorting._InductionScan._predecessors
    monkeypatch.setattr(
        induced_sorting._InductionScan,
        "_predecessors",
        lambda *args: calls.append(1) or original(*args),
    )
    text = b"".join(b"a" * (3000 + i % 7) + ending for i in range(20)) + b"\0"
    batches = descending_suffixes(
        np.frombuffer(text, np.uint8), 256, 50, Workspace(block=1 << 10)
    )
    positions, lcps = map(np.concatenate, zip(*batches))
    prefixes = [text[start : start + 50] for start in positions]
    assert sorted(positions) == list(range(len(text))) and prefixes == sorted(
        prefixes, reverse=True
    )
    assert lcps[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert len(calls) < 1500


def test_peak_memory_is_bounded_when_shard_exceeds_memory_budget():
    text = (generate_text(1, 40_000) * 2).encode() + b"\0"
    tracemalloc.start()
    count, previous = 0, b"\xff"
    for positions, lcps in descending_suffixes(
        np.frombuffer(text, np.uint8), 256, 60, Workspace(1 << 15, 1 << 11)
    ):
        first, middle = (
            text[start : start + 60] for start in positions[[0, len(positions) // 2]]
        )
        assert previous >= first >= middle
        count = count + np.count_nonzero(lcps == 60)
        previous = middle
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(text) // 2 - 59
    # The suffix array alone would take four bytes per symbol.
    assert peak_bytes < 4 * len(text)


def test_queue_pops_smallest_first_with_interleaved_pushes():
    priorities = np.random.default_rng(0).permutation(20_000)
    queue = SpillingPriorityQueue(Workspace(memory_bytes=2000, block=64))
    pending = set()
    for i, block in enumerate(np.array_split(priorities, 300)):
        queue.push(np.stack([np.sort(block), -np.sort(block)]))
        pending.update(block.tolist())
        while queue and (i % 7 == 0 or i == 299):
            popped, payloads = queue.pop()
            assert popped.tolist() == sorted(pending)[: len(popped)] and np.array_equal(
                payloads, -popped
            )
            pending.difference_update(popped.tolist())
            if i < 299:
                break
    assert not pending
