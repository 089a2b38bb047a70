"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from typing import IO, NamedTuple

import numpy as np

_MAX_RUNS = 48


class Workspace(NamedTuple):
    """A task's memory budget: at most ``memory_bytes`` per array or queue, and ``block`` items per processing step.

    Larger data spills to anonymous temporary files in Spark's local directory. The files are private to the task and
    are deleted when it ends, so a retry does not depend on any state from the failed attempt.
    """

    memory_bytes: int = 32 << 20
    block: int = 1 << 15

    def array(
        self, shape: int | tuple[int, ...], dtype: type, on_disk: bool = False
    ) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the budget or ``on_disk`` is set."""
        num_bytes = int(np.prod(shape)) * np.dtype(dtype).itemsize
        if not num_bytes or (num_bytes <= self.memory_bytes and not on_disk):
            return np.zeros(shape, dtype)
        with tempfile.TemporaryFile(dir=_get_spill_dir()) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=shape))

    def spool(self) -> IO[bytes]:
        """Open a read-write temporary file that stays in memory until it exceeds the budget."""
        return tempfile.SpooledTemporaryFile(self.memory_bytes, dir=_get_spill_dir())

    def steps(self, length: int) -> list[slice]:
        """Return the slices that split an array of the given length into blocks."""
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]


def _get_spill_dir() -> str | None:
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    return spill_dir if os.path.isdir(spill_dir) else None


class _SortedRun:
    """The remaining items of a sorted run, and the number of bytes the run holds in memory."""

    def __init__(self, items: np.ndarray, on_disk: bool = False) -> None:
        self.items = items
        self.held_bytes = 0 if on_disk else items.nbytes


class SpillingPriorityQueue:
    """An external-memory min-priority queue that pushes and pops items in blocks.

    Items are the columns of an int64 array whose first row holds their distinct priorities. The queue is a set of
    sorted runs. In-memory runs are merged and spilled when they exceed the memory budget, and the shortest runs are
    merged when there are too many, so all disk I/O is sequential.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace
        self._runs: list[_SortedRun] = []

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, items: np.ndarray) -> None:
        """Add items, which must already be sorted in ascending order."""
        if items.size:
            self._runs.append(_SortedRun(np.ascontiguousarray(items)))
        if sum(run.held_bytes for run in self._runs) > self._workspace.memory_bytes:
            self._merge([run for run in self._runs if run.held_bytes], on_disk=True)
        if len(self._runs) > _MAX_RUNS:
            shortest_runs = sorted(self._runs, key=lambda run: run.items.size)[
                : _MAX_RUNS // 2
            ]
            self._merge(
                shortest_runs, on_disk=not all(run.held_bytes for run in shortest_runs)
            )

    def pop(self) -> np.ndarray:
        """Remove and return the smallest items in ascending order: about one block, or all that remain."""
        items = self._smallest(self._runs)
        self._runs = [run for run in self._runs if run.items.size]
        return items

    def _merge(self, runs: list[_SortedRun], on_disk: bool) -> None:
        shape = (len(runs[0].items), sum(run.items.shape[1] for run in runs))
        merged = self._workspace.array(shape, np.int64, on_disk)
        offset = 0
        for items in self._drained(runs):
            merged[:, offset : offset + items.shape[1]] = items
            offset += items.shape[1]
        self._runs = [run for run in self._runs if run.items.size] + [
            _SortedRun(merged, on_disk)
        ]

    def _drained(self, runs: list[_SortedRun]) -> Iterator[np.ndarray]:
        while runs := [run for run in runs if run.items.size]:
            yield self._smallest(runs)

    def _smallest(self, runs: list[_SortedRun]) -> np.ndarray:
        """Pop one to two blocks of the smallest items, up to a threshold estimated from evenly spaced samples of the runs."""
        block_size = self._workspace.block
        stride = max(block_size // len(runs), 1)
        samples = np.sort(
            np.concatenate(
                [run.items[0, stride - 1 : block_size : stride] for run in runs]
            )
        )
        threshold = (
            samples[block_size // stride - 1]
            if len(samples) >= block_size // stride
            else np.iinfo(np.int64).max
        )
        prefixes = []
        for run in runs:
            if count := run.items[0].searchsorted(threshold, "right"):
                prefixes.append(run.items[:, :count])
                run.items = run.items[:, count:]
        items = np.concatenate(prefixes, axis=1)
        return (
            items.take(items[0].argsort(kind="stable"), axis=1)
            if len(prefixes) > 1
            else items
        )
