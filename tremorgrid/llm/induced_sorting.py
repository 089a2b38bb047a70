"""Build the suffix array and LCP array of one shard by external-memory induced sorting (SA-IS).

A suffix is S-type if it is smaller than the next suffix, and L-type otherwise. An S-type suffix that follows an L-type
suffix is an LMS (leftmost S-type) suffix; these seed the sort. Given the sorted LMS suffixes, one ascending scan sorts
all L-type suffixes and one descending scan sorts all S-type suffixes, because a suffix is ranked by its first symbol
and then by the rank of the next suffix. The LMS suffixes are sorted by naming the LMS substrings and recursing on the
reduced string of names, which is under half as long (Nong, Zhang and Chan, 2009).

As in the external-memory variant (Bingmann, Fischer and Osipov, 2013), scans never write into a suffix array. A scan
pops suffix tuples from a disk-backed priority queue and pushes the tuples they induce, each with its LCP. This
implementation processes tuples in blocks so that NumPy can vectorise the work, and reads each tuple's preceding symbol
from the memory-mapped text.

A suffix's *code* is twice its first symbol, plus one if it is S-type. Its *LCP* is the length of its longest common
prefix with the previous suffix in scan order, capped at a given limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np

from tremorgrid.llm.blocks import find_run_starts, lengths_to_offsets
from tremorgrid.llm.external_memory import SpillingPriorityQueue, Workspace

# Each queue tuple packs (code, induction time) into its priority and (position, LCP) into its payload.
_TIME_BITS = 31
_LCP_BITS = 16
MAX_SYMBOLS = (1 << _TIME_BITS) - 1
MAX_LCP = (1 << _LCP_BITS - 1) - 1
# Once at most 1 in N of a block's LCPs is unresolved, comparing suffixes directly is faster than another pass.
_UNRESOLVED_THRESHOLD = 128
# Maximum size of a block including its induced suffixes, as a multiple of the block size.
_GROWTH_FACTOR = 8
# After this many passes, assume the remaining suffixes lie in single-symbol runs and process each run in one step.
_LONG_CHAIN_THRESHOLD = 16

SuffixBlock = tuple[np.ndarray, np.ndarray]


def descending_suffixes(
    symbols: np.ndarray, alphabet: int, limit: int, workspace: Workspace
) -> Iterator[SuffixBlock]:
    """Return an iterator of (positions, LCPs) blocks covering all suffixes in descending order.

    Symbols must be integers below ``alphabet``. The last must be the sentinel 0, which may not appear elsewhere.
    """
    if len(symbols) > MAX_SYMBOLS or limit > MAX_LCP:
        raise ValueError(
            f"A shard may have {MAX_SYMBOLS} symbols, and prefixes are counted up to {MAX_LCP}."
        )
    if len(symbols) == 1:
        return iter([(np.zeros(1, np.int64), np.zeros(1, np.int64))])
    level = _RecursionLevel(symbols, alphabet, workspace)
    return level.induce(level.sorted_seeds(limit), limit)


class _RecursionLevel:
    """One SA-IS recursion level, holding a string's codes and its LMS positions (``seeds``)."""

    def __init__(
        self, symbols: np.ndarray, alphabet: int, workspace: Workspace
    ) -> None:
        self.workspace = workspace
        self.code_count = 2 * alphabet
        self.codes = workspace.array(len(symbols), np.min_scalar_type(self.code_count))
        self.codes[-1] = 1
        for chunk in reversed(workspace.steps(len(symbols) - 1)):
            current = symbols[chunk]
            following = symbols[chunk.start + 1 : chunk.stop + 1]
            # Every position in a run of equal symbols has the type of the run's last position.
            is_s = np.append(current < following, self.codes[chunk.stop] & 1 == 1)
            run_ends = np.flatnonzero(np.append(current != following, True))
            types = np.repeat(is_s[run_ends], np.diff(run_ends, prepend=-1))[:-1]
            self.codes[chunk] = 2 * current.astype(self.codes.dtype) + types
        seeds = workspace.array(len(symbols) // 2, np.int32)
        count = 0
        for chunk in workspace.steps(len(symbols) - 1):
            types = self.codes[chunk.start : chunk.stop + 1] & 1
            lms_positions = np.flatnonzero(types[1:] > types[:-1]) + chunk.start + 1
            seeds[count : count + len(lms_positions)] = lms_positions
            count += len(lms_positions)
        self.seeds = seeds[:count]

    def sorted_seeds(self, limit: int) -> Iterator[SuffixBlock]:
        """Yield the LMS suffixes in descending order, with their LCPs."""
        names, alphabet = self._named_stretches()
        # Each name covers at least two symbols, so the reduced string needs only half the limit.
        sort_fn = (
            _sort_distinct_descending if alphabet == len(names) else descending_suffixes
        )
        previous = len(names) - 1
        for indices, reduced_lcps in sort_fn(
            names, alphabet, (limit + 1) // 2, self.workspace
        ):
            positions = self.seeds[indices].astype(np.int64)
            left = self.seeds[indices + reduced_lcps]
            right = self.seeds[_shift_right(indices, previous) + reduced_lcps]
            skipped = np.minimum(left - positions, limit)
            yield positions, skipped + self.common_prefixes(
                left, right, limit - skipped
            )
            previous = indices[-1]

    def induce(self, seeds: Iterable[SuffixBlock], limit: int) -> Iterator[SuffixBlock]:
        """Induce all suffixes from the LMS suffixes, both in descending order. A limit of 0 skips the LCPs."""
        return _InductionScan(self, limit, ascending=False).run(
            _InductionScan(self, limit, ascending=True).run(seeds)
        )

    def common_prefixes(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray | int
    ) -> np.ndarray:
        """Compute pairwise LCPs by direct comparison with doubling strides. A suffix paired with itself gives 0."""
        lengths = np.zeros(len(a), np.int64)
        limits = np.minimum(limits, len(self.codes) - np.maximum(a, b))
        active = np.flatnonzero((limits > 0) & (a != b))
        stride = 1
        while len(active):
            left = a[active] + lengths[active]
            right = b[active] + lengths[active]
            offsets = np.arange(stride)[:, None]
            same = (
                self.codes.take(left + offsets, mode="clip")
                ^ self.codes.take(right + offsets, mode="clip")
                < 2
            )
            matched = (
                same[0] if stride == 1 else np.logical_and.accumulate(same).sum(axis=0)
            )
            lengths[active] += matched
            active = active[(matched == stride) & (lengths[active] < limits[active])]
            stride = max(
                min(2 * stride, self.workspace.block // (16 * len(active) + 1)), 1
            )
        return np.minimum(lengths, limits)

    def run_around(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's distance to the start and to the exclusive end of its run of equal symbols."""
        run = self._run_edges.searchsorted(positions.astype(np.int32), "right")
        return positions - self._run_edges[run - 1], self._run_edges[run] - positions

    @cached_property
    def _run_edges(self) -> np.ndarray:
        edges = self.workspace.array(len(self.codes) + 1, np.int32)
        count = 1
        for chunk in self.workspace.steps(len(self.codes) - 1):
            run_starts = (
                find_run_starts(self.codes[chunk.start : chunk.stop + 1])[1:]
                + chunk.start
            )
            edges[count : count + len(run_starts)] = run_starts
            count += len(run_starts)
        edges[count] = len(self.codes)
        return edges[: count + 1]

    def _named_stretches(self) -> tuple[np.ndarray, int]:
        """Return the name (dense rank) of each LMS substring and the number of distinct names.

        Inducing from the LMS suffixes in any order sorts the LMS substrings.
        """
        workspace, seeds = self.workspace, self.seeds
        names = workspace.array(len(seeds), np.int32)
        alphabet = 0
        previous = len(seeds) - 1
        # LMS positions are at least two apart, so position // 2 is a unique lookup key.
        seed_lookup = workspace.array(len(self.codes) // 2 + 1, np.int32)
        for chunk in workspace.steps(len(seeds)):
            seed_lookup[seeds[chunk] >> 1] = np.arange(chunk.start, chunk.stop)
        unsorted = (
            seeds[chunk].astype(np.int64) for chunk in workspace.steps(len(seeds))
        )
        for positions, _ in self.induce(
            ((block, np.zeros_like(block)) for block in unsorted), 0
        ):
            # Index -1 wraps around to the S-type sentinel, so position 0 is never an LMS position.
            positions = positions[
                self.codes[positions] & 1 > self.codes[positions - 1] & 1
            ]
            if len(positions):
                indices = seed_lookup[positions >> 1]
                pairs = np.append(previous, indices)
                starts = seeds[pairs]
                lengths = seeds.take(pairs + 1, mode="clip") - starts + 1
                limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
                ranks = alphabet + np.cumsum(
                    self.common_prefixes(starts[1:], starts[:-1], limits) < lengths[1:]
                )
                names[indices], alphabet, previous = ranks, int(ranks[-1]), indices[-1]
        return np.subtract(alphabet, names, out=names), alphabet


class _InductionScan:
    """One scan of a level: ascending to induce L-type suffixes from LMS suffixes, or descending to induce S-type ones.

    A suffix's sort key is its code, inverted in a descending scan. A queued LCP is relative to the previous tuple with
    the same key.
    """

    def __init__(self, level: _RecursionLevel, limit: int, ascending: bool) -> None:
        self._level = level
        self._limit = limit
        self._ascending = ascending
        self._queue = SpillingPriorityQueue(level.workspace)
        self._time, self._last_position = 1, None
        # Track when each key was last induced and, for each n, when the scan last saw an LCP of at most n.
        self._induced_at = level.workspace.array(
            level.code_count if limit else 0, np.int32
        )
        self._met_at = np.zeros(limit + 1, np.int64)

    def run(self, sources: Iterable[SuffixBlock]) -> Iterator[SuffixBlock]:
        """Scan from sources given in reverse order. An ascending scan yields only L-type suffixes and the sentinel."""
        self._enqueue_reversed(sources)
        while self._queue:
            keys, positions, lcps, num_in_block = self._next_block()
            parents, induced_keys = self._predecessors(positions)
            packed = np.sort(induced_keys << _TIME_BITS | parents)
            parents = packed & MAX_SYMBOLS
            induced_keys = packed >> _TIME_BITS
            induced_lcps = (
                self._settle_lcps(
                    keys, positions, lcps, parents, induced_keys, num_in_block
                )
                if self._limit
                else 0
            )
            tuples = np.stack(
                [
                    packed + self._time,
                    positions[parents] - 1 << _LCP_BITS | induced_lcps,
                ]
            )
            self._queue.push(tuples[:, num_in_block:])
            self._time += len(keys)
            selection = (
                (keys & 1 == 0) | (keys == 1) if self._ascending else slice(None)
            )
            yield positions[selection], lcps[selection]

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        """Return the sort key of each suffix. Even keys mark the suffix type that this scan induces."""
        codes = self._level.codes[positions].astype(np.int64)
        return codes if self._ascending else self._level.code_count - 1 - codes

    def _predecessors(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the suffixes that induce their predecessor in the text, and the predecessors' keys."""
        keys = self._keys(positions - 1)
        inducing = np.flatnonzero((keys & 1 == 0) & (positions > 0))
        return inducing, keys[inducing]

    def _enqueue_reversed(self, sources: Iterable[SuffixBlock]) -> None:
        """Enqueue suffixes with decreasing times. Each takes the LCP of the next, which precedes it in scan order."""
        time, pending = MAX_SYMBOLS, np.zeros(0, np.int64)

        def push(positions: np.ndarray, lcps: np.ndarray | int) -> None:
            priorities = self._keys(positions) << _TIME_BITS | time - np.arange(
                len(positions)
            )
            self._queue.push(
                np.stack([priorities, positions << _LCP_BITS | lcps]).take(
                    priorities.argsort(), axis=1
                )
            )

        for positions, lcps in sources:
            positions = np.append(pending, positions)
            push(positions[:-1], lcps[1 - len(pending) :])
            time, pending = time - len(positions[:-1]), positions[-1:]
        push(pending, 0)

    def _next_block(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Return the next block's keys, positions and queued LCPs, and the number of suffixes induced within it.

        Induced suffixes whose keys fall in the popped block's key range join that block. If the result is too large,
        half of the block is requeued. Once only the first key remains, its runs are expanded up to the size limit.
        """
        tuples, chains = self._queue.pop(), None
        while chains is None:
            keys = tuples[0] >> _TIME_BITS
            positions = tuples[1] >> _LCP_BITS
            chains = self._chains(
                keys, positions, keys[-1] if self._queue else self._level.code_count
            )
            if chains is None:
                bucket_size = keys.searchsorted(keys[0], "right")
                tuples, deferred = np.split(
                    tuples, [max(len(keys) // 2, bucket_size)], axis=1
                )
                self._queue.push(deferred)
                if tuples.shape[1] == bucket_size:
                    popped = (
                        keys[:bucket_size],
                        positions[:bucket_size],
                        np.arange(bucket_size),
                    )
                    depth = (
                        _GROWTH_FACTOR
                        * self._level.workspace.block
                        // bucket_size
                        * (keys[0] & 1 == 0)
                    )
                    chains = [
                        popped,
                        _expand_runs(
                            *popped,
                            np.minimum(self._level.run_around(popped[1])[0], depth),
                        ),
                    ]
        lcps = tuples[1] & (1 << _LCP_BITS) - 1
        if len(chains) == 1:
            return keys, positions, lcps, 0
        keys, positions, parents = map(np.concatenate, zip(*chains))
        order = _argsort_chains(keys, parents, len(lcps))
        return (
            keys[order],
            positions[order],
            lcps.take(order, mode="clip"),
            len(keys) - len(lcps),
        )

    def _chains(
        self, keys: np.ndarray, positions: np.ndarray, key_bound: int
    ) -> list[tuple] | None:
        """Repeatedly induce suffixes with keys below ``key_bound``.

        Return (keys, positions, parents) for the block and each induced generation, or None if they grow too large.
        """
        indices, total = np.arange(len(keys)), len(keys)
        generations = [(keys, positions, indices)]
        while keys[0] < key_bound:
            parents, induced_keys = self._predecessors(positions)
            parents = parents[induced_keys < key_bound]
            induced_keys = induced_keys[induced_keys < key_bound]
            if not len(parents):
                break
            positions = positions[parents] - 1
            generations.append((induced_keys, positions, indices[parents]))
            indices = total + np.arange(len(parents))
            total = total + len(parents)
            lengths = (
                self._level.run_around(positions)[0]
                if len(generations) > _LONG_CHAIN_THRESHOLD
                else np.zeros(0, np.int64)
            )
            if total + lengths.sum() > _GROWTH_FACTOR * self._level.workspace.block:
                return None
            if lengths.any():
                generations.append(
                    _expand_runs(induced_keys, positions, indices, lengths)
                )
                indices = np.where(lengths > 0, total + np.cumsum(lengths) - 1, indices)
                positions = positions - lengths
                total = total + lengths.sum()
        return generations

    def _settle_lcps(
        self,
        keys: np.ndarray,
        positions: np.ndarray,
        lcps: np.ndarray,
        parents: np.ndarray,
        induced_keys: np.ndarray,
        num_in_block: int,
    ) -> np.ndarray:
        """Resolve the block's LCPs in place and return the LCPs of the suffixes it induces.

        The LCP of two consecutive induced suffixes with the same key is one plus the LCP of their parents, which is
        the minimum LCP scanned between them. The first ``num_in_block`` induced suffixes also belong to this block.
        """
        # At the L/S boundary of a symbol's bucket, the common prefix is only a run of that symbol, so compare directly.
        previous = _shift_right(
            positions,
            positions[0] if self._last_position is None else self._last_position,
        )
        is_boundary = keys != _shift_right(keys, self._keys(previous[:1])[0])
        lcps[is_boundary] = self._level.common_prefixes(
            positions[is_boundary], previous[is_boundary], self._limit
        )

        key_starts = find_run_starts(induced_keys)
        max_lcps = np.full(len(parents), self._limit)
        last_times = self._induced_at[induced_keys[key_starts]]
        min_lcps_since = self._met_at.searchsorted(last_times, "right")
        max_lcps[key_starts] = np.where(
            last_times > 0, np.minimum(min_lcps_since + 1, self._limit), 0
        )
        range_starts = _shift_right(parents + 1, 0)
        range_starts[key_starts] = 0

        # Suffixes induced within the block sort last for their key, and their LCPs may depend on each other. Doubling
        # an LCP frees its low bit to tag it as only a lower bound, which each pass raises or confirms.
        in_block_keys = induced_keys[:num_in_block]
        slots = (
            np.arange(num_in_block)
            + keys.searchsorted(in_block_keys, "right")
            - in_block_keys.searchsorted(in_block_keys, "right")
        )
        unresolved = np.flatnonzero(~is_boundary[slots])
        tagged_lcps = (2 * lcps).astype(np.uint16)
        tagged_lcps[slots[unresolved]] = 3
        in_runs = False
        while len(unresolved) > len(keys) // _UNRESOLVED_THRESHOLD and not in_runs:
            bounds = np.minimum(
                _range_minima(
                    tagged_lcps, range_starts[unresolved], parents[unresolved]
                )
                + 2,
                2 * max_lcps[unresolved],
            )
            tagged_lcps[slots[unresolved]] = bounds
            unresolved = unresolved[bounds & 1 == 1]
            in_runs = _LONG_CHAIN_THRESHOLD * (len(bounds) - len(unresolved)) < len(
                unresolved
            )
        lcps[slots], remaining = tagged_lcps[slots] >> 1, slots[unresolved]
        left = positions[remaining]
        right = previous[remaining]
        skipped = 0
        if in_runs:
            skipped = self._level.run_around(np.stack([left, right]))[1].min(
                axis=0, initial=self._limit
            )
        lcps[remaining] = skipped + self._level.common_prefixes(
            left + skipped, right + skipped, self._limit - skipped
        )

        key_ends = np.append(key_starts[1:], len(parents))[: len(key_starts)] - 1
        self._induced_at[induced_keys[key_ends]] = self._time + parents[key_ends]
        last_seen = np.minimum.accumulate(lcps[::-1])[::-1].searchsorted(
            np.arange(self._limit + 1), "right"
        )
        self._met_at[last_seen > 0] = self._time + last_seen[last_seen > 0] - 1
        self._last_position = positions[-1]
        return np.minimum(_range_minima(lcps, range_starts, parents) + 1, max_lcps)


def _sort_distinct_descending(
    symbols: np.ndarray, alphabet: int, limit: int, workspace: Workspace
) -> Iterator[SuffixBlock]:
    """Handle the base case of :func:`descending_suffixes`, where every symbol occurs exactly once."""
    positions = workspace.array(alphabet, np.int32)
    for chunk in workspace.steps(alphabet):
        positions[alphabet - 1 - symbols[chunk]] = np.arange(chunk.start, chunk.stop)
    for chunk in workspace.steps(alphabet):
        yield positions[chunk].astype(np.int64), np.zeros(
            chunk.stop - chunk.start, np.int64
        )


def _expand_runs(
    keys: np.ndarray, positions: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> tuple:
    """Return the keys, positions and parents of the ``lengths`` suffixes preceding each position.

    ``indices`` locates the input suffixes in their block, where they must be the last entries.
    """
    offsets = np.arange(lengths.sum())
    distances = offsets - np.repeat(lengths_to_offsets(lengths), lengths) + 1
    parents = np.where(
        distances == 1, np.repeat(indices, lengths), indices[-1] + offsets
    )
    return np.repeat(keys, lengths), np.repeat(positions, lengths) - distances, parents


def _argsort_chains(
    keys: np.ndarray, parents: np.ndarray, num_popped: int
) -> np.ndarray:
    """Return the indices that sort a block's suffixes by key.

    Within a key, the first ``num_popped`` suffixes keep their input order and the rest follow in parent order. Each
    pass sorts only the remaining ties and uses pointer doubling to look twice as far up the parent chain.
    """
    order = np.arange(len(keys))
    slots = np.arange(len(keys))
    ranks = np.empty(len(keys), np.int64)
    sort_keys = keys << _TIME_BITS | np.minimum(order, num_popped)
    while len(slots):
        by_key = sort_keys.argsort(kind="stable")
        order[slots] = items = order[slots[by_key]]
        is_boundary = np.diff(sort_keys[by_key], prepend=-1, append=-1) != 0
        ranks[items] = np.maximum.accumulate(slots * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, items = slots[tied], items[tied]
        sort_keys, parents[items] = (
            ranks[items] << _TIME_BITS | ranks[parents[items]],
            parents[parents[items]],
        )
    return order


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum value in each inclusive index range, using a sparse table."""
    levels = np.frexp((last - first + 1).astype(np.float32))[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), np.uint16)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + first),
        table.take(row_offsets + last + 1 - (1 << levels)),
    ).astype(np.int64)


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift the values right by one, inserting ``fill_value`` at the start."""
    return np.append(fill_value, values)[:-1]
