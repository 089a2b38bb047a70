"""Finding the repeated windows among the stretches of one shard, from their suffix array, inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import IO, NamedTuple

import numpy as np
import pyarrow as pa

from tremorgrid.llm.alphabets import ByteAlphabet, WordAlphabet
from tremorgrid.llm.corpus import DOCUMENT_KEY_SCHEMA
from tremorgrid.llm.external_memory import Workspace
from tremorgrid.llm.induced_sorting import SuffixBlock, descending_suffixes

SEARCH_RESULT_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, kind int, start bigint, found array<struct<start: bigint, end: bigint>>"
# In a shard's string 0 ends the shard, 1 ends a stretch, and the alphabet follows from 2.
_SEPARATOR, _FIRST_SYMBOL = 1, 2
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


class SearchSpec(NamedTuple):
    """A kind of repeat: ``width`` symbols that stand twice anywhere, or only those that do ``across_documents``."""

    width: int
    alphabet: type[ByteAlphabet | WordAlphabet]
    across_documents: bool = False


def judge_shard(
    searches: list[SearchSpec], workspace: Workspace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of a shard's stretches, and report the repeated spans of those that have no ``copies``.

    A stretch is a ``text`` of ``length`` symbols at offset ``base`` of a ``doc``, and its ``kind`` is the number of its
    search. Two stretches count as standing in different documents if they have another ``owner``.
    """
    with workspace.spool() as spool:
        sizes, writer = np.ones(len(searches), np.int64), None
        for batch in batches:
            writer = writer or pa.ipc.new_stream(spool, batch.schema)
            writer.write_batch(batch)
            np.add.at(sizes, batch["kind"].to_numpy(), batch["length"].to_numpy() + 1)
        if writer is None:
            return
        writer.close()
        for kind in np.flatnonzero(sizes > 1).tolist():
            repeated = _search(
                _iter_spooled_batches(spool, kind),
                int(sizes[kind]),
                searches[kind],
                workspace,
            )
            for batch, extents in _iter_spooled_batches(spool, kind):
                yield _build_result_batch(
                    batch, extents, repeated, searches[kind].width
                )


def _iter_spooled_batches(
    spool: IO[bytes], kind: int
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """The spooled stretches of one kind in batches, each with the places of its stretches in the shard's string."""
    spool.seek(0)
    start = 0
    for batch in pa.ipc.open_stream(spool):
        batch = batch.filter(batch["kind"].to_numpy() == kind)
        extents = []
        for length in batch["length"].to_pylist():
            extents.append(slice(start, start + length))
            start += length + 1
        yield batch, extents


def _search(
    stretches: Iterable[tuple], size: int, search: SearchSpec, workspace: Workspace
) -> np.ndarray:
    """For each position of the shard's string, whether the window from there is a repeat."""
    alphabet = search.alphabet()
    symbols = workspace.array(size, alphabet.dtype)
    owners = workspace.array(size, np.int64) if search.across_documents else None
    for batch, extents in stretches:
        for text, owner, extent in zip(
            batch["text"], batch["owner"].to_pylist(), extents
        ):
            symbols[extent] = alphabet.numbers(text.as_py()) + alphabet.dtype(
                _FIRST_SYMBOL
            )
            symbols[extent.stop] = _SEPARATOR
            if owners is not None:
                owners[extent] = owner
    suffixes = descending_suffixes(
        symbols, _FIRST_SYMBOL + alphabet.size, search.width, workspace
    )
    if owners is None:
        return _repeated_windows(suffixes, size, search.width, workspace)
    return _cross_document_windows(suffixes, owners, search.width, workspace)


def _repeated_windows(
    suffixes: Iterator[SuffixBlock], size: int, width: int, workspace: Workspace
) -> np.ndarray:
    """Whether each window equals a neighbour in the suffix array."""
    repeated = workspace.array(size, bool)
    previous = 0
    for positions, lcps in suffixes:
        repeated[positions[lcps >= width]] = True
        repeated[np.append(previous, positions[:-1])[lcps >= width]] = True
        previous = positions[-1]
    return repeated


def _cross_document_windows(
    suffixes: Iterator[SuffixBlock],
    owners: np.ndarray,
    width: int,
    workspace: Workspace,
) -> np.ndarray:
    """Whether each window lies in a run of equal ones in the suffix array in which the owner changes."""
    runs = workspace.array(len(owners), np.int32)
    mixed = workspace.array(len(owners) + 1, bool)
    run = previous = 0
    for positions, lcps in suffixes:
        runs[positions] = numbers = run + np.cumsum(lcps < width)
        theirs = owners[np.append(previous, positions)]
        mixed[numbers[(lcps >= width) & (theirs[1:] != theirs[:-1])]] = True
        run, previous = numbers[-1], positions[-1]
    shared = workspace.array(len(owners), bool)
    for step in workspace.steps(len(owners)):
        shared[step] = mixed[runs[step]]
    return shared


def _build_result_batch(
    batch: pa.RecordBatch, extents: list[slice], repeated: np.ndarray, width: int
) -> pa.RecordBatch:
    found = []
    for base, extent in zip(batch["base"].to_pylist(), extents):
        windows = repeated[extent.start : extent.stop - width + 1]
        edges = np.flatnonzero(np.diff(windows, prepend=False, append=False)) + base
        found.append(list(zip(edges[::2].tolist(), (edges[1::2] + width - 1).tolist())))
    verdicts = {
        "doc": batch["doc"],
        "kind": batch["kind"],
        "start": batch["base"],
        "found": pa.array(found, _SPANS_TYPE),
    }
    return pa.record_batch(verdicts).filter(batch["copies"].to_numpy() == 1)
