"""A versioned Parquet table with atomic commits, for incremental loads and streams."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tremorgrid.operators.joins import split_by_bloom_filter, union_all
from tremorgrid.operators.ranking import last_per_key
from tremorgrid.sources import files

# Up to this size on disk, shuffling every row is faster than prefiltering with a Bloom filter.
FEW_BYTES = 16 << 20

_COMMITTED = "_COMMITTED"
_CHANGES, _SNAPSHOTS = "changes", "snapshots"


class _Layer(NamedTuple):
    """A data directory holding a snapshot, one version's changes, or compacted changes ending at this version."""

    kind: str
    version: int


@dataclass
class VersionedTable:
    """A merge-on-read table consisting of the latest snapshot plus all subsequent changes.

    Each write goes to a new version directory and becomes visible only once its commit marker exists, so an
    interrupted write never exposes partial data.

    With ``keys``, changes are upserts, so write cost scales with the size of the change rather than the table. Rows
    matching the SQL condition ``deleted`` are tombstones that delete their key. Reading a large table shuffles only
    the rows that may have been replaced.

    Every ``fan_in`` change sets are compacted into one directory, every ``fan_in`` of those again, and so on. Read and
    write amplification therefore grow only logarithmically with the number of versions.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    deleted: str = "false"
    fan_in: int = 8
    _versions_seen: int = field(default=0, init=False)

    def next_version(self) -> int:
        """Return the next version number, starting at 0. Directories are listed only until a version has been found."""
        if not self._versions_seen:
            markers = files.glob_paths(
                self.spark, self.path, f"*/version=*/{_COMMITTED}"
            )
            self._versions_seen = max(
                (int(re.findall(r"\d+", marker)[-1]) + 1 for marker in markers),
                default=0,
            )
        while any(
            self._is_committed(_Layer(kind, self._versions_seen))
            for kind in (_CHANGES, _SNAPSHOTS)
        ):
            self._versions_seen += 1
        return self._versions_seen

    def has(self, version: int) -> bool:
        """Return whether the version has been committed."""
        return version < self.next_version()

    def add(self, rows: DataFrame, version: int | None = None) -> None:
        """Append rows, or upsert them if the table has keys. Keys must be non-null and unique within ``rows``."""
        version = self._commit(rows, _CHANGES, version)
        kind, span = self._ranges_ending_at(version)[0]
        if span > 1:
            layers = self._layers(version - span + 1, version)
            if span > version or layers[0].kind == _SNAPSHOTS:
                kind, compacted = _SNAPSHOTS, self.read()
            else:
                compacted = self._overlaid(layers)
            self._commit(compacted.hint("rebalance", *self.partition_by), kind, version)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents by committing ``rows`` as a new snapshot."""
        self._commit(rows, _SNAPSHOTS, version)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before version ``before``."""
        layers = self._layers(
            0, (self.next_version() if before is None else before) - 1
        )
        return self._overlaid(layers).where(f"NOT ({self.deleted})")

    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _folder(self, layer: _Layer) -> str:
        return f"{self.path}/{layer.kind}/version={layer.version}"

    def _is_committed(self, layer: _Layer) -> bool:
        return files.exists(self.spark, f"{self._folder(layer)}/{_COMMITTED}")

    def _ranges_ending_at(self, version: int) -> list[tuple[str, int]]:
        """Return the kind and version count of each change layer that can end at ``version``, longest first."""
        ranges, span = [(_CHANGES, 1)], self.fan_in
        while (version + 1) % span == 0:
            ranges = [(f"merged-{span}", span), *ranges]
            span = span * self.fan_in
        return ranges

    def _layers(self, first: int, last: int) -> list[_Layer]:
        """Return the fewest layers covering the version range, oldest first. A snapshot covers all earlier versions."""
        layers = []
        while last >= first:
            ranges = [(_SNAPSHOTS, last + 1), *self._ranges_ending_at(last)]
            kind, span = next(
                (
                    candidate
                    for candidate in ranges
                    if self._is_committed(_Layer(candidate[0], last))
                ),
                (None, 1),
            )
            if kind is None:
                raise FileNotFoundError(f"Version {last} of {self.path} is missing.")
            layers, last = [_Layer(kind, last), *layers], last - span
        return layers

    def _overlaid(self, layers: list[_Layer]) -> DataFrame:
        rows = self._scan(layers[:1])
        change_layers = layers[1:]
        if change_layers:
            changes = self._scan(change_layers)
            if self.keys:
                is_large = files.size(self.spark, self._folder(layers[0])) > FEW_BYTES
                candidates, *unchanged = (
                    split_by_bloom_filter(rows, changes, self.keys)
                    if is_large
                    else [rows]
                )
                rows = union_all(
                    [candidates.join(changes, list(self.keys), "left_anti"), *unchanged]
                )
                changes = (
                    last_per_key(changes, self.keys, ["version"])
                    if len(change_layers) > 1
                    else changes
                )
            rows = rows.unionByName(changes)
        return rows.select(*self._fields().names)

    def _commit(self, rows: DataFrame, kind: str, version: int | None) -> int:
        version = self.next_version() if version is None else version
        layer_path = self._folder(_Layer(kind, version))
        writer = rows.select(*self._fields().names).write.partitionBy(
            *self.partition_by
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            layer_path
        )
        files.touch(self.spark, f"{layer_path}/{_COMMITTED}")
        return version

    def _scan(self, layers: list[_Layer]) -> DataFrame:
        read_schema = self._fields().add("version", "long")
        if not layers:
            return (
                self.spark.range(0)
                .select(
                    *[lit(None).cast(f.dataType).alias(f.name) for f in read_schema]
                )
                .limit(0)
            )

        def scan_kind(kind: str) -> DataFrame:
            layer_paths = [
                self._folder(layer) for layer in layers if layer.kind == kind
            ]
            return (
                self.spark.read.schema(read_schema)
                .option("basePath", f"{self.path}/{kind}")
                .parquet(*layer_paths)
            )

        return union_all(map(scan_kind, dict.fromkeys(layer.kind for layer in layers)))
