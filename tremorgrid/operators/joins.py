"""Equi-joins that handle key skew and broadcast only tables of known size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql.functions import broadcast, ceil, col, count, expr, lit, pmod, xxhash64

from tremorgrid.execution import materialize

# An entry is a row or array element of a few numbers and a name, so a broadcast stays around 200 MB.
MAX_BROADCAST_ENTRIES = 2_000_000
_TEXT_BYTES_PER_ENTRY = 64
# Keys that cost less than this many rows are not worth salting. Comparing a pair costs 1/50 of shuffling a row.
MIN_SHARE_ROWS, _PAIRS_PER_ROW = 20_000, 50
_PROBE_FRACTION = 0.01
# Approximate maximum number of narrow numeric rows per side of a block. A task holds both sides in memory.
BLOCK_ROWS = 400_000
# Maximum number of 64-bit words in a Bloom filter, and the number of bits each key sets within a single word.
_FILTER_WORDS, _BITS_PER_KEY = 1 << 20, 4


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join on shared keys and an optional condition, keeping the left key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    keys_match = expr(
        " AND ".join(f"{key} = {alias}" for key, alias in right_aliases.items())
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases),
        keys_match if condition is None else keys_match & condition,
        how,
    )
    return joined.drop(*right_aliases.values())


class PreparedJoin(NamedTuple):
    """Two DataFrames prepared for a join on ``keys``. Consecutive joins reuse one shuffle of the left side."""

    left: DataFrame
    right: DataFrame
    keys: Sequence[str]

    def join(self, how: str, condition: Column | None) -> DataFrame:
        """Join the two sides and drop the salt column."""
        return equi_join(self.left, self.right, self.keys, how, condition).drop("_salt")


def salt_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], by_pairs: bool = False
) -> PreparedJoin:
    """Distribute each hot key's left rows across salt buckets and replicate its right rows to every bucket.

    A key's cost is based on its left rows and, with ``by_pairs``, its left-right pairs. A key is hot if it exceeds
    the average cost per shuffle partition, so hot keys never outnumber partitions. Detection takes an extra pass
    over the inputs, which should be cheap to read. It affects only performance, not the result.
    """
    right = right.withColumns(
        {key: col(key).cast(left.schema[key].dataType.simpleString()) for key in keys}
    )
    hot_keys = (
        None
        if left.isStreaming
        else _find_hot_keys([left, right] if by_pairs else [left], keys)
    )
    if hot_keys is None:
        return PreparedJoin(left, right, keys)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Join on the key hash so that null keys also get their bucket count.
        with_bucket_count = df.join(
            broadcast(hot_keys), xxhash64(*keys) == col("_hot_key"), "left"
        )
        return (
            with_bucket_count.fillna({"_shares": 1})
            .withColumn("_salt", salt)
            .drop("_hot_key", "_shares")
        )

    hashed_salt = pmod(xxhash64(*left.columns), "_shares")
    exploded_salts = expr("explode(sequence(0L, _shares - 1))")
    return PreparedJoin(
        with_salt(left, hashed_salt), with_salt(right, exploded_salts), [*keys, "_salt"]
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Apply :func:`salt_hot_keys`, then :func:`equi_join`. With a condition, key costs include the pair count."""
    return salt_hot_keys(left, right, keys, by_pairs=condition is not None).join(
        how, condition
    )


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows with regular keys and those with hot keys, or ``None`` if none. See :func:`salt_hot_keys`."""
    hot_keys = _find_hot_keys([df], keys)
    if hot_keys is None:
        return df, None
    is_hot = xxhash64(*keys) == col("_hot_key")
    return df.join(broadcast(hot_keys), is_hot, "left_anti"), df.join(
        broadcast(hot_keys), is_hot, "left_semi"
    )


def split_by_bloom_filter(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``left``, without shuffling it, into rows that may match ``right`` and rows that cannot.

    Uses a broadcast Bloom filter of bounded size, so rows with equal keys stay together. The false positive rate
    is about 5% at ten million right keys and rises beyond that, which affects only performance.
    """
    key_hash = xxhash64(
        *[col(key).cast(left.schema[key].dataType) for key in keys]
    ).alias("_digest")
    word_index = f"_digest & {_FILTER_WORDS - 1}"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {58 - 6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    bloom_filter = (
        right.select(key_hash)
        .groupBy(expr(f"{word_index} AS _word"))
        .agg(expr(f"bit_or({bit_mask}) AS _bits"))
    )
    joined = left.select("*", key_hash).join(
        broadcast(bloom_filter), expr(f"({word_index}) = _word"), "left"
    )
    might_match = expr(f"(({bit_mask}) & ~coalesce(_bits, 0L)) = 0")
    return joined.where(might_match).select(*left.columns), joined.where(
        ~might_match
    ).select(*left.columns)


def salted_cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames into bounded blocks, with each left-right pair of equal keys in exactly one block.

    Each side of a large key is salted by a hash of the whole row, giving one block per pair of left and right
    buckets. A block may have an empty side. Both DataFrames are read twice.
    """
    salt_cols = ["_left_share", "_right_share"]
    num_buckets = ceil(count("*") / BLOCK_ROWS)
    bucket_counts = [
        df.groupBy(*keys).agg(num_buckets.alias(name))
        for df, name in zip((left, right), salt_cols)
    ]
    bucket_lookup = Lookup.of(equi_join(*bucket_counts, keys))

    def group_by_block(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> GroupedData:
        salted_df = bucket_lookup.join(df, keys).withColumn(
            salt_col, pmod(xxhash64(*df.columns), salt_col)
        )
        return salted_df.withColumn(
            other_salt_col, expr(f"explode(sequence(0L, {other_salt_col} - 1))")
        ).groupBy(*keys, *salt_cols)

    return group_by_block(left, *salt_cols).cogroup(
        group_by_block(right, *reversed(salt_cols))
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table whose size is bounded by ``entries``. Uses a broadcast join if small, else a salted shuffle."""

    rows: DataFrame
    entries: int

    @classmethod
    def of(cls, df: DataFrame, entries_per_row: str = "1") -> Lookup:
        """Materialize and measure a table. Long strings add entries, and ``entries_per_row`` accounts for arrays."""
        materialized = materialize(df)
        byte_lengths = [
            f"coalesce(octet_length({name}), 0)"
            for name, dtype in materialized.dtypes
            if dtype in ("string", "binary")
        ]
        entries_sql = f"{entries_per_row} + ({' + '.join(['0L', *byte_lengths])}) div {_TEXT_BYTES_PER_ENTRY}"
        return cls(
            materialized,
            materialized.selectExpr(f"coalesce(sum({entries_sql}), 0)").first()[0],
        )

    @classmethod
    def at_most(cls, max_rows: int, df: DataFrame) -> Lookup:
        """Wrap a table with at most ``max_rows`` rows, measuring it only if that exceeds the broadcast threshold."""
        return cls(df, max_rows) if max_rows <= MAX_BROADCAST_ENTRIES else cls.of(df)

    def where(self, condition: str) -> Lookup:
        """Filter the table by a SQL condition."""
        return Lookup.at_most(self.entries, self.rows.where(condition))

    def sides(self, left: DataFrame, keys: Sequence[str]) -> PreparedJoin:
        """Prepare ``left`` and this table for a broadcast join or a salted sort-merge join."""
        if self.entries <= MAX_BROADCAST_ENTRIES:
            return PreparedJoin(left, broadcast(self.rows), keys)
        prepared = salt_hot_keys(left, self.rows, keys)
        # Spark can badly underestimate the size of a computed table, so use a merge hint to prevent a broadcast.
        return prepared._replace(right=prepared.right.hint("merge"))

    def join(
        self,
        left: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Join ``left`` to this table using :func:`equi_join`."""
        return self.sides(left, keys).join(how, condition)


def _find_hot_keys(sides: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame | None:
    samples = union_all(
        df.select(
            xxhash64(*keys).alias("_hot_key"), lit(side_index).alias("side")
        ).sample(_PROBE_FRACTION, side_index)
        for side_index, df in enumerate(sides)
    )
    left_count, right_count = (
        f"count_if(side = {side_index}) / {_PROBE_FRACTION}D" for side_index in (0, 1)
    )
    key_costs = samples.groupBy("_hot_key").agg(
        expr(f"{left_count} * (1 + {right_count} / {_PAIRS_PER_ROW}) AS rows")
    )
    max_cost, total_cost = key_costs.selectExpr(
        "coalesce(max(rows), 0)", "coalesce(sum(rows), 0)"
    ).first()
    threshold = max(
        total_cost / int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MIN_SHARE_ROWS,
    )
    if max_cost <= threshold:
        return None
    # Use four times as many salt buckets as needed, because some will hash to the same partition.
    return materialize(
        key_costs.where(f"rows > {threshold}D").selectExpr(
            "_hot_key", f"ceil(4 * rows / {threshold}D) AS _shares"
        )
    )
