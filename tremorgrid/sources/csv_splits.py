"""Find CSV record boundaries in parallel, even when quoted fields contain line breaks.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot know whether it is inside
quotes. This module scans each file split under both initial quote states. Each split is reduced to one row holding its
end state for either case, and a running count over those rows resolves the actual initial states. Only the lines of
multiline records are then shuffled for reassembly.

A quote opens a quoted field only at the start of the field, so a stray quote, as in ``5" pipe``, is a literal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count_if,
    expr,
    last,
    lit,
    xxhash64,
)

from tremorgrid.execution import pickle_by_value, stored
from tremorgrid.operators.joins import Lookup

MAX_RECORD_BYTES = 256 << 20

# Possessive quantifiers prevent regex engine recursion, regardless of field length.
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_CLOSED_FIELD_PATTERN = rf'(?:{QUOTED_FIELD_PATTERN}|(?!"))[^,]*+'
_SPLIT_KEY = ["file", "split"]
# Whether a line starts and ends inside quotes, and the running count of records started in its split.
_SCAN_STATE_SCHEMA = "struct<continues: boolean, goes_on: boolean, begun: bigint>"


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & ~line.rlike(
        rf"\A{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"
    )


def read_numbered_records(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the headers and data records of the files at ``path``, both as ``file``, ``record_no`` and ``record``.

    Records end in LF or CRLF and are numbered per file, with the header as 0. Empty lines are skipped. An unclosed
    quote consumes the rest of its file, which raises an error if that exceeds ``MAX_RECORD_BYTES``.
    """
    # Materialize the lines, because a rescan may produce different splits after executors are added or removed.
    lines = stored(_scan_lines(spark, path))
    split_lookup = Lookup.of(_resolve_split_states(lines))
    _check_record_sizes(split_lookup.rows)
    resolved_df = split_lookup.join(lines, _SPLIT_KEY).withColumn(
        "course", expr("if(starts_inside, inside, outside)")
    )
    resolved_df = resolved_df.withColumn(
        "record_no", expr("earlier + course.begun - 1")
    )
    return _assemble_records(
        resolved_df.where("split = 0 AND record_no = 0")
    ), _assemble_records(resolved_df.where("record_no > 0"))


def compute_quote_states(
    from_outside: np.ndarray, from_inside: np.ndarray, starts_inside: bool
) -> np.ndarray:
    """Return whether each line ends inside quotes, given each line's state transitions and the initial state.

    A line preserves the state, toggles it, or resets it to a fixed value. The current state is therefore the value of
    the last reset, inverted once for each toggle since.
    """
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        (from_outside == from_inside) * np.arange(1, len(toggle_parity) + 1)
    )
    return (
        np.append(starts_inside, from_outside ^ toggle_parity)[last_reset]
        ^ toggle_parity
    )


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each line with its scan states, assuming its split starts either ``outside`` or ``inside`` quotes."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "_metadata.file_block_length AS split_bytes",
        "monotonically_increasing_id() AS serial",
        "value AS line",
    )
    line = col("line")
    from_inside = ~line.contains('"') | ends_inside_quotes(concat(lit('"'), line))
    scan_udf = arrow_udf(
        pickle_by_value(_scan_batches),
        f"outside {_SCAN_STATE_SCHEMA}, inside {_SCAN_STATE_SCHEMA}",
    ).asNondeterministic()
    scan_states = scan_udf(
        xxhash64(*_SPLIT_KEY),
        ends_inside_quotes(line),
        from_inside,
        line.isin("", "\r"),
    )
    return lines.withColumn("courses", scan_states).select(*lines.columns, "courses.*")


def _scan_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield both scan states for a task's lines, which arrive in order, grouped by split. Line text stays in the JVM."""
    current_split, carried_states = None, {}
    for batch in batches:
        split_ids, *flags = (column.to_numpy(zero_copy_only=False) for column in batch)
        boundaries, chunks = np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1, []
        for split, from_outside, from_inside, is_blank in zip(
            *(np.split(column, boundaries) for column in (split_ids, *flags))
        ):
            if split[0] != current_split:
                current_split = split[0]
                carried_states = {"outside": (False, 0), "inside": (True, 0)}
            scan_states = []
            for initial_state, (is_inside, record_count) in carried_states.items():
                ends_inside = compute_quote_states(from_outside, from_inside, is_inside)
                starts_inside = np.append(is_inside, ends_inside[:-1])
                records_started = record_count + np.cumsum(~starts_inside & ~is_blank)
                carried_states[initial_state] = ends_inside[-1], records_started[-1]
                scan_state = pa.record_batch(
                    {
                        "continues": starts_inside,
                        "goes_on": ends_inside,
                        "begun": records_started,
                    }
                )
                scan_states.append(scan_state.to_struct_array())
            chunks.append(pa.StructArray.from_arrays(scan_states, list(carried_states)))
        yield pa.concat_arrays(chunks)


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Resolve each split's ``starts_inside``, as in :func:`compute_quote_states`, and record offset (``earlier``)."""
    end_states = [
        expr(f"max_by({initial_state}.goes_on, serial) AS from_{initial_state}")
        for initial_state in ("outside", "inside")
    ]
    record_counts = [
        expr(f"max({initial_state}.begun) AS begun_{initial_state}")
        for initial_state in ("outside", "inside")
    ]
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.max("split_bytes").alias("bytes"), *end_states, *record_counts
    )
    running_window = Window.partitionBy("file").orderBy("split")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    reset_state = expr(
        "if(from_outside = from_inside, int(from_outside) + flips, NULL)"
    )
    return (
        splits.withColumn(
            "flips",
            count_if(expr("from_outside AND NOT from_inside")).over(preceding_window),
        )
        .withColumn(
            "last_certain", last(reset_state, ignorenulls=True).over(preceding_window)
        )
        .withColumn(
            "starts_inside", expr("(coalesce(last_certain, 0) + flips) % 2 = 1")
        )
        .withColumn("records", expr("if(starts_inside, begun_inside, begun_outside)"))
        .withColumn("earlier", F.sum("records").over(running_window) - col("records"))
        .selectExpr(
            *_SPLIT_KEY,
            "starts_inside",
            "earlier",
            "if(starts_inside AND records = 0, bytes, 0) AS swallowed",
        )
    )


def _check_record_sizes(splits: DataFrame) -> None:
    sizes_df = splits.groupBy("file", "earlier").agg(F.sum("swallowed").alias("bytes"))
    if oversized := sizes_df.where(col("bytes") > MAX_RECORD_BYTES).first():
        raise ValueError(
            f"Record {oversized.earlier - 1} of {oversized.file} has a quote that stays open for too long."
        )


def _assemble_records(lines: DataFrame) -> DataFrame:
    is_multiline = "course.continues OR course.goes_on"
    joined_lines = expr(
        r"array_join(sort_array(collect_list((split, serial, line))).line, '\n') AS line"
    )
    single_line_df = lines.where(f"NOT ({is_multiline})").select(
        "file", "record_no", "line"
    )
    records_df = single_line_df.unionByName(
        lines.where(is_multiline).groupBy("file", "record_no").agg(joined_lines)
    )
    record_sql = (
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS record"
    )
    return records_df.where(r"line NOT IN ('', '\r')").selectExpr(
        "file", "record_no", record_sql
    )
