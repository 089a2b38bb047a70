"""Split a large JSON document in parallel, whether it is pretty-printed or on a single line.

Spark splits the file at commas, but a task cannot know whether a comma is inside a string, or how deeply it is nested.
Each *block* of text is therefore scanned as if it started both outside and inside a string, recording its net depth
change and its first comma at each depth. Running sums over these summaries resolve each block's actual starting state,
and hence its first comma between two entries. The text between consecutive split points is a *part*, which can be
parsed independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, try_element_at, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorgrid.execution import pickle_by_value, stored, get_parallelism
from tremorgrid.functions.text import parse_json_strict
from tremorgrid.operators.joins import Lookup
from tremorgrid.sources.text_files import read_whole_files

MAX_UNSPLIT_BYTES = 8 << 20
MAX_ENTRY_BYTES = 256 << 20

_BYTES_PER_TASK = 32 << 20
_BLOCK_KEY = ["file", "split", "serial"]
# A block's net depth change and the offset of its first split point at each depth, relative to the block's start.
_SCAN_STATE_SCHEMA = "struct<rise: bigint, cuts: map<bigint, int>>"
_BLOCK_SUMMARY_SCHEMA = f"bytes bigint, opener string, quotes bigint, outside {_SCAN_STATE_SCHEMA}, inside {_SCAN_STATE_SCHEMA}"
_STRUCTURAL_CHAR_MASK = bytes(byte in b'",[]{}' for byte in range(256))
_DEPTH_DELTAS = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])


def read_small_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files that are too small to need splitting, as ``file`` and ``body``."""
    return read_whole_files(spark, path, MAX_UNSPLIT_BYTES)


def has_large_files(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds ``MAX_UNSPLIT_BYTES``, using only the file listing."""
    return (
        not spark.read.format("binaryFile")
        .load(path)
        .where(col("length") > MAX_UNSPLIT_BYTES)
        .isEmpty()
    )


def read_table_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files as ``file`` and ``body``, splitting large ones into smaller arrays or objects with a ``part_no``.

    A malformed large file returns only its first malformed part, so it yields no records, just like a small one.
    """
    if not has_large_files(spark, path):
        return read_small_files(spark, path)
    body_sql = "concat(if(part_no = 0, '', opener), text, if(is_last, '', translate(opener, '[{', ']}'))) AS body"
    is_array, is_object = (
        (col("opener") == opener)
        & parse_json_strict("body", json_schema, allow_nan=True).isNotNull()
        for opener, json_schema in (
            ("[", "array<string>"),
            ("{", "map<string, string>"),
        )
    )
    parts = split_large_files(spark, path, depth=1).selectExpr("*", body_sql)
    parts = stored(
        parts.select(
            "file", "part_no", "body", (is_array | is_object).alias("is_intact")
        )
    )
    malformed_files = Lookup.of(
        parts.where("NOT is_intact")
        .groupBy("file")
        .agg(F.min("part_no").alias("first_damaged"))
    )
    selected_parts = malformed_files.join(parts, ["file"], "left").where(
        "first_damaged IS NULL OR part_no = first_damaged"
    )
    return selected_parts.select("file", "part_no", "body").unionByName(
        read_small_files(spark, path), allowMissingColumns=True
    )


def split_large_files(
    spark: SparkSession, path: str, depth: int, before_objects: bool = False
) -> DataFrame:
    """Split large files at some of the commas at nesting level ``depth``.

    With ``before_objects``, only commas that precede an object are eligible. Each part has ``file``, a zero-based
    ``part_no``, ``is_last``, ``opener`` (the file's opening character) and ``text``. Joining the texts with commas
    reconstructs the file. Raises ``ValueError`` if a file has more than ``MAX_ENTRY_BYTES`` without a split point.
    """
    # Persist the blocks, because a second scan may be split differently after executors are added or removed.
    blocks = stored(_scan_blocks(spark, path, before_objects))
    split_points = Lookup.of(_resolve_split_points(blocks.drop("text"), depth))
    part_sizes = split_points.rows.groupBy("file", "part_no").agg(
        F.sum("bytes").alias("bytes")
    )
    total_bytes, largest_part = part_sizes.selectExpr(
        "coalesce(sum(bytes), 0)", "max((bytes, file))"
    ).first()
    if largest_part and largest_part.bytes > MAX_ENTRY_BYTES:
        raise ValueError(
            f"{largest_part.file} has an entry, or an open string, of about {largest_part.bytes} bytes."
        )

    resolved_blocks = split_points.join(blocks.select(*_BLOCK_KEY, "text"), _BLOCK_KEY)
    fragments_sql = "if(cut IS NULL, array(text), array(substring(text, cut + 1), substring(text, 1, cut)))"
    fragments = resolved_blocks.selectExpr(
        "*", f"posexplode({fragments_sql}) AS (is_earlier, half)"
    )
    fragments = fragments.withColumns(
        {"part_no": expr("part_no - is_earlier"), "half": expr("string(half)")}
    )
    num_partitions = max(total_bytes // _BYTES_PER_TASK, get_parallelism(spark))
    part_text = expr(
        "substring(array_join(sort_array(collect_list((split, serial, half))).half, ''), 2) AS text"
    )
    parts = (
        fragments.repartition(num_partitions, "file", "part_no")
        .groupBy("file", "part_no", "last_part", "opener")
        .agg(part_text)
    )
    return parts.selectExpr(
        "file", "part_no", "part_no = last_part AS is_last", "opener", "text"
    )


def _scan_blocks(spark: SparkSession, path: str, before_objects: bool) -> DataFrame:
    """Return each block's ``text`` and summary. Every text is prefixed with a comma, including a file's first."""
    tokens = spark.read.text(path, lineSep=",").where(
        col("_metadata.file_size") > MAX_UNSPLIT_BYTES
    )
    tokens = tokens.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "binary(value)",
    )
    schema = StructType.fromDDL(
        f"file string, split bigint, serial bigint, text binary, {_BLOCK_SUMMARY_SCHEMA}"
    )
    return tokens.mapInArrow(
        partial(
            pickle_by_value(_scan_batches), to_arrow_schema(schema), before_objects
        ),
        schema,
    )


def _scan_batches(
    schema: pa.Schema, before_objects: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one block per input split in each batch. Rows arrive grouped by split and in file order."""
    block_ids = count()
    for file_paths, splits, tokens in (batch.columns for batch in batches):
        is_boundary = pc.or_(
            pc.not_equal(file_paths[1:], file_paths[:-1]),
            pc.not_equal(splits[1:], splits[:-1]),
        )
        block_starts = [
            0,
            *(np.flatnonzero(is_boundary.to_numpy(zero_copy_only=False)) + 1).tolist(),
        ]
        texts = pc.binary_join(
            pa.ListArray.from_arrays([*block_starts, len(tokens)], tokens),
            pa.scalar(b",", tokens.type),
        )
        blocks = []
        for start, text in zip(
            block_starts, (b"," + text for text in texts.to_pylist())
        ):
            block_key = {
                "file": file_paths[start].as_py(),
                "split": splits[start].as_py(),
                "serial": next(block_ids),
            }
            blocks.append(
                {**block_key, "text": text, **_summarize_block(text, before_objects)}
            )
        yield pa.RecordBatch.from_pylist(blocks, schema)


def _summarize_block(text: bytes, before_objects: bool) -> dict:
    """Return a block's size, first character, quote count, and scan states for starting outside and inside a string."""
    # No escape sequence ends in a comma, so a block never starts in the middle of one.
    masked_text = text.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
    offsets = np.flatnonzero(
        np.frombuffer(masked_text.translate(_STRUCTURAL_CHAR_MASK), bool)
    )
    structural_chars = np.frombuffer(masked_text, np.uint8)[offsets]
    is_quote, is_comma = structural_chars == ord('"'), structural_chars == ord(",")
    if before_objects:
        is_comma &= np.append(structural_chars[1:] == ord("{"), False)

    def compute_scan_state(outside_strings: np.ndarray) -> dict:
        depths = np.cumsum(_DEPTH_DELTAS[structural_chars] * outside_strings)
        is_split_point = is_comma & outside_strings
        split_depths, first_indices = np.unique(
            depths[is_split_point], return_index=True
        )
        return {
            "rise": int(depths[-1]),
            "cuts": list(
                zip(
                    split_depths.tolist(),
                    offsets[is_split_point][first_indices].tolist(),
                )
            ),
        }

    quote_parity = np.logical_xor.accumulate(is_quote)
    return {
        "bytes": len(text),
        "opener": text[1:].lstrip()[:1].decode(errors="replace"),
        "quotes": int(is_quote.sum()),
        "outside": compute_scan_state(~quote_parity),
        "inside": compute_scan_state(quote_parity),
    }


def _resolve_split_points(summaries: DataFrame, depth: int) -> DataFrame:
    """Return each block's split offset (``cut``), if any, and the ``part_no`` in which the block ends."""
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("split", "serial")
    quotes_before, depth_before = (
        F.sum(name).over(running_window) - col(name)
        for name in ("quotes", "course.rise")
    )
    return (
        summaries.withColumn(
            "course",
            when(quotes_before % 2 == 1, col("inside")).otherwise(col("outside")),
        )
        .withColumn("cut", try_element_at("course.cuts", depth - depth_before))
        .withColumns(
            {
                "part_no": F.count("cut").over(running_window),
                "last_part": F.count("cut").over(file_window),
            }
        )
        .select(
            *_BLOCK_KEY,
            "bytes",
            "cut",
            "part_no",
            "last_part",
            first("opener").over(running_window).alias("opener"),
        )
    )
