"""Sequence packing by power-of-two decomposition.

A document's tokens are split into pieces according to the binary decomposition of its length, and each piece becomes
its own training sequence. Sequences are bucketed by length, and batches with a fixed token count are drawn from each
bucket. No sequence crosses a document boundary, no padding is added and no token is dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tremorgrid.execution import stored
from tremorgrid.llm.blocks import iter_text_blocks
from tremorgrid.llm.corpus import doc_id, text_bytes
from tremorgrid.llm.tokenizing import ID_BYTES, Encoder
from tremorgrid.operators.joins import Lookup

MAX_LENGTH = 4096
BATCH_TOKENS = 1 << 19
_PIECE_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "start", "length", "doc_tokens")}
    | {"token_ids": pa.binary()}
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int = MAX_LENGTH,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Pack a corpus into training sequences with ids by applying :func:`decompose`, then :func:`bucket_pieces`."""
    return bucket_pieces(
        decompose(documents, tokenizer_path, eos_token_id, max_length), batch_tokens
    )


def decompose(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Split each row into pieces, longest first: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``token_ids``.

    Each text is tokenized in full and ``eos_token_id`` is appended, so null or empty text yields one piece of length 1.
    ``token_ids`` holds little-endian unsigned 32-bit ids. Rows are processed independently: duplicates are each packed,
    and null ids pass through. The ``tokenizers`` file is read on the driver and broadcast to the executors.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence must be a power of two.")
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    split_documents = partial(
        _tokenize_and_split,
        tokenizer,
        eos_token_id.to_bytes(ID_BYTES, "little"),
        max_length,
    )
    return documents.select(doc_id(), text_bytes()).mapInArrow(
        split_documents, from_arrow_schema(_PIECE_SCHEMA)
    )


def bucket_pieces(pieces: DataFrame, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Turn each piece into a sequence by adding ``sequence_id``, its ``offset`` in the sequence (always 0) and ``batch``.

    Sequence ids are contiguous from 0, assigned bucket by bucket in descending length. ``batch`` starts at 0 in each
    bucket. Every batch except a bucket's last holds ``batch_tokens`` tokens, drawn from across the corpus.

    The pieces are materialised once and never shuffled: each task numbers its own rows, and only the counts are
    exchanged. The id assigned to a piece therefore depends on how the input is partitioned.
    """
    id_cols = {"_task": spark_partition_id(), "_serial": monotonically_increasing_id()}
    numbered = stored(pieces.sortWithinPartitions("length").withColumns(id_cols))
    partition_stats = numbered.groupBy("length", "_task").agg(
        count("*").alias("_size"), F.min("_serial").alias("first")
    )
    id_offset = F.sum("_size").over(
        Window.partitionBy("length").orderBy("_task")
    ) - expr("_size + first")
    partition_stats = Lookup.of(
        partition_stats.withColumn("_shift", id_offset).drop("first")
    )

    position = lit(None).cast("bigint")
    first_id = lit(0)
    total = 0
    # Collects only one row per power of two.
    for length, bucket_size in sorted(
        partition_stats.rows.groupBy("length").sum("_size").collect(), reverse=True
    ):
        position = when(
            col("length") == length,
            _golden_ratio_permutation(expr("_serial + _shift"), bucket_size),
        ).otherwise(position)
        first_id = when(col("length") == length, total).otherwise(first_id)
        total += bucket_size
    positioned = partition_stats.join(numbered, ["length", "_task"]).withColumns(
        {"_place": position, "_first_id": first_id}
    )
    return positioned.selectExpr(
        *pieces.columns,
        "_first_id + _place AS sequence_id",
        "0L AS offset",
        f"_place * length div {batch_tokens} AS batch",
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to a new Parquet table partitioned by length, keeping each batch contiguous."""
    batches = sequences.repartition("length", "batch").sortWithinPartitions(
        "length", "sequence_id"
    )
    batches.write.partitionBy("length").parquet(path)


def piece_lengths(num_tokens: int, max_length: int) -> list[int]:
    """Split a token count into as many ``max_length`` pieces as fit, then the remainder into descending powers of two."""
    num_full, remainder = divmod(num_tokens, max_length)
    return [max_length] * num_full + [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]


def _golden_ratio_permutation(index: Column, size: int) -> Column:
    """Permute the indices in ``[0, size)`` with a golden-ratio stride, so that adjacent indices end up far apart."""
    stride = max(int(size * (math.sqrt(5) - 1) / 2), 1)
    while math.gcd(stride, size) > 1:
        stride += 1
    return (index.cast("decimal(19, 0)") * stride % size).cast("bigint")


def _tokenize_and_split(
    tokenizer: Broadcast, end: bytes, max_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
    encoder = tokenizer.value["encoder"]
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in iter_text_blocks(batch["text"]):
            pieces = []
            for encoded, document_id in zip(encoder.encode(texts), doc_ids):
                doc_token_ids, start = encoded + end, 0
                num_tokens = len(doc_token_ids) // ID_BYTES
                for length in piece_lengths(num_tokens, max_length):
                    token_ids = doc_token_ids[
                        start * ID_BYTES : (start + length) * ID_BYTES
                    ]
                    pieces.append((document_id, start, length, num_tokens, token_ids))
                    start += length
            yield pa.record_batch(list(map(list, zip(*pieces))), schema=_PIECE_SCHEMA)
