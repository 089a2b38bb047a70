"""Column expressions, joins and intermediate tables shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode_outer,
    lit,
    struct,
    transform,
    xxhash64,
)

from tremorgrid.execution import spread
from tremorgrid.llm.sieve import BitmapFilter
from tremorgrid.operators.joins import salt_hot_keys

NUM_FOLDS = 5
# Each entry is a small row or array element, so a task's hash table of findings stays around 64 MB.
FINDINGS_PER_TASK = 1 << 20
DOCUMENT_KEY_SCHEMA = "doc struct<doc_id: bigint, text_hash: bigint>"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def prepare_for_arrow_udfs(documents: DataFrame) -> DataFrame:
    """Prepare a materialized table for Python operators by spreading it across all cores and using small Arrow batches.

    Spark's default 64 MB batches use over 100 MB of off-heap memory per task, with no benefit when rows are whole
    texts. The smaller batch size is set on the session unless one is already configured.
    """
    conf = documents.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return spread(documents)


def doc_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` as a string, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def document_key() -> Column:
    """Return a non-null struct key ``doc`` that distinguishes different texts even if their ids are equal or null."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias("doc")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return the ``doc`` key with all input columns nested in a ``row`` struct, to avoid name collisions in joins."""
    return documents.select(document_key(), struct("*").alias("row"))


def held_out() -> Column:
    """Flag documents in the holdout fold (one in five), which is never used for training. Null ids are held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    return coalesce(fold == 0, lit(True)).alias("held_out")


def bind_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often the lambdas in ``body`` reference it."""
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer does not inline it into every downstream field access."""
    return explode_outer(array(value))


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables, salting the left side's hot keys. Both grow with the corpus, so neither is broadcast.

    Detecting hot keys takes an extra pass over ``left``, so it should be materialized.
    """
    salted = salt_hot_keys(left, right, keys)
    return salted._replace(right=salted.right.hint("merge")).join(how, None)


def left_join_sparse(
    texts: DataFrame, findings: DataFrame, key: str, entries_per_row: str = "1"
) -> DataFrame:
    """Left join full-text rows to a materialized table that has at most one small row per ``key``.

    A bitmap filter lets texts without findings bypass the join, at the cost of a second scan. The rest use a shuffle
    hash join, since a sort-merge join would sort, buffer and spill every text. The hash table cannot spill, so the
    partition count scales with ``findings``. The SQL expression ``entries_per_row`` accounts for its array elements.
    """
    num_rows, num_entries = findings.selectExpr(
        "count(*)", f"coalesce(sum({entries_per_row}), 0)"
    ).first()
    candidates, unmatched = texts, texts.limit(0)
    if BitmapFilter.is_worthwhile(num_rows):
        candidates, unmatched = BitmapFilter.of(findings, key, num_rows).split(
            texts, key
        )
    num_partitions = math.ceil(num_entries / FINDINGS_PER_TASK)
    if num_partitions > int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        findings = findings.repartition(num_partitions, key)
    return candidates.join(findings.hint("shuffle_hash"), key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
