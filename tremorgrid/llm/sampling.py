"""Deterministic, size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64

from tremorgrid.execution import materialize
from tremorgrid.llm.corpus import doc_id, text_or_empty
from tremorgrid.operators.joins import Lookup


class LabelledSample(NamedTuple):
    """Sampled rows (``doc_id``, ``label``, ``text`` and the sort key ``turn``) and label counts before sampling."""

    rows: DataFrame
    label_counts: dict


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def stratified_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> LabelledSample:
    """Sample up to ``max_rows`` full documents, balanced across ``label_col`` values as far as class sizes allow.

    Null ids, null labels and labels without a matching document are excluded. An id with multiple labels or texts is
    deduplicated by taking the maximum of each. The number of labels is not limited.
    """
    labels = labels.select(doc_id(), col(label_col).alias("label")).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    labels = materialize(
        labels.join(documents.select(doc_id()).distinct().hint("merge"), "doc_id")
    )
    with_counts = Lookup.of(labels.groupBy("label").count()).join(labels, ["label"])
    # "turn" approximates a document's rank within its label, so filtering on it limits the rows to sort per label.
    candidates = with_counts.withColumn("turn", uniform("doc_id") * col("count")).where(
        col("turn") < 2 * max_rows + 100
    )
    sampled_labels = materialize(candidates.orderBy("turn", "doc_id").limit(max_rows))
    label_counts = dict(sampled_labels.select("label", "count").collect())
    texts = documents.select(doc_id(), text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = texts.groupBy("doc_id", "label", "turn").agg(F.max("text").alias("text"))
    return LabelledSample(materialize(sample), label_counts)
