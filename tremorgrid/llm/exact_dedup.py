"""Exact deduplication by content-defined chunking, using only built-in Spark functions.

Each text is split at content-defined boundaries, and each chunk gets an id: its 64-bit digest, plus a variant number
if the digest collides. Chunks with a repeated digest are deduplicated within each task, then shuffled and compared
byte by byte. From then on a document is represented by its manifest (the ``recipe`` column), the ordered list of its
chunk ids, which is roughly a hundred times smaller than its text. Two texts are equal if and only if their manifests are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)

from tremorgrid.execution import materialize
from tremorgrid.llm.corpus import doc_id, skew_join, text_or_empty, bind_value
from tremorgrid.llm.sieve import BitmapFilter
from tremorgrid.operators.joins import Lookup

MEAN_CHUNK_BYTES = 1024
# Chunks consist of whole sentences. Text without punctuation is split every 256 characters.
_SENTENCE_PATTERN = r"(?s)[^\n.!?]{0,255}.|\A\z"
_MAX_CHUNK_SENTENCES = 128


def find_exact_duplicates(
    documents: DataFrame,
    mean_chunk_bytes: int = MEAN_CHUNK_BYTES,
    digest: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts are compared in full without normalization, and null equals empty. The largest ``doc_id`` in each duplicate
    group is kept. Repeated rows each count towards ``group_size`` and get the same result. A null id ranks lowest, so
    it is kept only if its group has no other id. ``digest`` affects only performance, never the result.
    """
    texts = documents.select(doc_id(), text_or_empty())
    chunked = texts.select(
        struct("doc_id", sha2("text", 256).alias("text_sha256")).alias("doc"),
        content_defined_chunks(col("text"), mean_chunk_bytes).alias("chunks"),
    )
    manifests = _build_verified_manifests(chunked, digest).select("doc.*", "recipe")
    groups = manifests.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    with_groups = skew_join(
        manifests, materialize(groups.where("group_size > 1")), ["recipe"], "left"
    )
    return with_groups.selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "doc_id <=> coalesce(keep_id, doc_id) AS kept",
        "text_sha256",
    )


def content_defined_chunks(text: Column, mean_bytes: int = MEAN_CHUNK_BYTES) -> Column:
    """Split the text into an array of content-defined chunks. An empty text yields one empty chunk.

    A sentence's hash determines whether a chunk ends after it, with probability proportional to its length, so an edit
    changes only nearby chunks.
    """

    def chunk_sentences(sentences: Column) -> Column:
        def is_chunk_start(index: Column) -> Column:
            previous = get(sentences, index - 1)
            return (index == 0) | (
                pmod(xxhash64(previous), lit(mean_bytes)) < octet_length(previous)
            )

        def chunk_range(first: Column, last: Column) -> Column:
            def build_chunk(start: Column) -> Column:
                indexes = sequence(start, least(start + _MAX_CHUNK_SENTENCES - 1, last))
                return concat_ws("", transform(indexes, lambda index: sentences[index]))

            return transform(
                sequence(first, last, lit(_MAX_CHUNK_SENTENCES)), build_chunk
            )

        def split_at_boundaries(starts: Column) -> Column:
            def chunk_to_next_boundary(start: Column, position: Column) -> Column:
                return chunk_range(
                    start, coalesce(get(starts, position + 1), size(sentences)) - 1
                )

            return flatten(transform(starts, chunk_to_next_boundary))

        return bind_value(
            F.filter(sequence(lit(0), size(sentences) - 1), is_chunk_start),
            split_at_boundaries,
        )

    return bind_value(
        regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0), chunk_sentences
    )


def _build_verified_manifests(
    chunked: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    """Return ``doc`` and its manifest ``recipe``: the ordered chunk digests, plus variant numbers if any digest collides."""
    manifests = materialize(
        chunked.select(
            "doc", transform("chunks", lambda chunk: digest(chunk)).alias("recipe")
        )
    )
    digests = manifests.select(explode("recipe").alias("digest"))
    repeated_digests = materialize(digests.groupBy("digest").count().where("count > 1"))
    # Use posexplode_outer so that Spark does not infer a filter that would chunk every text a second time.
    chunks = chunked.select(
        "doc", posexplode_outer("chunks").alias("position", "chunk")
    )
    chunks = chunks.withColumn("digest", digest(col("chunk")))
    chunks, _ = BitmapFilter.of(
        repeated_digests, "digest", repeated_digests.count()
    ).split(chunks, "digest")
    collisions = (
        chunks.groupBy("digest")
        .agg(collect_set("chunk").alias("contents"))
        .where("size(contents) > 1")
    )
    variants = collisions.select(
        "digest", posexplode(array_sort("contents")).alias("variant", "chunk")
    )
    variants = Lookup.of(variants.where("variant > 0"))
    if not variants.entries:
        return manifests
    doc_variants = variants.join(chunks, ["digest", "chunk"]).groupBy("doc")
    doc_variants = doc_variants.agg(
        array_sort(collect_set(struct("position", "variant"))).alias("variants")
    )
    disambiguated = manifests.join(doc_variants.hint("merge"), "doc", "left")
    return materialize(
        disambiguated.select("doc", struct("recipe", "variants").alias("recipe"))
    )
