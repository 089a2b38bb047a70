"""Exact substring deduplication using suffix arrays.

A *window* is a fixed-length sequence of bytes or words in a text. It is repeated if its suffix shares a prefix of at
least that length with an adjacent suffix array entry. Suffix arrays are built per shard with :mod:`induced_sorting`,
and Spark partitions the data so that identical windows always land in the same shard:

1. Each window gets a content-defined anchor. A window whose anchor occurs only once cannot be repeated.
2. Each remaining anchor gets a partition key (``home``). Anchors shared by the same few pages get the same key, so the
   windows of a duplicated text stay together as long *segments* (``stretches``) and its symbols are sorted about once.
3. Segments with the same partition key go to the same shard, where they are deduplicated before sorting.
4. A *hot* anchor, one too frequent for a single shard, gets no partition key. Its segments are deduplicated before
   they are shuffled, then reprocessed from step 1 with longer anchors.

Byte and word searches run in the same jobs, so each text is shuffled once for both.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tremorgrid.execution import stored, get_parallelism
from tremorgrid.llm.alphabets import ByteAlphabet, WordAlphabet
from tremorgrid.llm.anchors import WINDOWS_PER_PAGE, group_windows_by_anchor
from tremorgrid.llm.corpus import (
    document_key,
    skew_join,
    text_bytes,
    left_join_sparse,
    bind_value,
)
from tremorgrid.llm.external_memory import Workspace
from tremorgrid.llm.induced_sorting import MAX_LCP
from tremorgrid.llm.shard_search import SEARCH_RESULT_SCHEMA, SearchSpec, judge_shard
from tremorgrid.llm.sieve import BitmapFilter
from tremorgrid.operators.joins import union_all

MIN_REPEAT_BYTES = 400
PASSAGE_WORDS = 51
# Anchor length as a fraction of the window width at each refinement level.
_ANCHOR_SHARES = (0.32, 0.84, 0.98, 1)
_TEXT_KEYS = ["doc", "base"]


class ShardingConfig(NamedTuple):
    """Partitioning settings. These affect performance only, not the result.

    Anchors that occur on up to ``family`` pages share partition keys. Other anchors are refined if they occur on more
    than ``crowd`` pages, or exceed one shuffle partition's share of all candidate pages. The target shard size is
    ``shard_bytes``, counting each word as one byte. A shard outgrows that target, and a task's memory, only when the
    shard count is capped by ``max_shards``.
    """

    family: int = 256
    crowd: int = 16_384
    shard_bytes: int = 4 << 20
    max_shards: int = 200_000
    workspace: Workspace = Workspace()


def remove_repeated_substrings(
    documents: DataFrame,
    width: int = MIN_REPEAT_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
    passage_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for every input row.

    A byte of the UTF-8 text is removed if it is part of a ``width``-byte substring that also occurs elsewhere, in the
    same text or another. All occurrences are removed, including overlapping ones, and matches never cross text
    boundaries. Spans are maximal ranges ``[start, end)``. They may split a character, so ``kept`` is binary.

    Byte matching misses passages made of short words or with different line wrapping. If ``passage_words`` is set, a
    final ``passages`` column lists the zero-based word spans covered by sequences of that many words that also occur
    in another document. Words are split on ASCII whitespace and not normalized. Passages are reported, not removed.

    Null text is treated as empty. Each row is a separate text regardless of its id, so duplicate rows of at least
    ``width`` bytes have all their text removed. For passage detection, however, rows with the same id and text count
    as one document and do not match each other.
    """
    searches = [SearchSpec(width, ByteAlphabet)]
    if passage_words is not None:
        searches.append(SearchSpec(passage_words, WordAlphabet, across_documents=True))
    if not all(1 <= search.width <= MAX_LCP for search in searches):
        raise ValueError(f"A window must have between 1 and {MAX_LCP} bytes or words.")
    texts = documents.select(document_key(), text_bytes()).selectExpr(
        "*", "0L AS base", "1L AS copies"
    )
    repeats = _find_repeated_spans(
        texts.withColumn("kind", expr("int(NULL)")), searches, sharding
    )
    spans_by_search = [
        coalesce(col("repeats")[search_index], F.array())
        for search_index in range(len(searches))
    ]
    with_spans = _join_array_column(
        texts, repeats, "size(flatten(repeats))"
    ).withColumn("spans", spans_by_search[0])
    return with_spans.select(
        "doc.doc_id",
        expr("bigint(length(text)) AS n_bytes"),
        "spans",
        bind_value(col("text"), _remaining_bytes).alias("kept"),
        *[spans.alias("passages") for spans in spans_by_search[1:]],
    )


def _find_repeated_spans(
    texts: DataFrame,
    searches: list[SearchSpec],
    sharding: ShardingConfig,
    level: int = 0,
) -> DataFrame:
    """Return ``doc``, ``base`` and ``repeats`` (one list of spans per search) for each text with repeated spans.

    Each text starts at offset ``base`` of a ``doc`` and occurs ``copies`` times. Its ``kind`` is the index of the
    search to apply, or null to apply all searches.
    """
    plans = stored(_plan_segments(texts, searches, sharding, level))
    planned_segments = plans.select(*_TEXT_KEYS, inline("stretches"))
    num_symbols, num_hot_segments = planned_segments.selectExpr(
        "nvl(sum(nvl2(home, end - start, 0)), 0)", "count_if(home IS NULL)"
    ).first()

    num_shards = min(
        max(
            math.ceil(num_symbols / sharding.shard_bytes),
            get_parallelism(texts.sparkSession),
        ),
        sharding.max_shards,
    )
    segments = _extract_segments(texts, plans, searches, housed=True)
    if level == 0:
        segments = _deduplicate_segments(
            segments.repartition(num_shards, "home"), searches
        )
    else:
        # Hot anchors yield mostly duplicate segments, and at the last level only deduplication bounds partition size.
        segments = _deduplicate_segments(segments, searches).repartition(
            num_shards, "home"
        )
    # Skip partition keys whose segments are all known duplicates, since they need no search.
    unresolved = segments.withColumn(
        "fewest", F.min("copies").over(Window.partitionBy("home"))
    ).where("fewest = 1")
    with_owner = unresolved.withColumn("owner", expr("xxhash64(doc, copies > 1)"))
    search_results = with_owner.mapInArrow(
        partial(judge_shard, searches, sharding.workspace), SEARCH_RESULT_SCHEMA
    )
    if num_hot_segments:
        hot_segments = stored(
            _deduplicate_segments(
                _extract_segments(texts, plans, searches, housed=False), searches
            ).drop("home", "length")
        )
        refined = _find_repeated_spans(hot_segments, searches, sharding, level + 1)
        singletons = hot_segments.where("copies = 1").join(
            refined.hint("merge"), _TEXT_KEYS, "left"
        )
        search_results = search_results.union(
            singletons.selectExpr(
                "doc", "kind", "base", "coalesce(repeats[kind], array())"
            )
        )

    # Only segments without duplicates have a search result. All others are repeated in full.
    with_results = planned_segments.join(
        search_results.hint("merge"), ["doc", "kind", "start"], "left"
    )

    def aggregate_spans(search_index: int) -> Column:
        span_lists = expr(
            f"collect_list(coalesce(found, array(struct(start, end)))) FILTER (WHERE kind = {search_index})"
        )
        sorted_spans = sort_array(flatten(span_lists))
        return _merge_consecutive(
            sorted_spans,
            lambda a, b: b.start <= a.end,
            lambda a, b: _span(a.start, b.end),
        )

    repeats = with_results.groupBy(*_TEXT_KEYS).agg(
        F.array(*map(aggregate_spans, range(len(searches)))).alias("repeats")
    )
    return stored(repeats.where("size(flatten(repeats)) > 0"))


def _join_array_column(
    texts: DataFrame, arrays: DataFrame, size_expr: str
) -> DataFrame:
    """Left join a materialized array column with ``size_expr`` elements per row, without shuffling unmatched texts."""
    join_key = struct(*_TEXT_KEYS).alias("key")
    keyed_arrays = arrays.select(join_key, *arrays.drop(*_TEXT_KEYS).columns)
    return left_join_sparse(
        texts.select("*", join_key), keyed_arrays, "key", f"1 + {size_expr}"
    ).drop("key")


def _plan_segments(
    texts: DataFrame, searches: list[SearchSpec], sharding: ShardingConfig, level: int
) -> DataFrame:
    """Return ``stretches`` (``start``, ``end``, ``kind``, nullable ``home``) for each text whose windows may repeat."""

    def find_anchor_runs(search_index: int, search: SearchSpec) -> DataFrame:
        anchor_length = math.ceil(search.width * _ANCHOR_SHARES[level])
        anchor_runs = group_windows_by_anchor(
            texts.where(_matches_kind(search_index)),
            search.alphabet.hashes,
            search.width,
            anchor_length,
        )
        return anchor_runs.withColumn("kind", lit(search_index))

    def can_merge(run: Column, next_run: Column) -> Column:
        # Keep hot runs separate so that every copy of a common passage's interior produces identical segments.
        same_partition = coalesce(next_run.home == run.home, lit(False)) & (
            next_run.kind == run.kind
        )
        return (
            same_partition
            & (next_run["first"] == run["last"] + 1)
            & (next_run["first"] % WINDOWS_PER_PAGE != 0)
        )

    def build_segment(first_run: Column, last_run: Column) -> Column:
        width = lit([search.width for search in searches])[first_run.kind]
        span = _span(
            col("base") + first_run["first"], col("base") + last_run["last"] + width
        )
        return span.withField("kind", first_run.kind).withField("home", first_run.home)

    runs = stored(
        union_all(
            find_anchor_runs(search_index, search)
            for search_index, search in enumerate(searches)
        )
    )
    runs_by_text = _assign_shards(runs, sharding, level).groupBy(*_TEXT_KEYS)
    runs_by_text = runs_by_text.agg(
        sort_array(collect_set(struct("kind", "first", "last", "home"))).alias("runs")
    )
    return runs_by_text.select(
        *_TEXT_KEYS,
        _merge_consecutive(col("runs"), can_merge, build_segment).alias("stretches"),
    )


def _assign_shards(runs: DataFrame, sharding: ShardingConfig, level: int) -> DataFrame:
    """Return the window runs whose anchor repeats, with partition key ``home`` (null if the anchor needs refining)."""
    anchors = runs.groupBy("anchor").agg(
        F.sum("places").alias("places"),
        count("*").alias("pages"),
        expr(
            f"min(xxhash64(doc, base, kind, first div {WINDOWS_PER_PAGE})) AS chosen_page"
        ),
    )
    anchors = stored(anchors.where("places > 1"))
    num_anchors, num_pages = anchors.selectExpr(
        "count(*)", "coalesce(sum(pages), 0)"
    ).first()
    partition_key = expr(f"if(pages <= {sharding.family}, chosen_page, anchor)")
    runs = runs.drop("places")
    if level + 1 < len(_ANCHOR_SHARES):
        pages_per_partition = max(
            num_pages
            // int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            sharding.family,
        )
        partition_key = when(
            col("pages") <= min(sharding.crowd, pages_per_partition), partition_key
        )
    # Most anchors in full texts occur only once, so filter out their runs to avoid shuffling them again.
    if level == 0 and BitmapFilter.is_worthwhile(num_anchors):
        runs = stored(
            BitmapFilter.of(anchors, "anchor", num_anchors).split(runs, "anchor")[0]
        )
    return skew_join(
        runs, anchors.select("anchor", partition_key.alias("home")), ["anchor"]
    )


def _extract_segments(
    texts: DataFrame, plans: DataFrame, searches: list[SearchSpec], housed: bool
) -> DataFrame:
    """Extract planned segments and their ``text``: those with a partition key if ``housed``, else those without."""

    def extract_for_search(search_index: int, search: SearchSpec) -> Column:
        segments = F.filter(
            "stretches",
            lambda segment: (segment.kind == search_index)
            & _matches_kind(search_index),
        )

        def with_texts(symbols: Column) -> Column:
            slice_text = partial(search.alphabet.between, symbols)
            base = col("base")
            return transform(
                segments,
                lambda segment: segment.withField(
                    "text", slice_text(segment.start - base, segment.end - base)
                ),
            )

        return bind_value(
            when(size(segments) > 0, search.alphabet.split(col("text"))), with_texts
        )

    plans = plans.withColumn(
        "stretches",
        F.filter("stretches", lambda segment: segment.home.isNotNull() == housed),
    )
    with_plans = _join_array_column(
        texts, plans.where("size(stretches) > 0"), "size(stretches)"
    ).where("stretches IS NOT NULL")
    return with_plans.select(
        "doc",
        "copies",
        inline(
            concat(
                *[
                    extract_for_search(*indexed_search)
                    for indexed_search in enumerate(searches)
                ]
            )
        ),
    )


def _deduplicate_segments(segments: DataFrame, searches: list[SearchSpec]) -> DataFrame:
    """Deduplicate segments per partition key, keeping one occurrence's ``doc`` and ``base`` and the total ``copies``.

    In a cross-document search, a segment found in only one document is not a duplicate, so all its occurrences are
    kept. Their offsets are collected into a set, whose size is bounded by the symbol count of the longest text.
    """
    is_cross_document = lit([search.across_documents for search in searches])[
        col("kind")
    ]
    deduplicated = segments.groupBy(
        "home", "kind", expr("end - start AS length"), "text"
    ).agg(
        when(is_cross_document & (F.min("doc") == F.max("doc")), F.max("copies"))
        .otherwise(F.sum("copies"))
        .alias("copies"),
        expr("min((doc, start)) AS place"),
        collect_set(when(is_cross_document, col("start"))).alias("starts"),
    )
    base_expr = "explode(if(copies = 1 AND size(starts) > 1, starts, array(place.start))) AS base"
    return deduplicated.selectExpr(
        "home", "kind", "place.doc", base_expr, "length", "text", "copies"
    )


def _matches_kind(search_index: int) -> Column:
    return isnull("kind") | (col("kind") == search_index)


def _merge_consecutive(items: Column, can_merge: Callable, combine: Callable) -> Column:
    """Collapse each maximal run of items whose adjacent pairs satisfy ``can_merge`` into ``combine(first, last)``."""

    def merge(array: Column) -> Column:
        run_starts = F.filter(
            array, lambda item, i: (i == 0) | ~can_merge(get(array, i - 1), item)
        )
        run_ends = F.filter(
            array,
            lambda item, i: (i == size(array) - 1)
            | ~can_merge(item, get(array, i + 1)),
        )
        return zip_with(run_starts, run_ends, combine)

    return bind_value(items, merge)


def _remaining_bytes(text: Column) -> Column:
    starts = expr("array_prepend(spans.end, 0L)")
    ends = expr("array_append(spans.start, bigint(length(text)))")
    # concat_ws only joins arrays of strings. Casting between binary and string preserves the bytes.
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: ByteAlphabet.between(text, start, end).cast("string"),
    )
    return concat_ws("", gaps).cast("binary")


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))
