"""Boilerplate removal with a log-template tree.

Lines are parsed like log messages. Tokens that contain a digit or an address are masked, and a fixed-depth tree routes
each line to a leaf by its token count and leading tokens. Within a leaf, a line's template keeps the fields that most
other lines share with it and replaces the rest with wildcards: "Posted by ann on the travel forum" and "Posted by bob
on the garden forum" both become "Posted by * on the * forum". Lines whose template recurs across documents are dropped.
Each unmatched line is then assigned to the most similar recurring template in its leaf, if any is similar enough.
A final cross-leaf pass also treats the leading tokens as wildcards and matches only near-duplicates of recurring lines.

The tree is never materialised. A leaf is a grouping key and its templates are derived from counts, so the result does
not depend on line order, and a skewed leaf is distributed across the cluster like any other.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    dense_rank,
    explode,
    expr,
    first,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tremorgrid.execution import run_concurrently, stored
from tremorgrid.llm.corpus import to_keyed_rows, skew_join, left_join_sparse, bind_value
from tremorgrid.llm.line_parsing import (
    build_bitmap_filter,
    compute_leaf_keys,
    parse_lines,
    find_cross_leaf_candidates,
)
from tremorgrid.operators.joins import union_all

MIN_DOCUMENTS = 5
# A line's fields are assigned round-robin to *bands*: one band at eight fields, and another for every ten more.
NUM_BANDS_SQL = "int((size(fields) + 2) div 10)"
BAND_KEYS_SQL = f"""transform(sequence(0, {NUM_BANDS_SQL} - 1), strand -> aggregate(
    sequence(strand, size(fields) - 1, {NUM_BANDS_SQL}),
    shiftleft(bigint(size(fields)), 20) + strand,
    (key, position) -> key + shiftright(fields[position], 8)))"""


class TemplateTree(NamedTuple):
    """Settings for generalising lines into templates.

    A leaf is keyed by the token count and the first ``leading_tokens`` tokens, each of which is a field. Every later
    token is also a field, regardless of line length. A template keeps at least the fraction ``similarity`` of a line's
    fields, and no fewer than ``min_constant_fields``, because short sentences resemble each other by chance.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_constant_fields: int = 4


def template_line_report(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = False,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Return each row's ``doc_id``, cleaned ``text``, ``n_lines``, ``n_dropped`` and zero-based ``dropped_lines``.

    A template or line is *recurring* if it occurs in at least ``min_documents`` documents. A line is dropped:

    * if its template is recurring;
    * if it shares as many fields as a template requires with a recurring template or line in its leaf;
    * if, ignoring its leading tokens, it differs from a recurring line in fewer than ``token_count // 10`` positions.
      This removes every line that is at least 90% identical to a recurring one.

    With ``keep_first``, the first two rules skip the document with the smallest id (nulls first) among those that made
    the template recur. Lines are split on line feeds and compared in full, ignoring spacing. Blank lines are kept, and
    a line consisting only of masked tokens is compared unmasked.

    Null text stays null and, like empty text, has no lines. Rows with the same id and text count as one document and
    get the same result.
    """
    return _clean_documents(
        documents.select("doc_id", "text"), min_documents, keep_first, tree
    ).selectExpr(
        "doc.doc_id",
        "text",
        "bigint(n_lines)",
        "bigint(size(dropped)) AS n_dropped",
        "dropped AS dropped_lines",
    )


def drop_template_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = False,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Remove boilerplate from ``text`` as in :func:`template_line_report`, preserving all rows and columns."""
    cleaned = _clean_documents(documents, min_documents, keep_first, tree)
    return cleaned.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def find_recurring_lines(
    documents: DataFrame, min_documents: int, keep_first: bool, tree: TemplateTree
) -> DataFrame:
    """Return ``doc`` and ``line_no`` for every line to drop. The result may contain duplicates."""
    leaves = compute_leaf_keys(documents, tree.leading_tokens)
    # A template cannot occur in more documents than its leaf has lines, so this prunes nearly all prose.
    frequent_leaves = build_bitmap_filter(
        leaves.groupBy("leaf")
        .count()
        .where(col("count") >= min_documents)
        .select("leaf")
    )
    lines = _with_shape_ids(
        parse_lines(documents, tree.leading_tokens, frequent_leaves)
    )
    distinct_shapes = stored(
        _collect_first_docs(lines, "shape", min_documents, "leaf", "fields")
    )
    frequent_shapes = distinct_shapes.where(
        f"size(holders) = {min_documents} AND {NUM_BANDS_SQL} > 0"
    )
    shapes, cross_leaf_lines = run_concurrently(
        documents.sparkSession,
        lambda: _flag_recurring(
            stored(_assign_templates(distinct_shapes, tree)), min_documents
        ),
        lambda: _with_shape_ids(
            find_cross_leaf_candidates(
                documents, tree.leading_tokens, frequent_leaves, frequent_shapes
            )
        ),
    )
    recurring = shapes.where("first_doc IS NOT NULL")
    unmatched = distinct_shapes.where(f"{NUM_BANDS_SQL} > 0").join(
        recurring.select("shape").hint("merge"), "shape", "left_anti"
    )
    candidates, references = map(
        union_all,
        zip(
            _prepare_within_leaf_join(shapes),
            _prepare_cross_leaf_join(unmatched, cross_leaf_lines, frequent_shapes),
        ),
    )
    direct_matches = recurring.selectExpr(
        "shape", "0 AS rule", "0 AS common", "first_doc"
    )
    shapes_to_drop = direct_matches.union(
        _similarity_join(candidates, references)
    ).groupBy("shape")
    shapes_to_drop = shapes_to_drop.agg(
        expr("min((rule, -common AS unlikeness, first_doc)).first_doc AS first_doc")
    )
    lines_to_drop = skew_join(
        lines.union(cross_leaf_lines).select("doc", "line_no", "shape"),
        shapes_to_drop,
        ["shape"],
    )
    return (
        lines_to_drop.where("doc IS DISTINCT FROM first_doc")
        if keep_first
        else lines_to_drop
    ).select("doc", "line_no")


def _collect_first_docs(
    df: DataFrame, key: str, max_docs: int, *extra_cols: str
) -> DataFrame:
    """Collect each key's first ``max_docs`` documents into ``holders``. Each task applies the limit before the shuffle."""
    ranked = df.withColumn(
        "place", dense_rank().over(Window.partitionBy(key).orderBy("doc"))
    )
    groups = ranked.where(col("place") <= max_docs).groupBy(key)
    return groups.agg(
        collect_set("doc").alias("holders"),
        *[first(name).alias(name) for name in extra_cols],
    )


def _flag_recurring(shapes: DataFrame, min_documents: int) -> DataFrame:
    """Add ``recurs`` (whether the line itself recurs) and its template's ``first_doc`` (null unless recurring)."""
    is_recurring = size("holders") == min_documents
    templates = _collect_first_docs(
        shapes.select("template", explode("holders").alias("doc")),
        "template",
        min_documents,
    )
    first_docs = templates.where(is_recurring).select(
        "template", array_min("holders").alias("first_doc")
    )
    return stored(
        skew_join(
            shapes.withColumn("recurs", is_recurring).drop("holders"),
            first_docs,
            ["template"],
            "left",
        )
    )


def _with_shape_ids(lines: DataFrame) -> DataFrame:
    """Add a ``shape`` hash shared by lines that are identical after masking, and materialise the result."""
    return stored(lines.withColumn("shape", xxhash64("leaf", "fields")))


def _assign_templates(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return ``shape``, ``holders`` and ``template`` for each distinct masked line.

    A field's support is the number of lines in the leaf with the same value at that position. A line keeps its top
    ``needed`` fields by support, including ties. A line that resembles no other keeps all its fields. ``shared`` lists
    the fields that also occur in other lines, rarest first; the first ``wildcards`` of these are not kept.
    """
    fields = shapes.select(
        "shape", "leaf", posexplode("fields").alias("position", "value")
    )
    fields = fields.select(
        "shape", xxhash64("leaf", "position", "value").alias("field")
    )
    support_counts = stored(
        fields.groupBy("field").agg(count("*").alias("support")).where("support > 1")
    )
    # Most fields occur in only one line and are excluded from the aggregation.
    shared_fields = skew_join(fields, support_counts, ["field"]).groupBy("shape")
    shared_fields = shared_fields.agg(
        expr("sort_array(collect_list((support, field))) AS fields")
    )
    depth = tree.leading_tokens
    num_constant_sql = f"greatest(ceil({tree.similarity} * (size(fields) + {depth})), {tree.min_constant_fields}) - {depth}"
    lines = shapes.selectExpr(
        "shape",
        "holders",
        f"int(least(greatest({num_constant_sql}, 1), size(fields))) AS needed",
    )
    min_support = expr("try_element_at(fields, -needed).support")
    constant_fields = bind_value(
        min_support,
        lambda threshold: F.filter("fields", lambda field: field.support >= threshold),
    )
    # A field's hash includes its leaf and position, so the constant fields alone determine the wildcard positions.
    return (
        lines.join(shared_fields.hint("merge"), "shape", "left")
        .withColumn("kept", constant_fields)
        .selectExpr(
            "shape",
            "holders",
            "if(size(fields) >= needed, xxhash64(kept.field), shape) AS template",
            "needed",
            "fields.field AS shared",
            "size(fields) - size(kept) AS wildcards",
        )
    )


def _prepare_within_leaf_join(shapes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build :func:`_similarity_join` inputs: lines without a recurring template, and recurring templates and lines.

    Uses prefix filtering: two lines with enough fields in common must overlap in their rarest few, so only those are
    join keys. A recurring line uses only its wildcard fields as keys, because a candidate that shares none of them is
    matched through the line's template.
    """
    shapes = shapes.where("size(shared) >= needed")
    prefix_keys_sql = "slice(items, 1, size(items) - needed + 1) AS keys"
    recurring = shapes.where("first_doc IS NOT NULL")
    templates = recurring.selectExpr(
        "first_doc",
        "slice(shared, wildcards + 1, size(shared)) AS items",
        prefix_keys_sql,
    )
    lines = recurring.where("recurs AND wildcards > 0").selectExpr(
        "first_doc", "shared", "slice(shared, 1, wildcards)"
    )
    candidates = shapes.where("first_doc IS NULL").selectExpr(
        "shape", "1 AS rule", "needed", "shared AS items", prefix_keys_sql
    )
    return candidates, templates.union(lines)


def _prepare_cross_leaf_join(
    unmatched: DataFrame, cross_leaf_lines: DataFrame, frequent_shapes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build :func:`_similarity_join` inputs: near-duplicate candidates from any leaf, and the frequent lines.

    A matching pair differs in fewer fields than it has bands, so at least one band is identical. Bands are the join keys.
    """
    items_sql = "transform(fields, (value, position) -> xxhash64(size(fields), position, value)) AS items"
    keys_sql = f"{BAND_KEYS_SQL} AS keys"
    min_overlap_sql = f"size(fields) - {NUM_BANDS_SQL} + 1 AS needed"
    candidates = unmatched.select("shape", "fields").union(
        cross_leaf_lines.select("shape", "fields").dropDuplicates(["shape"])
    )
    return candidates.selectExpr(
        "shape", "2 AS rule", min_overlap_sql, items_sql, keys_sql
    ), frequent_shapes.selectExpr(items_sql, keys_sql)


def _similarity_join(candidates: DataFrame, references: DataFrame) -> DataFrame:
    """Match each candidate to every reference that shares one of its ``keys`` and at least ``needed`` of its ``items``."""
    candidates, references = run_concurrently(
        references.sparkSession,
        lambda: stored(candidates),
        lambda: stored(
            references.distinct().withColumn("model", xxhash64("first_doc", "items"))
        ),
    )
    candidate_keys = candidates.selectExpr("shape", "rule", "explode(keys) AS key")
    key_matches = skew_join(
        candidate_keys, references.selectExpr("model", "explode(keys) AS key"), ["key"]
    ).drop("key")
    pairs = skew_join(
        stored(key_matches.distinct()),
        references.selectExpr("model", "first_doc", "items AS theirs"),
        ["model"],
    )
    pairs_with_items = pairs.join(candidates.hint("merge"), ["shape", "rule"])
    matches = pairs_with_items.withColumn(
        "common", size(array_intersect("items", "theirs"))
    ).where("common >= needed")
    return matches.select("shape", "rule", "common", "first_doc")


def _clean_documents(
    documents: DataFrame, min_documents: int, keep_first: bool, tree: TemplateTree
) -> DataFrame:
    """Return ``doc``, the input ``row``, the cleaned ``text``, ``n_lines`` and the ``dropped`` line numbers."""
    lines_to_drop = find_recurring_lines(documents, min_documents, keep_first, tree)
    lines_to_drop = stored(
        lines_to_drop.groupBy("doc").agg(
            sort_array(collect_set("line_no")).alias("dropped")
        )
    )
    rows = left_join_sparse(
        to_keyed_rows(documents), lines_to_drop, "doc", "1 + size(dropped) div 16"
    )

    def remove_dropped_lines(lines: Column) -> Column:
        retained_line_nos = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return concat_ws(
            "\n", transform(retained_line_nos, lambda line_no: lines[line_no])
        )

    text = col("row.text")
    all_lines = split("row.text", "\n")
    return rows.select(
        "doc",
        "row",
        when(isnull("dropped"), text)
        .otherwise(bind_value(all_lines, remove_dropped_lines))
        .alias("text"),
        when(text != "", size(all_lines)).otherwise(0).alias("n_lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
