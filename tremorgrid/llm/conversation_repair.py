"""Repair conversation structure with minimum-cost edits found by branch and bound.

Spark sorts each conversation and detects its issues. :mod:`turn_edits` sees only one symbol per message, so no text
leaves the JVM. A conversation too long for one row is sorted across the cluster and split into parts. Each part is
searched from every possible start state, and the same search then combines those results, which gives exactly the
same edits as searching the whole conversation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    btrim,
    col,
    count,
    expr,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tremorgrid.execution import stored
from tremorgrid.llm.branch_and_bound import Move, Step, cheapest_paths
from tremorgrid.llm.corpus import skew_join
from tremorgrid.llm.turn_edits import (
    START,
    EditCosts,
    build_edit_steps,
    edited_messages,
)
from tremorgrid.operators.joins import Lookup
from tremorgrid.operators.ranking import number_rows

ROWS_PER_PART = 1024
ISSUE_COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal")

_SORT_COLUMNS = ("turn", "role", "text")
_MOVES_SCHEMA = "array<struct<cost: bigint, audit: string, source: int, target: int>>"
_WHITE_SPACE = " \t\n\v\f\r"


def repair_conversations(
    messages: DataFrame,
    costs: EditCosts = EditCosts(),
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Repair the conversations in a table of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per part.

    Each conversation has one zero-based ``part`` per ``rows_per_part`` messages, and ``whole`` is true if there is only
    one. For conversation-level results, sum the counts and cost, and concatenate the audits and messages in part order:

    * ``gaps``: the number of turns missing between the first and last;
    * ``blank``, ``duplicate``, ``truncated``: the number of messages that are whitespace-only, repeat an earlier role
      and text, or do not end in one of ``.!?``. A message counts only towards the first category that applies;
    * ``illegal``: the number of role transitions other than system to user, user to assistant, or assistant to user,
      comparing roles by their first letter;
    * ``cost`` and ``audit``: the minimum-cost edits that leave the conversation well formed, with no blank or duplicate
      messages, encoded as the initials of Keep, Rerole, Delete and Insert. Ties go to the audit that sorts first;
    * ``messages``: ``turn``, ``role`` and ``text`` after the edits. Inserted messages have a null turn and empty text.

    Messages are sorted by turn (nulls first), then role and text. A null role or text is treated as empty, repeated
    rows count as duplicates, and all rows with a null ``conv_id`` form one conversation.
    """
    rows = messages.selectExpr(
        "struct(conv_id) AS conv",
        "bigint(turn) AS turn",
        *[f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")],
    )
    moves = _apply_row_udf(
        partial(_search_pattern, build_edit_steps(costs)),
        _MOVES_SCHEMA,
        "pattern",
        col("part") == 0,
    )
    sizes = rows.groupBy("conv").agg(count("*").alias("size"))
    oversized = Lookup.of(sizes.where(col("size") > rows_per_part))

    single_parts = _parts(
        _add_positions_by_window(
            oversized.join(rows, ["conv"], "left_anti") if oversized.entries else rows
        ),
        rows_per_part,
    )
    repaired = _apply_moves(single_parts.withColumn("move", moves[0]), whole=True)
    if not oversized.entries:
        return repaired
    parts = stored(
        _parts(
            _add_positions_by_sort(oversized.join(rows, ["conv"])), rows_per_part
        ).withColumn("moves", moves)
    )
    with_choices = parts.join(
        _select_optimal_moves(parts, max(rows_per_part, 2)).hint("merge"),
        ["conv", "part"],
    )
    return repaired.union(
        _apply_moves(
            with_choices.withColumn("move", expr("moves[choice]")), whole=False
        )
    )


def explode_repaired_messages(repaired: DataFrame) -> DataFrame:
    """Explode the output of :func:`repair_conversations` back to one row per message, renumbering turns from 0."""
    part_offset = F.sum("size").over(Window.partitionBy("conv").orderBy("part")) - col(
        "size"
    )
    repaired = stored(
        repaired.selectExpr(
            "struct(conv_id) AS conv", "part", "size(messages) AS size", "messages"
        )
    )
    offsets = Lookup.of(
        repaired.select("conv", "part", part_offset.alias("shift")).where("shift > 0")
    )
    exploded = offsets.join(repaired, ["conv", "part"], "left").selectExpr(
        "conv", "shift", "posexplode(messages)"
    )
    return exploded.selectExpr(
        "conv.conv_id", "coalesce(shift, 0) + pos AS turn", "col.role", "col.text"
    )


def _add_positions_by_window(rows: DataFrame) -> DataFrame:
    """Add each message's position (``place``), the ``previous`` message, and ``is_last`` and ``seen`` (duplicate) flags."""
    conv_window = Window.partitionBy("conv").orderBy(*_SORT_COLUMNS)
    numbered = rows.withColumns(
        {
            "place": row_number().over(conv_window) - 1,
            "previous": lag(struct("turn", "role")).over(conv_window),
            "is_last": isnull(lead("role").over(conv_window)),
        }
    )
    return numbered.withColumn(
        "seen",
        col("place") > F.min("place").over(Window.partitionBy("conv", "role", "text")),
    )


def _add_positions_by_sort(rows: DataFrame) -> DataFrame:
    """Add the same columns as :func:`_add_positions_by_window` using a distributed sort.

    Handles conversations of any ``size``. Even large numbers of identical messages are spread across tasks.
    """
    rows = stored(rows.withColumn("copy", monotonically_increasing_id()))
    numbered = number_rows(
        rows,
        [*_SORT_COLUMNS, "copy"],
        "place",
        within=["conv"],
        previous=["turn", "role"],
    )
    numbered = stored(numbered.withColumn("digest", sha2("text", 256)))
    dedup_keys = ["conv", "role", "digest"]
    occurrences = numbered.groupBy(*dedup_keys).agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    joined = skew_join(numbered, occurrences.where("copies > 1"), dedup_keys, "left")
    return joined.selectExpr(
        "*", "place = size - 1 AS is_last", "coalesce(place > first, false) AS seen"
    )


def _parts(numbered: DataFrame, rows_per_part: int) -> DataFrame:
    """Aggregate messages by ``conv`` and ``part`` into ``ISSUE_COUNT_COLUMNS``, sorted ``rows`` and their ``pattern``."""
    trimmed = btrim("text", lit(_WHITE_SPACE))
    is_complete = trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
    issue = (
        when(trimmed == "", "blank")
        .when(col("seen"), "duplicate")
        .when(~is_complete, "truncated")
    )
    initial_sql = "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
    symbol_sql = f"CASE WHEN fault IS NULL THEN {initial_sql} WHEN fault = 'truncated' THEN upper({initial_sql}) ELSE 'x' END"
    parts = numbered.withColumn("fault", issue).groupBy(
        "conv", expr(f"place div {rows_per_part} AS part")
    )
    parts = parts.agg(
        expr("sum(greatest(turn - previous.turn - 1, 0)) AS gaps"),
        *[
            expr(f"count_if(fault = '{name}') AS {name}")
            for name in ("blank", "duplicate", "truncated")
        ],
        expr(
            "count_if(left(previous.role, 1) || left(role, 1) NOT IN ('su', 'ua', 'au')) AS illegal"
        ),
        expr(
            f"sort_array(collect_list((place, {symbol_sql} || if(is_last, '$', '') AS sign, turn, role, text))) AS rows"
        ),
    )
    return parts.withColumn("pattern", array_join("rows.sign", ""))


def _select_optimal_moves(parts: DataFrame, fan_in: int) -> DataFrame:
    """Return ``conv``, ``part`` and ``choice``, the index of the part's move that lies on the minimum-cost path.

    A part's moves are sorted by audit, so each audit can be replaced by one letter encoding its index. Parts are
    tree-reduced ``fan_in`` at a time until each conversation has a single path, whose letters give the choices.
    """
    encoded_sql = "transform(moves, (m, place) -> struct(m.cost, char(ascii('A') + place) AS audit, m.source, m.target))"
    paths = parts.selectExpr("conv", "part", f"{encoded_sql} AS moves")
    last_part = parts.agg(F.max("part")).first()[0]
    while last_part:
        steps = expr("sort_array(collect_list((part, moves))).moves AS steps")
        grouped = paths.groupBy("conv", expr(f"part div {fan_in} AS part")).agg(steps)
        moves = _apply_row_udf(_search_steps, _MOVES_SCHEMA, "steps", remember=False)
        paths = grouped.select("conv", "part", moves.alias("moves"))
        last_part = last_part // fan_in
    letters = paths.selectExpr(
        "conv", "posexplode_outer(split(moves[0].audit, '')) AS (part, letter)"
    )
    return letters.selectExpr(
        "conv", "bigint(part) AS part", "ascii(letter) - ascii('A') AS choice"
    )


def _apply_moves(parts: DataFrame, whole: bool) -> DataFrame:
    """Apply the edits in each part's ``move`` to its messages."""
    edited_schema = "array<struct<place: int, role: string>>"
    edited = _apply_row_udf(
        edited_messages, edited_schema, "pattern", "move.audit", "move.source"
    )
    message_sql = """struct(get(rows, e.place).turn AS turn,
        coalesce(e.role, get(rows, e.place).role) AS role, coalesce(get(rows, e.place).text, '') AS text)"""
    return parts.withColumn("edited", edited).selectExpr(
        "conv.conv_id",
        "part",
        f"{whole} AS whole",
        *ISSUE_COUNT_COLUMNS,
        "move.cost",
        "move.audit",
        f"transform(edited, e -> {message_sql}) AS messages",
    )


def _search_pattern(steps: dict[str, Step], pattern: str, is_first: bool) -> list[Move]:
    moves = cheapest_paths(
        [steps[symbol] for symbol in pattern], [START] if is_first else None
    )
    return sorted(moves, key=lambda move: move.audit)


def _search_steps(steps: list[list[dict]]) -> list[Move]:
    return cheapest_paths([[Move(**move) for move in step] for step in steps])


def _apply_row_udf(
    func: Callable, result_type: str, *inputs: Column | str, remember: bool = True
) -> Column:
    """Apply ``func`` row by row as an Arrow UDF.

    With ``remember``, results are memoized per batch, since most conversations share a few patterns.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns):
        results = map(
            cache(func) if remember else func,
            *(column.to_pylist() for column in columns),
        )
        return pa.array(results, arrow_type)

    return arrow_udf(apply, spark_type)(*inputs)
