"""Parse JSON documents into tables without silently dropping data.

Spark's built-in reader turns a count written as ``2100.0`` into null, and a truncated file into one row of nulls.
This module first validates the text of each document as a whole. Values are then extracted as strings and cast
individually, so an invalid value does not affect the rest of its record, and rejected input is returned with a reason.

Supported document layouts:

* an array of records: ``[{"il": "A", "bina_sayisi": 2100.0}]``
* records by key: ``{"A": {"bina_sayisi": 2100.0}}``
* numeric values by key: ``{"A": 2100}``
* a single record, as on each line of JSON Lines: ``{"il": "A", "bina_sayisi": 2100}``
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    explode_outer,
    expr,
    from_json,
    get,
    inline,
    isnull,
    lit,
    map_entries,
    map_keys,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tremorgrid.functions.numbers import DECIMAL_NUMBER_PATTERN
from tremorgrid.functions.text import parse_json_strict
from tremorgrid.sources.csv_files import with_typed_columns

# Match up to the next long number, skipping string literals. A double represents any 15-digit integer exactly.
_LONG_NUMBER_PATTERN = r"-?\d{16,}+\.\d++(?![eE])"
_UP_TO_LONG_NUMBER_PATTERN = rf'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_LONG_NUMBER_PATTERN})[\d.eE+-]++)*+)({_LONG_NUMBER_PATTERN})'


class KeyMapping(NamedTuple):
    """Target columns for a document's top-level keys and scalar values.

    Integer keys map to the ``number`` column and all other keys to ``name``. Scalar values map to ``figure``; if that
    is unset, they are not treated as records.
    """

    number: str | None = None
    name: str | None = None
    figure: str | None = None


def parse_records(
    documents: DataFrame, schema: str, key_mapping: KeyMapping = KeyMapping()
) -> DataFrame:
    """Parse the documents in ``body`` into one row per entry, or a single row if the whole document is rejected.

    Each row has ``origin``, a struct of its document's other columns, and ``record_no``, the zero-based entry index.
    Valid records have the columns of ``schema``, with null for missing fields, and list in ``unreadable`` the non-null
    values that could not be cast. Numeric strings are accepted as numbers. Entries with duplicate keys are all kept.

    Rejected rows have their raw text in ``body`` and a ``reason``:

    * ``missing``: the document is null or blank;
    * ``not_json``: it does not start with an array or object, e.g. an error page;
    * ``malformed``: it is truncated, has trailing content, or contains a syntax error;
    * ``no_records``: it has entries, but none is a record, e.g. a JSON error message;
    * ``not_a_record``: the document has records, but this entry has none of the table's columns.
    """
    column_names = StructType.fromDDL(schema).names
    entries = _explode_entries(documents, column_names, key_mapping)
    fields = {name: col("entry.fields")[name] for name in column_names}
    is_integer_key = col("entry.key").rlike(r"\A-?\d+\z")
    for name, condition in (
        (key_mapping.number, is_integer_key),
        (key_mapping.name, ~is_integer_key),
    ):
        if name:
            fields[name] = coalesce(fields[name], when(condition, col("entry.key")))
    raw_columns = [
        when(isnull("reason"), value).alias(name) for name, value in fields.items()
    ]
    return with_typed_columns(
        entries.select("origin", "record_no", *raw_columns, "reason", "body"),
        schema,
        missing=isnull,
    )


def records(parsed: DataFrame) -> DataFrame:
    """Return the valid records from the output of :func:`parse_records`."""
    return parsed.where("reason IS NULL").drop("reason", "body")


def rejects(parsed: DataFrame) -> DataFrame:
    """Return the documents and entries that :func:`parse_records` rejected, with their source metadata."""
    return parsed.where("reason IS NOT NULL").select(
        "origin.*", "record_no", "reason", "body"
    )


def unreadable_values(parsed: DataFrame) -> DataFrame:
    """Return the values that :func:`parse_records` could not cast, with their source metadata."""
    return parsed.select("origin.*", "record_no", inline("unreadable"))


def _explode_entries(
    documents: DataFrame, column_names: list[str], key_mapping: KeyMapping
) -> DataFrame:
    """Explode documents into ``origin``, ``record_no`` and ``entry``, with ``reason`` and ``body`` for rejected rows."""
    origin = struct(*documents.drop("body").columns).alias("origin")
    normalized = _with_column_evaluated_once(
        documents.select(origin, "body"), "text", _normalize_json_text()
    )
    with_entries = _with_column_evaluated_once(
        normalized, "entries", _parse_entries(column_names)
    )
    parsed = _with_column_evaluated_once(
        with_entries,
        "entries",
        transform("entries", lambda entry: _with_fields(entry, column_names)),
    )
    if key_mapping.figure:
        # Require a majority of numeric values: an error message may contain a number, but is rarely mostly numbers.
        numeric_count_sql = rf"size(filter(entries, e -> e.value RLIKE r'\A{DECIMAL_NUMBER_PATTERN}\z'))"
        scalar_entries_sql = f"transform(entries, e -> struct(e.key, e.value, map('{key_mapping.figure}', e.value) AS fields))"
        mostly_numeric_sql = f"get(entries, 0).key IS NOT NULL AND 2 * {numeric_count_sql} > size(array_compact(entries.value))"
        parsed = _with_column_evaluated_once(
            parsed,
            "entries",
            expr(f"if({mostly_numeric_sql}, {scalar_entries_sql}, entries)"),
        )
    error_sql = """CASE
        WHEN nullif(text, '') IS NULL THEN 'missing'
        WHEN left(text, 1) NOT IN ('[', '{') THEN 'not_json'
        WHEN entries IS NULL THEN 'malformed'
        WHEN size(entries) > 0 AND forall(entries, e -> e.fields IS NULL) THEN 'no_records'
    END"""
    validated = _with_column_evaluated_once(
        parsed, "fault", expr(error_sql)
    ).withColumn("body", expr("nvl2(fault, body, NULL)"))
    return (
        validated.selectExpr(
            "*", "posexplode_outer(nvl2(fault, NULL, entries)) AS (record_no, entry)"
        )
        .where("fault IS NOT NULL OR record_no IS NOT NULL")
        .withColumn(
            "reason",
            expr("coalesce(fault, if(entry.fields IS NULL, 'not_a_record', NULL))"),
        )
        .withColumn("body", expr("if(reason = 'not_a_record', entry.value, body)"))
    )


def _normalize_json_text() -> Column:
    """Trim whitespace and byte order marks from ``body``, and quote numbers that would lose precision as doubles."""
    trimmed_sql = r"btrim(body, ' \t\r\n﻿')"
    quoted_sql = (
        f"""regexp_replace({trimmed_sql}, r'{_UP_TO_LONG_NUMBER_PATTERN}', '$1"$2"')"""
    )
    return expr(rf"if(body RLIKE r'\.(?<=\d{{16}}\.)', {quoted_sql}, {trimmed_sql})")


def _parse_entries(column_names: list[str]) -> Column:
    """Parse ``text`` into ``key``/``value`` entries, or null unless it is exactly one complete array or object."""

    def array_entries(values: Column) -> Column:
        return transform(
            values,
            lambda value: struct(expr("string(NULL) AS key"), value.alias("value")),
        )

    def object_entries(members: Column) -> Column:
        is_single_record = arrays_overlap(map_keys(members), lit(column_names))
        return when(is_single_record, array_entries(array("text"))).otherwise(
            map_entries(members)
        )

    as_array = array_entries(parse_json_strict("text", "array<string>", allow_nan=True))
    as_object = transform(
        array(parse_json_strict("text", "map<string, string>", allow_nan=True)),
        object_entries,
    )[0]
    return when(col("text").startswith("["), as_array).when(
        col("text").startswith("{"), as_object
    )


def _with_fields(entry: Column, column_names: list[str]) -> Column:
    """Add a ``fields`` map to the entry, which is null unless its value is an object with an expected column."""
    parsed = array(
        when(entry.value.startswith("{"), from_json(entry.value, "map<string, string>"))
    )
    matching = F.filter(
        parsed, lambda fields: arrays_overlap(map_keys(fields), lit(column_names))
    )
    return entry.withField("fields", get(matching, 0))


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Set a column through a generator, so the optimizer does not inline and re-evaluate it at every reference."""
    return df.withColumn(name, explode_outer(array(value)))
