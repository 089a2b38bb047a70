"""Read RFC 4180 CSV: quotes are escaped by doubling, and quoted fields may contain line breaks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    posexplode_outer,
    regexp_extract_all,
    struct,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from tremorgrid.functions.numbers import parse_number, parse_whole_number
from tremorgrid.functions.times import parse_utc, parse_zoned
from tremorgrid.operators.joins import Lookup
from tremorgrid.sources.csv_splits import (
    QUOTED_FIELD_PATTERN,
    ends_inside_quotes,
    read_numbered_records,
)

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
MAX_UNSPLIT_BYTES = 256 << 20

_FIELD_PATTERN = rf"(?:{QUOTED_FIELD_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = (
    rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)
_PARSERS = {
    DoubleType(): parse_number,
    LongType(): parse_whole_number,
    TimestampType(): parse_zoned,
}
_STRICT_PARSERS = {DoubleType(): parse_number, TimestampType(): parse_utc}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns present in the CSV header, matching by name rather than position.

    Values are parsed by :func:`with_typed_columns`. Files with mismatched headers may be rejected, but are never
    misread; :func:`read_csv_records` and :func:`parse_csv_bodies` always accept them.
    """
    return with_typed_columns(read_csv_text(spark, path, schema), schema).drop(
        "unreadable"
    )


def read_csv_text(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Like :func:`read_csv`, but keep values as strings. Files over ``MAX_UNSPLIT_BYTES`` are split across tasks."""
    names = StructType.fromDDL(schema).names
    lines = spark.read.text(path)
    all_files_small = lines.where(
        col("_metadata.file_size") > MAX_UNSPLIT_BYTES
    ).isEmpty()
    if all_files_small or lines.where(ends_inside_quotes(col("value"))).isEmpty():
        raw_df = spark.read.options(
            **CSV_OPTIONS, multiLine=all_files_small, enforceSchema=False
        ).csv(path)
    else:
        raw_df = read_csv_records(spark, path, names)
    return raw_df.select(*[name for name in names if name in raw_df.columns])


def read_csv_records(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read CSV files of any size into ``file``, a 1-based ``record_no``, the string fields and ``ragged``.

    Each file is parsed using its own header and in parallel, even with multiline fields. Columns in ``names`` that
    appear in no header are omitted. Missing and extra fields are handled as in :func:`split_csv_bodies`.
    """
    header_records, records = read_numbered_records(spark, path)
    index_exprs = [
        f"int(array_position(header, '{name}')) - 1 AS {name}" for name in names
    ]
    headers_df = header_records.withColumn("header", _split_record("record"))
    header_lookup = Lookup.of(
        headers_df.selectExpr("file", "size(header) AS width", *index_exprs)
    )
    is_present = header_lookup.rows.selectExpr(
        *[f"bool_or({name} >= 0) AS {name}" for name in names]
    ).first()
    fields_df = header_lookup.join(records, ["file"]).withColumn(
        "fields", explode_outer(array(_split_record("record")))
    )
    field_exprs = [
        f"nullif(get(fields, {name}), '') AS {name}"
        for name in names
        if is_present[name]
    ]
    return fields_df.selectExpr(
        "file", "record_no", *field_exprs, "size(fields) <> width AS ragged"
    )


def is_missing(text: str) -> Column:
    """Return whether a field is null, blank or 'nan' (case-insensitive)."""
    return expr(f"coalesce(lower(trim({text})), '') IN ('', 'nan')")


def with_typed_columns(
    text: DataFrame, schema: str, missing: Callable[[str], Column] = is_missing
) -> DataFrame:
    """Parse string columns into the numeric and timestamp types in ``schema``, collecting errors in ``unreadable``.

    Surrounding spaces are ignored. Integers may have a zero fraction, and timestamps fractional seconds and a time
    zone. Unparseable values become null and, unless ``missing``, are listed with their ``column_name`` and ``value``.
    """
    typed_cols = {}
    parse_errors = [lit(None).cast("struct<column_name: string, value: string>")]
    for field in StructType.fromDDL(schema):
        if field.name in text.columns and field.dataType in _PARSERS:
            value = typed_cols[field.name] = _PARSERS[field.dataType](
                f"trim({field.name})"
            )
            parse_error = struct(
                lit(field.name).alias("column_name"), col(field.name).alias("value")
            )
            parse_errors.append(
                when(value.isNull() & ~missing(field.name), parse_error)
            )
    return text.withColumns(
        {**typed_cols, "unreadable": array_compact(array(*parse_errors))}
    )


def parse_csv_bodies(csv_files: DataFrame, schema: str) -> DataFrame:
    """Apply :func:`split_csv_bodies` and cast to ``schema``. Only plain numbers and whole-second UTC timestamps parse."""
    fields = StructType.fromDDL(schema)
    return (
        split_csv_bodies(csv_files, fields.names)
        .drop("ragged")
        .withColumns({f.name: _parse_strict(f) for f in fields})
    )


def split_csv_bodies(csv_files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Split each CSV file in ``body`` into one row of strings per record, using that file's own header.

    Other input columns are passed through to each row. Empty lines are skipped, missing fields are null and extra
    fields are ignored. ``ragged`` flags records with missing or extra fields.
    """
    passthrough_cols = [name for name in csv_files.columns if name != "body"]
    # Exploding a one-element array stops the optimizer from re-parsing the header for every record.
    with_header_df = csv_files.withColumn(
        "lines", regexp_extract_all("body", lit(_RECORD_PATTERN))
    ).select(
        *passthrough_cols,
        "lines",
        explode(array(_split_record("get(lines, 0)"))).alias("header"),
    )
    records = with_header_df.select(
        *passthrough_cols, "header", posexplode_outer("lines").alias("line_no", "line")
    ).where("line_no > 0")
    return records.withColumn("fields", _split_record("line")).selectExpr(
        *passthrough_cols,
        *[
            f"nullif(get(fields, int(array_position(header, '{name}')) - 1), '') AS {name}"
            for name in names
        ],
        "size(fields) <> size(header) AS ragged",
    )


def _split_record(line: str) -> Column:
    unquoted = f"""if(field RLIKE r'\\A{QUOTED_FIELD_PATTERN}\\z', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return expr(f"""if(contains({line}, '"'),
            transform(regexp_extract_all(concat(',', {line}), r',({_FIELD_PATTERN})'), field -> {unquoted}),
            split({line}, ','))""")


def _parse_strict(field: StructField) -> Column:
    parse = _STRICT_PARSERS.get(field.dataType)
    return parse(field.name) if parse else col(field.name).try_cast(field.dataType)
