"""Parse raw API responses from the national (AFAD) and global (USGS) earthquake feeds.

Both parsers return *entries*: one row per record, or one row with a null ``record_no`` for a response with no records.
Each entry includes its response's ``status``, and its ``body`` if parsing failed. A single pass over the JSON therefore
serves the load, the quarantine and the audit, and a malformed response or value never affects other records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    posexplode_outer,
    struct,
)

from tremorgrid.execution import spread
from tremorgrid.functions.numbers import (
    JSON_NUMBER_PATTERN,
    finite_or_null_sql,
    parse_number,
)
from tremorgrid.functions.text import parse_json_strict, trim_whitespace_sql
from tremorgrid.functions.times import from_epoch_millis, parse_utc
from tremorgrid.sources.schemas import NUMERIC_COLUMNS, REPORT_COLUMNS

RECORD_COLUMNS = ("event_code", *REPORT_COLUMNS)

# Maps each target column to its known AFAD field names, after normalization.
AFAD_FIELD_NAMES = {
    "event_code": ("eventid",),
    "tarih": ("tarih", "tarih_ts", "date", "zaman"),
    "buyukluk": ("büyüklük", "buyukluk", "mag", "magnitude"),
    "derinlik_km": ("derinlik", "derinlik_km", "depth"),
    "enlem": ("enlem", "lat", "latitude"),
    "boylam": ("boylam", "lon", "longitude"),
    "yer": ("yer", "location", "place"),
    "kaynak": ("kaynak",),
}

# Read numeric fields as variants, which accept any value and preserve its JSON type. Do not use variants for string
# fields: Spark decodes variant strings with the JVM's default charset.
_USGS_FEATURE_SCHEMA = """id string,
    properties struct<time: variant, mag: variant, place: string>,
    geometry struct<coordinates: array<variant>>"""
_USGS_COORDINATE_COLUMNS = ("boylam", "enlem", "derinlik_km")


def clean_field_name_sql(name: str) -> str:
    """Return SQL to lowercase and trim a field name and strip its units: ' Magnitude (Mw) ' becomes 'magnitude'."""
    return trim_whitespace_sql(
        rf"lower(if(contains({name}, '('), regexp_replace({name}, r'(?s)\(.*\)', ''), {name}))"
    )


def target_column_sql(clean_name: str) -> str:
    """Return SQL to map a normalized AFAD field name to its target column, or null if it is unmapped."""
    pairs = ", ".join(
        f"'{name}', '{column}'"
        for column, names in AFAD_FIELD_NAMES.items()
        for name in names
    )
    return f"try_element_at(map({pairs}), {clean_name})"


def extract_afad_entries(responses: DataFrame) -> DataFrame:
    """Extract untyped AFAD entries, where ``item`` maps raw field names to string values."""
    parsed_df = spread(responses).withColumn(
        "parsed", parse_json_strict("body", "array<map<string, string>>")
    )
    return _explode_entries(
        parsed_df,
        "afad",
        readable="NOT exists(parsed, item -> item IS NULL)",
        items="parsed",
    )


def parse_afad(responses: DataFrame) -> DataFrame:
    """Parse AFAD responses (JSON arrays of flat objects whose field names drift) into typed entries.

    If several fields of an object map to the same column, the first is used.
    """
    entries = extract_afad_entries(responses)
    targets_sql = f"transform(map_keys(item), name -> {target_column_sql(clean_field_name_sql('name'))})"
    mapped_df = entries.withColumn("targets", F.expr(targets_sql)).selectExpr(
        "*",
        *[
            f"get(map_values(item), int(array_position(targets, '{c}')) - 1) AS {c}"
            for c in RECORD_COLUMNS
        ],
    )
    return _with_record(
        mapped_df,
        entries.columns,
        event_code=col("event_code"),
        tarih=parse_utc("tarih", allow_fraction=True),
        **{name: parse_number(name, JSON_NUMBER_PATTERN) for name in NUMERIC_COLUMNS},
        yer=col("yer"),
        kaynak=F.expr("coalesce(kaynak, 'AFAD')"),
    )


def parse_usgs(responses: DataFrame) -> DataFrame:
    """Parse USGS responses (GeoJSON feature collections) into typed entries. Strings in numeric fields become null."""
    parsed_df = spread(responses).withColumn(
        "parsed", parse_json_strict("body", "struct<features: array<string>>")
    )
    features = _explode_entries(
        parsed_df,
        "usgs",
        readable="parsed IS NOT NULL",
        items="coalesce(parsed.features, array())",
    )
    coordinate_exprs = {
        name: f"get(feature.geometry.coordinates, {i})"
        for i, name in enumerate(_USGS_COORDINATE_COLUMNS)
    }
    numeric_exprs = {
        "millis": "feature.properties.time",
        "buyukluk": "feature.properties.mag",
        **coordinate_exprs,
    }
    values_df = features.withColumn(
        "feature", from_json("item", _USGS_FEATURE_SCHEMA)
    ).selectExpr(
        "*",
        *[
            f"try_cast(to_json({expr}) AS double) AS {name}"
            for name, expr in numeric_exprs.items()
        ],
    )
    return _with_record(
        values_df,
        features.columns,
        event_code=col("feature.id"),
        tarih=from_epoch_millis("millis"),
        **{name: F.expr(finite_or_null_sql(name)) for name in NUMERIC_COLUMNS},
        yer=F.expr("coalesce(feature.properties.place, '')"),
        kaynak=lit("USGS"),
    )


def parse_feeds(afad_responses: DataFrame, usgs_responses: DataFrame) -> DataFrame:
    """Parse and union both feeds. The ``feed`` column identifies each entry's source."""
    return parse_afad(afad_responses).unionByName(parse_usgs(usgs_responses))


def records(entries: DataFrame) -> DataFrame:
    """Return the entries that contain an earthquake record."""
    return entries.where("record_no IS NOT NULL").drop("status", "body")


def unreadable(entries: DataFrame) -> DataFrame:
    """Return missing or malformed responses, with their raw body for inspection."""
    failed_df = entries.where("status IN ('missing', 'malformed')")
    return failed_df.selectExpr(
        "feed", "response_id", "fetched_at", "status AS reason", "body"
    )


def _explode_entries(
    parsed_df: DataFrame, feed: str, readable: str, items: str
) -> DataFrame:
    status_sql = f"""CASE
        WHEN size(items) > 0 THEN 'ok'
        WHEN items IS NOT NULL THEN 'empty'
        WHEN {trim_whitespace_sql("body")} <> '' THEN 'malformed'
        ELSE 'missing'
    END"""
    validated_df = parsed_df.withColumn(
        "items", F.expr(f"if({readable}, {items}, NULL)")
    ).withColumns(
        {
            "feed": lit(feed),
            "status": F.expr(status_sql),
            "body": F.expr("if(items IS NULL, body, NULL)"),
        }
    )
    return validated_df.select(
        "*", posexplode_outer("items").alias("record_no", "item")
    ).drop("parsed", "items")


def _with_record(
    df: DataFrame, entry_columns: list[str], **record_exprs: Column
) -> DataFrame:
    # A generator blocks predicate pushdown into these expressions, which would parse each value again.
    typed_cols = inline(
        array(struct(*[record_exprs[name].alias(name) for name in RECORD_COLUMNS]))
    )
    return df.select(*[name for name in entry_columns if name != "item"], typed_cols)
