"""Load and audit raw API responses from the AFAD and USGS earthquake feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, nullif, sha2

from tremorgrid.execution import run_concurrently, materialize, new_scratch_path
from tremorgrid.operators.joins import salted_join
from tremorgrid.sources import feeds
from tremorgrid.sources.sinks import write_table
from tremorgrid.sources.tables import load


def write_feed(entries: DataFrame, output_dir: str) -> DataFrame:
    """Write a parsed feed to the ``records`` and ``unreadable`` tables, and return the stored records."""
    entries = materialize(entries)
    records_df = feeds.records(entries).select(
        "response_id", "record_no", *feeds.RECORD_COLUMNS
    )
    stored_df, _ = run_concurrently(
        entries.sparkSession,
        lambda: write_table(records_df, f"{output_dir}/records"),
        lambda: write_table(feeds.unreadable(entries), f"{output_dir}/unreadable"),
    )
    return stored_df


def audit_responses(afad_responses: DataFrame, usgs_responses: DataFrame) -> DataFrame:
    """Return each response's status, total and incomplete record counts, and the earlier response it duplicates."""
    # Detect retries by hash to avoid shuffling response bodies.
    hashed_dfs = [
        df.withColumn("digest", sha2("body", 256))
        for df in (afad_responses, usgs_responses)
    ]
    stats_df = materialize(
        feeds.parse_feeds(*hashed_dfs)
        .groupBy("feed", "response_id", "status", "digest")
        .agg(
            expr("count(record_no) AS records"),
            expr("count(record_no) - count(buyukluk, enlem, boylam) AS incomplete"),
            expr("min(tarih) AS first_tarih"),
            expr("max(tarih) AS last_tarih"),
        )
    )
    originals_df = (
        stats_df.where("status = 'ok'")
        .groupBy("feed", "digest")
        .agg(expr("min(response_id) AS original"))
    )
    joined_df = salted_join(stats_df, originals_df, ["feed", "digest"], "left")
    return joined_df.withColumn("repeat_of", nullif("original", "response_id")).drop(
        "digest", "original"
    )


def inventory_fields(afad_responses: DataFrame) -> DataFrame:
    """Return one row per raw AFAD field name, with usage statistics and its target column, if any."""
    fields_df = feeds.extract_afad_entries(afad_responses).selectExpr(
        "*", "explode(array_distinct(map_keys(item))) AS raw_name"
    )
    response_stats_df = fields_df.groupBy("raw_name", "response_id", "fetched_at").agg(
        expr("count(*) AS records"),
        expr("count_if(item[raw_name] IS NULL) AS null_values"),
    )
    field_stats_df = response_stats_df.groupBy("raw_name").agg(
        expr("count(*) AS responses"),
        expr("sum(records) AS records"),
        expr("sum(null_values) AS null_values"),
        expr("min(fetched_at) AS first_fetched"),
        expr("max(fetched_at) AS last_fetched"),
    )
    return field_stats_df.selectExpr(
        "raw_name",
        f"{feeds.clean_field_name_sql('raw_name')} AS clean_name",
        f"{feeds.target_column_sql('clean_name')} AS target",
        *field_stats_df.columns[1:],
    )


def afad_feed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store AFAD responses as typed records, handling field names that have changed over time."""
    entries = feeds.parse_afad(load(spark, data_dir, "afad_responses"))
    return write_feed(entries, output_dir or new_scratch_path(spark, "afad"))


def usgs_feed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store USGS GeoJSON responses as typed records, one per feature."""
    entries = feeds.parse_usgs(load(spark, data_dir, "usgs_responses"))
    return write_feed(entries, output_dir or new_scratch_path(spark, "usgs"))


def feed_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed, empty and duplicate responses, and the completeness of the rest."""
    return audit_responses(
        load(spark, data_dir, "afad_responses"), load(spark, data_dir, "usgs_responses")
    )


def feed_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List AFAD field names to detect schema drift, so that a renamed field is not silently dropped."""
    return inventory_fields(load(spark, data_dir, "afad_responses"))
