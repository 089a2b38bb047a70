"""Check that USGS confirms AFAD's stronger reports within the confirmation window.

A stream-stream join would emit every matching pair and withhold its last results until more data arrives. Instead,
the last two hours of reports are buffered in a state table, together with their provisional results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tremorgrid import study
from tremorgrid.execution import run_concurrently, materialize, new_scratch_path
from tremorgrid.functions.sphere import reach_past_center_sql, enclosing_circle
from tremorgrid.functions.times import HOUR_MICROS, time_bucket_sql
from tremorgrid.operators.joins import salted_join, union_all
from tremorgrid.operators.range_totals import RangeAggregator
from tremorgrid.plans.catalog import matching
from tremorgrid.sources.versioned import VersionedTable
from tremorgrid.streaming.runner import (
    load_stream,
    await_queries,
    start_receipt_ordered_sink,
)

CONFIRMATION_WINDOW_MICROS = HOUR_MICROS

CONFIRMATION_SCHEMA = (
    "record_id bigint, confirmations bigint, usgs_id bigint, confirmed_at timestamp"
)
PENDING_SCHEMA = f"{CONFIRMATION_SCHEMA}, national boolean, tarih timestamp, enlem double, boylam double, received bigint"

_MATCH_COLUMNS = ("tarih", "enlem", "boylam", "received")
_RECEIPT_SLOT_MICROS = 8 * CONFIRMATION_WINDOW_MICROS


def get_confirmation_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of finalized confirmation results."""
    return VersionedTable(spark, f"{output_dir}/verdicts", CONFIRMATION_SCHEMA)


def get_pending_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the state table of AFAD reports with an open window and USGS reports that can still confirm one."""
    return VersionedTable(spark, f"{output_dir}/waiting", PENDING_SCHEMA)


def read_all_confirmations(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the finalized results together with the provisional results of pending reports."""
    pending_table = get_pending_table(spark, output_dir)
    next_version = pending_table.next_version()
    final_df = get_confirmation_table(spark, output_dir).read(before=next_version)
    return final_df.unionByName(
        pending_table.read(before=next_version)
        .where("national")
        .select(*final_df.columns)
    )


def start_confirmation(
    reports: DataFrame, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Write each AFAD report's result once its one-hour window closes. Batches must arrive in receipt order."""
    confirmation_table = get_confirmation_table(reports.sparkSession, output_dir)
    pending_table = get_pending_table(reports.sparkSession, output_dir)

    def write_batch(batch_df: DataFrame, version: int) -> None:
        new_df = batch_df.withColumn("received", unix_micros("received_at")).drop(
            "received_at"
        )
        combined_df = new_df.unionByName(pending_table.read().select(*new_df.columns))
        max_received = combined_df.selectExpr("coalesce(max(received), 0)").first()[0]
        afad_df = materialize(_with_confirmations(combined_df))
        window_closed = f"received < {max_received - CONFIRMATION_WINDOW_MICROS}"
        if not confirmation_table.has(version):
            confirmation_table.add(afad_df.where(window_closed), version)
        retained_usgs_df = combined_df.where(
            f"NOT national AND received >= {max_received - 2 * CONFIRMATION_WINDOW_MICROS}"
        )
        pending_table.replace(
            union_all([afad_df.where(f"NOT {window_closed}"), retained_usgs_df]),
            version,
        )

    is_strong_afad = expr("kaynak = 'AFAD'") & study.magnitude_between(
        study.MODERATE_MAGNITUDE, study.MAX_MAGNITUDE
    )
    eligible_df = reports.where(
        isnotnull("tarih")
        & study.in_region()
        & (is_strong_afad | expr("kaynak = 'USGS'"))
    ).selectExpr(
        "record_id",
        "kaynak = 'AFAD' AS national",
        "tarih",
        "enlem",
        "boylam",
        "received_at",
    )
    return [
        start_receipt_ordered_sink(
            eligible_df, "append", pending_table, interval, write_batch
        )
    ]


def stream_source_confirmation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the reports and return each magnitude 5+ AFAD report's USGS confirmations received within an hour."""
    output_dir = output_dir or new_scratch_path(spark, "confirmation")
    await_queries(
        start_confirmation(
            load_stream(spark, data_dir, "quakes", files_per_batch=None), output_dir
        )
    )
    return read_all_confirmations(spark, output_dir)


def _with_confirmations(reports: DataFrame) -> DataFrame:
    """Return the AFAD reports with their USGS confirmations. Identical readings are deduplicated for matching."""
    afad_df = reports.where("national")
    usgs_df = (
        reports.where("NOT national")
        .groupBy(*_MATCH_COLUMNS)
        .agg(
            expr("count(*) AS copies"),
            expr("(received, min(record_id) AS usgs_id) AS earliest"),
        )
    )
    candidates_df = matching.with_bucket(usgs_df).withColumn(
        "receipt_slot", expr(_receipt_slot_sql("received"))
    )
    first_slot, last_slot = (
        _receipt_slot_sql(f"received {sign} {CONFIRMATION_WINDOW_MICROS}")
        for sign in "-+"
    )
    probe_columns = [f"own_{name}" for name in _MATCH_COLUMNS]
    probe_df = matching.explode_nearby_buckets(
        afad_df.select(*_MATCH_COLUMNS).distinct()
    ).selectExpr("*", f"explode(sequence({first_slot}, {last_slot})) AS receipt_slot")
    ranges_df, items_df = run_concurrently(
        reports.sparkSession,
        lambda: materialize(
            probe_df.withColumnsRenamed(dict(zip(_MATCH_COLUMNS, probe_columns)))
        ),
        lambda: materialize(candidates_df),
    )
    confirmed_df = (
        _build_confirmation_range()
        .of(ranges_df, probe_columns, items_df)
        .withColumnsRenamed(dict(zip(probe_columns, _MATCH_COLUMNS)))
    )
    return salted_join(afad_df, confirmed_df, _MATCH_COLUMNS, "left").selectExpr(
        *afad_df.columns,
        "coalesce(copies, 0) AS confirmations",
        "earliest.usgs_id",
        "timestamp_micros(earliest.received) AS confirmed_at",
    )


def _build_confirmation_range() -> RangeAggregator:
    """Build the aggregator for USGS reports close to an AFAD report in origin time, location and receipt time."""

    def bounds_predicate(lower_prefix: str, upper_prefix: str, radius: str) -> Column:
        return expr(
            f"""{lower_prefix}_time >= own_time - {matching.SAME_QUAKE_MICROS}
            AND {upper_prefix}_time <= own_time + {matching.SAME_QUAKE_MICROS}
            AND {lower_prefix}_received >= own_received - {CONFIRMATION_WINDOW_MICROS} AND {upper_prefix}_received <= own_received + {CONFIRMATION_WINDOW_MICROS}
            AND {reach_past_center_sql("own_at", matching.SAME_QUAKE_KM)} >= {radius}"""
        )

    bound_exprs = [f"{agg}(other_time) AS {agg}_time" for agg in ("min", "max")]
    bound_exprs += [f"{agg}(received) AS {agg}_received" for agg in ("min", "max")]
    return RangeAggregator(
        bucket=[*matching.BUCKET_KEYS, "receipt_slot"],
        axes={**matching.BUCKET_AXES, "received": _RECEIPT_SLOT_MICROS},
        totals={"copies": "sum", "earliest": "min"},
        holds=matching.within_time_tolerance()
        & matching.within_distance_tolerance()
        & expr(f"abs(received - own_received) <= {CONFIRMATION_WINDOW_MICROS}"),
        outline=[*map(expr, bound_exprs), *enclosing_circle()],
        touches=bounds_predicate("max", "min", "-radius"),
        encloses=bounds_predicate("min", "max", "radius"),
    )


def _receipt_slot_sql(micros: str) -> str:
    return time_bucket_sql(micros, _RECEIPT_SLOT_MICROS)
