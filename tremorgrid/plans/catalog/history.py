"""SCD Type 2 history of source events, for point-in-time queries of the catalogue."""

from __future__ import annotations

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tremorgrid.execution import new_scratch_path, stored
from tremorgrid.functions.numbers import nullify_non_finite
from tremorgrid.operators.joins import split_by_bloom_filter, split_hot_keys, union_all
from tremorgrid.operators.ranking import last_per_key, number_rows
from tremorgrid.sources.schemas import EVENT_KEY, NUMERIC_COLUMNS
from tremorgrid.sources.sinks import write_table
from tremorgrid.sources.tables import load
from tremorgrid.sources.versioned import VersionedTable

SECOND_LOAD_FROM = datetime(2023, 7, 1, tzinfo=UTC)
SCHEMA = """kaynak string, event_code string, version_no int, record_id bigint, tarih timestamp, buyukluk double,
    derinlik_km double, enlem double, boylam double, yer string, valid_from timestamp, valid_to timestamp"""

_VERSION_KEY = (*EVENT_KEY, "valid_from")
_TRACKED_COLUMNS = ("tarih", *NUMERIC_COLUMNS, "yer")
_STANDING = "struct(version_no, valid_to)"
_STANDING_TYPE = "struct<version_no: int, valid_to: timestamp>"
# ``held`` is a stored report's version metadata. It is null for incoming reports, so the stored copy takes precedence.
_PRECEDENCE_COLUMNS = ("record_id", "held")


class HistoryTable(NamedTuple):
    """A table of the highest-precedence report per event and ``valid_from``, whether or not it started a version.

    Reports with unchanged values have a null ``version_no``. They are retained so that they still take precedence when
    superseded reports are reloaded, and can start a version if late-arriving data inserts different values before them.
    """

    reports: VersionedTable

    @property
    def path(self) -> str:
        """The table's directory."""
        return self.reports.path

    def read(self) -> DataFrame:
        """Return one row per version of each source event."""
        return self.reports.read().where("version_no IS NOT NULL")


def open_history_table(spark: SparkSession, path: str) -> HistoryTable:
    """Open the history table at ``path``, which need not exist yet."""
    return HistoryTable(VersionedTable(spark, path, SCHEMA, keys=_VERSION_KEY))


def merge_into_history(history: HistoryTable, reports: DataFrame) -> None:
    """Recompute the versions of the events affected by a batch and upsert the changed rows.

    Merges are idempotent and order-independent: the result is the same as loading all reports in a single batch.
    """
    table = history.reports
    batch = nullify_non_finite(reports).selectExpr(
        *EVENT_KEY, "record_id", *_TRACKED_COLUMNS, "received_at AS valid_from"
    )
    affected = batch.dropna(subset=EVENT_KEY).withColumn(
        "held", lit(None).cast(_STANDING_TYPE)
    )
    if table.has(0):
        existing, _ = split_by_bloom_filter(table.read(), batch, EVENT_KEY)
        affected = affected.unionByName(
            existing.selectExpr(*batch.columns, f"{_STANDING} AS held")
        )
    table.add(_with_versions(affected).where(f"held IS DISTINCT FROM {_STANDING}"))


def snapshot_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """Return the version of each event that was current at ``moment``. A naive datetime is treated as UTC."""
    moment = lit(moment if moment.tzinfo else moment.replace(tzinfo=UTC))
    return history.where(
        (col("valid_from") <= moment)
        & (isnull("valid_to") | (col("valid_to") > moment))
    )


def run_catalog_as_known(
    spark: SparkSession, history_path: str, moment: str, output_dir: str
) -> DataFrame:
    """Write a snapshot of the history as of the ISO timestamp ``moment`` to the Parquet table ``catalog_as_known``."""
    catalog = snapshot_as_of(
        open_history_table(spark, history_path).read(), datetime.fromisoformat(moment)
    )
    return write_table(catalog, f"{output_dir}/catalog_as_known")


def catalog_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each event's versions and their validity intervals, using an initial load and an incremental load."""
    table = open_history_table(
        spark, f"{output_dir or new_scratch_path(spark, 'history')}/history"
    )
    quakes = load(spark, data_dir, "quakes")
    is_second_load = col("received_at") >= SECOND_LOAD_FROM
    merge_into_history(table, quakes.where(~is_second_load))
    merge_into_history(table, quakes.where(is_second_load))
    return table.read()


def _with_versions(reports: DataFrame) -> DataFrame:
    """Keep the last report per version key, and set ``version_no`` and ``valid_to`` where tracked values change.

    Reports are shuffled once, by event key. Only hot keys with too many rows for one task use a distributed sort.
    """
    regular_rows, hot_rows = split_hot_keys(reports, EVENT_KEY)
    versions = _versions_by_event(regular_rows)
    return (
        versions
        if hot_rows is None
        else versions.unionByName(_versions_distributed(hot_rows))
    )


def _versions_by_event(reports: DataFrame) -> DataFrame:
    window = Window.partitionBy(*EVENT_KEY).orderBy("valid_from", *_PRECEDENCE_COLUMNS)
    valid_from = struct("valid_from")
    values = struct(*_TRACKED_COLUMNS)
    deduped = reports.withColumn(
        "beaten", lead(valid_from).over(window).eqNullSafe(valid_from)
    ).where("NOT beaten")
    flagged = deduped.withColumn("opens", ~lag(values).over(window).eqNullSafe(values))
    is_new_version = col("opens")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    version_cols = {
        "version_no": when(
            is_new_version, count_if(is_new_version).over(running_window).cast("int")
        ),
        "valid_to": when(
            is_new_version,
            expr("lead(if(opens, valid_from, NULL)) IGNORE NULLS").over(window),
        ),
    }
    return flagged.withColumns(version_cols).drop("beaten", "opens")


def _versions_distributed(reports: DataFrame) -> DataFrame:
    compare_cols = [*EVENT_KEY, *_TRACKED_COLUMNS]
    deduped = number_rows(
        last_per_key(reports, _VERSION_KEY, _PRECEDENCE_COLUMNS),
        _VERSION_KEY,
        "place",
        previous=compare_cols,
    )
    deduped = deduped.withColumn(
        "repeats", col("previous").eqNullSafe(struct(*compare_cols))
    )
    deduped = stored(deduped.drop("previous", "place"))
    versions = stored(
        number_rows(
            deduped.where("NOT repeats"), _VERSION_KEY, "earlier", within=EVENT_KEY
        )
    )
    next_versions = versions.selectExpr(
        *EVENT_KEY, "earlier - 1 AS earlier", "valid_from AS valid_to"
    )
    with_valid_to = versions.join(next_versions, [*EVENT_KEY, "earlier"], "left")
    numbered = with_valid_to.withColumn("version_no", expr("int(earlier + 1)")).drop(
        "earlier"
    )
    return union_all([numbered, deduped.where("repeats")]).drop("repeats")
