"""Pagination and chronological ordering of the catalogue."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr

from tremorgrid import study
from tremorgrid.execution import run_concurrently
from tremorgrid.functions.times import utc_day, whole_seconds_between
from tremorgrid.operators.joins import union_all
from tremorgrid.operators.ranking import number_rows, top_rows
from tremorgrid.sources.tables import load

# Use distributed ranking when the date range needed for a page contains more reports than this.
MAX_ROWS_FOR_ONE_TASK = 1_000_000


@dataclass(frozen=True)
class PageRequest:
    """A request for one source's reports from the region, newest first."""

    source: str
    limit: int
    offset: int = 0
    start: date = study.FIRST_DAY
    end: date = study.LAST_DAY
    min_magnitude: float = study.COMPLETE_MAGNITUDE
    max_magnitude: float = study.NO_LIMIT

    def matches(self) -> Column:
        """Return the filter predicate for this request."""
        in_range = study.magnitude_between(self.min_magnitude, self.max_magnitude)
        return (
            (col("kaynak") == self.source)
            & study.in_period(self.start, self.end)
            & study.in_region()
            & in_range
        )


# The typical request for each source.
DEFAULT_REQUESTS = (
    PageRequest("AFAD", limit=10_000, offset=1, max_magnitude=10.0),
    PageRequest("USGS", limit=20_000),
)


def page(quakes: DataFrame, request: PageRequest) -> DataFrame:
    """Return the requested page of reports, with a 1-based ``row_no`` assigned before the offset is applied.

    Cumulative daily counts determine the earliest day needed, so older reports are filtered out before ranking.
    """
    end_row = request.offset + request.limit
    filtered = quakes.where(request.matches())
    daily_counts = filtered.groupBy(utc_day("tarih").alias("day")).count()
    cumulative = daily_counts.withColumn(
        "since", F.sum("count").over(Window.orderBy(desc("day")))
    )
    first_day, row_count = (
        cumulative.where(f"since - count < {end_row}")
        .agg(F.min("day"), F.max("since"))
        .first()
    )
    recent = filtered.where(study.in_period(first_day or request.start, request.end))
    newest_first = [desc("tarih"), "record_id"]
    if (row_count or 0) <= MAX_ROWS_FOR_ONE_TASK:
        numbered = top_rows(recent, newest_first, end_row, "row_no")
    else:
        numbered = number_rows(recent, newest_first, "row_no").withColumn(
            "row_no", expr("row_no + 1")
        )
    page_rows = numbered.where(f"row_no > {request.offset} AND row_no <= {end_row}")
    return page_rows.withColumn("row_no", expr("int(row_no)"))


def pages(quakes: DataFrame, requests: Sequence[PageRequest]) -> DataFrame:
    """Run several page requests concurrently and union the results."""
    return union_all(
        run_concurrently(
            quakes.sparkSession,
            *[partial(page, quakes, request) for request in requests],
        )
    )


def with_time_order(quakes: DataFrame) -> DataFrame:
    """Number reports chronologically, nulls last, and add the previous report's ID and the seconds since it."""
    order = [asc_nulls_last("tarih"), "record_id"]
    numbered = number_rows(
        quakes.select("record_id", "tarih"),
        order,
        "row_no",
        previous=["record_id", "tarih"],
    )
    return numbered.select(
        "record_id",
        "tarih",
        "row_no",
        expr("previous.record_id AS previous_id"),
        whole_seconds_between("previous.tarih", "tarih").alias("gap_seconds"),
    )


def catalog_window_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one filtered page of the stored catalogue, newest first, for each source's default request."""
    columns = ("record_id", "tarih", "buyukluk", "enlem", "boylam")
    results = pages(
        load(spark, data_dir, "quakes").select("kaynak", *columns), DEFAULT_REQUESTS
    )
    return results.select("kaynak", "row_no", *columns)


def catalog_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all reports by origin time and compute the seconds elapsed since the previous report."""
    return with_time_order(load(spark, data_dir, "quakes"))
