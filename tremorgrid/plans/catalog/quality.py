"""Catalogue data quality metrics, validation and quarantine of invalid reports."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, concat, expr, isnull, when

from tremorgrid import study
from tremorgrid.execution import run_concurrently, new_scratch_path
from tremorgrid.functions.numbers import nullify_non_finite
from tremorgrid.reporting import log, log_metrics
from tremorgrid.sources.schemas import REPORT_COLUMNS
from tremorgrid.sources.sinks import write_table
from tremorgrid.sources.tables import load

TOO_DEEP = f"derinlik_km > {study.MAX_DEPTH_KM}"
TOO_LARGE = f"buyukluk > {study.MAX_MAGNITUDE}"


def outlier_counts() -> list[Column]:
    """Return aggregates for depth and magnitude outlier counts and a ``warning`` flag. Expects finite values."""
    return [
        expr(f"count_if({TOO_DEEP}) AS deep_outliers"),
        expr(f"count_if({TOO_LARGE}) AS magnitude_outliers"),
        expr(f"count_if({TOO_DEEP}) + count_if({TOO_LARGE}) > 0 AS warning"),
    ]


def compute_quality_metrics(quakes: DataFrame) -> DataFrame:
    """Return one row with the row count, null counts, value ranges and outlier counts, computed in a single pass."""
    return nullify_non_finite(quakes).agg(
        expr("count(*) AS row_count"),
        *[expr(f"count_if({name} IS NULL) AS null_{name}") for name in REPORT_COLUMNS],
        *[
            expr(f"{agg}({c}) AS {agg}_{c}")
            for c in ("buyukluk", "derinlik_km", "tarih")
            for agg in ("min", "max")
        ],
        *outlier_counts(),
    )


def report_quality(quakes: DataFrame) -> None:
    """Log the quality metrics, with a warning for each type of outlier found."""
    metrics = log_metrics("Catalogue quality", compute_quality_metrics(quakes))
    for count, rule in (
        (metrics.deep_outliers, TOO_DEEP),
        (metrics.magnitude_outliers, TOO_LARGE),
    ):
        if count:
            log.warning("%d reports have %s and should be checked.", count, rule)


def with_validation_results(quakes: DataFrame) -> DataFrame:
    """Add ``findings``, a report's rule violations, and ``accepted``, which is false only if a 'reject' rule fails."""
    rules = [
        ("no_time", "reject", isnull("tarih")),
        ("no_magnitude", "reject", isnull("buyukluk")),
        ("no_location", "reject", expr("enlem IS NULL OR boylam IS NULL")),
        ("outside_years", "reject", ~study.in_period()),
        (
            "outside_box",
            "reject",
            expr("enlem IS NOT NULL AND boylam IS NOT NULL") & ~study.in_region(),
        ),
        ("too_small", "reject", expr(f"buyukluk < {study.COMPLETE_MAGNITUDE}")),
        ("too_deep", "warn", expr(TOO_DEEP)),
        ("too_large", "warn", expr(TOO_LARGE)),
    ]
    findings = [
        when(
            violated, expr(f"array(('{name}' AS rule_name, '{severity}' AS severity))")
        ).otherwise(array())
        for name, severity, violated in rules
    ]
    # A rule evaluates to null only when a value is missing, in which case another rule rejects the report.
    rejected = reduce(
        or_, [violated for _, severity, violated in rules if severity == "reject"]
    )
    return nullify_non_finite(quakes).withColumns(
        {"findings": concat(*findings), "accepted": ~rejected}
    )


def validate(quakes: DataFrame, output_dir: str) -> DataFrame:
    """Write each report to either ``accepted`` or ``quarantine``, and return one row per report and violated rule."""
    validated = with_validation_results(quakes)
    accepted, quarantined = run_concurrently(
        quakes.sparkSession,
        lambda: write_table(validated.where("accepted"), f"{output_dir}/accepted"),
        lambda: write_table(
            validated.where("NOT accepted"), f"{output_dir}/quarantine"
        ),
    )
    return accepted.unionByName(quarantined).selectExpr(
        "record_id", "inline(findings)", "accepted"
    )


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the catalogue's data quality in one row: row count, null counts, value ranges and outliers."""
    return compute_quality_metrics(load(spark, data_dir, "quakes"))


def catalog_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the catalogue into accepted and quarantined reports, and return all rule violations."""
    return validate(
        load(spark, data_dir, "quakes"),
        output_dir or new_scratch_path(spark, "validation"),
    )
