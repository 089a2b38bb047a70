"""Catalogue quality metrics: magnitude of completeness and revisions to initial magnitudes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, min_by, when

from tremorgrid import study
from tremorgrid.functions.times import floor_to_decade, utc_year
from tremorgrid.plans.catalog.maintenance import get_latest_reports
from tremorgrid.sources.schemas import EVENT_KEY
from tremorgrid.sources.tables import load

# Minimum sample size for a meaningful fit of the magnitude distribution.
MIN_EVENTS = 50
# A fit is accepted if it passes the Kolmogorov-Smirnov test at 5% or, at any sample size, if its misfit is negligible.
KOLMOGOROV_LIMIT, HARMLESS_MISFIT = 1.36, 0.02

_GROUP_KEYS = ("kaynak", "decade")
_LOWEST_TENTHS = round(10 * study.COMPLETE_MAGNITUDE)
_HIGHEST_TENTHS = round(10 * study.MAX_MAGNITUDE)


def estimate_completeness_magnitude(quakes: DataFrame) -> DataFrame:
    """Find the lowest magnitude cutoff (4.0 or above) that fits the Gutenberg-Richter law, per source and decade.

    Each event counts once, with its latest magnitude. Where a network misses small earthquakes, the counts deviate
    from the fitted distribution. ``b_value`` and ``misfit`` are computed over all ``events`` of 4.0 and above.
    ``complete_from`` is null if no cutoff passes, and ``covers_study`` is null if the sample is too small.
    """
    fit_ok = f"events >= {MIN_EVENTS} AND misfit <= greatest({KOLMOGOROV_LIMIT}D / sqrt(events), {HARMLESS_MISFIT}D)"
    overall_stats = [
        min_by(name, "cut").alias(name) for name in ("events", "b_value", "misfit")
    ]
    grouped_fits = _fit_by_cutoff(quakes).groupBy(*_GROUP_KEYS)
    completeness = grouped_fits.agg(
        *overall_stats, expr(f"min(cut) FILTER (WHERE {fit_ok}) / 10 AS complete_from")
    )
    covers_study = col("complete_from").eqNullSafe(study.COMPLETE_MAGNITUDE)
    return completeness.withColumn(
        "covers_study", when(col("events") >= MIN_EVENTS, covers_study)
    )


def summarise_revisions(quakes: DataFrame) -> DataFrame:
    """Summarise magnitude revisions per source and year of first receipt, ignoring out-of-range magnitudes.

    An event is revised if any of its magnitudes differ, even if the final one equals the initial one. It raised an
    alert if any of its reports did. The alert is false if the final magnitude is below 6, and otherwise late if the
    initial magnitude is below 6.
    """
    valid_reports = quakes.where(study.magnitude_between(0, study.MAX_MAGNITUDE))
    events = valid_reports.groupBy(*EVENT_KEY).agg(
        utc_year("min(received_at)").alias("yil"),
        expr("min((received_at, record_id, buyukluk)).buyukluk AS initial"),
        expr("max((received_at, record_id, buyukluk)).buyukluk AS final"),
        expr("min(buyukluk) AS lowest"),
        expr("max(buyukluk) AS highest"),
        bool_or(study.is_alertable()).alias("alerted"),
    )
    threshold = study.MAJOR_MAGNITUDE
    return events.groupBy("kaynak", "yil").agg(
        expr("count(*) AS events"),
        expr("count_if(lowest < highest) AS revised"),
        expr("avg(final - initial) FILTER (WHERE lowest < highest) AS mean_change"),
        expr("max(greatest(highest - initial, initial - lowest)) AS largest_change"),
        expr(f"count_if(alerted AND final < {threshold}) AS false_alarms"),
        expr(
            f"count_if(alerted AND final >= {threshold} AND initial < {threshold}) AS late_alarms"
        ),
    )


def magnitude_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per source and decade whether the catalogue is complete from magnitude 4, as the rate estimates assume."""
    return estimate_completeness_magnitude(load(spark, data_dir, "quakes"))


def magnitude_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and size of magnitude revisions, and the resulting false and late alerts."""
    return summarise_revisions(load(spark, data_dir, "quakes"))


def _fit_by_cutoff(quakes: DataFrame) -> DataFrame:
    """Fit the Gutenberg-Richter law at each cutoff ``cut`` (in tenths). ``misfit`` is the largest error in the CDF."""
    events = study.filter_study_reports(
        get_latest_reports(quakes, "tarih", "buyukluk", "enlem", "boylam")
    )
    with_decade = events.withColumn("yil", utc_year("tarih")).withColumn(
        "decade", floor_to_decade("yil")
    )
    counts = with_decade.groupBy(
        *_GROUP_KEYS, expr("int(rint(buyukluk * 10)) AS tenths")
    ).count()
    bins = (
        counts.groupBy(*_GROUP_KEYS)
        .agg(
            expr("map_from_entries(collect_list((tenths, count))) AS counts"),
            expr("max(tenths) AS top"),
        )
        .selectExpr("*", f"explode(sequence({_LOWEST_TENTHS}, top)) AS cut")
        .selectExpr("*", f"explode(sequence(0, {_HIGHEST_TENTHS} - cut)) AS excess")
        .selectExpr(
            *_GROUP_KEYS, "cut", "excess", "coalesce(counts[cut + excess], 0) AS count"
        )
    )
    window = Window.partitionBy(*_GROUP_KEYS, "cut")
    # With bins of 0.1 the distribution is geometric. This is the maximum likelihood ratio of consecutive bin counts.
    ratio = F.sum(expr("count * excess")).over(window) / F.sum(
        expr("count * (excess + 1)")
    ).over(window)
    totals = {
        "events": F.sum("count").over(window),
        "so_far": F.sum("count").over(window.orderBy("excess")),
    }
    return (
        bins.withColumns({**totals, "ratio": ratio})
        .groupBy(*_GROUP_KEYS, "cut", "events")
        .agg(
            expr("-10 * log10(max(ratio)) AS b_value"),
            expr("max(abs(so_far / events - 1 + pow(ratio, excess + 1))) AS misfit"),
        )
    )
