"""Earthquake catalogue declustering using the space-time windows of Gardner and Knopoff (1974)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tremorgrid import study
from tremorgrid.execution import materialize, new_scratch_path, get_parallelism
from tremorgrid.functions.sphere import (
    km_to_chord_squared_sql,
    chord_squared_sql,
    circle_bounds_sql,
    enclosing_circle,
    unit_vector,
)
from tremorgrid.functions.times import DAY_MICROS
from tremorgrid.operators.components import find_forest_roots
from tremorgrid.operators.grid import Grid, SpaceTimeGrid
from tremorgrid.operators.joins import Lookup
from tremorgrid.operators.ranking import sorted_slices
from tremorgrid.operators.subdivision import CandidateTree
from tremorgrid.sources.sinks import write_table
from tremorgrid.sources.tables import load

# Distance and time after an earthquake within which weaker events count as its aftershocks.
WINDOW_KM = "pow(10, 0.1238D * buyukluk + 0.983D)"
WINDOW_DAYS = "pow(10, if(buyukluk >= 6.5D, 0.032D * buyukluk + 2.7389D, 0.5409D * buyukluk - 0.547D))"

# Cells of about 33 km and 200 days, small enough to be covered by the window of a moderate earthquake.
_GRID = SpaceTimeGrid(Grid.over(study.REGION, 0.375, 0.3), slot_bits=44)
_SUBDIVISION_FACTOR = 4


def link_to_mainshocks(quakes: DataFrame) -> DataFrame:
    """Return one row per aftershock, with the id and magnitude of its mainshock.

    The mainshock is the strongest of the higher-magnitude reports whose windows contain the aftershock. In dense
    regions a report falls in many windows, so it is compared only with the pruned candidates for its cell.
    """
    reports = study.filter_study_reports(quakes).selectExpr(
        "record_id", "unix_micros(tarih) AS time", "buyukluk", "boylam", "enlem"
    )
    cell_aggs = [
        expr("min(buyukluk) AS weakest"),
        expr("min(time) AS earliest"),
        expr("max(time) AS latest"),
    ]
    candidate_tree = CandidateTree.build(
        reports,
        _explode_windows_to_cells(reports),
        _GRID,
        _SUBDIVISION_FACTOR,
        _prune_dominated_windows,
        cell_aggs + enclosing_circle(),
    )
    join_condition = f"strength > buyukluk AND time >= opens AND time <= closes AND {chord_squared_sql('at', 'centre')} <= reach"
    matches = candidate_tree.meet(
        reports.withColumn("at", unit_vector()), expr(join_condition)
    )
    aftershocks = matches.groupBy(
        "record_id", expr("timestamp_micros(time) AS tarih"), "buyukluk"
    )
    return materialize(
        aftershocks.agg(
            expr("min_by(shock_id, rank) AS mainshock_id"),
            expr("max(strength) AS mainshock_buyukluk"),
        )
    )


def summarise_aftershock_families(links: DataFrame) -> DataFrame:
    """Return one row per independent earthquake with aftershocks, summarising all its descendants.

    Aftershocks are pre-aggregated by mainshock, so only the few with aftershocks of their own need a root lookup.
    """
    mainshock_stats = materialize(
        links.groupBy(expr("mainshock_id AS node")).agg(
            expr("max(mainshock_buyukluk) AS mainshock_buyukluk"),
            expr("count(*) AS size"),
            expr("max(buyukluk) AS largest"),
            expr("max(tarih) AS latest"),
        )
    )
    parents = links.selectExpr("record_id AS node", "mainshock_id AS parent").join(
        mainshock_stats, "node", "left_semi"
    )
    stats_with_roots = mainshock_stats.join(
        find_forest_roots(parents), "node", "left"
    ).fillna({"steps": 0})
    return stats_with_roots.groupBy(expr("coalesce(root, node) AS root_id")).agg(
        expr("max(mainshock_buyukluk) AS buyukluk"),
        expr("sum(size) AS aftershocks"),
        expr("sum(size) FILTER (WHERE steps = 0) AS direct"),
        expr("max(steps) + 1 AS generations"),
        expr("max(largest) AS largest_aftershock"),
        expr("max(latest) AS last_tarih"),
    )


def catalog_declustering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each aftershock its mainshock, and write the independent earthquakes as a catalogue for rate estimates."""
    quakes = load(spark, data_dir, "quakes")
    links = link_to_mainshocks(quakes)
    path = (
        f"{output_dir or new_scratch_path(spark, 'declustering')}/independent_catalog"
    )
    independent = write_table(
        study.filter_study_reports(quakes).join(links, "record_id", "left_anti"), path
    )
    all_reports = independent.unionByName(links, allowMissingColumns=True)
    return all_reports.selectExpr(
        "record_id", "mainshock_id IS NULL AS independent", "mainshock_id"
    )


def aftershock_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace aftershock chains to their root earthquake and summarise each family."""
    return summarise_aftershock_families(
        link_to_mainshocks(load(spark, data_dir, "quakes"))
    )


def _explode_windows_to_cells(reports: DataFrame) -> DataFrame:
    """Return one row per distinct window and cell it may intersect. On overlap, the lowest ``rank`` has priority."""
    # Reports at the minimum magnitude cannot have aftershocks.
    eligible = reports.where(f"buyukluk > {study.COMPLETE_MAGNITUDE}")
    shocks = eligible.groupBy("time", "buyukluk", "boylam", "enlem").agg(
        expr("min(record_id) AS shock_id")
    )
    ranked = sorted_slices(shocks, [desc("buyukluk"), "time", "shock_id"])
    # Repartition to avoid skew: sorting puts the largest windows in the first partition.
    repartitioned = ranked.repartition(
        max(ranked.rdd.getNumPartitions(), get_parallelism(reports.sparkSession)),
        "shock_id",
    )
    windows = repartitioned.withColumn("centre", unit_vector()).selectExpr(
        "*",
        f"{WINDOW_KM} AS km",
        f"{km_to_chord_squared_sql('km')} AS reach",
        f"time + floor({WINDOW_DAYS} * {DAY_MICROS}) AS closes",
    )
    window_cells = _GRID.space.cover(windows, *circle_bounds_sql("km"))
    return window_cells.selectExpr(
        *_GRID.space.keys,
        f"explode(sequence({_GRID.slot_sql('time')}, {_GRID.slot_sql('closes')})) AS slot",
        "_serial AS rank",
        "shock_id",
        "buyukluk AS strength",
        "time AS opens",
        "closes",
        "centre",
        "reach",
    )


def _prune_dominated_windows(windows: DataFrame, cells: int) -> DataFrame:
    """For each cell, keep the non-dominated windows that may contain a weaker report in that cell.

    Of the windows that cover the cell spatially, two can dominate lower-priority ones: the top-ranked window that
    spans the time range of all the cell's reports, and the top-ranked window overall, within its own time interval.
    """
    candidates = windows.where(
        "strength > weakest AND opens <= latest AND closes >= earliest"
    ).withColumn(
        "beyond_middle",
        expr(f"sqrt(reach) - sqrt({chord_squared_sql('centre', 'middle')})"),
    )
    covering_by_cell = candidates.withColumn(
        "rank", expr("if(beyond_middle >= radius, rank, NULL)")
    ).groupBy(*_GRID.keys)
    dominant_windows = covering_by_cell.agg(
        expr(
            "min(if(opens <= earliest AND closes >= latest, rank, NULL)) AS lasting_rank"
        ),
        *[
            expr(f"min_by({name}, rank) AS best_{name}")
            for name in ("rank", "opens", "closes")
        ],
    )
    is_dominated = """rank > lasting_rank
        OR rank > best_rank AND best_opens <= greatest(opens, earliest) AND best_closes >= least(closes, latest)"""
    keep_condition = expr(f"beyond_middle >= -radius AND ({is_dominated}) IS NOT TRUE")
    return Lookup.at_most(cells, dominant_windows).join(
        candidates, _GRID.keys, condition=keep_condition
    )
