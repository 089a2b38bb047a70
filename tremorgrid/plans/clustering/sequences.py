"""Single-linkage clustering of reports into sequences by proximity in time and space.

Reports are bucketed into space-time cells small enough that all reports in a cell are linked. This reduces the problem
to a graph of cells, in which each cell has a bounded number of neighbours regardless of how many reports it contains.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, struct, unix_micros

from tremorgrid import study
from tremorgrid.execution import materialize
from tremorgrid.functions.sphere import unit_vector, within_km
from tremorgrid.functions.times import HOUR_MICROS, time_bucket_sql
from tremorgrid.operators.components import connected_components
from tremorgrid.operators.grid import CELL, Grid
from tremorgrid.operators.joins import Lookup, salted_join
from tremorgrid.operators.partners import ProximityMatcher
from tremorgrid.sources.tables import load

LINK_MICROS, LINK_KM = 6 * HOUR_MICROS, 10.0

_GRID = Grid.of_diagonal(study.REGION, LINK_KM)
# Maximum distance between linked reports, and side length of the blocks used to join neighbours, both in cells.
_REACH_CELLS = math.ceil(1.001 * LINK_KM / _GRID.shortest_side_km)
_BLOCK_CELLS = 16


def cluster_sequences(quakes: DataFrame) -> DataFrame:
    """Label each study report with its sequence's id, size and time range, and flag the strongest per sequence."""
    reports = _assign_cells(quakes)
    cells = materialize(_cells(reports))
    components = connected_components(_find_cell_links(cells, reports))
    cell_components = materialize(
        cells.drop("cell")
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    sequence_stats = cell_components.groupBy("component").agg(
        expr("min(first_id) AS sequence_id"),
        expr("sum(size) AS sequence_size"),
        expr("timestamp_micros(min(first_time)) AS first_tarih"),
        expr("timestamp_micros(max(last_time)) AS last_tarih"),
        expr("min(leader).record_id AS leader_id"),
    )
    labelled_cells = salted_join(
        cell_components.select("node", "component"), sequence_stats, ["component"]
    )
    return salted_join(
        reports.select("record_id", "node"), labelled_cells, ["node"]
    ).selectExpr(
        "record_id",
        "sequence_id",
        "sequence_size",
        "first_tarih",
        "last_tarih",
        "record_id = leader_id AS strongest",
    )


def quake_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports into sequences by linking those within 6 hours and 10 km of each other."""
    return cluster_sequences(load(spark, data_dir, "quakes"))


def _assign_cells(quakes: DataFrame) -> DataFrame:
    """Return the study reports with their space-time ``point`` and a cell id, ``node``, ordered by time slot first."""
    point = struct(unix_micros("tarih").alias("time"), unit_vector().alias("at")).alias(
        "point"
    )
    gridded = _GRID.with_cell(
        study.filter_study_reports(quakes).select(
            "record_id", "buyukluk", "tarih", "boylam", "enlem", point
        )
    )
    return gridded.selectExpr(
        "*",
        f"{time_bucket_sql('unix_micros(tarih)', LINK_MICROS)} AS slot",
        f"(slot * {_GRID.rows} + cell_y) * {_GRID.columns} + cell_x AS node",
    )


def _cells(reports: DataFrame) -> DataFrame:
    """Aggregate reports per cell into partial sequence statistics and a ``cell`` struct used for linking."""

    def bbox_corner_sql(agg_func: str) -> str:
        return (
            "struct("
            + ", ".join(f"{agg_func}(point.at.{axis}) AS {axis}" for axis in "xyz")
            + ")"
        )

    return reports.groupBy("node", "slot", *CELL).agg(
        expr("count(*) AS size"),
        expr("min(record_id) AS first_id"),
        expr("min(point.time) AS first_time"),
        expr("max(point.time) AS last_time"),
        expr("min((-buyukluk AS weakness, point.time AS time, record_id)) AS leader"),
        expr(
            f"""struct(node, cell_x, cell_y, count(*) AS size, min(point) AS first, max(point) AS last,
                {bbox_corner_sql("min")} AS low, {bbox_corner_sql("max")} AS high) AS cell"""
        ),
    )


def _find_cell_links(cells: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the cell pairs ``a``, ``b`` connected by at least one pair of linked reports.

    Comparing one report from each cell resolves most pairs. For the rest, the smaller cell's reports that lie near
    the larger cell's bounding box are matched against the larger cell's reports.
    """
    pairs = materialize(
        _neighbour_cell_pairs(cells).withColumn(
            "linked", _is_linked("a.last", "b.first")
        )
    )
    unresolved = pairs.where(
        "NOT linked AND (a.first <> a.last OR b.first <> b.last)"
    ).selectExpr(
        "if(a.size <= b.size, a.node, b.node) AS node",
        "if(a.size <= b.size, b, a) AS larger",
    )
    unresolved_nodes = Lookup.of(
        unresolved.selectExpr("explode(array(node, larger.node)) AS node").distinct()
    )
    points = unresolved_nodes.join(reports, ["node"], "left_semi").select(
        "node", "point", "boylam", "enlem"
    )
    points = materialize(points.distinct())
    nearest_in_box = ", ".join(
        f"least(greatest(point.at.{c}, larger.low.{c}), larger.high.{c}) AS {c}"
        for c in "xyz"
    )
    candidates = salted_join(points, unresolved, ["node"]).withColumn(
        "edge", expr(f"struct({nearest_in_box})")
    )
    probes = candidates.where(within_km("point.at", "edge", LINK_KM)).selectExpr(
        "node AS a", "larger.node AS b", "point.time AS own_time", "point.at AS own_at"
    )
    target_exprs = (
        "xxhash64(point) AS other_id",
        "point.time AS other_time",
        "point.at AS other_at",
        "boylam",
        "enlem",
    )
    targets = points.selectExpr("node AS b", *target_exprs)
    matched_pairs = ProximityMatcher(
        ["a", "b"], ["b"], _GRID, LINK_KM, LINK_MICROS
    ).satisfied(materialize(probes), targets)
    return (
        pairs.where("linked")
        .selectExpr("a.node AS a", "b.node AS b")
        .unionByName(matched_pairs)
    )


def _neighbour_cell_pairs(cells: DataFrame) -> DataFrame:
    """Self-join cells by time slot and block to find pairs close enough to be linked, with ``a`` before ``b``."""
    left = cells.selectExpr("cell AS a", "explode(array(slot, slot + 1)) AS slot")
    for axis in CELL:
        first_block, last_block = (
            f"(a.{axis} {sign} {_REACH_CELLS}) div {_BLOCK_CELLS}" for sign in "-+"
        )
        left = left.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS {axis}"
        )
    right = cells.selectExpr(
        "cell AS b", "slot", *[f"{axis} div {_BLOCK_CELLS} AS {axis}" for axis in CELL]
    )
    return left.join(right, ["slot", *CELL]).where(
        f"""a.node < b.node AND b.first.time - a.last.time <= {LINK_MICROS}
            AND abs(a.cell_x - b.cell_x) <= {_REACH_CELLS} AND abs(a.cell_y - b.cell_y) <= {_REACH_CELLS}"""
    )


def _is_linked(point: str, other: str) -> Column:
    within_time = expr(f"abs({point}.time - {other}.time) <= {LINK_MICROS}")
    return within_time & within_km(f"{point}.at", f"{other}.at", LINK_KM)
