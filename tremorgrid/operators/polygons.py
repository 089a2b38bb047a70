"""Spatial joins of points to a polygon layer: point-in-polygon, nearest and within-distance.

The layer is indexed as tables that list the few candidate edges for each grid cell, and points are equi-joined to
them. As long as those tables are small enough to broadcast, assignment neither shuffles nor groups the points, so it
is unaffected by skew and also supports streaming input.

Geometry is planar, with ``boylam`` as x and ``enlem`` as y. A shape's interior follows the even-odd rule.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorgrid.execution import run_concurrently, materialize
from tremorgrid.functions.numbers import is_finite_sql
from tremorgrid.functions.planar import DIRECTION_EXPRS, TOLERANCE
from tremorgrid.operators.borders import BorderRadiusIndex, NearestBorderIndex
from tremorgrid.operators.containment import StripIndex
from tremorgrid.operators.grid import Box
from tremorgrid.operators.index_store import GridIndex, read_or_build

HAS_COORDINATES = f"{is_finite_sql('boylam')} AND {is_finite_sql('enlem')}"
_DISTANCE = f"if(border_distance > {TOLERANCE}, border_distance, 0D)"
# Increment when the semantics of the index tables change, to invalidate indexes written by earlier releases.
_INDEX_FORMAT_VERSION = 1


def ring_edges(shapes: DataFrame) -> DataFrame:
    """Explode ``rings`` into one row per edge with ``y1 <= y2``, closing open rings and skipping invalid vertices."""
    columns = [name for name in shapes.columns if name != "rings"]
    valid_vertices = (
        f"filter(ring, v -> {is_finite_sql('v.x')} AND {is_finite_sql('v.y')})"
    )
    vertex_pairs = (
        "transform(ring, (v, i) -> struct(v AS a, ring[(i + 1) % size(ring)] AS b))"
    )
    return (
        shapes.selectExpr(
            *columns, f"explode(transform(rings, ring -> {valid_vertices})) AS ring"
        )
        .selectExpr(*columns, f"inline({vertex_pairs})")
        .selectExpr(
            *columns,
            "least((a.y, a.x), (b.y, b.x)) AS end1",
            "greatest((a.y, a.x), (b.y, b.x)) AS end2",
        )
        # Endpoints are never null, but marking them non-nullable removes null checks from the generated code.
        .selectExpr(
            *columns,
            *[
                f"coalesce(end{n}.{axis}, 0) AS {axis}{n}"
                for n in (1, 2)
                for axis in "xy"
            ],
        )
        .selectExpr("*", *DIRECTION_EXPRS)
    )


class PolygonLayer:
    """Shapes indexed for spatial joins. Indexing runs a few small Spark jobs, so build a layer once and reuse it.

    ``shapes`` has ``rings``, a unique ``key`` and a ``label`` that the joins return. Shapes may share a label.

    If ``index_dir`` is set, the index tables are persisted there for later runs. They are keyed by a checksum of all
    edges, keys and labels, so a modified layer gets a new index.
    """

    def __init__(
        self, shapes: DataFrame, key: str, label: str, index_dir: str | None = None
    ) -> None:
        self._label = label
        self._spark = shapes.sparkSession
        self._edges = materialize(
            ring_edges(
                shapes.selectExpr(f"{key} AS shape", f"{label} AS label", "rings")
            )
        )
        edge_stats = self._edges.selectExpr(
            "min(least(x1, x2))",
            "min(y1)",
            "max(greatest(x1, x2))",
            "max(y2)",
            "avg(y2 - y1)",
            "count(*)",
        ).first()
        *bounds, self._mean_rise, self._edge_count = (
            value or 0.0 for value in edge_stats
        )
        self._box = Box(*bounds)
        self._index_dir = (
            f"{index_dir}/v{_INDEX_FORMAT_VERSION}-{_checksum(self._edges)}"
            if index_dir
            else None
        )

    def prepared(self) -> PolygonLayer:
        """Eagerly build the indexes that :meth:`assign` needs and return the layer."""
        run_concurrently(self._spark, lambda: self._borders, lambda: self._strips)
        return self

    def with_containing(self, points: DataFrame) -> DataFrame:
        """Add ``containing``: the sorted, distinct labels of the shapes that contain a point, excluding borders."""
        return self._strips.with_containing(points)

    def assign(self, points: DataFrame, with_distance: bool = False) -> DataFrame:
        """Return one row per point with valid coordinates and containing label, falling back to the nearest label.

        Adds the label, ``method`` ('within' or 'nearest') and ``is_first``, which marks the point's smallest label.
        ``with_distance`` also adds ``distance_deg``, at some extra cost. The nearest search has no distance limit, and
        ties are broken by the smallest label.
        """
        matched = self._matched(
            points if self._edge_count else points.where("false"), with_distance
        )
        return matched.selectExpr(
            "*", "posexplode_outer(containing) AS (_place, _holder)"
        ).selectExpr(
            *points.columns,
            f"coalesce(_holder, border_label) AS {self._label}",
            "nvl2(_place, 'within', 'nearest') AS method",
            "coalesce(_place, 0) = 0 AS is_first",
            *([f"{_DISTANCE} AS distance_deg"] if with_distance else []),
        )

    def assign_once(self, points: DataFrame) -> DataFrame:
        """Return exactly one row per point with valid coordinates, with its smallest label from :meth:`assign`."""
        label_expr = f"coalesce(get(containing, 0), border_label) AS {self._label}"
        return self._matched(points, with_distance=False).selectExpr(
            *points.columns, label_expr
        )

    def within_reach(self, points: DataFrame, key: str, radius_deg: float) -> DataFrame:
        """Return each valid point's ``key`` with every label at most ``radius_deg`` away, and its ``distance_deg``."""
        valid_points = points.where(HAS_COORDINATES)
        borders, containment = run_concurrently(
            self._spark,
            lambda: BorderRadiusIndex.build(self._edges, self._box, radius_deg),
            lambda: self.with_containing(valid_points),
        )
        inside = containment.selectExpr(
            key, f"explode(containing) AS {self._label}", "0D AS distance_deg"
        )
        nearby = borders.near(valid_points).selectExpr(
            key, f"border_label AS {self._label}", f"{_DISTANCE} AS distance_deg"
        )
        return (
            inside.unionByName(nearby)
            .groupBy(key, self._label)
            .agg(expr("min(distance_deg) AS distance_deg"))
        )

    def _matched(self, points: DataFrame, with_distance: bool) -> DataFrame:
        containment = self.prepared().with_containing(points.where(HAS_COORDINATES))
        return self._borders.with_nearest(
            containment, "size(containing) = 0", with_distance
        )

    @cached_property
    def _strips(self) -> StripIndex:
        build = partial(StripIndex.build, self._edges, self._box, self._mean_rise)
        return StripIndex(*self._index("strips", build))

    @cached_property
    def _borders(self) -> NearestBorderIndex:
        build = partial(
            NearestBorderIndex.build, self._edges, self._box, self._edge_count
        )
        return NearestBorderIndex(*self._index("borders", build))

    def _index(self, name: str, build: Callable[[], GridIndex]) -> GridIndex:
        return (
            read_or_build(self._spark, f"{self._index_dir}/{name}", build)
            if self._index_dir
            else build()
        )


def _checksum(edges: DataFrame) -> str:
    """Return an order-independent checksum of all edges as 16 hexadecimal digits."""
    hash_sum = edges.selectExpr(
        "sum(CAST(xxhash64(shape, label, x1, y1, x2, y2) AS decimal(20, 0)))"
    ).first()[0]
    return f"{int(hash_sum or 0) % 2**64:016x}"
