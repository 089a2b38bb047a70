"""Regular grids that turn proximity searches into equi-joins on cell keys."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorgrid.functions.sphere import KM_PER_DEGREE

CELL = ("cell_x", "cell_y")


class Box(NamedTuple):
    """A bounding box in degrees."""

    west: float
    south: float
    east: float
    north: float

    @property
    def span(self) -> float:
        """The length of the longer side, clamped to a small positive minimum."""
        return max(self.east - self.west, self.north - self.south, 1e-6)

    def grown(self, margin: float) -> Box:
        """Return the box expanded by ``margin`` on every side."""
        return Box(
            self.west - margin,
            self.south - margin,
            self.east + margin,
            self.north + margin,
        )


@dataclass(frozen=True)
class Grid:
    """A grid indexed by ``cell_x``, ``cell_y`` from the south-west. Outside positions are clamped to boundary cells."""

    keys: ClassVar[tuple[str, ...]] = CELL

    west: float
    south: float
    width: float
    height: float
    columns: int
    rows: int

    @classmethod
    def over(cls, bbox: Box, width: float, height: float) -> Grid:
        """Create the smallest grid with the given cell size that covers ``bbox``, centred on it."""
        columns = max(math.ceil((bbox.east - bbox.west) / width), 1)
        rows = max(math.ceil((bbox.north - bbox.south) / height), 1)
        west = (bbox.west + bbox.east - columns * width) / 2
        south = (bbox.south + bbox.north - rows * height) / 2
        return cls(west, south, width, height, columns, rows)

    @classmethod
    def of_diagonal(cls, bbox: Box, diagonal_km: float) -> Grid:
        """Create a grid over ``bbox`` in which great-circle distances within a cell are below ``diagonal_km``."""
        height = 0.999 * diagonal_km / math.sqrt(2) / KM_PER_DEGREE
        lat_nearest_equator = min(max(bbox.south, 0.0), bbox.north)
        return cls.over(
            bbox, height / math.cos(math.radians(lat_nearest_equator)), height
        )

    @property
    def cells(self) -> int:
        """The number of cells."""
        return self.columns * self.rows

    @property
    def half_diagonal(self) -> float:
        """An upper bound, in degrees, on the planar or spherical distance from a cell's centre to any point in it."""
        return math.hypot(self.width, self.height) / 2

    @property
    def shortest_side_km(self) -> float:
        """The shortest side of any cell on the sphere, where cells narrow towards the poles."""
        max_abs_lat = max(abs(self.south), abs(self.south + self.rows * self.height))
        return KM_PER_DEGREE * min(
            self.height, self.width * math.cos(math.radians(max_abs_lat))
        )

    def axes(self) -> dict[str, float]:
        """Map the SQL for a position's offset from the grid origin on each axis to the cell size on that axis."""
        return {
            f"boylam - {self.west!r}D": self.width,
            f"enlem - {self.south!r}D": self.height,
        }

    def column_sql(self, x: str) -> str:
        """Return SQL for the ``cell_x`` of a longitude."""
        return f"int(least(greatest(floor(({x} - {self.west!r}D) / {self.width!r}D), 0), {self.columns - 1}))"

    def row_sql(self, y: str) -> str:
        """Return SQL for the ``cell_y`` of a latitude."""
        return f"int(least(greatest(floor(({y} - {self.south!r}D) / {self.height!r}D), 0), {self.rows - 1}))"

    def holds_sql(self, x: str, y: str) -> str:
        """Return a SQL predicate that checks whether a position is within the grid bounds."""
        east = self.west + self.columns * self.width
        north = self.south + self.rows * self.height
        return f"({x} >= {self.west!r}D AND {x} <= {east!r}D AND {y} >= {self.south!r}D AND {y} <= {north!r}D)"

    def centre_sql(self) -> tuple[str, str]:
        """Return SQL for the longitude and latitude of the centre of a row's cell."""
        return (
            f"({self.west!r}D + (cell_x + 0.5D) * {self.width!r}D)",
            f"({self.south!r}D + (cell_y + 0.5D) * {self.height!r}D)",
        )

    def keys_sql(self) -> list[str]:
        """Return SQL that derives the cell ``keys`` from ``boylam`` and ``enlem``."""
        return [
            f"{self.column_sql('boylam')} AS cell_x",
            f"{self.row_sql('enlem')} AS cell_y",
        ]

    def with_cell(self, df: DataFrame) -> DataFrame:
        """Add the cell keys for each row's position, replacing any existing ones."""
        return df.selectExpr(
            *[name for name in df.columns if name not in CELL], *self.keys_sql()
        )

    def cover(
        self, df: DataFrame, west: str, south: str, east: str, north: str
    ) -> DataFrame:
        """Explode each row into one row per cell that its bounding box intersects."""
        cell_x_sql = f"explode(sequence({self.column_sql(west)}, {self.column_sql(east)})) AS cell_x"
        cell_y_sql = (
            f"explode(sequence({self.row_sql(south)}, {self.row_sql(north)})) AS cell_y"
        )
        return df.selectExpr("*", cell_x_sql).selectExpr("*", cell_y_sql)

    def refine(self, df: DataFrame, factor: int) -> tuple[Grid, DataFrame]:
        """Subdivide each cell by ``factor`` on both axes and replicate its rows to each child cell.

        If ``factor`` is a power of two, a position's fine cell is a child of its coarse cell regardless of rounding.
        """
        refined_grid = Grid(
            self.west,
            self.south,
            self.width / factor,
            self.height / factor,
            self.columns * factor,
            self.rows * factor,
        )
        children = df.selectExpr(
            "*", f"explode(sequence(0, {factor * factor - 1})) AS child"
        ).withColumns(
            {
                "cell_x": expr(f"cell_x * {factor} + child % {factor}"),
                "cell_y": expr(f"cell_y * {factor} + int(child div {factor})"),
            }
        )
        return refined_grid, children.drop("child")


@dataclass(frozen=True)
class SpaceTimeGrid:
    """A spatial grid that is also bucketed into time slots of ``2 ** slot_bits`` microseconds."""

    keys: ClassVar[tuple[str, ...]] = ("slot", *CELL)

    space: Grid
    slot_bits: int

    def slot_sql(self, micros: str) -> str:
        """Return SQL for the ``slot`` of a timestamp in microseconds."""
        return f"shiftright({micros}, {self.slot_bits})"

    def keys_sql(self) -> list[str]:
        """Return SQL that derives the cell ``keys`` from ``time``, ``boylam`` and ``enlem``."""
        return [f"{self.slot_sql('time')} AS slot", *self.space.keys_sql()]

    def refine(self, df: DataFrame, factor: int) -> tuple[SpaceTimeGrid, DataFrame]:
        """Subdivide each cell by ``factor``, a power of two, on all three axes and replicate its rows to each child."""
        spatial_grid, children = self.space.refine(df, factor)
        slots = expr(
            f"explode(sequence(slot * {factor}, slot * {factor} + {factor - 1}))"
        )
        return SpaceTimeGrid(
            spatial_grid, self.slot_bits - int(math.log2(factor))
        ), children.withColumn("slot", slots)
