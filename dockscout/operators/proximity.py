"""Distance joins between many points and a list of sites, such as stations. Distances are haversine miles.

Sites have ``site_id``, ``site_lon`` and ``site_lat``; an ID may have several locations. Points must have valid
coordinates. Sites are indexed by grid cell, so each point is compared only with the few candidates for its cell.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockscout.functions.geodesy import (
    EARTH_RADIUS_MILES,
    MILES_PER_DEGREE,
    haversine,
    haversine_sql,
    is_valid_coordinate,
    within_miles_sql,
)
from dockscout.functions.grid import Grid, cell_key
from dockscout.operators.frames import add_codegen_barrier, materialize_lookup
from dockscout.storage import materialize

SITE_COLUMNS = ("site_id", "site_lon", "site_lat")
_FINEST_GRID = Grid(2.0**-9)
# Coarse-to-fine levels of the nearest-site search. A cell at level n is 2**n finest-grid cells wide.
_REFINEMENT_STEPS = (12, 7, 3, 0)


def station_sites(stations: DataFrame) -> DataFrame:
    """Return the distinct valid locations of each station, regardless of its status."""
    valid_df = stations.where(is_valid_coordinate("longitude", "latitude"))
    return valid_df.selectExpr(
        "station_id AS site_id", "longitude AS site_lon", "latitude AS site_lat"
    ).distinct()


@dataclass(frozen=True)
class SiteRadiusIndex:
    """Grid index for joining points (``longitude``, ``latitude``) to all sites within a radius."""

    cells: DataFrame
    grid: Grid
    miles: float

    @classmethod
    def build(cls, sites: DataFrame, miles: float) -> SiteRadiusIndex:
        grid = Grid.near(miles / MILES_PER_DEGREE / 4)
        cells = _explode_to_cells_in_radius(sites, miles, grid).select(
            cell_key("cell_x", "cell_y").alias("cell"),
            (F.col("to_center") + _cell_radius(grid) <= miles).alias("covers_cell"),
            *sites.columns,
        )
        return cls(materialize_lookup(cells), grid, miles)

    def pairs(self, points: DataFrame, where: str = "true") -> DataFrame:
        """Join each point to every site location within the radius that satisfies ``where``, adding the site columns."""
        joined_df = points.alias("point").join(
            self.cells.alias("site"), self._reaches(where)
        )
        return joined_df.drop("cell", "covers_cell")

    def without(self, points: DataFrame, where: str = "true") -> DataFrame:
        """Return points with no site within the radius that satisfies ``where``, SQL over ``point`` and ``site``."""
        return points.alias("point").join(
            self.cells.alias("site"), self._reaches(where), "left_anti"
        )

    def _reaches(self, where: str) -> Column:
        same_cell = self.grid.cell_of("point.longitude", "point.latitude") == F.col(
            "site.cell"
        )
        in_radius_sql = within_miles_sql(
            "point.longitude",
            "point.latitude",
            "site.site_lon",
            "site.site_lat",
            self.miles,
        )
        return same_cell & F.expr(
            f"({where}) AND (site.covers_cell OR {in_radius_sql})"
        )


@dataclass(frozen=True)
class NearestSiteIndex:
    """Nearest-neighbor index that maps each grid cell to the candidate sites that could be nearest to a point in it."""

    cells: DataFrame
    grid: Grid
    max_miles: float | None = None

    @classmethod
    def within(cls, sites: DataFrame, miles: float) -> NearestSiteIndex:
        """Build an index that ignores sites farther than ``miles``."""
        grid = Grid.near(miles / MILES_PER_DEGREE / 4)
        return cls(
            _index_candidates_by_cell(
                _prune_candidates(_explode_to_cells_in_radius(sites, miles, grid), grid)
            ),
            grid,
            miles,
        )

    @classmethod
    def for_points(cls, sites: DataFrame, points: DataFrame) -> NearestSiteIndex:
        """Build an index with no distance limit, covering only the cells that contain ``points``.

        Every site starts as a candidate for the whole globe. At each finer level, cells inherit their parent's
        candidates and prune those that cannot be nearest to any point in the cell.
        """
        grid = _FINEST_GRID
        occupied_cells = points.selectExpr(
            f"{grid.index('longitude')} AS x", f"{grid.index('latitude')} AS y"
        ).distinct()
        occupied_cells = materialize(occupied_cells)
        quadrants_sql = (
            "stack(4, -1L, -1L, -1L, 0L, 0L, -1L, 0L, 0L) AS (cell_x, cell_y)"
        )
        candidates = sites.selectExpr(*SITE_COLUMNS, quadrants_sql)
        parent_level = 63
        for level in _REFINEMENT_STEPS:
            cells = occupied_cells.selectExpr(
                f"x >> {level} AS cell_x",
                f"y >> {level} AS cell_y",
                f"x >> {parent_level} AS parent_x",
                f"y >> {parent_level} AS parent_y",
            ).distinct()
            parent_candidates = candidates.selectExpr(
                *SITE_COLUMNS, "cell_x AS parent_x", "cell_y AS parent_y"
            )
            level_grid = Grid(grid.side * 2**level)
            distances_df = cells.join(
                parent_candidates, ["parent_x", "parent_y"]
            ).withColumn("to_center", _distance_to_cell_center(level_grid))
            candidates = _prune_candidates(distances_df, level_grid)
            parent_level = level
        return cls(_index_candidates_by_cell(candidates), grid)

    def nearest(self, points: DataFrame, prefix: str = "") -> DataFrame:
        """Add the nearest ``site_id`` and its distance in ``miles``, or nulls if none. Ties go to the lowest ID.

        Each point is joined to its cell's candidates, then an anti-join drops the rows that have a better candidate.
        """
        lon = f"point.{prefix}longitude"
        lat = f"point.{prefix}latitude"
        same_cell = self.grid.cell_of(lon, lat) == F.col("site.cell")
        coord_cols = lon, lat, "site.site_lon", "site.site_lat"
        distance_sql = haversine_sql(*coord_cols)
        in_range = F.expr(
            "true"
            if self.max_miles is None
            else within_miles_sql(*coord_cols, self.max_miles)
        )
        candidates = (
            add_codegen_barrier(points)
            .alias("point")
            .join(self.cells.alias("site"), same_cell & in_range, "left")
        )
        distances_df = candidates.selectExpr(
            "point.*",
            f"site.site_id AS {prefix}site_id",
            f"{distance_sql} AS {prefix}miles",
            "site.place AS _place",
        )
        is_better_sql = (
            f"signum({distance_sql} - {prefix}miles) < if(site.place < _place, 1, 0)"
        )
        has_better_candidate = same_cell & F.expr(
            f"CASE WHEN site.place != _place THEN {is_better_sql} END"
        )
        nearest_df = (
            add_codegen_barrier(distances_df)
            .alias("point")
            .join(self.cells.alias("site"), has_better_candidate, "left_anti")
        )
        return nearest_df.drop("_place")


def _cell_radius(grid: Grid) -> float:
    """Return an upper bound, at any latitude, on the distance in miles from a cell's center to any point in it."""
    return grid.side * MILES_PER_DEGREE * 0.7072


def _distance_to_cell_center(grid: Grid) -> Column:
    return haversine(
        grid.border("cell_x + 0.5d"),
        grid.border("cell_y + 0.5d"),
        "site_lon",
        "site_lat",
    )


def _explode_to_cells_in_radius(
    sites: DataFrame, miles: float, grid: Grid
) -> DataFrame:
    """Explode each site into one row per cell within ``miles`` of it, handling the antimeridian and the poles."""
    lat_radius = f"{miles / MILES_PER_DEGREE * 1.001}d"
    sin_lon_radius = f"{math.sin(miles / EARTH_RADIUS_MILES)}d / cos(radians(site_lat))"
    lon_ranges = (
        sites.selectExpr(
            "*",
            f"if(abs(site_lat) + {lat_radius} < 90, degrees(asin({sin_lon_radius})) * 1.001d, 360d) AS width",
        )
        .selectExpr(
            "*", "explode(if(width < 360, array(-360d, 0d, 360d), array(0d))) AS turn"
        )
        .selectExpr("*", "greatest(site_lon + turn - width, -180d) AS west")
        .selectExpr("*", "least(site_lon + turn + width, 180d) AS east")
        .where("west <= east")
    )
    return (
        lon_ranges.withColumn("cell_x", grid.span("west", "east"))
        .withColumn(
            "cell_y", grid.span(f"site_lat - {lat_radius}", f"site_lat + {lat_radius}")
        )
        .withColumn("to_center", _distance_to_cell_center(grid))
        .where(F.col("to_center") <= miles + _cell_radius(grid))
    )


def _prune_candidates(candidates: DataFrame, grid: Grid) -> DataFrame:
    """Drop sites that, by the triangle inequality, cannot be nearest to any point in the cell.

    A site is kept if its distance to the cell center exceeds the minimum by at most one cell diameter.
    """
    min_distance_sql = "min(to_center) OVER (PARTITION BY cell_x, cell_y) AS least"
    return candidates.selectExpr("*", min_distance_sql).where(
        f"to_center <= least + {2 * _cell_radius(grid)}d"
    )


def _index_candidates_by_cell(candidates: DataFrame) -> DataFrame:
    """Materialize the candidates as a lookup keyed by ``cell``, with ``place`` as the tie-breaking rank."""
    tiebreak_rank = F.expr(
        f"row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY {', '.join(SITE_COLUMNS)}) AS place"
    )
    return materialize_lookup(
        candidates.select(
            cell_key("cell_x", "cell_y").alias("cell"), *SITE_COLUMNS, tiebreak_rank
        )
    )
