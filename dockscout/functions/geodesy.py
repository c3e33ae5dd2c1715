"""Coordinate validation, great-circle distance and the State Plane projection.

Coordinate arguments are column names or SQL expressions, in degrees, longitude first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distance calculations use a spherical Earth model.
EARTH_RADIUS_MILES = 3956.0
EARTH_RADIUS_KM = 6371.0
MILES_PER_DEGREE = math.radians(EARTH_RADIUS_MILES)
WGS84_SRID = 4326


def is_valid_coordinate(lon: str, lat: str) -> Column:
    """Check that both coordinates are non-null and in range, and are not (0, 0), which indicates no GPS fix."""
    return F.expr(
        f"{lon} BETWEEN -180 AND 180 AND {lat} > -90 AND {lat} < 90 AND ({lon} != 0 OR {lat} != 0)"
    )


def _haversine_term_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    lat_term = f"pow(sin(radians({lat2} - {lat1}) * 0.5d), 2)"
    return f"{lat_term} + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) * 0.5d), 2)"


def within_miles_sql(lon1: str, lat1: str, lon2: str, lat2: str, miles: float) -> str:
    """Return a SQL predicate for two points being at most ``miles`` apart. Cheaper than computing the distance."""
    half_chord = math.sin(min(miles / EARTH_RADIUS_MILES, math.pi) / 2)
    return f"{_haversine_term_sql(lon1, lat1, lon2, lat2)} <= {half_chord**2}d"


def haversine_sql(
    lon1: str, lat1: str, lon2: str, lat2: str, radius: float = EARTH_RADIUS_MILES
) -> str:
    """Return ``haversine`` as a SQL string, for use inside larger expressions."""
    distance = f"{2 * radius}d * asin(sqrt(greatest(0d, least(1d, {_haversine_term_sql(lon1, lat1, lon2, lat2)}))))"
    return f"if({lon1} + {lat1} + {lon2} + {lat2} IS NULL, NULL, {distance})"


def haversine(
    lon1: str, lat1: str, lon2: str, lat2: str, radius: float = EARTH_RADIUS_MILES
) -> Column:
    """Return the great-circle distance between two points in ``radius`` units, or null if any coordinate is null."""
    return F.expr(haversine_sql(lon1, lat1, lon2, lat2, radius))


@dataclass(frozen=True)
class LambertConformalConic:
    """Lambert conformal conic projection with two northern standard parallels (Snyder, 1987, chapter 15).

    Uses the GRS80 ellipsoid by default.
    """

    srid: int
    parallels: tuple[float, float]
    origin_lon: float
    origin_lat: float
    false_easting_meters: float
    meters_per_unit: float
    semi_major_meters: float = 6378137.0
    flattening: float = 1 / 298.257222101

    def point(self, lon: str, lat: str) -> tuple[Column, Column]:
        """Project a point and return its easting and northing."""
        easting, northing = self._formulas(lon, lat)
        return F.expr(easting), F.expr(northing)

    def shape(self, shape: str) -> Column:
        """Project every vertex of a shape, preserving its polygon and ring structure."""
        easting, northing = self._formulas("vertex[0]", "vertex[1]")
        projected_ring = f"transform(ring, vertex -> array({easting}, {northing}))"
        return F.expr(
            f"transform({shape}, polygon -> transform(polygon, ring -> {projected_ring}))"
        )

    @property
    def _eccentricity(self) -> float:
        return math.sqrt(self.flattening * (2 - self.flattening))

    def _isometric_latitude(self, lat: float) -> float:
        e, phi = self._eccentricity, math.radians(lat)
        return math.asinh(math.tan(phi)) - e * math.atanh(e * math.sin(phi))

    def _parallel_radius(self, lat: float) -> float:
        e, phi = self._eccentricity, math.radians(lat)
        return (
            self.semi_major_meters
            / self.meters_per_unit
            * math.cos(phi)
            / math.sqrt(1 - (e * math.sin(phi)) ** 2)
        )

    def _formulas(self, lon: str, lat: str) -> tuple[str, str]:
        (r1, psi1), (r2, psi2) = (
            (self._parallel_radius(p), self._isometric_latitude(p))
            for p in self.parallels
        )
        cone_constant = math.log(r1 / r2) / (psi2 - psi1)
        equator_radius = r1 / cone_constant * math.exp(cone_constant * psi1)
        origin_radius = equator_radius * math.exp(
            -cone_constant * self._isometric_latitude(self.origin_lat)
        )

        e = f"{self._eccentricity}d"
        minus_psi = (
            f"ln(tan(radians(90 - {lat}) / 2)) + {e} * atanh({e} * sin(radians({lat})))"
        )
        radius = f"{equator_radius}d * exp({cone_constant}d * ({minus_psi}))"
        delta_lon = f"({lon} - ({self.origin_lon}d))"
        angle = f"{cone_constant}d * radians({delta_lon} - if(abs({delta_lon}) > 180, 360 * signum({delta_lon}), 0))"
        false_easting = self.false_easting_meters / self.meters_per_unit
        return (
            f"{false_easting}d + {radius} * sin({angle})",
            f"{origin_radius}d - {radius} * cos({angle})",
        )


# EPSG:2263, the New York Long Island State Plane zone, in US survey feet.
STATE_PLANE = LambertConformalConic(
    srid=2263,
    parallels=(41 + 2 / 60, 40 + 40 / 60),
    origin_lon=-74.0,
    origin_lat=40 + 10 / 60,
    false_easting_meters=300_000.0,
    meters_per_unit=1200 / 3937,
)


def get_projection(srid: int) -> LambertConformalConic | None:
    """Return the projection for an SRID, or None for unprojected WGS84 coordinates."""
    projections = {WGS84_SRID: None, STATE_PLANE.srid: STATE_PLANE}
    if srid not in projections:
        raise ValueError(f"srid must be one of {sorted(projections)}, not {srid}")
    return projections[srid]
