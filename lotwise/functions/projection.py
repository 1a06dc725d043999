"""Map projections as column expressions: state plane feet to degrees, and degrees to Web Mercator."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid parameters and the US survey foot, which the assessment roll uses for coordinates and areas.
EQUATOR_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257222101
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
METERS_PER_SURVEY_FOOT = 1200 / 3937


def _isometric_latitude(latitude: float) -> float:
    e = math.sqrt(ECCENTRICITY_SQUARED)
    sin_lat = math.sin(math.radians(latitude))
    return math.atanh(sin_lat) - e * math.atanh(e * sin_lat)


def _parallel_radius_ft(latitude: float) -> float:
    lat_rad = math.radians(latitude)
    return (
        EQUATOR_RADIUS_M
        / METERS_PER_SURVEY_FOOT
        * math.cos(lat_rad)
        / math.sqrt(1 - ECCENTRICITY_SQUARED * math.sin(lat_rad) ** 2)
    )


def _conformal_to_geodetic(conformal_lat: Column) -> Column:
    """Convert conformal to geodetic latitude, in radians (Karney 2024, "On auxiliary latitudes")."""
    n = FLATTENING / (2 - FLATTENING)
    coefficients = (
        2 * n - 2 / 3 * n**2 - 2 * n**3 + 116 / 45 * n**4 + 26 / 45 * n**5,
        7 / 3 * n**2 - 8 / 5 * n**3 - 227 / 45 * n**4 + 2704 / 315 * n**5,
        56 / 15 * n**3 - 136 / 35 * n**4 - 1262 / 105 * n**5,
        4279 / 630 * n**4 - 332 / 35 * n**5,
        4174 / 315 * n**5,
    )
    return sum(
        (
            F.sin(conformal_lat * (2 * k)) * coefficient
            for k, coefficient in enumerate(coefficients, 1)
        ),
        conformal_lat,
    )


@dataclass(frozen=True)
class StatePlane:
    """A Lambert conformal conic zone in feet (Snyder 1987, "Map Projections: A Working Manual", ch. 15)."""

    parallels: tuple[float, float]
    origin_lat: float
    origin_lng: float
    false_easting_m: float

    def to_degrees(self, x: Column, y: Column) -> tuple[Column, Column]:
        """Convert state plane coordinates in feet to longitude and latitude, without a datum shift."""
        lat_1, lat_2 = self.parallels
        cone_constant = math.log(
            _parallel_radius_ft(lat_1) / _parallel_radius_ft(lat_2)
        ) / (_isometric_latitude(lat_2) - _isometric_latitude(lat_1))
        rho_equator = (
            _parallel_radius_ft(lat_1)
            / cone_constant
            * math.exp(cone_constant * _isometric_latitude(lat_1))
        )
        rho_origin = rho_equator * math.exp(
            -cone_constant * _isometric_latitude(self.origin_lat)
        )

        east_offset = x - self.false_easting_m / METERS_PER_SURVEY_FOOT
        south_offset = rho_origin - y
        isometric_lat = (
            F.log(F.hypot(east_offset, south_offset) / rho_equator) / -cone_constant
        )
        lng = (
            F.degrees(F.atan2(east_offset, south_offset) / cone_constant)
            + self.origin_lng
        )
        return lng, F.degrees(_conformal_to_geodetic(F.atan(F.sinh(isometric_lat))))


# The published parameters of EPSG:2272.
EPSG_2272 = StatePlane(
    parallels=(40 + 58 / 60, 39 + 56 / 60),
    origin_lat=39 + 20 / 60,
    origin_lng=-77.75,
    false_easting_m=600_000,
)


def mercator_x(lng: Column) -> Column:
    """Return the normalized Web Mercator x coordinate, from 0 (west) to 1 (east)."""
    return (lng + 180) / 360


def mercator_y(lat: Column) -> Column:
    """Return the normalized Web Mercator y coordinate, from 0 (north) to 1 (south)."""
    return (1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2


def square_feet_per_square_degree(lat: Column) -> Column:
    """Return the ellipsoidal area of one square degree at the given latitude, in square feet."""
    lat_rad = F.radians(lat)
    equator_scale = math.radians(EQUATOR_RADIUS_M / METERS_PER_SURVEY_FOOT) ** 2 * (
        1 - ECCENTRICITY_SQUARED
    )
    return (
        F.cos(lat_rad)
        * equator_scale
        / (1 - F.sin(lat_rad) ** 2 * ECCENTRICITY_SQUARED) ** 2
    )
