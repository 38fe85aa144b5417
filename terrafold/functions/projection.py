"""Conversions between longitude and latitude, Web Mercator and UTM, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan, atanh, degrees, expr, radians, sin, sinh, when

from terrafold.functions.grid import EARTH_RADIUS

# EPSG codes. NAD83 and WGS84 zones are treated as equivalent, without a datum shift.
WEB_MERCATOR = 3857
LON_LAT = 4326
NORTHERN_UTM = (*range(26901, 26924), *range(32601, 32661))
SOUTHERN_UTM = tuple(range(32701, 32761))
BASIC_EPSG = frozenset((WEB_MERCATOR, LON_LAT, *NORTHERN_UTM))
SUPPORTED_EPSG = BASIC_EPSG.union(SOUTHERN_UTM)

UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500_000.0
UTM_SOUTHERN_FALSE_NORTHING = 10_000_000.0
WGS84_FLATTENING = 1 / 298.257223563

# Krueger's series in the third flattening, to fourth order (Karney 2011, "Transverse Mercator with an
# accuracy of a few nanometers"): the rectifying radius, ellipsoid to sphere, conformal to geodetic latitude.
_N = WGS84_FLATTENING / (2 - WGS84_FLATTENING)
_RECTIFYING_RADIUS = EARTH_RADIUS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_CONFORMAL_SPHERE_COEFFS = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_LATITUDE_COEFFS = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


def mercator_x(lon: Column) -> Column:
    """Convert longitude in degrees to Web Mercator x."""
    return EARTH_RADIUS * radians(lon)


def mercator_y(lat: Column) -> Column:
    """Convert latitude in degrees to Web Mercator y; null at and beyond the poles."""
    return when(F.abs(lat) < 90, EARTH_RADIUS * atanh(sin(radians(lat))))


def longitude(x: Column) -> Column:
    """Convert Web Mercator x to longitude in degrees."""
    return degrees(x / EARTH_RADIUS)


def latitude(y: Column) -> Column:
    """Convert Web Mercator y to latitude in degrees."""
    return degrees(atan(sinh(y / EARTH_RADIUS)))


def utm_inverse(easting: str, northing: str, zone: str) -> list[dict[str, Column]]:
    """Build `withColumns` steps that convert UTM coordinates (SQL expressions) to utm_lon and utm_lat in degrees.

    Each step defines columns that the next one reuses, to avoid recomputing trigonometric terms. The intermediate
    columns are utm_east and utm_north. Longitudes wrap at the antimeridian.
    """

    def series_sql(coeffs: tuple[float, ...], template: str) -> str:
        return " + ".join(
            f"{coeff}D * {template.format(k=2 * order)}"
            for order, coeff in enumerate(coeffs, 1)
        )

    radius = UTM_SCALE * _RECTIFYING_RADIUS
    normalized = {
        "utm_east": f"({easting} - {UTM_FALSE_EASTING}D) / {radius}D",
        "utm_north": f"({northing}) / {radius}D",
    }
    spherical = {
        "utm_east": f"utm_east - ({series_sql(_CONFORMAL_SPHERE_COEFFS, 'cos({k} * utm_north) * sinh({k} * utm_east)')})",
        "utm_north": f"utm_north - ({series_sql(_CONFORMAL_SPHERE_COEFFS, 'sin({k} * utm_north) * cosh({k} * utm_east)')})",
    }
    conformal = {
        "utm_lon": f"6 * ({zone}) - 183 + degrees(atan2(sinh(utm_east), cos(utm_north)))",
        "utm_lat": "asin(sin(utm_north) / cosh(utm_east))",
    }
    geodetic = {
        "utm_lon": "utm_lon - 360 * rint(utm_lon / 360)",
        "utm_lat": f"degrees(utm_lat + ({series_sql(_LATITUDE_COEFFS, 'sin({k} * utm_lat)')}))",
    }
    steps = normalized, spherical, conformal, geodetic
    return [{name: expr(formula) for name, formula in step.items()} for step in steps]
