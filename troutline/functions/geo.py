"""UTM, equal-area Albers and WGS84 longitude/latitude as column arithmetic.

UTM uses the Krüger series for the Transverse Mercator projection to sixth order
in the third flattening n (Karney, "Transverse Mercator with an accuracy of
a few nanometres", J. Geodesy 85, 2011), which is accurate far beyond a
millimetre inside a UTM zone. Only built-in math functions are used, so the
projection stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from troutline.functions.text import col_

# WGS84 ellipsoid and UTM constants.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0

_N = WGS84_F / (2 - WGS84_F)
_A = WGS84_A / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64 + _N**6 / 256)


def _series(coeffs: list[list[tuple[float, int]]]) -> list[float]:
    return [sum(c * _N**p for c, p in terms) for terms in coeffs]


# Krüger coefficients: alpha (forward), beta (inverse), delta (conformal to
# geodetic latitude), each as (coefficient, power of n).
_ALPHA = _series(
    [
        [(1 / 2, 1), (-2 / 3, 2), (5 / 16, 3), (41 / 180, 4), (-127 / 288, 5), (7891 / 37800, 6)],
        [(13 / 48, 2), (-3 / 5, 3), (557 / 1440, 4), (281 / 630, 5), (-1983433 / 1935360, 6)],
        [(61 / 240, 3), (-103 / 140, 4), (15061 / 26880, 5), (167603 / 181440, 6)],
        [(49561 / 161280, 4), (-179 / 168, 5), (6601661 / 7257600, 6)],
        [(34729 / 80640, 5), (-3418889 / 1995840, 6)],
        [(212378941 / 319334400, 6)],
    ]
)
_BETA = _series(
    [
        [(1 / 2, 1), (-2 / 3, 2), (37 / 96, 3), (-1 / 360, 4), (-81 / 512, 5), (96199 / 604800, 6)],
        [(1 / 48, 2), (1 / 15, 3), (-437 / 1440, 4), (46 / 105, 5), (-1118711 / 3870720, 6)],
        [(17 / 480, 3), (-37 / 840, 4), (-209 / 4480, 5), (5569 / 90720, 6)],
        [(4397 / 161280, 4), (-11 / 504, 5), (-830251 / 7257600, 6)],
        [(4583 / 161280, 5), (-108847 / 3991680, 6)],
        [(20648693 / 638668800, 6)],
    ]
)
_DELTA = _series(
    [
        [(2, 1), (-2 / 3, 2), (-2, 3), (116 / 45, 4), (26 / 45, 5), (-2854 / 675, 6)],
        [(7 / 3, 2), (-8 / 5, 3), (-227 / 45, 4), (2704 / 315, 5), (2323 / 945, 6)],
        [(56 / 15, 3), (-136 / 35, 4), (-1262 / 105, 5), (73814 / 2835, 6)],
        [(4279 / 630, 4), (-332 / 35, 5), (-399572 / 14175, 6)],
        [(4174 / 315, 5), (-144838 / 6237, 6)],
        [(601676 / 22275, 6)],
    ]
)
_E2N = 2 * math.sqrt(_N) / (1 + _N)


def central_meridian(zone: str | Column) -> Column:
    return col_(zone).cast("double") * 6.0 - 183.0


def utm_to_lonlat(zone: str | Column, easting: str | Column, northing: str | Column) -> Column:
    """Northern-hemisphere UTM to a ``struct<lon, lat>`` in degrees; null in, null out."""
    z, e, n = col_(zone), col_(easting), col_(northing)
    xi = n / F.lit(UTM_K0 * _A)
    eta = (e - F.lit(UTM_FALSE_EASTING)) / F.lit(UTM_K0 * _A)
    xi_p, eta_p = xi, eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - F.lit(b) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    lat = chi
    for j, d in enumerate(_DELTA, start=1):
        lat = lat + F.lit(d) * F.sin(2 * j * chi)
    lon = central_meridian(z) + F.degrees(F.atan2(F.sinh(eta_p), F.cos(xi_p)))
    ok = z.isNotNull() & e.isNotNull() & n.isNotNull()
    return F.when(ok, F.struct(lon.alias("lon"), F.degrees(lat).alias("lat")))


def utm_zone_of(lon: str | Column) -> Column:
    """Standard 6-degree UTM zone number of a longitude."""
    return (F.floor((col_(lon) + 180.0) / 6.0) + 1).cast("int")


def lonlat_to_utm(lon: str | Column, lat: str | Column, zone: str | Column | None = None) -> Column:
    """Longitude/latitude to ``struct<utm_zone, easting, northing>`` (northern hemisphere)."""
    lo, la = col_(lon), col_(lat)
    z = utm_zone_of(lo) if zone is None else col_(zone)
    phi = F.radians(la)
    lam = F.radians(lo - central_meridian(z))
    s = F.sin(phi)
    t = F.sinh(F.atanh(s) - F.lit(_E2N) * F.atanh(F.lit(_E2N) * s))
    xi_p = F.atan2(t, F.cos(lam))
    eta_p = F.atanh(F.sin(lam) / F.sqrt(1 + t * t))
    xi, eta = xi_p, eta_p
    for j, a in enumerate(_ALPHA, start=1):
        xi = xi + F.lit(a) * F.sin(2 * j * xi_p) * F.cosh(2 * j * eta_p)
        eta = eta + F.lit(a) * F.cos(2 * j * xi_p) * F.sinh(2 * j * eta_p)
    easting = F.lit(UTM_FALSE_EASTING) + F.lit(UTM_K0 * _A) * eta
    northing = F.lit(UTM_K0 * _A) * xi
    ok = lo.isNotNull() & la.isNotNull()
    return F.when(ok, F.struct(z.alias("utm_zone"), easting.alias("easting"), northing.alias("northing")))


# BC Albers (EPSG:3005): equal-area cone on GRS80, which within a hundredth of a
# millimetre is also WGS84.
_ALBERS_PARALLELS, _ALBERS_ORIGIN = (50.0, 58.5), (-126.0, 45.0)
ALBERS_FALSE_EASTING = 1000000.0
_GRS80_F = 1 / 298.257222101
_E2 = _GRS80_F * (2 - _GRS80_F)
_E = math.sqrt(_E2)


def _equal_area_sine(s: float) -> float:
    """Snyder's q, proportional to the area between the equator and a latitude of sine ``s``."""
    return (1 - _E2) * (s / (1 - _E2 * s * s) + math.atanh(_E * s) / _E)


def _parallel_radius(lat: float) -> float:
    s = math.sin(math.radians(lat))
    return math.sqrt((1 - s * s) / (1 - _E2 * s * s))


_Q1, _Q2 = (_equal_area_sine(math.sin(math.radians(p))) for p in _ALBERS_PARALLELS)
_M1, _M2 = map(_parallel_radius, _ALBERS_PARALLELS)
_CONE = (_M1**2 - _M2**2) / (_Q2 - _Q1)
_CONE_C = _M1**2 + _CONE * _Q1
_RHO0 = WGS84_A * math.sqrt(_CONE_C - _CONE * _equal_area_sine(math.sin(math.radians(_ALBERS_ORIGIN[1])))) / _CONE
_Q_POLE = _equal_area_sine(1.0)
# Equal-area to geodetic latitude: factors of sin 2b, sin 4b and sin 6b.
_AUTHALIC = [
    _E2 / 3 + 31 * _E2**2 / 180 + 517 * _E2**3 / 5040,
    23 * _E2**2 / 360 + 251 * _E2**3 / 3780,
    761 * _E2**3 / 45360,
]


def lonlat_to_albers(lon: str | Column, lat: str | Column) -> Column:
    """Longitude/latitude to a ``struct<x, y>`` in metres on the BC Albers grid; null in, null out."""
    lo, la = col_(lon), col_(lat)
    s = F.sin(F.radians(la))
    q = (s / (1 - _E2 * s * s) + F.atanh(_E * s) / _E) * (1 - _E2)
    rho = F.sqrt(_CONE_C - _CONE * q) * (WGS84_A / _CONE)
    theta = F.radians(lo - _ALBERS_ORIGIN[0]) * _CONE
    x, y = ALBERS_FALSE_EASTING + rho * F.sin(theta), _RHO0 - rho * F.cos(theta)
    return F.when(lo.isNotNull() & la.isNotNull(), F.struct(x.alias("x"), y.alias("y")))


def albers_to_lonlat(x: str | Column, y: str | Column) -> Column:
    """A BC Albers position to a ``struct<lon, lat>`` in degrees; null in, null out."""
    east, north = col_(x) - ALBERS_FALSE_EASTING, _RHO0 - col_(y)
    rho = F.hypot(east, north) * (_CONE / WGS84_A)
    beta = F.asin((_CONE_C - rho * rho) / (_CONE * _Q_POLE))
    lat = beta
    for k, factor in enumerate(_AUTHALIC, start=1):
        lat = lat + factor * F.sin(2 * k * beta)
    lon = F.degrees(F.atan2(east, north)) / _CONE + _ALBERS_ORIGIN[0]
    return F.when(col_(x).isNotNull() & col_(y).isNotNull(), F.struct(lon.alias("lon"), F.degrees(lat).alias("lat")))
