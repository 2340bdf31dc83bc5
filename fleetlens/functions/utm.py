"""Inverse transverse Mercator (UTM grid -> WGS84 latitude and longitude).

Column arithmetic after the Krueger series as given by C. F. F. Karney,
"Transverse Mercator with an accuracy of a few nanometers", J. Geodesy 85
(2011). Terms are kept to fourth order in the third flattening n; the
neglected terms are below 1e-9 degrees. Intermediate terms are staged in
columns to keep the generated code small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid and the UTM grid constants.
WGS84_A = 6_378_137.0
WGS84_F = 1 / 298.257223563
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500_000.0
UTM_FALSE_NORTHING_SOUTH = 10_000_000.0


def _series():
    n = WGS84_F / (2 - WGS84_F)
    rect = WGS84_A / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    # Coefficients of the grid -> conformal sphere series (beta_j).
    beta = [
        n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96 - n ** 4 / 360,
        n ** 2 / 48 + n ** 3 / 15 - 437 * n ** 4 / 1440,
        17 * n ** 3 / 480 - 37 * n ** 4 / 840,
        4397 * n ** 4 / 161280,
    ]
    # Coefficients of the conformal -> geodetic latitude series (delta_j).
    delta = [
        2 * n - 2 * n ** 2 / 3 - 2 * n ** 3 + 116 * n ** 4 / 45,
        7 * n ** 2 / 3 - 8 * n ** 3 / 5 - 227 * n ** 4 / 45,
        56 * n ** 3 / 15 - 136 * n ** 4 / 35,
        4279 * n ** 4 / 630,
    ]
    return rect, beta, delta


_RECT, _BETA, _DELTA = _series()


def central_meridian(zone) -> Column:
    return F.col(zone) * 6 - 183 if isinstance(zone, str) else zone * 6 - 183


def is_southern_band(band) -> Column:
    """Latitude band letters C to M (any case) lie south of the equator."""
    b = F.upper(F.col(band) if isinstance(band, str) else band)
    return b.between("C", "M")


def utm_to_latlon(df: DataFrame, easting: str, northing: str, zone, southern,
                  lat_col: str = "lat", lon_col: str = "lon") -> DataFrame:
    """Add ``lat_col`` and ``lon_col`` in degrees.

    ``zone`` (1..60) and ``southern`` (boolean) are columns or column names.
    Inputs that are NULL give NULL.
    """
    zone_c = F.col(zone) if isinstance(zone, str) else zone
    south_c = F.col(southern) if isinstance(southern, str) else southern
    k = UTM_SCALE * _RECT
    xi = (F.col(northing) - F.when(south_c, F.lit(UTM_FALSE_NORTHING_SOUTH))
          .otherwise(F.lit(0.0))) / k
    eta = (F.col(easting) - F.lit(UTM_FALSE_EASTING)) / k
    tmp = [f"__utm_{i}" for i in range(6)]
    out = df.withColumn(tmp[0], xi).withColumn(tmp[1], eta)
    x, e = F.col(tmp[0]), F.col(tmp[1])
    xi_p = x
    eta_p = e
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(2 * j * x) * F.cosh(2 * j * e)
        eta_p = eta_p - F.lit(b) * F.cos(2 * j * x) * F.sinh(2 * j * e)
    out = out.withColumn(tmp[2], xi_p).withColumn(tmp[3], eta_p)
    xp, ep = F.col(tmp[2]), F.col(tmp[3])
    chi = F.asin(F.sin(xp) / F.cosh(ep))
    out = out.withColumn(tmp[4], chi)
    c = F.col(tmp[4])
    phi = c
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + F.lit(d) * F.sin(2 * j * c)
    lam = F.atan2(F.sinh(ep), F.cos(xp))
    out = (out.withColumn(lat_col, F.degrees(phi))
           .withColumn(lon_col, F.degrees(lam) + central_meridian(zone_c).cast("double")))
    return out.drop(*tmp)

