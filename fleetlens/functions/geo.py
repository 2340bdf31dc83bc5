"""WKT points and great-circle distance as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.operators.columns import with_columns_once

# Mean Earth radius in metres (IUGG), used for every great-circle distance.
EARTH_RADIUS_M = 6_371_008.8

# A decimal number with optional sign, fraction and exponent.
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# POINT(lon lat): the word in any case, free spaces, nothing else around.
WKT_POINT_PATTERN = (r"^\s*(?i:POINT)\s*\(\s*(" + _NUMBER + r")\s+(" + _NUMBER
                     + r")\s*\)\s*$")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a non-null finite double."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def wkt_point(lon, lat) -> Column:
    """``POINT(lon lat)`` whose numbers parse back to exactly lon and lat."""
    return F.concat(F.lit("POINT("), _col(lon).cast("string"), F.lit(" "),
                    _col(lat).cast("string"), F.lit(")"))


def _finite_or_null(c: Column) -> Column:
    return F.when(is_finite(c), c)


def parse_wkt_point(location) -> Column:
    """Struct ``(lon, lat)``, both NULL unless both parse as finite numbers.

    For a column expression used more than once, prefer ``with_lon_lat``,
    which parses each row once.
    """
    loc = _col(location)
    lon = _finite_or_null(F.regexp_extract(loc, WKT_POINT_PATTERN, 1).try_cast("double"))
    lat = _finite_or_null(F.regexp_extract(loc, WKT_POINT_PATTERN, 2).try_cast("double"))
    ok = lon.isNotNull() & lat.isNotNull()
    return F.struct(F.when(ok, lon).alias("lon"), F.when(ok, lat).alias("lat"))


def with_lon_lat(df, location: str = "location", lon: str = "lon", lat: str = "lat"):
    """Add ``lon`` and ``lat`` parsed from a ``POINT(lon lat)`` text column;
    both NULL unless both are finite decimal numbers. Each row's text is
    matched once per number, in columns of their own."""
    loc = F.col(location)
    d = with_columns_once(df, {
        "__lon_t": F.regexp_extract(loc, WKT_POINT_PATTERN, 1),
        "__lat_t": F.regexp_extract(loc, WKT_POINT_PATTERN, 2),
    })
    d = (d.withColumn("__lon_v", F.col("__lon_t").try_cast("double"))
         .withColumn("__lat_v", F.col("__lat_t").try_cast("double")))
    ok = is_finite(F.col("__lon_v")) & is_finite(F.col("__lat_v"))
    d = d.withColumn("__ok", ok)
    return (d.withColumn(lon, F.when(F.col("__ok"), F.col("__lon_v")))
            .withColumn(lat, F.when(F.col("__ok"), F.col("__lat_v")))
            .drop("__lon_t", "__lat_t", "__lon_v", "__lat_v", "__ok"))


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres; NULL if any input is NULL."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    # Clamp rounding overshoot; when() keeps NULL, where least() would not.
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(h))
