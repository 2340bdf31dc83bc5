"""Coordinate and track reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.utm import is_southern_band, utm_to_latlon as project
from fleetlens.operators.tracks import dead_reckon
from fleetlens.sources.tables import read_table

# The zone of the default site: UTM 48, band M (south of the equator).
SITE_ZONE = 48
SITE_SOUTHERN = True


def utm_to_latlon(spark: SparkSession, root: str) -> DataFrame:
    """Survey fixes reprojected to WGS84 with each fix's zone and band.

    Latitude and longitude are NULL for a NULL input, a zone outside 1..60,
    a band that is not one letter C..X, an easting outside 100 to 900 km or
    a northing outside 0 to 10,000 km.
    """
    fixes = read_table(spark, root, "utm_fixes")
    band = F.upper(F.col("band"))
    ok = (F.col("easting").between(100_000.0, 900_000.0)
          & F.col("northing").between(0.0, 10_000_000.0)
          & F.col("zone").between(1, 60)
          & (F.length(band) == 1) & band.between("C", "X"))
    fixes = fixes.withColumn("__ok", F.coalesce(ok, F.lit(False)))
    out = project(fixes, "easting", "northing", "zone", is_southern_band("band"))
    return out.select("fix_id", "id",
                      F.when(F.col("__ok"), F.col("lat")).alias("lat"),
                      F.when(F.col("__ok"), F.col("lon")).alias("lon"))


def dead_reckon_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Each device's track rebuilt from its turn-and-move steps."""
    return dead_reckon(read_table(spark, root, "track_steps"))


def dead_reckon_latlon(spark: SparkSession, root: str, zone: int = SITE_ZONE,
                       southern: bool = SITE_SOUTHERN) -> DataFrame:
    """Dead-reckoned tracks converted to latitude and longitude."""
    tracks = dead_reckon(read_table(spark, root, "track_steps"))
    out = project(tracks, "easting", "northing", F.lit(zone), F.lit(southern))
    return out.select("id", "step", "lat", "lon")


# Expected-result SQL (DuckDB) stating what the track report returns.
DEAD_RECKON_TRACKS_SQL = """
SELECT id, step, heading_deg,
       756892 + sum(coalesce(distance_m, 0) * sin(radians(heading_deg))) OVER s AS easting,
       9288051 + sum(coalesce(distance_m, 0) * cos(radians(heading_deg))) OVER s AS northing
  FROM (SELECT *, sum(coalesce(turn_deg, 0)) OVER s AS heading_deg FROM track_steps
        WINDOW s AS (PARTITION BY id ORDER BY step
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WINDOW s AS (PARTITION BY id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
