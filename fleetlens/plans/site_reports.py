"""How machines are used on site: their trips, where they work together, and who was
near a fuel theft."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geo import EARTH_RADIUS_M, haversine_m
from fleetlens.functions.timeutil import ntz_to_epoch, seconds_between, utc_day
from fleetlens.operators.fuel import event_fuel_drop, is_drop_theft
from fleetlens.operators.segments import EVENT_ORDER, previous_in_event_order, violations
from fleetlens.operators.sequence import event_bucket, running_sum, with_previous
from fleetlens.operators.sites import MIN_MACHINES, MIN_READINGS, site_summary, with_sites
from fleetlens.operators.units import MAX_METRES, MAX_SECONDS, with_tracks
from fleetlens.plans.common import located, log
from fleetlens.session import new_work_dir
from fleetlens.sources.tables import read_parquet
from fleetlens.sources.versions import replace_dates


def _readings(spark: SparkSession, root: str) -> DataFrame:
    """Each log reading once, with its position. Copies share every column, so
    the few that the reports use tell them apart."""
    rows = log(spark, root).select("seq", "id", "timestamp", "location", "fuel_level").distinct()
    return located(rows).drop("location")


def device_trips(spark: SparkSession, root: str, min_gap_s: int = 300) -> DataFrame:
    """Trips per device: a silence of ``min_gap_s`` seconds or more ends one.

    ``metres`` adds up the ways between consecutive positions within the trip;
    readings without a position are passed over.
    """
    rows = previous_in_event_order(_readings(spark, root), ["timestamp"])
    silence = seconds_between(F.col("timestamp"), F.col("prev_timestamp"))
    starts = ~F.col("has_prev") | (silence >= min_gap_s)
    rows = running_sum(rows.select("seq", "id", "timestamp", "lon", "lat", "fuel_level",
                                   starts.cast("double").alias("trip")),
                       ["trip"], "id", EVENT_ORDER, event_bucket())
    rows = rows.drop("trip").withColumnRenamed("trip_cum", "trip")
    rows = with_previous(rows, ["lon", "lat", "trip"], "id", EVENT_ORDER, event_bucket(),
                         where=F.col("lon").isNotNull())
    way = F.when(F.col("prev_trip") == F.col("trip"),
                 haversine_m(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")))
    known = F.when(F.col("fuel_level").isNotNull(), F.struct(*EVENT_ORDER))
    return rows.groupBy("id", "trip").agg(
        F.min("timestamp").alias("trip_start"), F.max("timestamp").alias("trip_end"),
        F.count(F.lit(1)).alias("readings"), F.coalesce(F.sum(way), F.lit(0.0)).alias("metres"),
        F.min_by("fuel_level", known).alias("fuel_start"),
        F.max_by("fuel_level", known).alias("fuel_end")).drop("trip")


def _axes() -> list[Column]:
    """A position as a point in space, in metres from the Earth's centre: near
    places are near on every axis, at the poles and the date line too."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return [a * EARTH_RADIUS_M for a in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def machines_near_thefts(spark: SparkSession, root: str, radius_m: float = 1000,
                         window_s: int = 900) -> DataFrame:
    """For each event-order fuel theft, the other machines seen within
    ``radius_m`` metres and ``window_s`` seconds of it, and the nearest one.

    Readings meet thefts in cells of space and time. A reading lies in one cell;
    a theft looks into every cell that its surroundings touch, so each pair meets
    once.
    """
    rows = event_fuel_drop(_readings(spark, root))
    thefts = rows.where(is_drop_theft(F.col("fuel_diff"))).select("seq", "id", "timestamp", "lon", "lat")
    measures = [*_axes(), ntz_to_epoch("timestamp")]
    # A little more than the radius, for the rounding of the coordinates.
    reaches = [radius_m + 0.01] * 3 + [window_s]
    names = ["cell_x", "cell_y", "cell_z", "cell_t"]
    seen = rows.where(F.col("lon").isNotNull()).select(
        F.col("id").alias("other"), F.col("timestamp").alias("seen_at"),
        F.col("lon").alias("seen_lon"), F.col("lat").alias("seen_lat"),
        *[F.floor(m / (4 * r + 1)).alias(n) for m, r, n in zip(measures, reaches, names)])
    around = thefts.where(F.col("lon").isNotNull())
    for measure, reach, name in zip(measures, reaches, names):
        width = 4 * reach + 1
        around = around.withColumn(name, F.explode(F.sequence(
            F.floor((measure - reach) / width), F.floor((measure + reach) / width))))
    metres = haversine_m(F.col("lat"), F.col("lon"), F.col("seen_lat"), F.col("seen_lon"))
    near = (around.join(seen, names)
            .where((F.col("other") != F.col("id"))
                   & (F.abs(seconds_between(F.col("seen_at"), F.col("timestamp"))) <= window_s))
            .withColumn("metres", metres).where(F.col("metres") <= radius_m)
            .groupBy("seq", "other").agg(F.min("metres").alias("metres"))
            .groupBy("seq").agg(F.count(F.lit(1)).alias("machines"),
                                F.min(F.struct("metres", "other")).alias("nearest")))
    return thefts.join(near, "seq", "left").select(
        "seq", "id", "timestamp", F.coalesce("machines", F.lit(0)).alias("machines"),
        F.col("nearest.other").alias("nearest_id"), F.col("nearest.metres").alias("nearest_m"))


def work_sites(spark: SparkSession, root: str, out_root: str | None = None, min_readings: int = MIN_READINGS,
               min_machines: int = MIN_MACHINES) -> DataFrame:
    """The places where machines work side by side, found from their positions alone.

    Every reading with its site is written to ``<out_root>/log_sites``; returns one
    row per site.
    """
    out_root = out_root or new_work_dir(spark, "work-sites")
    placed = with_sites(_readings(spark, root), min_readings, min_machines).withColumn("event_date", utc_day("timestamp"))
    replace_dates(placed, f"{out_root}/log_sites")
    written = read_parquet(spark, f"{out_root}/log_sites", placed.schema)
    return site_summary(written).select("site_x", "site_y", "cells", "readings", "machines", "lon", "lat", "first_ts", "last_ts")


def split_shared_serials(spark: SparkSession, root: str, out_root: str | None = None, max_m: float = MAX_METRES,
                         max_s: int = MAX_SECONDS) -> DataFrame:
    """Every reading with the track of the one machine that sent it, and its speed and fuel
    drop within that track.

    Writes ``<out_root>/log_tracks``, and from it the readings that were speeding and those that
    lost fuel to theft, to ``track_speeding`` and ``track_thefts``.
    """
    out_root = out_root or new_work_dir(spark, "log-tracks")
    tracks = with_tracks(_readings(spark, root), max_m, max_s).withColumn("event_date", utc_day("timestamp"))
    replace_dates(tracks, f"{out_root}/log_tracks")
    written = read_parquet(spark, f"{out_root}/log_tracks", tracks.schema)
    replace_dates(violations(written), f"{out_root}/track_speeding")
    replace_dates(written.where(is_drop_theft(F.col("fuel_drop"))), f"{out_root}/track_thefts")
    return written.select("seq", "id", "timestamp", "track", "speed", "fuel_drop")
