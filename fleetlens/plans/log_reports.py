"""Quality and state reports over the stored log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timeutil import (
    epoch_to_ntz,
    iso_to_ntz,
    ntz_literal,
    ntz_to_epoch,
    ntz_to_iso,
    seconds_between,
    utc_day,
)
from fleetlens.operators.segments import previous_in_event_order
from fleetlens.plans import sql_parts as sql
from fleetlens.plans.common import distinct_log, located, log

LOG_COLUMNS = ["seq", "timestamp", "id", "fuel_level", "location", "type", "brand", "year"]

# Reporting gaps of at least this many seconds are listed.
MIN_GAP_SECONDS = 300


def dedup_iot_log(spark: SparkSession, root: str) -> DataFrame:
    """The stored log with sink repeats removed: one row per reading."""
    return distinct_log(spark, root).select(*LOG_COLUMNS)


def iot_log_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Arrival numbers written more than once, and whether the copies agree."""
    rows = log(spark, root)
    whole = F.struct(*[F.col(c) for c in LOG_COLUMNS])
    return (rows.groupBy("seq")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.first("id").alias("id"),
                 F.first("timestamp").alias("timestamp"),
                 F.count_distinct(whole).alias("variants"))
            .where(F.col("copies") >= 2)
            .select("seq", "id", "timestamp", "copies",
                    (F.col("variants") == 1).alias("identical")))


def device_last_state(spark: SparkSession, root: str) -> DataFrame:
    """Each device's latest reading (greatest timestamp, then seq)."""
    # Copies of a reading share its seq, so distinct readings are distinct
    # seq values: no shuffle of whole rows for deduplication is needed.
    rows = log(spark, root)
    latest = F.max_by(F.struct("timestamp", "fuel_level", "location", "type", "brand", "year"),
                      F.struct("timestamp", "seq"))
    return rows.groupBy("id").agg(latest.alias("l"),
                                  F.count_distinct("seq").alias("readings")).select(
        "id", "l.timestamp", "l.fuel_level", "l.location", "l.type", "l.brand", "l.year",
        "readings")


def parse_wkt_locations(spark: SparkSession, root: str) -> DataFrame:
    """The WKT point of every distinct log row as longitude and latitude."""
    rows = located(distinct_log(spark, root))
    return rows.select("seq", "id", "lon", "lat", F.col("lon").isNotNull().alias("valid"))


def invalid_log_locations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct log rows whose location cannot serve as a position."""
    rows = located(distinct_log(spark, root))
    loc = F.col("location")
    reason = (F.when(loc.isNull(), F.lit("null"))
              .when(F.col("lon").isNull(), F.lit("unparseable"))
              .when(~F.col("lat").between(-90.0, 90.0) | ~F.col("lon").between(-180.0, 180.0),
                    F.lit("out_of_range"))
              .when((F.col("lon") == 0) & (F.col("lat") == 0), F.lit("no_fix")))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("seq", "id", "location", "reason"))


def reporting_gaps(spark: SparkSession, root: str,
                   min_gap_s: int = MIN_GAP_SECONDS) -> DataFrame:
    """Consecutive readings of a device at least ``min_gap_s`` seconds apart."""
    rows = previous_in_event_order(log(spark, root), ["timestamp"], distinct=True)
    gap = seconds_between(F.col("timestamp"), F.col("prev_timestamp"))
    return (rows.withColumn("gap_s", gap).where(F.col("gap_s") >= min_gap_s)
            .select("id", F.col("prev_timestamp").alias("gap_start"),
                    F.col("timestamp").alias("gap_end"), "gap_s"))


def zero_second_segments(spark: SparkSession, root: str) -> DataFrame:
    """Readings with the same timestamp as the device's previous reading."""
    rows = previous_in_event_order(log(spark, root), ["timestamp", "seq", "location"],
                                   distinct=True)
    same_place = (F.col("location").isNotNull() & F.col("prev_location").isNotNull()
                  & (F.col("location") == F.col("prev_location")))
    return (rows.where(F.col("timestamp") == F.col("prev_timestamp"))
            .select("seq", "id", "timestamp", "prev_seq", same_place.alias("same_place")))


def latest_log_time(rows: DataFrame):
    """The greatest timestamp of ``rows`` (one aggregate row to the driver)."""
    return rows.agg(F.max("timestamp")).first()[0]


def fleet_positions_at(spark: SparkSession, root: str, at=None) -> DataFrame:
    """Each device's last parseable fix at or before ``at`` (a zoneless UTC
    timestamp; default: the latest time in the log)."""
    rows = located(log(spark, root))
    if at is None:
        at = latest_log_time(rows)
    if at is None:
        return rows.select("id", "timestamp", "lon", "lat", "fuel_level",
                           F.lit(None).cast("long").alias("age_s")).limit(0)
    bound = ntz_literal(at)
    fixes = rows.where((F.col("timestamp") <= bound) & F.col("lon").isNotNull())
    last = F.max_by(F.struct("timestamp", "lon", "lat", "fuel_level"),
                    F.struct("timestamp", "seq"))
    return fixes.groupBy("id").agg(last.alias("p")).select(
        "id", "p.timestamp", "p.lon", "p.lat", "p.fuel_level",
        seconds_between(bound, F.col("p.timestamp")).alias("age_s"))


def daily_track_wkt(spark: SparkSession, root: str, piece_seconds: int = 600) -> DataFrame:
    """Each device's daily track as ``LINESTRING(lon lat, ...)`` in event order.

    Points are first joined into pieces of ``piece_seconds`` of event time,
    each sorted within its own group, and the pieces of a day are then
    joined in order; no step sorts a whole device-day of points in one
    collection.
    """
    rows = located(distinct_log(spark, root)).where(F.col("lon").isNotNull())
    rows = rows.withColumn("day", utc_day("timestamp")).withColumn(
        "piece", F.floor(ntz_to_epoch("timestamp") / F.lit(piece_seconds)))
    point = F.concat_ws(" ", F.col("lon").cast("string"), F.col("lat").cast("string"))
    pieces = rows.groupBy("id", "day", "piece").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.array_sort(F.collect_list(F.struct("timestamp", "seq", point.alias("p")))).alias("pts"))
    pieces = pieces.withColumn("text", F.array_join(F.transform("pts", lambda s: s["p"]), ", "))
    days = pieces.groupBy("id", "day").agg(
        F.sum("n").alias("points"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.array_sort(F.collect_list(F.struct("piece", "text"))).alias("parts"))
    track = F.concat(F.lit("LINESTRING("),
                     F.array_join(F.transform("parts", lambda s: s["text"]), ", "), F.lit(")"))
    return days.select("id", "day", F.col("points").cast("long").alias("points"), "first_ts",
                       "last_ts", F.when(F.col("points") > 1, track).alias("track"))


def utc_text_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Epoch seconds of every distinct log time, as UTC ISO text and back."""
    times = log(spark, root).select(ntz_to_epoch("timestamp").alias("epoch_s")).distinct()
    iso = ntz_to_iso(epoch_to_ntz(F.col("epoch_s")))
    return times.select("epoch_s", iso.alias("iso")).withColumn(
        "back", ntz_to_epoch(iso_to_ntz(F.col("iso"))))


# Expected-result SQL (DuckDB) stating what the reports above return.
_DISTINCT = "(SELECT DISTINCT * FROM iot_log)"

DEDUP_IOT_LOG_SQL = """
SELECT DISTINCT seq, timestamp, id, fuel_level, location, type, brand, year FROM iot_log"""

IOT_LOG_DUPLICATES_SQL = """
SELECT seq, any_value(id) AS id, any_value(timestamp) AS timestamp, count(*) AS copies,
       count(DISTINCT (seq, timestamp, id, fuel_level, location, type, brand, year)) = 1
         AS identical
  FROM iot_log GROUP BY seq HAVING count(*) >= 2"""

DEVICE_LAST_STATE_SQL = f"""
SELECT id, timestamp, fuel_level, location, type, brand, year, readings FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, seq DESC) AS r,
         count(*) OVER (PARTITION BY id) AS readings
    FROM {_DISTINCT})
 WHERE r = 1"""

PARSE_WKT_LOCATIONS_SQL = f"""
SELECT seq, id, lon, lat, lon IS NOT NULL AS valid FROM {sql.located(_DISTINCT)}"""

INVALID_LOG_LOCATIONS_SQL = f"""
SELECT seq, id, location, reason FROM (
  SELECT *, CASE WHEN location IS NULL THEN 'null'
                 WHEN lon IS NULL THEN 'unparseable'
                 WHEN lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180
                   THEN 'out_of_range'
                 WHEN lon = 0 AND lat = 0 THEN 'no_fix' END AS reason
    FROM {sql.located(_DISTINCT)})
 WHERE reason IS NOT NULL"""

REPORTING_GAPS_SQL = f"""
SELECT id, prev_timestamp AS gap_start, timestamp AS gap_end,
       date_diff('second', prev_timestamp, timestamp) AS gap_s
  FROM (SELECT *, lag(timestamp) OVER w AS prev_timestamp FROM {_DISTINCT} {sql.EVENT_WINDOW})
 WHERE date_diff('second', prev_timestamp, timestamp) >= 300"""

ZERO_SECOND_SEGMENTS_SQL = f"""
SELECT seq, id, timestamp, prev_seq,
       coalesce(location IS NOT NULL AND prev_location IS NOT NULL
                AND location = prev_location, false) AS same_place
  FROM (SELECT *, lag(timestamp) OVER w AS prev_timestamp, lag(seq) OVER w AS prev_seq,
               lag(location) OVER w AS prev_location FROM {_DISTINCT} {sql.EVENT_WINDOW})
 WHERE timestamp = prev_timestamp"""

FLEET_POSITIONS_AT_SQL = f"""
WITH a AS (SELECT max(timestamp) AS at_ts FROM iot_log)
SELECT id, timestamp, lon, lat, fuel_level,
       date_diff('second', timestamp, (SELECT at_ts FROM a)) AS age_s FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, seq DESC) AS r
    FROM {sql.located("iot_log")}
   WHERE timestamp <= (SELECT at_ts FROM a) AND lon IS NOT NULL)
 WHERE r = 1"""

DAILY_TRACK_WKT_SQL = f"""
SELECT id, CAST(timestamp AS DATE) AS day, count(*) AS points, min(timestamp) AS first_ts,
       max(timestamp) AS last_ts,
       CASE WHEN count(*) > 1 THEN
         'LINESTRING(' || string_agg(CAST(lon AS VARCHAR) || ' ' || CAST(lat AS VARCHAR), ', '
                                     ORDER BY timestamp, seq) || ')' END AS track
  FROM {sql.located(_DISTINCT)} WHERE lon IS NOT NULL GROUP BY 1, 2"""

UTC_TEXT_ROUND_TRIP_SQL = """
SELECT DISTINCT CAST(epoch(timestamp) AS BIGINT) AS epoch_s,
       strftime(timestamp, '%Y-%m-%dT%H:%M:%S') AS iso,
       CAST(epoch(timestamp) AS BIGINT) AS back
  FROM iot_log"""
