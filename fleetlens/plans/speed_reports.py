"""Speed and distance reports over the stored log.

Segment speed: per device ordered by timestamp then arrival number,
great-circle metres from the previous row's point over whole seconds since
it; undefined on a device's first row, for zero seconds, or when either
point is missing or unparseable. A violation is a speed strictly above
40 m/s.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.timeutil import ntz_to_epoch, utc_day
from fleetlens.operators.ordering import number_rows
from fleetlens.operators.segments import (
    SPEED_LIMIT_MPS,
    violations,
    with_segments,
)
from fleetlens.plans import sql_parts as sql
from fleetlens.plans.common import located, log
from fleetlens.sources.tables import read_table, table_exists


def segment_speeds(spark: SparkSession, root: str) -> DataFrame:
    """Every log row (duplicates included) with the segment ending at it."""
    seg = with_segments(located(log(spark, root)))
    return seg.select("seq", "id", "timestamp", "prev_timestamp", "seconds", "metres", "speed")


def speed_violations(rows: DataFrame, limit_mps: float = SPEED_LIMIT_MPS) -> DataFrame:
    """Violations among ``rows`` (log rows): ``id, timestamp, location, speed, seq``."""
    seg = with_segments(located(rows))
    return violations(seg, limit_mps).select("id", "timestamp", "location", "speed", "seq")


def speeding_full_history(spark: SparkSession, root: str,
                          limit_mps: float = SPEED_LIMIT_MPS) -> DataFrame:
    """All violations over the whole log, no bookmark: who sped, when, where."""
    return speed_violations(log(spark, root), limit_mps).drop("seq")


def speeding_report_newest_first(spark: SparkSession, root: str,
                                 limit_mps: float = SPEED_LIMIT_MPS) -> DataFrame:
    """Violations numbered newest first (then id, then arrival number)."""
    v = speed_violations(log(spark, root), limit_mps)
    order = [F.col("timestamp").desc(), F.col("id"), F.col("seq")]
    numbered = number_rows(v, order)
    return numbered.select("position", "id", "timestamp", "seq", "location", "speed")


def segment_distances(spark: SparkSession, root: str) -> DataFrame:
    """Distance from each parseable fix to the device's previous parseable
    fix (distinct rows; first fixes left out)."""
    rows = located(log(spark, root)).where(F.col("lon").isNotNull())
    seg = with_segments(rows, distinct=True)
    return seg.where(F.col("has_prev")).select("seq", "id", "lon", "lat", "prev_lon",
                                               "prev_lat", "metres")


def _fix_distances(spark: SparkSession, root: str) -> DataFrame:
    """Distinct log rows with a parseable point and the distance from the
    device's previous such row (NULL on its first)."""
    rows = located(log(spark, root)).where(F.col("lon").isNotNull())
    return with_segments(rows, distinct=True).withColumn("day", utc_day("timestamp"))


def daily_distance_per_device(spark: SparkSession, root: str) -> DataFrame:
    """Metres travelled per device and UTC day over consecutive fixes."""
    seg = _fix_distances(spark, root)
    return seg.groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.coalesce(F.sum("metres"), F.lit(0.0)).alias("metres"))


def daily_distance_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Metres travelled per stored equipment type and UTC day."""
    seg = _fix_distances(spark, root)
    return seg.groupBy("type", "day").agg(
        F.count_distinct("id").alias("devices"),
        F.coalesce(F.sum("metres"), F.lit(0.0)).alias("metres"))


def _distinct_speeds(spark: SparkSession, root: str) -> DataFrame:
    seg = with_segments(located(log(spark, root)), distinct=True)
    return seg.withColumn("day", utc_day("timestamp"))


def speeding_by_type_day(spark: SparkSession, root: str,
                         limit_mps: float = SPEED_LIMIT_MPS) -> DataFrame:
    """Violations per stored equipment type and UTC day."""
    v = violations(_distinct_speeds(spark, root), limit_mps)
    return v.groupBy("type", "day").agg(
        F.count(F.lit(1)).alias("violations"),
        F.count_distinct("id").alias("devices"),
        F.max("speed").alias("top_speed"))


def max_speed_per_device_day(spark: SparkSession, root: str) -> DataFrame:
    """Top segment speed per device and UTC day, with when and where."""
    seg = with_segments(located(log(spark, root))).where(F.col("speed").isNotNull())
    seg = seg.withColumn("day", utc_day("timestamp"))
    # Greatest speed first; among equal speeds the earliest row, then the
    # lowest arrival number.
    rank = F.struct(F.col("speed"), (-ntz_to_epoch("timestamp")).alias("t"),
                    (-F.col("seq")).alias("s"))
    best = F.max_by(F.struct("speed", "timestamp", "location"), rank)
    return seg.groupBy("id", "day").agg(best.alias("b")).select(
        "id", "day", F.col("b.speed").alias("max_speed"),
        F.col("b.timestamp").alias("timestamp"), F.col("b.location").alias("location"))


def speed_quantiles_by_type(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile speed per stored type.

    ``percentile_approx`` merges per-task sketches; its rank error is at
    most ``n / accuracy``.
    """
    seg = _distinct_speeds(spark, root).where(F.col("speed").isNotNull())
    q = F.percentile_approx("speed", [0.5, 0.95, 0.99], accuracy)
    return seg.groupBy("type").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"))


def top_speeding_devices(spark: SparkSession, root: str, k: int = 10,
                         limit_mps: float = SPEED_LIMIT_MPS) -> DataFrame:
    """The ``k`` devices with the most violations (ties by lower id)."""
    v = violations(_distinct_speeds(spark, root), limit_mps)
    per = v.groupBy("id").agg(F.count(F.lit(1)).alias("violations"),
                              F.max("speed").alias("top_speed"))
    top = per.orderBy(F.col("violations").desc(), F.col("id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("violations").desc(), F.col("id")))
    return top.select(rank.cast("int").alias("rank"), "id", "violations", "top_speed")


def device_daily_summary(spark: SparkSession, root: str,
                         theft_threshold: float = 10.0) -> DataFrame:
    """Per device and UTC day: readings, metres, top speed, first and last
    fuel level, and event-order theft alerts.

    Distance pairs each parseable fix with the previous parseable fix;
    speed and thefts use the immediately previous row, which may lie on an
    earlier day.
    """
    rows = located(log(spark, root))
    seg = with_segments(rows, extra=["fuel_level"], distinct=True, fix_distance="fix_metres")
    seg = seg.withColumn("day", utc_day("timestamp"))
    drop = F.col("prev_fuel_level") - F.col("fuel_level")
    order = F.struct("timestamp", "seq")
    fuel_order = F.when(F.col("fuel_level").isNotNull(), order)
    return seg.groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum("fix_metres"), F.lit(0.0)).alias("metres"),
        F.max("speed").alias("max_speed"),
        F.min_by("fuel_level", fuel_order).alias("fuel_first"),
        F.max_by("fuel_level", fuel_order).alias("fuel_last"),
        F.count(F.when(drop > theft_threshold, True)).alias("thefts"))


def device_speed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Segment speeds per device and UTC hour of day (0-23): how many
    segments have a defined speed, their mean and their maximum, to spot
    machines driven hard on particular shifts."""
    seg = with_segments(located(log(spark, root)), distinct=True)
    seg = seg.where(F.col("speed").isNotNull()).withColumn("hour", F.hour("timestamp"))
    return seg.groupBy("id", "hour").agg(
        F.count(F.lit(1)).alias("segments"), F.avg("speed").alias("mean_speed"),
        F.max("speed").alias("max_speed"))


# Segments slower than this many metres per second count as idle.
IDLE_SPEED_MPS = 0.5


def daily_moving_time(spark: SparkSession, root: str,
                      idle_mps: float = IDLE_SPEED_MPS) -> DataFrame:
    """Machine utilisation per device and UTC day: of the segments with a
    defined speed ending that day, the seconds spent moving (speed above
    ``idle_mps``) and idling, and the share of time moving."""
    seg = with_segments(located(log(spark, root)), distinct=True)
    seg = seg.where(F.col("speed").isNotNull()).withColumn("day", utc_day("timestamp"))
    moving = F.col("speed") > F.lit(idle_mps)
    out = seg.groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum(F.when(moving, F.col("seconds")).otherwise(F.lit(0))).alias("moving_s"),
        F.sum(F.when(~moving, F.col("seconds")).otherwise(F.lit(0))).alias("idle_s"))
    return out.withColumn(
        "moving_share", F.col("moving_s") / (F.col("moving_s") + F.col("idle_s")))


def speeding_bookmark_of(speeding: DataFrame | None) -> DataFrame:
    """One row: the latest recorded violation time and the row count."""
    if speeding is None:
        raise ValueError("use speeding_bookmark for a missing table")
    return speeding.agg(F.max("timestamp").alias("bookmark"),
                        F.count(F.lit(1)).alias("violations"))


def speeding_bookmark(spark: SparkSession, root: str) -> DataFrame:
    """The bookmark the speeding job starts from; NULL when the table is
    empty or missing."""
    if not table_exists(spark, root, "speeding"):
        return spark.createDataFrame(
            [(None, 0)], "bookmark timestamp_ntz, violations long")
    return speeding_bookmark_of(read_table(spark, root, "speeding"))


# Expected-result SQL (DuckDB) stating what the reports above return.
_ALL = "iot_log"
_DISTINCT = "(SELECT DISTINCT * FROM iot_log)"
_FIXES = ("(SELECT timestamp, id, fuel_level, location, type, brand, year, seq FROM "
          + sql.located(_DISTINCT) + " WHERE lon IS NOT NULL)")

SEGMENT_SPEEDS_SQL = f"""
SELECT seq, id, timestamp, prev_timestamp, seconds, metres, speed FROM {sql.segments(_ALL)}"""

SPEEDING_FULL_HISTORY_SQL = f"""
SELECT id, timestamp, location, speed FROM {sql.segments(_ALL)} WHERE speed > 40"""

SPEEDING_REPORT_NEWEST_FIRST_SQL = f"""
SELECT row_number() OVER (ORDER BY timestamp DESC, id, seq) AS position,
       id, timestamp, seq, location, speed
  FROM {sql.segments(_ALL)} WHERE speed > 40"""

SEGMENT_DISTANCES_SQL = f"""
SELECT seq, id, lon, lat, prev_lon, prev_lat, metres FROM {sql.segments(_FIXES)} WHERE rn > 1"""

DAILY_DISTANCE_PER_DEVICE_SQL = f"""
SELECT id, CAST(timestamp AS DATE) AS day, count(*) AS fixes,
       coalesce(sum(metres), 0) AS metres
  FROM {sql.segments(_FIXES)} GROUP BY 1, 2"""

DAILY_DISTANCE_BY_TYPE_SQL = f"""
SELECT type, CAST(timestamp AS DATE) AS day, count(DISTINCT id) AS devices,
       coalesce(sum(metres), 0) AS metres
  FROM {sql.segments(_FIXES)} GROUP BY 1, 2"""

SPEEDING_BY_TYPE_DAY_SQL = f"""
SELECT type, CAST(timestamp AS DATE) AS day, count(*) AS violations,
       count(DISTINCT id) AS devices, max(speed) AS top_speed
  FROM {sql.segments(_DISTINCT)} WHERE speed > 40 GROUP BY 1, 2"""

MAX_SPEED_PER_DEVICE_DAY_SQL = f"""
SELECT id, day, speed AS max_speed, timestamp, location FROM (
  SELECT *, CAST(timestamp AS DATE) AS day,
         row_number() OVER (PARTITION BY id, CAST(timestamp AS DATE)
                            ORDER BY speed DESC, timestamp, seq) AS r
    FROM {sql.segments(_ALL)} WHERE speed IS NOT NULL)
 WHERE r = 1"""

TOP_SPEEDING_DEVICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY violations DESC, id) AS INTEGER) AS rank,
       id, violations, top_speed
  FROM (SELECT id, count(*) AS violations, max(speed) AS top_speed
          FROM {sql.segments(_DISTINCT)} WHERE speed > 40 GROUP BY id)
QUALIFY rank <= 10"""

DEVICE_DAILY_SUMMARY_SQL = f"""
WITH a AS (
  SELECT id, CAST(timestamp AS DATE) AS day, count(*) AS readings, max(speed) AS max_speed,
         first(fuel_level ORDER BY timestamp, seq) FILTER (WHERE fuel_level IS NOT NULL)
           AS fuel_first,
         last(fuel_level ORDER BY timestamp, seq) FILTER (WHERE fuel_level IS NOT NULL)
           AS fuel_last,
         count(*) FILTER (WHERE prev_fuel_level - fuel_level > 10) AS thefts
    FROM {sql.segments(_DISTINCT)} GROUP BY 1, 2),
b AS (SELECT id, CAST(timestamp AS DATE) AS day, sum(metres) AS metres
        FROM {sql.segments(_FIXES)} GROUP BY 1, 2)
SELECT a.id, a.day, a.readings, coalesce(b.metres, 0) AS metres, a.max_speed,
       a.fuel_first, a.fuel_last, a.thefts
  FROM a LEFT JOIN b ON a.id = b.id AND a.day = b.day"""

DEVICE_SPEED_PROFILE_SQL = f"""
SELECT id, CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS segments,
       avg(speed) AS mean_speed, max(speed) AS max_speed
  FROM {sql.segments(_DISTINCT)} WHERE speed IS NOT NULL GROUP BY 1, 2"""

DAILY_MOVING_TIME_SQL = f"""
SELECT id, day, segments, moving_s, idle_s, moving_s / (moving_s + idle_s) AS moving_share
  FROM (SELECT id, CAST(timestamp AS DATE) AS day, count(*) AS segments,
               sum(CASE WHEN speed > 0.5 THEN seconds ELSE 0 END) AS moving_s,
               sum(CASE WHEN speed > 0.5 THEN 0 ELSE seconds END) AS idle_s
          FROM {sql.segments(_DISTINCT)} WHERE speed IS NOT NULL GROUP BY 1, 2)"""

SPEEDING_BOOKMARK_SQL = """
SELECT max(timestamp) AS bookmark, count(*) AS violations FROM speeding"""

SPEEDING_JOB_SQL = f"""
WITH b AS (SELECT max(timestamp) AS m FROM speeding)
SELECT id, timestamp, location, speed
  FROM {sql.segments("(SELECT * FROM iot_log WHERE (SELECT m FROM b) IS NULL "
                     "OR timestamp > (SELECT m FROM b))")}
 WHERE speed > 40"""
