"""Fuel reports over the stored log.

Arrival-order rule (the stream's): per device in arrival order, a reading
not older than the previous one gives ``current - previous``, an older one
``previous - current``; a loss is negative and below -10 is a theft alert.
Event-order drop (the daily report's): per device ordered by timestamp then
arrival number, ``previous - current``; a loss is positive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import is_finite
from fleetlens.functions.timeutil import lookback_start, ntz_literal, utc_day
from fleetlens.operators.fuel import (
    THEFT_THRESHOLD,
    arrival_fuel_diff,
    event_fuel_drop,
    is_drop_theft,
    is_theft,
)
from fleetlens.operators.ordering import number_rows
from fleetlens.operators.slow_loss import LOSS_THRESHOLD, NORMAL_USE, slow_losses
from fleetlens.plans import sql_parts as sql
from fleetlens.plans.common import located, log


def fuel_diff_by_arrival(spark: SparkSession, root: str) -> DataFrame:
    """The arrival-order difference of every log row (duplicates included)."""
    d = arrival_fuel_diff(log(spark, root))
    return d.select("seq", "id", "timestamp", "fuel_level", "fuel_diff")


def theft_alerts_by_arrival(rows: DataFrame, threshold: float = THEFT_THRESHOLD) -> DataFrame:
    """Arrival-order theft alerts among log ``rows``:
    ``id, timestamp, location, fuel_level, fuel_diff, seq``."""
    d = arrival_fuel_diff(rows)
    return d.where(is_theft(F.col("fuel_diff"), threshold)).select(
        "id", "timestamp", "location", "fuel_level", "fuel_diff", "seq")


def fuel_theft_backfill(spark: SparkSession, root: str,
                        threshold: float = THEFT_THRESHOLD) -> DataFrame:
    """Fuel-theft alerts rebuilt from the whole log by the stream's rule."""
    return theft_alerts_by_arrival(log(spark, root), threshold)


def fuel_drop_event_order(spark: SparkSession, root: str) -> DataFrame:
    """Event-order fuel drop of every log row (a loss is positive)."""
    d = event_fuel_drop(log(spark, root))
    return d.select("seq", "id", "timestamp", "fuel_level", "fuel_diff")


def event_order_theft_alerts(spark: SparkSession, root: str,
                             threshold: float = THEFT_THRESHOLD) -> DataFrame:
    """Log rows whose event-order drop is strictly above the threshold."""
    d = event_fuel_drop(log(spark, root), out="drop")
    return d.where(is_drop_theft(F.col("drop"), threshold)).select(
        "seq", "id", "timestamp", "location", "fuel_level", "drop")


def arrival_vs_event_alerts(spark: SparkSession, root: str,
                            threshold: float = THEFT_THRESHOLD) -> DataFrame:
    """Distinct log rows on which exactly one of the two rules alerts."""
    d = event_fuel_drop(arrival_fuel_diff(log(spark, root), distinct=True), out="drop")
    d = (d.withColumn("arrival_alert", is_theft(F.col("fuel_diff"), threshold))
         .withColumn("event_alert", is_drop_theft(F.col("drop"), threshold)))
    return d.where(F.col("arrival_alert") != F.col("event_alert")).select(
        "seq", "id", "timestamp", "arrival_alert", "event_alert")


def daily_fuel_use(spark: SparkSession, root: str,
                   threshold: float = THEFT_THRESHOLD) -> DataFrame:
    """Per device and UTC day: fuel used, stolen and refuelled."""
    d = event_fuel_drop(log(spark, root), out="drop", distinct=True)
    d = d.withColumn("day", utc_day("timestamp"))
    drop = F.col("drop")
    return d.groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum(F.when((drop > 0) & (drop <= threshold), drop)), F.lit(0.0)).alias("used"),
        F.coalesce(F.sum(F.when(drop > threshold, drop)), F.lit(0.0)).alias("stolen"),
        F.coalesce(F.sum(F.when(drop < 0, -drop)), F.lit(0.0)).alias("refuelled"))


def theft_alerts_by_type_day(spark: SparkSession, root: str,
                             threshold: float = THEFT_THRESHOLD) -> DataFrame:
    """Arrival-order alerts per stored type, brand and UTC day."""
    d = arrival_fuel_diff(log(spark, root), distinct=True)
    d = d.where(is_theft(F.col("fuel_diff"), threshold)).withColumn("day", utc_day("timestamp"))
    return d.groupBy("type", "brand", "day").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("id").alias("devices"))


def top_theft_devices(spark: SparkSession, root: str, k: int = 10,
                      threshold: float = THEFT_THRESHOLD) -> DataFrame:
    """The ``k`` devices with the most event-order alerts (ties by lower id)."""
    d = event_fuel_drop(log(spark, root), out="drop", distinct=True)
    d = d.where(is_drop_theft(F.col("drop"), threshold))
    per = d.groupBy("id").agg(F.count(F.lit(1)).alias("alerts"), F.sum("drop").alias("stolen"))
    top = per.orderBy(F.col("alerts").desc(), F.col("id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("alerts").desc(), F.col("id")))
    return top.select(rank.cast("int").alias("rank"), "id", "alerts", "stolen")


def refuel_events(spark: SparkSession, root: str, threshold: float = THEFT_THRESHOLD) -> DataFrame:
    """Refuels: distinct log rows whose level rose by more than ``threshold``
    since the device's previous reading in event order, with the place, to
    match refuels against fuel-truck visits and to explain level jumps."""
    d = event_fuel_drop(log(spark, root), out="drop", distinct=True)
    return d.where(F.col("drop") < -threshold).select(
        "seq", "id", "timestamp", "location", "fuel_level",
        (-F.col("drop")).alias("refuelled"))


# Theft hot spots are counted on a grid of cells this many degrees wide.
HOTSPOT_CELL_DEG = 0.01


def theft_hotspots(spark: SparkSession, root: str, cell_deg: float = HOTSPOT_CELL_DEG,
                   threshold: float = THEFT_THRESHOLD) -> DataFrame:
    """Where fuel goes missing: arrival-order theft alerts of the distinct
    log rows per grid cell of ``cell_deg`` degrees (cell_lon, cell_lat are
    the cell's south-west corner), with alerts, devices and fuel lost."""
    d = arrival_fuel_diff(log(spark, root), distinct=True)
    d = located(d.where(is_theft(F.col("fuel_diff"), threshold))).where(
        F.col("lon").isNotNull())
    cell_lon = (F.floor(F.col("lon") / F.lit(cell_deg)) * F.lit(cell_deg)).alias("cell_lon")
    cell_lat = (F.floor(F.col("lat") / F.lit(cell_deg)) * F.lit(cell_deg)).alias("cell_lat")
    return d.groupBy(cell_lon, cell_lat).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("id").alias("devices"),
        F.sum(-F.col("fuel_diff")).alias("fuel_lost"))


def lookback_rows(rows: DataFrame, as_of=None, days: int = 1) -> DataFrame:
    """Rows from 00:00 of ``as_of`` minus ``days`` on, with no upper bound.

    On a table partitioned by ``event_date`` the same bound on the
    partition column prunes the partitions before the bound.
    """
    start = lookback_start(as_of, days)
    kept = rows.where(F.col("timestamp") >= ntz_literal(start))
    if "event_date" in rows.columns:
        kept = kept.where(F.col("event_date") >= F.lit(start.date()))
    return kept


def fuel_drop_since(rows: DataFrame, as_of=None) -> DataFrame:
    """The daily fuel-drop rows: readings since yesterday's midnight with the
    event-order drop computed over the kept rows only.

    Columns ``id, timestamp, location, fuel_level, fuel_diff, seq``.
    """
    kept = lookback_rows(rows, as_of)
    return event_fuel_drop(kept).select("id", "timestamp", "location", "fuel_level",
                                        "fuel_diff", "seq")


def fuel_lookback_rows(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per device, the log rows the daily fuel job reads for ``as_of``."""
    kept = lookback_rows(log(spark, root), as_of)
    return kept.groupBy("id").agg(F.count(F.lit(1)).alias("rows"),
                                  F.min("timestamp").alias("first_ts"),
                                  F.max("timestamp").alias("last_ts"))


def fuel_report_oldest_first(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The daily fuel-drop rows numbered oldest first (then id, then seq).

    ``as_of`` defaults to the date of the latest reading in the log.
    """
    rows = log(spark, root)
    if as_of is None:
        latest = rows.agg(F.max("timestamp")).first()[0]
        as_of = latest.date() if latest is not None else None
    d = fuel_drop_since(rows, as_of)
    # Copies of a reading tie on (timestamp, id, seq); their differences
    # (the later copy has 0) order them, so positions are repeatable.
    order = [F.col("timestamp"), F.col("id"), F.col("seq"), F.col("fuel_diff").asc_nulls_first()]
    numbered = number_rows(d, order)
    return numbered.select("position", "id", "timestamp", "seq", "fuel_level", "fuel_diff")


def slow_fuel_theft(spark: SparkSession, root: str, normal_use: float = NORMAL_USE,
                    threshold: float = LOSS_THRESHOLD) -> DataFrame:
    """Fuel taken little by little: losses over many readings, each too small for the
    theft alert but above ``normal_use``, that add up to more than ``threshold``."""
    rows = log(spark, root).where(is_finite("fuel_level")).select("id", "timestamp", "seq", "fuel_level")
    return slow_losses(rows, normal_use, threshold).select("seq", "id", "loss_start", "timestamp", "excess")


# Expected-result SQL (DuckDB) stating what the reports above return.
_DISTINCT = "(SELECT DISTINCT * FROM iot_log)"


def _event_drop(src: str) -> str:
    return (f"(SELECT *, lag(fuel_level) OVER w - fuel_level AS drop, "
            f"row_number() OVER w AS rn FROM {src} {sql.EVENT_WINDOW})")


FUEL_DIFF_BY_ARRIVAL_SQL = f"""
SELECT seq, id, timestamp, fuel_level, fuel_diff FROM {sql.arrival_diff("iot_log", "timestamp")}"""

FUEL_THEFT_BACKFILL_SQL = f"""
SELECT id, timestamp, location, fuel_level, fuel_diff, seq
  FROM {sql.arrival_diff("iot_log", "timestamp")} WHERE fuel_diff < -10"""

FUEL_DROP_EVENT_ORDER_SQL = f"""
SELECT seq, id, timestamp, fuel_level, drop AS fuel_diff FROM {_event_drop("iot_log")}"""

EVENT_ORDER_THEFT_ALERTS_SQL = f"""
SELECT seq, id, timestamp, location, fuel_level, drop FROM {_event_drop("iot_log")}
 WHERE drop > 10"""

ARRIVAL_VS_EVENT_ALERTS_SQL = f"""
SELECT seq, id, timestamp, arrival_alert, event_alert FROM (
  SELECT *, coalesce(fuel_diff < -10, false) AS arrival_alert,
         coalesce(drop > 10, false) AS event_alert
    FROM {_event_drop(sql.arrival_diff(_DISTINCT, "timestamp"))})
 WHERE arrival_alert <> event_alert"""

DAILY_FUEL_USE_SQL = f"""
SELECT id, CAST(timestamp AS DATE) AS day, count(*) AS readings,
       coalesce(sum(drop) FILTER (WHERE drop > 0 AND drop <= 10), 0) AS used,
       coalesce(sum(drop) FILTER (WHERE drop > 10), 0) AS stolen,
       coalesce(sum(-drop) FILTER (WHERE drop < 0), 0) AS refuelled
  FROM {_event_drop(_DISTINCT)} GROUP BY 1, 2"""

THEFT_ALERTS_BY_TYPE_DAY_SQL = f"""
SELECT type, brand, CAST(timestamp AS DATE) AS day, count(*) AS alerts,
       count(DISTINCT id) AS devices
  FROM {sql.arrival_diff(_DISTINCT, "timestamp")} WHERE fuel_diff < -10 GROUP BY 1, 2, 3"""

TOP_THEFT_DEVICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, id) AS INTEGER) AS rank,
       id, alerts, stolen
  FROM (SELECT id, count(*) AS alerts, sum(drop) AS stolen
          FROM {_event_drop(_DISTINCT)} WHERE drop > 10 GROUP BY id)
QUALIFY rank <= 10"""

THEFT_HOTSPOTS_SQL = f"""
SELECT floor(lon / 0.01) * 0.01 AS cell_lon, floor(lat / 0.01) * 0.01 AS cell_lat,
       count(*) AS alerts, count(DISTINCT id) AS devices, sum(-fuel_diff) AS fuel_lost
  FROM {sql.located(sql.arrival_diff(_DISTINCT, "timestamp"))}
 WHERE fuel_diff < -10 AND lon IS NOT NULL GROUP BY 1, 2"""

REFUEL_EVENTS_SQL = f"""
SELECT seq, id, timestamp, location, fuel_level, -drop AS refuelled
  FROM {_event_drop(_DISTINCT)} WHERE drop < -10"""

FUEL_LOOKBACK_ROWS_SQL = """
SELECT id, count(*) AS rows, min(timestamp) AS first_ts, max(timestamp) AS last_ts
  FROM iot_log WHERE timestamp >= CAST(current_date - INTERVAL 1 DAY AS TIMESTAMP)
 GROUP BY id"""

FUEL_REPORT_OLDEST_FIRST_SQL = f"""
WITH s AS (SELECT CAST(CAST(max(timestamp) AS DATE) - INTERVAL 1 DAY AS TIMESTAMP) AS start
             FROM iot_log)
SELECT row_number() OVER (ORDER BY timestamp, id, seq, drop NULLS FIRST) AS position,
       id, timestamp, seq, fuel_level, drop AS fuel_diff
  FROM {_event_drop("(SELECT * FROM iot_log WHERE timestamp >= (SELECT start FROM s))")}"""

DAILY_FUEL_JOB_SQL = f"""
SELECT id, timestamp, location, fuel_level, drop AS fuel_diff
  FROM {_event_drop("(SELECT * FROM iot_log WHERE timestamp >= "
                    "CAST(current_date - INTERVAL 1 DAY AS TIMESTAMP))")}"""

DAILY_FUEL_RERUN_SAFE_SQL = f"""
WITH s AS (SELECT CAST(CAST(max(timestamp) AS DATE) - INTERVAL 1 DAY AS TIMESTAMP) AS start
             FROM iot_log)
SELECT id, timestamp, location, fuel_level, drop AS fuel_diff,
       CAST(timestamp AS DATE) AS event_date
  FROM {_event_drop("(SELECT * FROM iot_log WHERE timestamp >= (SELECT start FROM s))")}"""
