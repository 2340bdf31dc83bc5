"""Reports joining readings with the equipment register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timeutil import instant_to_epoch
from fleetlens.operators.enrich import (
    enrich_as_published,
    equipment_snapshot as snapshot_of,
    first_match_join,
)
from fleetlens.operators.fuel import THEFT_THRESHOLD, arrival_fuel_diff, is_theft
from fleetlens.plans import sql_parts as sql
from fleetlens.plans.common import decoded_readings, readings
from fleetlens.sources.tables import read_table

# The register is refreshed at every whole hour of this many seconds.
REFRESH_SECONDS = 3600


def equipment_snapshot(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One register row per device as enrichment sees it (optionally as of
    an instant): ``id, row_ord, type, brand, year_date, rows``."""
    snap = snapshot_of(read_table(spark, root, "equipment"), as_of)
    return snap.select("id", "row_ord", "type", "brand", "year_date", "rows")


def duplicate_equipment_ids(spark: SparkSession, root: str) -> DataFrame:
    """Register ids held by several rows, the winning row and whether the
    rows disagree on type, brand or year (NULLs equal, text exact)."""
    eq = read_table(spark, root, "equipment")
    return (eq.groupBy("id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("row_ord").alias("winner_row_ord"),
                 F.count_distinct(F.struct("type", "brand", "year")).alias("variants"))
            .where(F.col("rows") >= 2)
            .select("id", "rows", "winner_row_ord", (F.col("variants") > 1).alias("conflicting")))


def enrich_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every valid delivery once, with type, brand and model year of the
    first-loaded register row of its device (loaded_at ignored)."""
    snap = snapshot_of(read_table(spark, root, "equipment"))
    r = readings(spark, root).select("seq", "id", "epoch_s")
    return first_match_join(r, snap).select("seq", "id", "epoch_s", "type", "brand", "year_date")


def enrich_at_refresh(spark: SparkSession, root: str,
                      refresh_seconds: int = REFRESH_SECONDS) -> DataFrame:
    """Enrich each valid delivery with the register snapshot of the last
    refresh (every whole hour) at or before its publish time."""
    r = readings(spark, root).select("seq", "id", "publish_time")
    out = enrich_as_published(r, read_table(spark, root, "equipment"), refresh_seconds)
    return out.select("seq", "id", "snapshot_at", "type", "brand", "year_date")


def enrichment_misses(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries published before their device's first register row was
    visible: blank in the enriched log although the device is known now."""
    eq = read_table(spark, root, "equipment")
    first = (
        eq.groupBy("id").agg(F.min("loaded_at").alias("first_loaded")))
    r = readings(spark, root).select("seq", "id", "publish_time")
    out = r.join(first, "id").where(F.col("publish_time") < F.col("first_loaded"))
    wait = instant_to_epoch("first_loaded") - instant_to_epoch("publish_time")
    return out.select("seq", "id", "publish_time", "first_loaded", wait.alias("wait_s"))


def unknown_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices sending valid readings without any register row."""
    ids = (read_table(spark, root, "equipment").select("id").distinct())
    r = readings(spark, root).select("seq", "id").join(ids, "id", "left_anti")
    return r.groupBy("id").agg(F.count(F.lit(1)).alias("readings"),
                               F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def theft_alerts_enriched(spark: SparkSession, root: str,
                          threshold: float = THEFT_THRESHOLD) -> DataFrame:
    """Arrival-order theft alerts on the raw stream with the machine's
    type, brand and model year."""
    r = decoded_readings(spark, root, "seq", "id", "epoch_s", "fuel_level")
    d = arrival_fuel_diff(r, time_col="epoch_s")
    alerts = d.where(is_theft(F.col("fuel_diff"), threshold))
    snap = snapshot_of(read_table(spark, root, "equipment"))
    return first_match_join(alerts, snap).select(
        "seq", "id", "epoch_s", "fuel_level", "fuel_diff", "type", "brand", "year_date")


# Expected-result SQL (DuckDB) stating what the reports above return.
EQUIPMENT_SNAPSHOT_SQL = f"""
SELECT id, row_ord, type, brand, year_date, rows FROM {sql.SNAPSHOT}"""

DUPLICATE_EQUIPMENT_IDS_SQL = """
SELECT id, count(*) AS rows, min(row_ord) AS winner_row_ord,
       count(DISTINCT (type, brand, year)) > 1 AS conflicting
  FROM equipment GROUP BY id HAVING count(*) >= 2"""

ENRICH_READINGS_SQL = f"""
SELECT r.seq, r.id, r.epoch_s, s.type, s.brand, s.year_date
  FROM {sql.VALID_READINGS} r LEFT JOIN {sql.SNAPSHOT} s ON r.id = s.id"""

ENRICH_AT_REFRESH_SQL = f"""
SELECT seq, id, snapshot_at, type, brand,
       CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, 1, 1) END AS year_date FROM (
  SELECT r.seq, r.id, r.snapshot_at, e.type, e.brand, e.year,
         row_number() OVER (PARTITION BY r.seq ORDER BY e.row_ord) AS k
    FROM (SELECT *, to_timestamp(floor(epoch(publish_time) / 3600) * 3600) AS snapshot_at
            FROM {sql.VALID_READINGS}) r
    LEFT JOIN equipment e ON e.id = r.id AND e.loaded_at <= r.snapshot_at)
 WHERE k = 1"""

ENRICHMENT_MISSES_SQL = f"""
SELECT r.seq, r.id, r.publish_time, f.first_loaded,
       CAST(floor(epoch(f.first_loaded)) - floor(epoch(r.publish_time)) AS BIGINT) AS wait_s
  FROM {sql.VALID_READINGS} r
  JOIN (SELECT id, min(loaded_at) AS first_loaded FROM equipment GROUP BY id) f
    ON r.id = f.id
 WHERE r.publish_time < f.first_loaded"""

UNKNOWN_DEVICES_SQL = f"""
SELECT id, count(*) AS readings, min(seq) AS first_seq, max(seq) AS last_seq
  FROM {sql.VALID_READINGS} WHERE id NOT IN (SELECT id FROM equipment WHERE id IS NOT NULL)
 GROUP BY id"""

THEFT_ALERTS_ENRICHED_SQL = f"""
SELECT a.seq, a.id, a.epoch_s, a.fuel_level, a.fuel_diff, s.type, s.brand, s.year_date
  FROM {sql.arrival_diff(sql.VALID_READINGS, "epoch_s")} a
  LEFT JOIN {sql.SNAPSHOT} s ON a.id = s.id
 WHERE a.fuel_diff < -10"""
