"""Enrichment of readings from the equipment register.

The register may hold several rows for one device id. Enrichment takes
``type``, ``brand`` and ``year`` together from the single row with the lowest
``row_ord`` (the first loaded), never blending rows, and keeps every reading
exactly once: devices without a register row pass through with NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.timeutil import instant_to_epoch, utc_instant, year_to_date


def equipment_snapshot(equipment: DataFrame, as_of=None) -> DataFrame:
    """One row per id: ``id, row_ord, type, brand, year, year_date, rows``.

    ``as_of`` (a datetime or ISO text, UTC unless it names a zone, or a Column)
    keeps only rows loaded at or before it. ``rows`` counts the id's considered rows.
    """
    rows = equipment
    if as_of is not None:
        rows = rows.where(F.col("loaded_at") <= utc_instant(as_of))
    winner = F.min_by(F.struct("row_ord", "type", "brand", "year"), F.col("row_ord"))
    snap = rows.groupBy("id").agg(winner.alias("w"), F.count(F.lit(1)).alias("rows"))
    return snap.select(
        "id",
        F.col("w.row_ord").alias("row_ord"),
        F.col("w.type").alias("type"),
        F.col("w.brand").alias("brand"),
        F.col("w.year").alias("year"),
        year_to_date(F.col("w.year")).alias("year_date"),
        "rows",
    )


def first_match_join(readings: DataFrame, snapshot: DataFrame, key: str = "id") -> DataFrame:
    """Left join of readings with a one-row-per-key snapshot on ``key``.

    Adds ``type``, ``brand`` and ``year_date``. Adaptive execution broadcasts
    the snapshot when its measured size allows.
    """
    dim = snapshot.select(F.col("id").alias(key), "type", "brand", "year_date")
    return readings.join(dim, key, "left")


def snapshot_versions(equipment: DataFrame) -> DataFrame:
    """The register's winning row per device over time.

    One row per device and distinct ``loaded_at``: from ``valid_from`` (that
    load) until ``valid_to`` (the next load of the device, NULL for none),
    an hourly refresh sees the row with the lowest ``row_ord`` among those
    loaded so far. Groups are the register rows of one device.
    """
    by_load = Window.partitionBy("id").orderBy("loaded_at", "row_ord").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    best = F.min(F.struct("row_ord", "type", "brand", "year")).over(by_load)
    rows = equipment.withColumn("best", best)
    # Keep the state after the last row of each load time.
    per_time = rows.groupBy("id", "loaded_at").agg(F.min("best").alias("best"))
    nxt = Window.partitionBy("id").orderBy("loaded_at")
    return per_time.select(
        "id", F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(nxt).alias("valid_to"),
        F.col("best.type").alias("type"), F.col("best.brand").alias("brand"),
        year_to_date(F.col("best.year")).alias("year_date"))


def enrich_as_published(readings: DataFrame, equipment: DataFrame, refresh_seconds: int) -> DataFrame:
    """Left join of readings with the register as it stood at the last refresh at or
    before their ``publish_time``; refreshes come every ``refresh_seconds`` of the clock.

    Adds ``snapshot_at``, ``type``, ``brand`` and ``year_date``. The result depends on the
    rows alone, so a replay repeats it however it is cut into micro-batches.
    """
    published = instant_to_epoch("publish_time")
    due = F.timestamp_seconds(published - F.pmod(published, F.lit(refresh_seconds)))
    rows, versions = readings.withColumn("snapshot_at", due), snapshot_versions(equipment)
    seen = ((rows["id"] == versions["id"]) & (versions["valid_from"] <= rows["snapshot_at"])
            & (versions["valid_to"].isNull() | (rows["snapshot_at"] < versions["valid_to"])))
    return rows.join(versions, seen, "left").select(rows["*"], "type", "brand", "year_date")
