"""Segment speeds, the speeding job's bookmark and the daily fuel jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.timeutil import seconds_between
from fleetlens.operators.segments import violations, with_points, with_segments
from fleetlens.plans import jobs

T0 = dt.datetime(2022, 1, 25, 14, 0, 0)

# (seq, t, lat, metres, speed); one device, longitude 107.3 throughout.
SPEED_CASES = [
    (1, 0, -6.400, None, None),
    (2, 15, -6.401, 111.195, 7.413),
    (3, 30, -6.411, 1111.951, 74.130),
    (4, 45, -6.416, 555.975, 37.065),
    (5, 60, -6.422, 667.170, 44.478),
    (6, 60, -6.423, 111.195, None),
]


def _log(spark, cases=SPEED_CASES, device=7):
    rows = [(T0 + dt.timedelta(seconds=t), device, 50.0, f"POINT(107.3 {lat})", None, None,
             None, s) for s, t, lat, _, _ in cases]
    return spark.createDataFrame(rows, schemas.IOT_LOG)


@pytest.mark.parametrize("bucket_seconds", [1, 30, 3600])
def test_segment_speeds(spark, bucket_seconds):
    seg = with_segments(with_points(_log(spark)), bucket_seconds=bucket_seconds)
    got = {r.seq: r for r in seg.collect()}
    for s, _, _, metres, speed in SPEED_CASES:
        r = got[s]
        assert (r.metres is None) == (metres is None)
        if metres is not None:
            assert r.metres == pytest.approx(metres, abs=1e-3)
        assert (r.speed is None) == (speed is None)
        if speed is not None:
            assert r.speed == pytest.approx(speed, abs=1e-3)
    assert sorted(r.seq for r in violations(seg).collect()) == [3, 5]


def test_exactly_forty_is_not_a_violation(spark):
    df = spark.createDataFrame([(1, 40.0), (2, 40.000001), (3, None)], "seq long, speed double")
    assert [r.seq for r in violations(df).collect()] == [2]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_seconds_across_daylight_saving_gap(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 01:59:50' AS a, "
                       "TIMESTAMP_NTZ'2024-03-10 02:00:05' AS b")
        assert df.select(seconds_between("b", "a").alias("s")).first().s == 15
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _seed_speeding(spark, path, times):
    rows = [(7, T0 + dt.timedelta(seconds=t), "POINT(107.3 -6.4)", 50.0) for t in times]
    df = spark.createDataFrame(rows, schemas.SPEEDING)
    df.withColumn("event_date", F.to_date("timestamp")).write.mode("overwrite") \
        .partitionBy("event_date").parquet(path)


@pytest.mark.parametrize("bookmark, expected", [(None, [30, 60]), (30, [60]), (45, [])])
def test_speeding_job_bookmark(spark, workdir, bookmark, expected):
    log_path = os.path.join(workdir, "iot_log")
    _log(spark).write.parquet(log_path)
    speeding = os.path.join(workdir, "speeding")
    if bookmark is not None:
        _seed_speeding(spark, speeding, [bookmark])
    found = jobs.speeding_job(spark, log_path, speeding)
    got = sorted(int((r.timestamp - T0).total_seconds()) for r in found.collect())
    assert got == expected
    # A second run with no new log rows adds nothing.
    again = jobs.speeding_job(spark, log_path, speeding)
    assert again.count() == 0
    stored = jobs.read_partitioned(spark, speeding, schemas.SPEEDING).count()
    assert stored == len(expected) + (1 if bookmark is not None else 0)


# (timestamp, fuel_level, expected fuel_diff or "out"); as_of is 2022-01-26.
LOOKBACK = [
    (dt.datetime(2022, 1, 24, 23, 59, 59), 100.0, "out"),
    (dt.datetime(2022, 1, 25, 0, 0, 0), 50.0, None),
    (dt.datetime(2022, 1, 25, 12, 0, 0), 49.0, 1.0),
    (dt.datetime(2022, 1, 26, 0, 0, 5), 20.0, 29.0),
]


def _lookback_log(spark, path):
    rows = [(t, 3, f, "POINT(1 2)", None, None, None, i) for i, (t, f, _) in enumerate(LOOKBACK)]
    spark.createDataFrame(rows, schemas.IOT_LOG).write.parquet(path)


def test_daily_fuel_job_lookback(spark, workdir):
    log_path = os.path.join(workdir, "iot_log")
    _lookback_log(spark, log_path)
    out = os.path.join(workdir, "fuel_drop")
    got = jobs.daily_fuel_job(spark, log_path, out, as_of=dt.date(2022, 1, 26)).collect()
    by_time = {r.timestamp: r.fuel_diff for r in got}
    want = {t: d for t, _, d in LOOKBACK if d != "out"}
    assert by_time == want
    stored = jobs.read_partitioned(spark, out, schemas.FUEL_ROWS)
    assert stored.count() == 3
    assert {r.event_date for r in stored.collect()} == {dt.date(2022, 1, 25), dt.date(2022, 1, 26)}


def test_daily_fuel_rerun_is_idempotent(spark, workdir):
    log_path = os.path.join(workdir, "iot_log")
    _lookback_log(spark, log_path)
    out = os.path.join(workdir, "fuel_drop")
    # An older partition that a later run must not touch.
    old = [(3, dt.datetime(2022, 1, 20, 8, 0, 0), "POINT(1 2)", 70.0, 0.5)]
    spark.createDataFrame(old, schemas.FUEL_ROWS).withColumn("event_date", F.to_date("timestamp")) \
        .write.partitionBy("event_date").parquet(out)
    first = sorted(tuple(r) for r in jobs.daily_fuel_rerun_safe(
        spark, log_path, out, as_of=dt.date(2022, 1, 26)).collect())
    second = sorted(tuple(r) for r in jobs.daily_fuel_rerun_safe(
        spark, log_path, out, as_of=dt.date(2022, 1, 26)).collect())
    assert first == second and len(first) == 3
    everything = jobs.read_partitioned(spark, out, schemas.FUEL_ROWS)
    assert everything.count() == 4
    assert everything.where(F.col("event_date") == dt.date(2022, 1, 20)).count() == 1


def test_rerun_after_the_log_lost_a_day_leaves_no_old_rows(spark, workdir):
    day = dt.datetime(2026, 3, 1)
    # A log made up for the test: one device, readings on two days.
    rows = [(day + dt.timedelta(hours=h), 1, 50.0 - h, "POINT(1.0 1.0)", None, None, None, h) for h in (1, 2, 25, 26)]
    drops = os.path.join(workdir, "fuel_drop")
    for name, kept, expected in (("full", rows, 4), ("lost", rows[:2], 2)):
        log = os.path.join(workdir, name)
        spark.createDataFrame(kept, schemas.IOT_LOG).write.parquet(log)
        assert jobs.daily_fuel_rerun_safe(spark, log, drops, dt.date(2026, 3, 2)).count() == expected


def test_instants_are_utc_in_any_session_zone(spark):
    from fleetlens.operators.enrich import equipment_snapshot

    loaded = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    register = spark.createDataFrame([(1, "Loader", "C", 2020, 3, loaded)], schemas.EQUIPMENT)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
        for as_of, n in (("2026-03-02 10:00:00", 1), ("2026-03-02T09:59:59", 0), ("2026-03-02T17:00:00+07:00", 1)):
            assert equipment_snapshot(register, as_of).count() == n
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
