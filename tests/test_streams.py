"""Streaming jobs: exactly-once output across restarts, rejects with their
reason, two outputs from one source, and the feed monitor."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.sources.messages import read_message_stream
from fleetlens.streaming.jobs import (
    RegisterSnapshot,
    read_log_output,
    start_iot_log,
    start_telemetry_app,
    start_window_counts,
    window_counts,
)

T0 = dt.datetime(2022, 1, 25, 14, 0, 0, tzinfo=dt.timezone.utc)
EPOCH0 = 1643119200


def _body(i, t, fuel, x=-6.4, y=107.3):
    return json.dumps({"timestamp": EPOCH0 + t, "id": i, "x": x, "y": y,
                       "fuel_level": fuel}).encode()


# Deliveries made up for the test, one bad body of each kind among them.
BATCH_1 = [(1, _body(1, 0, 100.0), 0), (2, _body(2, 5, 80.0), 10),
           (3, b"{bad", 20), (4, _body(1, 15, 60.0), 40)]
BATCH_2 = [(5, _body(1, 30, 59.0, x=120.0), 50), (6, _body(2, 35, 20.0), 70),
           (7, _body(9, 40, 10.0), 95)]


def _write(spark, folder, batch):
    rows = [(s, f"m{s}", None, T0 + dt.timedelta(seconds=p), v) for s, v, p in batch]
    spark.createDataFrame(rows, schemas.GPS_MESSAGES).coalesce(1).write.mode("append") \
        .parquet(folder)


def _equipment(spark, folder):
    rows = [(1, "Dump Truck", "A", 2015, 0, T0), (2, "Dozer", None, 0, 1, T0),
            (2, "Grader", "B", 2010, 2, T0)]
    spark.createDataFrame(rows, schemas.EQUIPMENT).write.parquet(folder)


def test_log_stream_restart_neither_loses_nor_repeats(spark, workdir):
    src, eq = os.path.join(workdir, "msgs"), os.path.join(workdir, "equipment")
    _equipment(spark, eq)
    _write(spark, src, BATCH_1)
    out, rej, ckpt = (os.path.join(workdir, n) for n in ("log", "rejects", "ckpt"))

    def run():
        q = start_iot_log(read_message_stream(spark, src, 1), RegisterSnapshot(spark, eq),
                          out, ckpt, rejects_path=rej)
        q.awaitTermination()

    run()
    _write(spark, src, BATCH_2)
    run()
    run()
    log = read_log_output(spark, out).orderBy("seq").collect()
    assert [r.seq for r in log] == [1, 2, 4, 6, 7]
    assert [(r.type, r.brand, r.year) for r in log] == [
        ("Dump Truck", "A", dt.date(2015, 1, 1)), ("Dozer", None, None),
        ("Dump Truck", "A", dt.date(2015, 1, 1)), ("Dozer", None, None), (None, None, None)]
    assert log[0].timestamp == dt.datetime(2022, 1, 25, 14, 0, 0)
    assert log[0].location == "POINT(107.3 -6.4)" and (log[0].lon, log[0].lat) == (107.3, -6.4)
    assert {r.event_date for r in log} == {dt.date(2022, 1, 25)}
    rejects = spark.read.parquet(rej).orderBy("seq").collect()
    assert [(r.seq, r.reason) for r in rejects] == [(3, "not_json"), (5, "out_of_range")]


def test_two_outputs_from_one_source(spark, workdir):
    src, eq = os.path.join(workdir, "msgs"), os.path.join(workdir, "equipment")
    _equipment(spark, eq)
    _write(spark, src, BATCH_1 + BATCH_2)
    out = os.path.join(workdir, "app")
    for _ in range(2):
        for q in start_telemetry_app(spark, src, eq, out):
            q.awaitTermination()
    assert spark.read.parquet(f"{out}/iot_log").count() == 5
    alerts = spark.read.parquet(f"{out}/fuel_theft").collect()
    # Device 1: 100 -> 60 is a theft; device 2: 80 -> 20 is a theft.
    assert sorted(r.seq for r in alerts) == [4, 6]
    assert sorted(r.fuel_diff for r in alerts) == [-60.0, -40.0]


def test_window_counts_survive_restart(spark, workdir):
    src = os.path.join(workdir, "msgs")
    _write(spark, src, BATCH_1)
    out, ckpt = os.path.join(workdir, "counts"), os.path.join(workdir, "ckpt")
    q = start_window_counts(read_message_stream(spark, src), out, ckpt)
    q.awaitTermination()
    _write(spark, src, BATCH_2)
    for _ in range(2):
        q = start_window_counts(read_message_stream(spark, src), out, ckpt)
        q.awaitTermination()
    got = {r.window_start.replace(tzinfo=None): (r.deliveries, r.rejected)
           for r in window_counts(spark, out).collect()}
    base = dt.datetime(2022, 1, 25, 14, 0, 0)
    assert got == {base: (3, 1), base + dt.timedelta(seconds=30): (2, 1),
                   base + dt.timedelta(seconds=60): (1, 0),
                   base + dt.timedelta(seconds=90): (1, 0)}
    assert window_counts(spark, out).where(F.col("window_end").isNull()).count() == 0


def test_speeding_job_runs_on_the_stream_output(spark, workdir):
    from fleetlens.plans import jobs

    src, eq = os.path.join(workdir, "msgs"), os.path.join(workdir, "equipment")
    _equipment(spark, eq)
    # Device 1 moves 0.01 degrees of latitude (about 1.1 km) in 15 s: 74 m/s.
    _write(spark, src, [(1, _body(1, 0, 90.0, x=-6.40), 0), (2, _body(1, 15, 89.0, x=-6.41), 16),
                        (3, _body(1, 30, 88.0, x=-6.4101), 31)])
    out, ckpt = os.path.join(workdir, "log"), os.path.join(workdir, "ckpt")
    q = start_iot_log(read_message_stream(spark, src), RegisterSnapshot(spark, eq), out, ckpt)
    q.awaitTermination()
    speeding = os.path.join(workdir, "speeding")
    found = jobs.speeding_job(spark, out, speeding).collect()
    assert [(r.id, r.timestamp) for r in found] == [(1, dt.datetime(2022, 1, 25, 14, 0, 15))]
    assert found[0].speed == pytest.approx(74.13, abs=0.01)
    assert jobs.speeding_job(spark, out, speeding).count() == 0


def test_streamed_and_backfilled_alerts_are_read_together(spark, workdir):
    from fleetlens.plans import jobs
    from fleetlens.streaming.jobs import read_theft_alerts, start_fuel_theft

    src, out = os.path.join(workdir, "msgs"), os.path.join(workdir, "fuel_theft")
    ckpt, log = os.path.join(workdir, "ckpt"), os.path.join(workdir, "log")
    _write(spark, src, BATCH_1)

    def run():
        start_fuel_theft(read_message_stream(spark, src, 1), out, ckpt).awaitTermination()

    run()
    # A stored log made up for the test: device 3 loses 30.
    rows = [(T0.replace(tzinfo=None) + dt.timedelta(seconds=s), 3, fuel, "POINT(1.0 1.0)", None, None, None, s)
            for s, fuel in ((1, 90.0), (2, 60.0))]
    spark.createDataFrame(rows, schemas.IOT_LOG).write.parquet(log)
    jobs.fuel_theft_backfill_job(spark, log, out)
    _write(spark, src, BATCH_2)
    run()
    run()
    alerts = read_theft_alerts(spark, out).collect()
    assert sorted((r.id, r.fuel_diff) for r in alerts) == [(1, -40.0), (2, -60.0), (3, -30.0)]


def test_streams_without_output_return_no_rows(spark, workdir):
    from fleetlens.streaming import runs

    # Made up for the test: one root has no alert, the other no valid delivery.
    for name, batch, readings in (("calm", [(1, _body(1, 0, 50.0), 0)], 1), ("bad", [(1, b"{bad", 0)], 0)):
        root = os.path.join(workdir, name)
        _write(spark, f"{root}/gps_messages.parquet", batch)
        _equipment(spark, f"{root}/equipment.parquet")
        assert runs.fuel_theft_stream(spark, root, f"{root}/theft").count() == 0
        assert runs.iot_log_stream(spark, root, f"{root}/log").count() == readings
        counts = runs.telemetry_stream_app(spark, root, f"{root}/app").collect()
        assert {r.name: r.rows for r in counts} == {"iot_log": readings, "fuel_theft": 0}


def test_register_reload_changes_later_rows_only(spark, workdir):
    src, eq = os.path.join(workdir, "msgs"), os.path.join(workdir, "equipment")
    _equipment(spark, eq)
    _write(spark, src, [(1, _body(9, 0, 50.0), 0)])
    clock = iter([0.0, 4000.0])
    snapshot = RegisterSnapshot(spark, eq, clock=lambda: next(clock))
    out, ckpt = os.path.join(workdir, "log"), os.path.join(workdir, "ckpt")
    start_iot_log(read_message_stream(spark, src), snapshot, out, ckpt).awaitTermination()
    spark.createDataFrame([(9, "Loader", "C", 2020, 3, T0)], schemas.EQUIPMENT).write.mode("append").parquet(eq)
    _write(spark, src, [(2, _body(9, 15, 49.0), 15)])
    start_iot_log(read_message_stream(spark, src), snapshot, out, ckpt).awaitTermination()
    assert [(r.seq, r.type) for r in read_log_output(spark, out).orderBy("seq").collect()] == [(1, None), (2, "Loader")]
