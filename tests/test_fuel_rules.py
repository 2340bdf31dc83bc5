"""The two fuel rules on hand-built readings, and the streaming state."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators.fuel import arrival_fuel_diff, event_fuel_drop, is_theft
from fleetlens.sources.messages import read_message_stream
from fleetlens.streaming.jobs import start_fuel_diff, start_fuel_theft

T0 = dt.datetime(2022, 1, 25, 14, 0, 0)
EPOCH0 = 1643119200

# (seq, id, t, fuel_level, arrival-order diff, event-order drop)
CASES = [
    (1, 1, 0, 100.0, None, None),      # first reading
    (2, 1, 15, 99.5, -0.5, 0.5),       # normal use
    (3, 1, 30, 89.5, -10.0, 10.0),     # exactly on the threshold
    (4, 1, 45, 44.75, -44.75, 44.75),  # theft
    (5, 1, 60, 100.0, 55.25, -55.25),  # refuel
    (6, 2, 0, 100.0, None, None),      # state is per device
    (7, 2, 30, 50.0, -50.0, 50.0),     # theft
    (8, 2, 15, 100.0, -50.0, 0.0),     # late: the sign flips
    (9, 2, 45, 50.0, -50.0, 0.0),      # compared with the late row
    (10, 3, 0, 80.0, None, None),      # first reading
    (11, 3, 0, 60.0, -20.0, 20.0),     # equal times: no flip
]
ALERTS = {4, 7, 8, 9, 11}


def _log(spark):
    rows = [(T0 + dt.timedelta(seconds=t), i, f, "POINT(107.3 -6.4)", None, None, None, s)
            for s, i, t, f, _, _ in CASES]
    return spark.createDataFrame(rows, schemas.IOT_LOG)


@pytest.mark.parametrize("rows", [1, 2, 1000])
def test_arrival_rule(spark, rows):
    got = {r.seq: r.fuel_diff for r in
           arrival_fuel_diff(_log(spark), bucket_rows=rows).collect()}
    for s, _, _, _, want, _ in CASES:
        assert got[s] == pytest.approx(want) if want is not None else got[s] is None
    alerts = {r.seq for r in arrival_fuel_diff(_log(spark))
              .where(is_theft(F.col("fuel_diff"))).collect()}
    assert alerts == ALERTS


@pytest.mark.parametrize("bucket_seconds", [1, 20, 3600])
def test_event_drop(spark, bucket_seconds):
    got = {r.seq: r.fuel_diff for r in
           event_fuel_drop(_log(spark), bucket_seconds=bucket_seconds).collect()}
    for s, _, _, _, _, want in CASES:
        assert got[s] == pytest.approx(want) if want is not None else got[s] is None


def test_null_levels_give_null(spark):
    rows = [(T0, 1, 50.0, None, None, None, None, 1),
            (T0 + dt.timedelta(seconds=15), 1, None, None, None, None, None, 2),
            (T0 + dt.timedelta(seconds=30), 1, 20.0, None, None, None, None, 3)]
    df = spark.createDataFrame(rows, schemas.IOT_LOG)
    got = {r.seq: r.fuel_diff for r in arrival_fuel_diff(df).collect()}
    assert got == {1: None, 2: None, 3: None}


def _write_messages(spark, folder, seqs):
    rows = []
    for s, i, t, f, _, _ in CASES:
        if s in seqs:
            body = json.dumps({"timestamp": EPOCH0 + t, "id": i, "x": -6.4, "y": 107.3,
                               "fuel_level": f}).encode()
            rows.append((s, f"m{s}", str(i), T0 + dt.timedelta(seconds=100 + s), body))
    spark.createDataFrame(rows, schemas.GPS_MESSAGES).coalesce(1).write.mode("append") \
        .parquet(folder)


def test_stream_equals_batch_across_batches_and_restart(spark, workdir):
    src = os.path.join(workdir, "messages")
    # Three files, written one after the other in seq ranges.
    _write_messages(spark, src, {1, 2, 3, 6})
    _write_messages(spark, src, {4, 7, 8, 10})
    out, ckpt = os.path.join(workdir, "diff"), os.path.join(workdir, "ckpt")
    q = start_fuel_diff(read_message_stream(spark, src, max_files_per_trigger=1), out, ckpt)
    q.awaitTermination()
    assert q.lastProgress is not None
    # New input after a stop; the restart resumes from the checkpoint.
    _write_messages(spark, src, {5, 9, 11})
    q = start_fuel_diff(read_message_stream(spark, src, max_files_per_trigger=1), out, ckpt)
    q.awaitTermination()
    got = spark.read.parquet(out).collect()
    assert sorted(r.seq for r in got) == list(range(1, 12))
    by_seq = {r.seq: r.fuel_diff for r in got}
    for s, _, _, _, want, _ in CASES:
        assert by_seq[s] == pytest.approx(want) if want is not None else by_seq[s] is None


def test_theft_stream_alerts_once(spark, workdir):
    src = os.path.join(workdir, "messages")
    _write_messages(spark, src, {s for s, *_ in CASES})
    out, ckpt = os.path.join(workdir, "theft"), os.path.join(workdir, "ckpt")
    for _ in range(2):
        q = start_fuel_theft(read_message_stream(spark, src), out, ckpt)
        q.awaitTermination()
    got = spark.read.parquet(out).collect()
    assert sorted(r.seq for r in got) == sorted(ALERTS)
    r4 = [r for r in got if r.seq == 4][0]
    assert r4.timestamp == T0 + dt.timedelta(seconds=45)
    assert (r4.lon, r4.lat, r4.location) == (107.3, -6.4, "POINT(107.3 -6.4)")


def test_stream_equals_batch_on_the_message_table(spark, workdir):
    from fleetlens.plans.message_reports import stateful_fuel_diff_batch
    from fleetlens.sources.messages import write_in_order
    from fleetlens.sources.tables import read_table
    from tests.conftest import data_root

    root = data_root("sf0.001")
    src = os.path.join(workdir, "ranges")
    write_in_order(read_table(spark, root, "gps_messages"), src, files=4)
    out, ckpt = os.path.join(workdir, "diff"), os.path.join(workdir, "ckpt")
    q = start_fuel_diff(read_message_stream(spark, src, max_files_per_trigger=1), out, ckpt)
    q.awaitTermination()
    assert len(q.recentProgress) >= 4
    stream = {r.seq: r.fuel_diff for r in spark.read.parquet(out).collect()}
    batch = {r.seq: r.fuel_diff for r in stateful_fuel_diff_batch(spark, root).collect()}
    assert stream.keys() == batch.keys()
    for seq, want in batch.items():
        assert stream[seq] == pytest.approx(want) if want is not None else stream[seq] is None
