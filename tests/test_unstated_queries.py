"""Queries whose result SQL cannot state exactly: percentiles within their
rank bound, reprojection through an independent forward projection, and
replayed messages through an exact round trip."""

import json
import math
import os

import numpy as np
import pytest

from fleetlens.plans import geometry_reports, message_reports, runs, speed_reports
from fleetlens.sources.messages import read_message_stream
from fleetlens.sources.tables import read_table
from fleetlens.streaming.jobs import start_fuel_diff
from tests.compare import duckdb_frame
from tests.conftest import data_root
from tests.test_geometry import forward_utm


def _rank_ok(values, q, p, tol=0.01):
    """True when ``q`` sits within ``tol * n`` ranks of the exact ``p`` rank."""
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    target = p * n
    lo = np.searchsorted(v, q, side="left")
    hi = np.searchsorted(v, q, side="right")
    return lo - tol * n - 1 <= target <= hi + tol * n + 1


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_speed_quantiles_within_rank_bound(spark, sf):
    root = data_root(sf)
    speeds = duckdb_frame(root, "SELECT type, speed FROM " + speed_reports.sql.segments(
        "(SELECT DISTINCT * FROM iot_log)") + " WHERE speed IS NOT NULL")
    got = speed_reports.speed_quantiles_by_type(spark, root).collect()
    assert len(got) == speeds["type"].nunique(dropna=False)
    for r in got:
        vals = speeds[speeds["type"].isna()]["speed"] if r.type is None \
            else speeds[speeds["type"] == r.type]["speed"]
        assert r.n == len(vals)
        for q, p in ((r.p50, 0.5), (r.p95, 0.95), (r.p99, 0.99)):
            assert _rank_ok(vals, q, p)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_arrival_delay_quantiles_within_rank_bound(spark, sf):
    root = data_root(sf)
    delays = duckdb_frame(root, f"""
        SELECT CAST({message_reports.sql.ntz("epoch_s")} AS DATE) AS day,
               epoch(publish_time) - epoch_s AS delay
          FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY seq) AS k
                  FROM {message_reports.sql.VALID_READINGS})
         WHERE k = 1""")
    delays["day"] = delays["day"].astype(str)
    got = message_reports.arrival_delay_quantiles(spark, root).collect()
    assert len(got) == delays["day"].nunique()
    for r in got:
        vals = delays[delays["day"] == str(r.day)]["delay"]
        assert r.n == len(vals)
        for q, p in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert _rank_ok(vals, q, p)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_utm_fixes_round_trip(spark, sf):
    root = data_root(sf)
    fixes = {r.fix_id: r for r in read_table(spark, root, "utm_fixes").collect()}
    got = geometry_reports.utm_to_latlon(spark, root).collect()
    assert len(got) == len(fixes)
    for r in got:
        f = fixes[r.fix_id]
        band = (f.band or "").upper()
        valid = (f.easting is not None and f.band is not None and len(band) == 1
                 and "C" <= band <= "X" and 1 <= f.zone <= 60
                 and 100_000 <= f.easting <= 900_000 and 0 <= f.northing <= 10_000_000)
        assert (r.lat is not None) == valid, f
        if valid:
            e, n = forward_utm(r.lat, r.lon, f.zone, band <= "M")
            assert math.isclose(e, f.easting, abs_tol=1e-3)
            assert math.isclose(n, f.northing, abs_tol=1e-3)


def test_dead_reckoned_latlon_round_trip(spark):
    root = data_root("sf0.01")
    tracks = {(r.id, r.step): r for r in geometry_reports.dead_reckon_tracks(spark, root).collect()}
    for r in geometry_reports.dead_reckon_latlon(spark, root).collect():
        e, n = forward_utm(r.lat, r.lon, 48, True)
        t = tracks[(r.id, r.step)]
        assert math.isclose(e, t.easting, abs_tol=1e-3)
        assert math.isclose(n, t.northing, abs_tol=1e-3)


def test_replay_round_trip_and_arrival_order(spark, workdir):
    root = data_root("odd")
    out = os.path.join(workdir, "replay-run")
    replay = runs.replay_offline_readings(spark, root, out, files=4).collect()
    offline = read_table(spark, root, "offline_readings").collect()
    assert len(replay) == len(offline)
    assert len({r.seq for r in replay}) == len(replay)
    decoded = []
    for r in replay:
        body = json.loads(bytes(r.value).decode("utf-8"))
        assert set(body) == {"timestamp", "id", "x", "y", "fuel_level"}
        assert r.key == str(body["id"])
        decoded.append((body["id"], body["timestamp"], body["x"], body["y"], body["fuel_level"]))
    key = lambda t: tuple("nan" if isinstance(v, float) and v != v else str(v) for v in t)
    assert sorted(map(key, decoded)) == sorted(map(key, (tuple(r) for r in offline)))
    by_id = {}
    for r, d in sorted(zip(replay, decoded), key=lambda p: p[0].seq):
        by_id.setdefault(d[0], []).append(d[1])
    assert all(ts == sorted(ts) for ts in by_id.values())
    # Replayed in one-file micro-batches, the stream sees the same readings.
    q = start_fuel_diff(read_message_stream(spark, f"{out}/replay", max_files_per_trigger=1),
                        os.path.join(workdir, "diff"), os.path.join(workdir, "ckpt"))
    q.awaitTermination()
    valid = [d for d in decoded if d[4] is not None and d[4] == d[4]
             and -90 <= d[2] <= 90 and -180 <= d[3] <= 180]
    assert spark.read.parquet(os.path.join(workdir, "diff")).count() == len(valid)


def test_replay_files_arrive_in_seq_order(spark, workdir):
    import pyarrow.parquet as pq

    out = os.path.join(workdir, "replay-files")
    runs.replay_offline_readings(spark, data_root("sf0.01"), out, files=5).count()
    folder = f"{out}/replay"
    files = sorted((f for f in os.listdir(folder) if f.endswith(".parquet")),
                   key=lambda f: os.path.getmtime(os.path.join(folder, f)))
    assert 1 < len(files) <= 5
    previous_max = None
    for f in files:
        seqs = pq.read_table(os.path.join(folder, f), columns=["seq"]).column("seq").to_pylist()
        assert seqs == sorted(seqs)
        if previous_max is not None:
            assert seqs[0] > previous_max
        previous_max = seqs[-1]
