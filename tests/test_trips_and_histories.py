"""Trips, thefts and the tables that streams and batch jobs share, compared with
plain Python over the small tables."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import runs, site_reports
from fleetlens.plans.common import located, log, readings
from fleetlens.plans.fuel_reports import theft_alerts_by_arrival
from fleetlens.sources.tables import read_table
from fleetlens.streaming import histories
from tests.conftest import data_root

SMALL = ["sf0.001", "odd"]


def metres(a, b):
    lat1, lat2 = math.radians(a.lat), math.radians(b.lat)
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * \
        math.sin(math.radians(b.lon - a.lon) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(half)))


def device_rows(spark, root):
    """Each distinct log row by device, in event order."""
    devices = defaultdict(list)
    for row in {r.seq: r for r in located(log(spark, root)).collect()}.values():
        devices[row.id].append(row)
    return {i: sorted(rows, key=lambda r: (r.timestamp, r.seq)) for i, rows in devices.items()}


@pytest.mark.parametrize("sf", SMALL)
def test_trips(spark, sf):
    want = {}
    for device, rows in device_rows(spark, data_root(sf)).items():
        trips = []
        for i, row in enumerate(rows):
            if not i or (row.timestamp - rows[i - 1].timestamp).total_seconds() >= 300:
                trips.append([])
            trips[-1].append(row)
        for trip in trips:
            fixes = [r for r in trip if r.lon is not None]
            fuel = [r.fuel_level for r in trip if r.fuel_level is not None] or [None]
            want[device, trip[0].timestamp] = (trip[-1].timestamp, len(trip), fuel[0], fuel[-1],
                                               sum(map(metres, fixes, fixes[1:])))
    got = site_reports.device_trips(spark, data_root(sf)).collect()
    assert len(got) == len(want)
    for r in got:
        *exact, way = want[r.id, r.trip_start]
        assert [r.trip_end, r.readings, r.fuel_start, r.fuel_end] == exact
        assert r.metres == pytest.approx(way, abs=1e-3)


@pytest.mark.parametrize("sf, radius, window", [("sf0.001", 1000, 900), ("odd", 20_000, 86_400)])
def test_machines_near_thefts(spark, sf, radius, window):
    devices = device_rows(spark, data_root(sf))
    everyone = [r for rows in devices.values() for r in rows if r.lon is not None]
    want = {}
    for rows in devices.values():
        for before, row in zip(rows, rows[1:]):
            if None in (before.fuel_level, row.fuel_level) or before.fuel_level - row.fuel_level <= 10:
                continue
            near = [(metres(row, r), r.id) for r in everyone if row.lon is not None and r.id != row.id
                    and abs((r.timestamp - row.timestamp).total_seconds()) <= window]
            near = [n for n in near if n[0] <= radius]
            want[row.seq] = (len({i for _, i in near}), min(near, default=(None, None))[0])
    got = site_reports.machines_near_thefts(spark, data_root(sf), radius, window).collect()
    assert len(got) == len(want) > 0
    for r in got:
        assert r.machines == want[r.seq][0]
        assert r.nearest_m == (want[r.seq][1] and pytest.approx(want[r.seq][1], abs=1e-3))


def test_theft_ledger_holds_both_sources_once(spark, workdir):
    root = data_root("sf0.001")
    first = histories.fuel_theft_ledger(spark, root, workdir).collect()
    again = histories.fuel_theft_ledger(spark, root, workdir).collect()
    assert Counter(first) == Counter(again)
    stored = {r.seq for r in theft_alerts_by_arrival(log(spark, root)).collect()}
    assert {r.seq for r in first if r.source == "backfill"} == stored != set()
    assert any(r.source == "stream" for r in first)
    assert len({(r.source, r.seq) for r in first}) == len(first)


def test_messages_to_speeding(spark, workdir):
    root = data_root("sf0.001")
    bookmark = read_table(spark, root, "speeding").agg(F.max("timestamp")).first()[0]
    rows = [(r.id, r.timestamp, 0, r.seq, r) for r in located(log(spark, root)).collect()]
    sent = readings(spark, root).withColumns({"lon": F.col("y"), "lat": F.col("x")})
    rows += [(r.id, r.timestamp, 1, r.seq, r) for r in sent.collect()]
    rows = sorted((r for r in rows if r[1] > bookmark), key=lambda r: r[:4])
    want = Counter()
    for (i, t, *_, a), (j, u, *_, b) in zip(rows, rows[1:]):
        seconds = (u - t).total_seconds()
        if i == j and seconds and None not in (a.lon, b.lon) and metres(a, b) / seconds > 40:
            want[j, u] += 1
    got = histories.messages_to_speeding(spark, root, workdir).collect()
    assert Counter((r.id, r.timestamp) for r in got) == want != Counter()
    assert histories.messages_to_speeding(spark, root, workdir).count() == 0


def test_fuel_catch_up_replaces_each_date(spark, workdir):
    root = data_root("sf0.001")
    want = Counter()
    rows = sorted(log(spark, root).collect(), key=lambda r: (r.id, r.timestamp, r.seq))
    for before, row in zip([None, *rows], rows):
        same = before and (before.id, before.timestamp.date()) == (row.id, row.timestamp.date())
        known = same and None not in (before.fuel_level, row.fuel_level)
        want[row.id, row.timestamp, before.fuel_level - row.fuel_level if known else None] += 1
    for _ in range(2):
        got = runs.daily_fuel_catch_up(spark, root, workdir).collect()
        assert Counter((r.id, r.timestamp, r.fuel_diff) for r in got) == want


@pytest.mark.parametrize("sf", SMALL)
def test_merged_readings(spark, sf, workdir):
    root = data_root(sf)
    def values(r):
        return r.id, r.epoch_s, r.x, r.y, r.fuel_level
    sent = {values(r) for r in readings(spark, root).collect()}
    kept = {values(r) for r in read_table(spark, root, "offline_readings").collect()
            if -90 <= r.x <= 90 and -180 <= r.y <= 180 and 946684800 <= r.epoch_s < 4102444800
            and r.fuel_level is not None and math.isfinite(r.fuel_level)}
    got = runs.merge_recovered_readings(spark, root, workdir).collect()
    assert len(got) == len(sent | kept)
    for r in got:
        v = values(r)
        assert r.source == ("both" if v in sent and v in kept else "stream" if v in sent else "offline")
