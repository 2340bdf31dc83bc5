"""Readings of machines under one serial: the split costs as little as any."""

import datetime as dt
import math
import random
from functools import cache

import pytest

from fleetlens.operators import units
from fleetlens.plans import site_reports
from fleetlens.sources.tables import read_parquet
from tests.conftest import data_root


def least_cost(ways, most):
    """Tries every choice of previous readings."""
    @cache
    def rest(j, taken):
        if j == len(ways):
            return 0.0
        return min([most + rest(j + 1, taken)]
                   + [cost + rest(j + 1, taken | {i}) for i, cost in ways[j].items() if i not in taken])
    return rest(0, frozenset())


@pytest.mark.parametrize("seed", range(150))
def test_assignment_costs_as_little_as_any(seed):
    rng = random.Random(seed)
    n, most = rng.randrange(1, 10), rng.choice([5, 20])
    ways = [{i: rng.choice([rng.random() * most, 3.0]) for i in range(j) if rng.random() < 0.7} for j in range(n)]
    found = units.cheapest_previous(ways, most)
    used = [i for i in found if i is not None]
    assert len(set(used)) == len(used)
    assert math.isclose(sum(most if i is None else ways[j][i] for j, i in enumerate(found)), least_cost(ways, most))


def cost_of(rows, max_m, max_s):
    """Checks the tracks' columns against their rows and adds up what the split costs."""
    last, total = {}, 0.0
    for r in sorted(rows, key=lambda r: (r.id, r.timestamp, r.seq)):
        before = last.get(r.track)
        if before is None:
            assert r.track == r.seq and r.speed is None and r.fuel_drop is None
            total += max_m
        else:
            seconds = (r.timestamp - before.timestamp).total_seconds()
            metres = units.metres_between(*[(math.radians(p.lon), math.radians(p.lat)) for p in (before, r)])
            assert before.id == r.id and seconds <= max_s and metres <= max_m
            assert r.speed is None if seconds == 0 else math.isclose(r.speed, metres / seconds, abs_tol=1e-6)
            drop = None if None in (r.fuel_level, before.fuel_level) else before.fuel_level - r.fuel_level
            assert r.fuel_drop is None if drop is None else math.isclose(r.fuel_drop, drop, abs_tol=1e-9)
            total += metres
        last[r.track] = r
    return total


def test_machines_under_one_serial_are_told_apart(spark):
    # Tracks made up for the test: six machines in three places share serial 1.
    rng, rows = random.Random(1), []
    for machine in range(6):
        lon, lat, fuel = 116.0 + machine // 2 * 0.5 + machine % 2 * 0.004, -1.0, 90.0 - 12 * machine
        for k in range(80):
            lon, lat, fuel = lon + rng.uniform(-5e-4, 5e-4), lat + 3e-4, fuel - 0.1
            rows.append((1, dt.datetime(2026, 1, 1) + dt.timedelta(seconds=15 * k + machine), machine + 10 * k, lon, lat, fuel))
    rows.append((1, dt.datetime(2026, 1, 1), 9999, None, None, 5.0))
    df = spark.createDataFrame(rows, "id long, timestamp timestamp_ntz, seq long, lon double, lat double, fuel_level double")
    found = units.with_tracks(df).collect()
    cost_of(found, 600.0, 60)
    # Two machines that pass each other may be taken for one another.
    right = sum(r.track == (r.seq if r.seq == 9999 else r.seq % 10) for r in found)
    assert right >= 0.98 * len(rows) and len({r.track for r in found}) == 7
    assert max(r.speed or 0 for r in found) < 40


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_split_log_costs_no_more_than_one_piece(spark, workdir, sf):
    found = site_reports.split_shared_serials(spark, data_root(sf), workdir)
    assert found.columns == ["seq", "id", "timestamp", "track", "speed", "fuel_drop"]
    rows = read_parquet(spark, f"{workdir}/log_tracks", "seq long, id long, timestamp timestamp_ntz, track long, speed double, "
                        "fuel_drop double, lon double, lat double, fuel_level double").collect()
    read = site_reports._readings(spark, data_root(sf)).collect()
    assert len(rows) == len(read) == len({r.seq for r in rows})
    # The busiest serial solved as a whole, without cutting it into pieces.
    busiest = max({r.id for r in rows}, key=lambda i: sum(r.id == i for r in rows))
    own = [r for r in rows if r.id == busiest and r.lon is not None]
    whole = sorted((r.id, 0, int((r.timestamp - dt.datetime(1970, 1, 1)).total_seconds()), r.seq, r.lon, r.lat,
                    math.nan if r.fuel_level is None else r.fuel_level) for r in own)
    tracks = {seq: track for _, seq, track, *_ in units._solved(whole, 600.0, 60)}
    places = {r[3]: (math.radians(r[4]), math.radians(r[5])) for r in whole}
    last, total = {}, 0.0
    for row in whole:
        before = last.get(tracks[row[3]])
        total += 600.0 if before is None else units.metres_between(places[before], places[row[3]])
        last[tracks[row[3]]] = row[3]
    assert math.isclose(cost_of(own, 600.0, 60), total, rel_tol=1e-9)
    cost_of([r for r in rows if r.lon is not None], 600.0, 60)
    thefts = spark.read.parquet(f"{workdir}/track_thefts/_versions")
    assert thefts.where("fuel_drop <= 10").count() == 0 and thefts.count() == sum((r.fuel_drop or 0) > 10 for r in rows)
