"""Work sites and slow fuel losses against plain loops over the same tables."""

import datetime as dt
import math

import pytest

from fleetlens import schemas
from fleetlens.operators.sites import joined_cells
from fleetlens.operators.slow_loss import slow_losses
from fleetlens.plans import fuel_reports, site_reports
from fleetlens.sources.tables import read_parquet
from tests.compare import duckdb_frame
from tests.conftest import data_root

T0 = dt.datetime(2026, 1, 1)


def losses(rows, normal_use, threshold):
    """Rows are (id, timestamp, seq, level)."""
    out, device = [], None
    for row in sorted(set(rows)):
        if row[0] != device:
            device, score, run = row[0], 0.0, None
        else:
            drop = before[3] - row[3]
            if drop <= threshold:
                score = max(score + drop - normal_use, 0.0)
            if score == 0:
                run = None
            elif run is None:
                run = {"start": before[1], "hit": None, "excess": 0.0}
                out.append((device, run))
            if run:
                run["excess"] = max(run["excess"], score)
                if score > threshold and not run["hit"]:
                    run["hit"] = row
        before = row
    return sorted((r["hit"][2], i, r["start"], r["hit"][1], r["excess"]) for i, r in out if r["hit"])


def same(got, expected):
    got = sorted(map(tuple, got))
    assert [r[:4] for r in got] == [r[:4] for r in expected]
    assert all(math.isclose(a[4], b[4], rel_tol=1e-9) for a, b in zip(got, expected))


@pytest.mark.parametrize("sf, normal_use, threshold", [("sf0.01", 0.8, 10.0), ("odd", 0.8, 10.0), ("odd", 0.2, 3.0)])
def test_slow_losses_equal_a_plain_loop(spark, sf, normal_use, threshold):
    root = data_root(sf)
    log = duckdb_frame(root, "SELECT DISTINCT id, timestamp, seq, fuel_level FROM iot_log WHERE isfinite(fuel_level)")
    rows = [(i, t.to_pydatetime(), s, f) for i, t, s, f in log.itertuples(index=False, name=None)]
    expected = losses(rows, normal_use, threshold)
    same(fuel_reports.slow_fuel_theft(spark, root, normal_use, threshold).collect(), expected)
    assert expected or threshold == 10.0


@pytest.mark.parametrize("bucket_seconds", [1, 60, 10 ** 6])
def test_losses_cross_buckets(spark, bucket_seconds):
    # Levels made up for the test: a slow loss, a refuel, and a loss with a theft inside.
    levels = [90, 87, 84, 81, 78, 75, 75, 75, 95, 92, 89, 86, 60, 57, 54, 51, 50.9]
    rows = [(i, T0 + dt.timedelta(seconds=15 * k), 100 * i + k, float(f)) for i in (1, 2) for k, f in enumerate(levels)]
    df = spark.createDataFrame(rows + rows[:5], "id long, timestamp timestamp_ntz, seq long, fuel_level double")
    found = slow_losses(df, bucket_seconds=bucket_seconds).select("seq", "id", "loss_start", "timestamp", "excess").collect()
    same(found, losses(rows, 0.8, 10.0))
    first = min(found)
    assert (first.seq, first.loss_start, round(first.excess, 9)) == (105, T0, 11.0)


def sites(rows, min_readings, min_machines):
    """Rows are (id, lon, lat, timestamp)."""
    cells = {}
    for row in rows:
        cells.setdefault((math.floor(row[1] * 100), math.floor(row[2] * 100)), []).append(row)
    busy = {c for c, own in cells.items()
            if sum(sum(r[0] == i for r in own) >= min_readings for i in {r[0] for r in own}) >= min_machines}
    out = []
    while busy:
        site, edge = set(), [min(busy)]
        while edge:
            x, y = edge.pop()
            if (x, y) in busy:
                busy.remove((x, y))
                site.add((x, y))
                edge += [(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        own = [row for cell in site for row in cells[cell]]
        times = [r[3] for r in own]
        out.append((*min(site), len(site), len(own), len({r[0] for r in own}), sum(r[1] for r in own) / len(own),
                    sum(r[2] for r in own) / len(own), min(times), max(times)))
    return sorted(out)


@pytest.mark.parametrize("sf, least", [("sf0.01", (4, 2)), ("odd", (4, 2)), ("odd", (1, 1))])
def test_work_sites_equal_a_plain_search(spark, workdir, sf, least):
    root = data_root(sf)
    read = site_reports._readings(spark, root).collect()
    rows = [(r.id, r.lon, r.lat, r.timestamp) for r in read if r.lon is not None]
    expected = sites(rows, *least)
    got = sorted(map(tuple, site_reports.work_sites(spark, root, workdir, *least).collect()))
    assert [r[:5] + r[7:] for r in got] == [r[:5] + r[7:] for r in expected] and expected
    assert all(math.isclose(a[k], b[k], rel_tol=1e-9) for a, b in zip(got, expected) for k in (5, 6))
    written = read_parquet(spark, f"{workdir}/log_sites", "seq long, site_x long")
    assert written.count() == len(read) and written.where("site_x is not null").count() == sum(r[3] for r in expected)


def test_long_chains_of_cells_are_one_site(spark):
    chain = [(i, (i * 7) % 3 % 2) for i in range(70)] + [(200, 0), (201, 1)]
    cells = spark.createDataFrame([(c,) for c in chain], "cell struct<x: long, y: long>")
    found = {tuple(r.cell): tuple(r.site) for r in joined_cells(cells).collect()}
    assert found == {c: (0, 0) if c[0] < 200 else (200, 0) for c in chain}


def test_an_empty_log_has_no_sites_or_losses(spark, workdir):
    spark.createDataFrame([], schemas.IOT_LOG).write.parquet(f"{workdir}/iot_log.parquet")
    assert fuel_reports.slow_fuel_theft(spark, workdir).count() == 0
    assert site_reports.work_sites(spark, workdir, f"{workdir}/out").count() == 0
