"""Distances, UTM reprojection and dead reckoning."""

import math

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.geo import haversine_m
from fleetlens.functions.utm import UTM_SCALE, WGS84_F, utm_to_latlon, _RECT
from fleetlens.operators.tracks import dead_reckon


def forward_utm(lat_deg, lon_deg, zone, southern):
    """Latitude/longitude -> UTM by the third-order Krueger series; an
    independent formula to check the inverse against."""
    n = WGS84_F / (2 - WGS84_F)
    alpha = [n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16,
             13 * n ** 2 / 48 - 3 * n ** 3 / 5,
             61 * n ** 3 / 240]
    phi = math.radians(lat_deg)
    lam = math.radians(lon_deg - (6 * zone - 183))
    c = 2 * math.sqrt(n) / (1 + n)
    t = math.sinh(math.atanh(math.sin(phi)) - c * math.atanh(c * math.sin(phi)))
    xi_p = math.atan2(t, math.cos(lam))
    eta_p = math.atanh(math.sin(lam) / math.sqrt(1 + t * t))
    xi = xi_p + sum(a * math.sin(2 * j * xi_p) * math.cosh(2 * j * eta_p)
                    for j, a in enumerate(alpha, start=1))
    eta = eta_p + sum(a * math.cos(2 * j * xi_p) * math.sinh(2 * j * eta_p)
                      for j, a in enumerate(alpha, start=1))
    k = UTM_SCALE * _RECT
    return 500000 + k * eta, (10_000_000 if southern else 0) + k * xi


def test_haversine_symmetric_and_zero(spark):
    df = spark.createDataFrame([(-6.4, 107.3, -6.401, 107.3), (10.0, 20.0, 10.0, 20.0),
                                (None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    out = df.select(haversine_m("a", "b", "c", "d").alias("ab"),
                    haversine_m("c", "d", "a", "b").alias("ba")).collect()
    assert out[0].ab == pytest.approx(111.195, abs=1e-3) and out[0].ab == out[0].ba
    assert out[1].ab == 0.0
    assert out[2].ab is None


def test_utm_check_points(spark):
    df = spark.createDataFrame([(756892.0, 9288051.0), (500000.0, 10000000.0)],
                               "e double, n double")
    out = utm_to_latlon(df, "e", "n", F.lit(48), F.lit(True)).collect()
    assert out[0].lat == pytest.approx(-6.435673, abs=1e-6)
    assert out[0].lon == pytest.approx(107.322542, abs=1e-6)
    assert out[1].lat == pytest.approx(0.0, abs=1e-9)
    assert out[1].lon == pytest.approx(105.0, abs=1e-9)


def test_utm_inverse_inverts_forward(spark):
    points = [(-6.4, 107.3, 48, True), (-0.5, 103.1, 48, True), (45.0, 9.0, 32, False),
              (-33.9, 151.2, 56, True), (2.5, 118.0, 50, False), (60.0, -3.0, 30, False)]
    rows = [(*forward_utm(lat, lon, z, s), z, s, lat, lon) for lat, lon, z, s in points]
    df = spark.createDataFrame(rows, "e double, n double, zone int, south boolean, "
                                     "lat0 double, lon0 double")
    for r in utm_to_latlon(df, "e", "n", "zone", "south").collect():
        assert r.lat == pytest.approx(r.lat0, abs=1e-8)
        assert r.lon == pytest.approx(r.lon0, abs=1e-8)


@pytest.mark.parametrize("bucket", [1, 2, 1024])
def test_dead_reckoning(spark, bucket):
    steps = spark.createDataFrame([(1, 1, 0.0, 100.0), (1, 2, 22.5, 100.0), (1, 3, -22.5, 50.0),
                                   (2, 5, None, 10.0), (2, 9, 90.0, None)],
                                  schemas.TRACK_STEPS)
    got = {(r.id, r.step): r for r in dead_reckon(steps, step_bucket=bucket).collect()}
    assert got[(1, 1)].easting == pytest.approx(756892.0, abs=1e-3)
    assert got[(1, 1)].northing == pytest.approx(9288151.0, abs=1e-3)
    assert got[(1, 2)].easting == pytest.approx(756930.268, abs=1e-3)
    assert got[(1, 2)].northing == pytest.approx(9288243.388, abs=1e-3)
    assert got[(1, 3)].easting == pytest.approx(756930.268, abs=1e-3)
    assert got[(1, 3)].northing == pytest.approx(9288293.388, abs=1e-3)
    assert got[(1, 3)].heading_deg == 0.0
    assert got[(2, 5)].northing == pytest.approx(9288061.0)
    assert got[(2, 9)].heading_deg == 90.0 and got[(2, 9)].easting == pytest.approx(756892.0)
