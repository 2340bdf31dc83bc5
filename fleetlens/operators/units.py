"""Telling apart the machines that report under one serial.

Each reading follows another of the same machine, its track's previous one, or begins a
track. The split is the cheapest one: beginning a track costs ``max_m``, following a reading
costs the metres to it, and readings more than ``max_s`` seconds apart never follow.

Rows that are far apart cannot influence each other. So a serial's rows are cut into
pieces wherever they leave a gap of more than ``max_s`` seconds or ``max_m`` metres along an
axis, and each piece is solved by itself, as an assignment of readings to previous ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby
from math import asin, cos, isnan, radians, sin, sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import EARTH_RADIUS_M
from fleetlens.functions.timeutil import ntz_to_epoch
from fleetlens.operators.sequence import number_bucket, running_sum, with_previous
from fleetlens.session import checkpoint_root

MAX_METRES, MAX_SECONDS = 600.0, 60
#: Width of the ranges, in seconds or metres, that a task sorts while rows are cut into pieces.
RANGE = 3600

_SPLIT = "id long, seq long, track long, speed double, fuel_drop double"


def metres_between(a: tuple, b: tuple) -> float:
    """Great-circle distance of two (longitude, latitude) pairs in radians."""
    h = sin((b[1] - a[1]) / 2) ** 2 + cos(a[1]) * cos(b[1]) * sin((b[0] - a[0]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * asin(min(1.0, sqrt(h)))


def cheapest_previous(ways: list[dict[int, float]], most: float) -> list[int | None]:
    """For every reading the one it follows, or None, at the lowest total cost.

    ``ways[j]`` has the cost of each reading that ``j`` may follow; to follow none costs
    ``most``. Readings are added one by one. Each takes the cheapest chain of changes, found
    by shortest paths over costs less the readings' ``worth``, which keeps them positive.
    """
    worth, follower = [0.0] * len(ways), [None] * len(ways)
    previous: list[int | None] = [None] * len(ways)
    for new in range(len(ways)):
        # Ways to end the chain: someone follows none, or a reading that nobody follows.
        end, total, edges, reached, came = (new, None), most, [], {}, {}
        for i, cost in ways[new].items():
            heappush(edges, (cost - worth[i], i, new))
        while edges and edges[0][0] < total:
            cost, i, by = heappop(edges)
            if i in reached:
                continue
            reached[i], came[i] = cost, by
            owner = follower[i]
            if owner is None:
                end, total = (by, i), cost
                break
            paid = ways[owner][i] - worth[i]
            if cost + most - paid < total:
                end, total = (owner, None), cost + most - paid
            for k, way in ways[owner].items():
                if k not in reached and cost + way - worth[k] - paid < total:
                    heappush(edges, (cost + way - worth[k] - paid, k, owner))
        for i, cost in reached.items():
            worth[i] += min(cost - total, 0.0)
        reading, taken = end
        while True:
            given, previous[reading] = previous[reading], taken
            if taken is not None:
                follower[taken] = reading
            if reading == new:
                break
            reading, taken = came[given], given
    return previous


def _solved(rows: list[tuple], max_m: float, max_s: int) -> Iterator[tuple]:
    """Track, speed and fuel drop of a piece's rows (id, piece, epoch, seq, lon, lat, fuel)."""
    places, ways, first = [(radians(r[4]), radians(r[5])) for r in rows], [], 0
    for j, row in enumerate(rows):
        while row[2] - rows[first][2] > max_s:
            first += 1
        near = {i: metres_between(places[i], places[j]) for i in range(first, j)}
        ways.append({i: metres for i, metres in near.items() if metres < max_m})
    track = {}
    for j, i in enumerate(cheapest_previous(ways, max_m)):
        seconds, fuel = (rows[j][2] - rows[i][2], rows[i][6] - rows[j][6]) if i is not None else (0, None)
        track[j] = rows[j][3] if i is None else track[i]
        yield (rows[j][0], rows[j][3], track[j], ways[j][i] / seconds if seconds else None,
               None if fuel is None or isnan(fuel) else fuel)


def _cut(rows: DataFrame, axis: str, gap: float) -> DataFrame:
    """Cut the pieces where ``axis`` leaves a gap of more than ``gap``."""
    order, bucket = [axis, "seq"], number_bucket(axis, RANGE)
    apart = with_previous(rows, [axis], "piece", order, bucket, prefix="before_")
    apart = apart.withColumn("cut", F.when(F.col(axis) - F.col(f"before_{axis}") > gap, 1.0).otherwise(0.0))
    numbered = running_sum(apart, ["cut"], "piece", order, bucket)
    return numbered.withColumn("piece", F.xxhash64("piece", "cut_cum")).select(rows.columns).checkpoint()


def with_tracks(readings: DataFrame, max_m: float = MAX_METRES, max_s: int = MAX_SECONDS) -> DataFrame:
    """Add ``track`` (``seq`` of the track's first row), ``speed`` (metres a second since the
    track's previous row) and ``fuel_drop`` since then.

    ``readings`` has ``id``, ``timestamp``, ``seq`` (unique), ``lon``, ``lat`` and ``fuel_level``. A row
    without a position is a track of its own. Both figures are null on first rows, speed
    also after zero seconds and the drop if either level is null.
    """
    checkpoint_root(readings.sparkSession)
    lon, lat = F.radians("lon"), F.radians("lat")
    # Straight lines are never longer than the way over ground, so no close pair is cut apart.
    rows = readings.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "id", F.xxhash64("id").alias("piece"), ntz_to_epoch("timestamp").alias("epoch"), "seq", "lon", "lat",
        F.col("fuel_level").cast("double").alias("fuel_level"), (EARTH_RADIUS_M * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS_M * F.cos(lat) * F.sin(lon)).alias("y"), (EARTH_RADIUS_M * F.sin(lat)).alias("z"))
    for axis, gap in (("epoch", max_s), ("x", max_m + 1), ("y", max_m + 1), ("z", max_m + 1), ("epoch", max_s)):
        rows = _cut(rows, axis, gap)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values = (row for batch in batches for row in zip(*(batch[c].tolist() for c in batch)))
        done = []
        for _, piece in groupby(values, lambda row: row[:2]):
            done += _solved(list(piece), max_m, max_s)
            if len(done) > 50_000:
                yield pd.DataFrame(done, columns=names)
                done = []
        yield pd.DataFrame(done, columns=names)

    names = ["id", "seq", "track", "speed", "fuel_drop"]
    solved = (rows.select("id", "piece", "epoch", "seq", "lon", "lat", "fuel_level").repartition("id", "piece")
              .sortWithinPartitions("id", "piece", "epoch", "seq").mapInPandas(split, _SPLIT))
    return readings.join(solved.drop("id"), "seq", "left").withColumn("track", F.coalesce("track", "seq"))
