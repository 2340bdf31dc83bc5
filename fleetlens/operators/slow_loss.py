"""Fuel lost little by little, found by a cumulative sum.

A device's score grows by what it loses beyond normal use and never falls below 0. Each
score depends on the one before, but what a stretch of readings does to any score is
known from the stretch alone: it leads from ``x`` to ``max(low, x + total)``. So the buckets
of a device are summed up in parallel, each then gets the score it starts from, and
their readings are scored in parallel, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.segments import EVENT_ORDER
from fleetlens.operators.sequence import event_bucket, running_sum, with_previous
from fleetlens.session import checkpoint_root

NORMAL_USE, LOSS_THRESHOLD = 0.8, 10.0
#: A task scores this much of a device's time at once.
SCORE_BUCKET_SECONDS = 3600


def next_score(score: float, drop: float, normal_use: float, threshold: float) -> float:
    """The score after a reading whose level fell by ``drop`` (NaN on a first reading).
    An ordinary theft leaves it as it is."""
    return max(score + drop - normal_use, 0.0) if drop <= threshold else score


def _in_buckets(rows: DataFrame) -> DataFrame:
    return rows.repartition("id", "bucket").sortWithinPartitions("id", "bucket", *EVENT_ORDER)


def slow_losses(readings: DataFrame, normal_use: float = NORMAL_USE, threshold: float = LOSS_THRESHOLD,
                bucket_seconds: int = SCORE_BUCKET_SECONDS) -> DataFrame:
    """Unbroken runs of readings with a score above 0 that rise above ``threshold``.

    ``readings`` has ``id``, ``timestamp``, ``seq`` and a finite ``fuel_level``; rows equal in
    ``seq`` are copies and count once. Returns per loss ``id``, ``loss_start`` (time of the
    reading before the run), ``seq`` and ``timestamp`` of the first reading above the
    threshold, and ``excess``, the highest score.
    """
    checkpoint_root(readings.sparkSession)
    steps = with_previous(readings, ["timestamp", "fuel_level"], "id", EVENT_ORDER,
                          event_bucket("timestamp", bucket_seconds), distinct=True)
    steps = steps.select("id", event_bucket("timestamp", bucket_seconds).alias("bucket"), "timestamp", "seq",
                         F.col("prev_timestamp").alias("before"),
                         (F.col("prev_fuel_level") - F.col("fuel_level")).alias("drop")).checkpoint()

    def sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, low, total = None, 0.0, 0.0
        for batch in batches:
            done = []
            for own, drop in zip(zip(batch["id"].tolist(), batch["bucket"].tolist()), batch["drop"].tolist()):
                if own != key:
                    done += [(*key, low, total)] if key else []
                    key, low, total = own, 0.0, 0.0
                low = next_score(low, drop, normal_use, threshold)
                total += drop - normal_use if drop <= threshold else 0.0
            yield pd.DataFrame(done, columns=["id", "bucket", "low", "total"])
        yield pd.DataFrame([(*key, low, total)] if key else [], columns=["id", "bucket", "low", "total"])

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        device, score = None, 0.0
        for batch in batches:
            scores = []
            for own, low, total in zip(batch["id"].tolist(), batch["low"].tolist(), batch["total"].tolist()):
                device, score = own, score if own == device else 0.0
                scores.append(score)
                score = max(low, score + total)
            yield pd.DataFrame({"id": batch["id"], "bucket": batch["bucket"], "start": scores})

    def run_on(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, score = None, 0.0
        for batch in batches:
            scores, fresh = [], []
            for own, first, drop in zip(zip(batch["id"].tolist(), batch["bucket"].tolist()), batch["start"].tolist(),
                                        batch["drop"].tolist()):
                before = score if own == key else first
                key, score = own, next_score(before, drop, normal_use, threshold)
                scores.append(score)
                fresh.append(float(before == 0.0))
            found = batch[["id", "timestamp", "seq", "before"]].assign(score=scores, fresh=fresh)
            yield found[found["score"] > 0]

    sums = _in_buckets(steps.select("id", "bucket", *EVENT_ORDER, "drop")).mapInPandas(
        sum_up, "id long, bucket long, low double, total double")
    starts = (sums.repartition("id").sortWithinPartitions("id", "bucket")
              .mapInPandas(start, "id long, bucket long, start double"))
    lost = _in_buckets(steps.join(starts, ["id", "bucket"])).mapInPandas(
        run_on, "id long, timestamp timestamp_ntz, seq long, before timestamp_ntz, score double, fresh double")

    runs = running_sum(lost, ["fresh"], "id", EVENT_ORDER, event_bucket("timestamp", bucket_seconds), suffix="_run")
    above = F.when(F.col("score") > threshold, F.struct("timestamp", "seq"))
    return (runs.groupBy("id", "fresh_run").agg(
        F.max(F.when(F.col("fresh") == 1, F.col("before"))).alias("loss_start"), F.min(above).alias("hit"),
        F.max("score").alias("excess")).where(F.col("excess") > threshold)
        .select("id", "loss_start", "hit.seq", "hit.timestamp", "excess"))
