"""Per-device ordered sequences without one task per device.

A device's readings form a sequence ordered by event time (or by arrival).
The plain Spark form, ``lag(...).over(Window.partitionBy("id").orderBy(...))``,
sorts each device in a single task. One device id can hold a large share of
all rows (a factory-default serial shared by many units), so that task would
hold a large share of the data.

Here the sequence of each device is cut into buckets, contiguous ranges of
the ordering (ten minutes of event time, a range of arrival numbers). Rows are
shuffled and sorted by (device, bucket), which spreads a hot device over many
tasks. The row before the first row of a bucket is the last row of the
device's previous non-empty bucket. A one-row-per-bucket summary, built by a
map-side aggregate and small enough to order per device in one task, gives
each bucket that row; it travels as a carrier row in the same shuffle and
sorts in front of the bucket's rows, so one window pass serves every row and
the rows are shuffled once. The result is exact for any buckets; they only set the
balance between task size and summary size.

Event time runs evenly enough for buckets of fixed width. Arrival numbers need not:
they may count messages, or hold a broker's partition and offset. Their buckets take
their bounds from the data (``arrival_buckets``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.timeutil import ntz_to_epoch

# Default bucket widths. Any positive width gives the same results; the
# width trades task size against summary size. Ten minutes keeps a device
# that sends a third of a large fleet's readings to a few hundred MB per
# task, while a device reporting every 15 s adds one summary row per 40.
EVENT_BUCKET_SECONDS = 600           # event-time buckets of ten minutes
STEP_BUCKET = 1024                    # dead-reckoning steps per bucket

# Arrivals of one device that a task may sort. A device with more is cut into up to
# 2 ** ARRIVAL_CUTS buckets of about equal size.
ARRIVAL_BUCKET_ROWS = 500_000
ARRIVAL_CUTS = 10

_BK = "__bucket"


def event_bucket(ts: str = "timestamp", seconds: int = EVENT_BUCKET_SECONDS) -> Column:
    """Bucket of a zoneless timestamp column: whole ``seconds`` since the epoch."""
    return F.floor(ntz_to_epoch(ts) / F.lit(seconds))


def number_bucket(col: str, width: int) -> Column:
    """Bucket of a numeric ordering column: ranges of ``width``."""
    return F.floor(F.col(col) / F.lit(width))


def arrival_buckets(df: DataFrame, key: str, seq: str, most_rows: int = ARRIVAL_BUCKET_ROWS,
                    cuts: int = ARRIVAL_CUTS) -> DataFrame:
    """Add the bucket column that ``with_previous`` takes for ``bucket=None``.

    Keys with up to ``most_rows`` rows have one bucket. For the few others quantiles
    of ``seq``, from one mergeable sketch a key, bound ``2 ** cuts`` buckets, so they
    hold about equally many rows however the numbers are spread. These keys and bounds are
    sent to all tasks: a join that deals rows by key would put a busy one's in one task.
    """
    busy = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > most_rows).select(key)
    shares = F.array(*[F.lit(i / 2 ** cuts) for i in range(1, 2 ** cuts)])
    bounds = (df.select(key, seq).join(F.broadcast(busy), key, "left_semi").groupBy(key)
              .agg(F.percentile_approx(seq, shares, F.lit(2 ** (cuts + 2))).alias("__bounds")))
    # Halve the steps to find how many bounds are at or below the number.
    steps = F.array(*[F.lit(2 ** i) for i in reversed(range(cuts))])
    below = F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        F.get("__bounds", found + step - 1) <= F.col(seq), found + step).otherwise(found))
    return (df.join(F.broadcast(bounds), key, "left")
            .withColumn(_BK, F.when(F.col("__bounds").isNull(), 0).otherwise(below)).drop("__bounds"))


def with_previous(df: DataFrame, cols: Sequence[str], key: str, order: Sequence[str],
                  bucket: Column | None, prefix: str = "prev_",
                  has_prev: str = "has_prev", distinct: bool = False,
                  where: Column | None = None, keep_bucket: bool = False,
                  also: tuple | None = None) -> DataFrame:
    """Add ``prefix + c`` holding ``c`` of the previous row in ``order``
    within ``key``, for every ``c`` in ``cols``, and the flag ``has_prev``.

    ``bucket`` must not decrease along ``order`` within a key; ``None``
    reuses the bucket column kept by an earlier call (``keep_bucket``). Rows
    tied on every ``order`` column must be copies of each other. With
    ``distinct`` exact duplicate rows count once. With ``where`` the
    previous row is the nearest earlier row for which ``where`` holds.
    ``also`` = ``(condition, cols, prefix)`` adds, in the same pass, the
    columns of the nearest earlier row meeting ``condition``.

    Each bucket's predecessor comes from a map-side aggregate of the last
    row per (key, bucket), shifted by one bucket per key, and rides along
    as a carrier row in front of the bucket: the rows are shuffled once,
    by (key, bucket), and one window pass gives every row its predecessor.
    """
    order = list(order)
    specs = [(where, list(cols), prefix, has_prev)]
    if also is not None:
        specs.append((also[0], list(also[1]), also[2], None))
    rows = df if bucket is None else df.withColumn(_BK, bucket)

    def packed(spec):
        cond, spec_cols = spec[0], spec[1]
        value = F.struct(*[F.col(c) for c in spec_cols])
        return value if cond is None else F.when(cond, value)

    def ranked(spec):
        rank = F.struct(*[F.col(c) for c in order])
        return rank if spec[0] is None else F.when(spec[0], rank)

    names = [f"__val{i}" for i in range(len(specs))]
    last = rows.groupBy(key, _BK).agg(
        *[F.max_by(F.struct(*[F.col(c) for c in spec[1]]), ranked(spec)).alias(n)
          for spec, n in zip(specs, names)])
    by_bucket = Window.partitionBy(key).orderBy(_BK)
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carry = [F.lag(n).over(by_bucket) if spec[0] is None
             else F.last(n, ignorenulls=True).over(earlier)
             for spec, n in zip(specs, names)]
    carriers = last.select(key, _BK, *[c.alias(n) for c, n in zip(carry, names)],
                           F.lit(True).alias("__carrier"))
    body = rows
    for spec, n in zip(specs, names):
        body = body.withColumn(n, packed(spec))
    body = body.withColumn("__carrier", F.lit(False))
    both = body.unionByName(carriers, allowMissingColumns=True).repartition(key, _BK)
    within = (Window.partitionBy(key, _BK)
              .orderBy(F.col("__carrier").desc(), *[F.col(c) for c in order]))
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    out = both
    if distinct:
        # Copies stand side by side: all but the first have the same place as the row before.
        place = F.struct("__carrier", *order)
        out = out.withColumn("__copy", F.coalesce(F.lag(place).over(within) == place, F.lit(False)))
    for spec, n in zip(specs, names):
        prev = F.lag(n).over(within) if spec[0] is None \
            else F.last(n, ignorenulls=True).over(before)
        out = out.withColumn("__p" + n, prev)
    out = out.where(~F.col("__carrier"))
    if distinct:
        out = out.where(~F.col("__copy")).drop("__copy")
    for spec, n in zip(specs, names):
        _, spec_cols, spec_prefix, flag = spec
        if flag:
            out = out.withColumn(flag, F.col("__p" + n).isNotNull())
        for c in spec_cols:
            out = out.withColumn(spec_prefix + c, F.col("__p" + n)[c])
    out = out.drop("__carrier", *names, *["__p" + n for n in names])
    return out if keep_bucket else out.drop(_BK)


def running_sum(df: DataFrame, cols: Sequence[str], key: str, order: Sequence[str],
                bucket: Column, suffix: str = "_cum") -> DataFrame:
    """Add ``c + suffix``: the sum of ``c`` over the rows up to and including
    this one in ``order`` within ``key``. NULL values count as 0.

    Bucket totals come from a map-side aggregate; the totals of a key's
    earlier buckets ride along as a carrier row in front of each bucket, so
    one window pass over (key, bucket) gives the running sums.
    """
    cols = list(cols)
    rows = df.withColumn(_BK, bucket)
    totals = rows.groupBy(key, _BK).agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in cols])
    earlier = (Window.partitionBy(key).orderBy(_BK)
               .rowsBetween(Window.unboundedPreceding, -1))
    carriers = totals.select(
        key, _BK, *[F.coalesce(F.sum(c).over(earlier), F.lit(0.0)).alias(c) for c in cols],
        F.lit(True).alias("__carrier"))
    body = rows.withColumn("__carrier", F.lit(False))
    both = body.unionByName(carriers, allowMissingColumns=True).repartition(key, _BK)
    within = (Window.partitionBy(key, _BK)
              .orderBy(F.col("__carrier").desc(), *[F.col(c) for c in order])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for c in cols:
        both = both.withColumn(c + suffix, F.sum(F.coalesce(F.col(c), F.lit(0.0))).over(within))
    return both.where(~F.col("__carrier")).drop("__carrier", _BK)
