"""Numbering rows in a total order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the whole sort key plus a unique
tie-breaker, so even rows tied on every criterion (copies of one reading)
spread over ranges; each range is sorted and numbered in place, and offset
by the sizes of the earlier ranges. Only the per-range counts (one row per
range) travel through the driver's plan as a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_root

def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position",
                ranges: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order`` (a list of sort columns).

    Rows tied on every criterion get consecutive numbers in arbitrary
    order. The ranges come from Spark's range partitioner, which samples
    the whole key; their number is ``ranges``, or by default the session's
    shuffle partitions, which adaptive execution merges to its advisory
    partition size.

    The ranged and sorted rows are pinned by a reliable checkpoint in the
    shared folder, so range numbers and positions stay fixed if a task is
    run again.
    """
    checkpoint_root(df.sparkSession)
    tie = F.col("__tie")
    d = df.withColumn("__tie", F.monotonically_increasing_id())
    keys = [*order, tie]
    spread = d.repartitionByRange(ranges, *keys) if ranges else d.repartitionByRange(*keys)
    ranged = (spread
              .sortWithinPartitions(*order, tie)
              .withColumn("__range", F.spark_partition_id())
              .withColumn("__mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"),
                                           F.min("__mono").alias("__base"))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__range", "__base",
                            F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    out = ranged.join(F.broadcast(offsets), "__range")
    position = F.col("__offset") + (F.col("__mono") - F.col("__base")) + 1
    out = out.withColumn(name, position.cast("long"))
    return out.drop("__tie", "__range", "__mono", "__base", "__offset")
