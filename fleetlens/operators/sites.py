"""Work sites: neighbouring cells of a grid in which several machines work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_root

MIN_READINGS, MIN_MACHINES = 4, 2


def grid_cell(df: DataFrame) -> DataFrame:
    """Add the cell of a position: hundredths of a degree, rounded down."""
    return df.withColumn("cell", F.struct(F.floor(F.col("lon") * 100).alias("x"), F.floor(F.col("lat") * 100).alias("y")))


def joined_cells(cells: DataFrame) -> DataFrame:
    """``cell`` and ``site``: the lowest cell that can be reached over touching cells.

    Every round takes the lowest site among the neighbours and then that site's own,
    so a chain of cells needs about as many rounds as its length has binary digits.
    """
    checkpoint_root(cells.sparkSession)
    steps = F.array(*[F.struct(F.lit(i).alias("x"), F.lit(j).alias("y")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    near = cells.select("cell", F.explode(steps).alias("step"))
    near = near.select("cell", F.struct((F.col("cell.x") + F.col("step.x")).alias("x"),
                                        (F.col("cell.y") + F.col("step.y")).alias("y")).alias("beside"))
    near = near.join(cells.select(F.col("cell").alias("beside")), "beside").checkpoint()
    sites, moved = cells.select("cell", F.col("cell").alias("site")).checkpoint(), True
    while moved:
        around = (near.join(sites.select(F.col("cell").alias("beside"), "site"), "beside")
                  .groupBy("cell").agg(F.min("site").alias("lower")))
        ahead = sites.select(F.col("cell").alias("lower"), F.col("site").alias("lowest"))
        new = (sites.join(around, "cell").join(ahead, "lower")
               .select("cell", F.col("lowest").alias("site"), (F.col("lowest") != F.col("site")).alias("moved")).checkpoint())
        sites, moved = new.drop("moved"), not new.where("moved").isEmpty()
    return sites


def with_sites(positions: DataFrame, min_readings: int = MIN_READINGS, min_machines: int = MIN_MACHINES) -> DataFrame:
    """Add ``site_x`` and ``site_y``, the lowest cell of a position's site; null outside all.

    ``positions`` has ``id``, ``lon`` and ``lat``. A machine works in a cell from
    ``min_readings`` readings on; a cell with ``min_machines`` of them is part of a site.
    """
    placed = grid_cell(positions)
    working = placed.where("lon is not null").groupBy("cell", "id").count().where(F.col("count") >= min_readings)
    busy = working.groupBy("cell").count().where(F.col("count") >= min_machines).select("cell")
    sites = joined_cells(busy)
    return (placed.join(sites, "cell", "left").drop("cell")
            .withColumns({"site_x": F.col("site.x"), "site_y": F.col("site.y")}).drop("site"))


def site_summary(placed: DataFrame) -> DataFrame:
    """One row per site of positions that ``with_sites`` has placed."""
    # Readings of one machine in one cell are summed up first, so no site is one task's work.
    parts = (grid_cell(placed.where("site_x is not null")).groupBy("site_x", "site_y", "cell", "id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lon").alias("lon"), F.sum("lat").alias("lat"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))
    n = F.sum("n")
    return parts.groupBy("site_x", "site_y").agg(
        F.count_distinct("cell").alias("cells"), n.alias("readings"), F.count_distinct("id").alias("machines"),
        (F.sum("lon") / n).alias("lon"), (F.sum("lat") / n).alias("lat"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
