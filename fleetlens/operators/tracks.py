"""Dead reckoning: tracks rebuilt from turn-and-move steps.

Each step first turns the heading by ``turn_deg`` (degrees clockwise from
north), then moves ``distance_m`` along the new heading: east by
``d * sin(heading)`` and north by ``d * cos(heading)``. Headings and
positions are running sums per device, computed bucket by bucket (see
``operators.sequence``) so one long track does not sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.sequence import STEP_BUCKET, number_bucket, running_sum

# Start of every track: the mid point of the default site in UTM zone 48
# south, in metres, heading north.
ORIGIN_EASTING = 756_892.0
ORIGIN_NORTHING = 9_288_051.0
INITIAL_HEADING_DEG = 0.0


def dead_reckon(steps: DataFrame, origin_easting: float = ORIGIN_EASTING,
                origin_northing: float = ORIGIN_NORTHING,
                initial_heading_deg: float = INITIAL_HEADING_DEG,
                key: str = "id", step: str = "step",
                step_bucket: int = STEP_BUCKET) -> DataFrame:
    """One row per step: ``id, step, heading_deg, easting, northing`` after it.

    Steps run in ascending ``step`` order per device; gaps in the numbering
    are ignored. A NULL turn or distance counts as 0. ``heading_deg`` is the
    running sum of turns, not wrapped.
    """
    bucket = number_bucket(step, step_bucket)
    rows = steps.select(key, step,
                        F.coalesce(F.col("turn_deg"), F.lit(0.0)).alias("turn"),
                        F.coalesce(F.col("distance_m"), F.lit(0.0)).alias("dist"))
    rows = running_sum(rows, ["turn"], key=key, order=[step], bucket=bucket)
    heading = F.lit(initial_heading_deg) + F.col("turn_cum")
    rows = (rows.withColumn("heading_deg", heading)
            .withColumn("dx", F.col("dist") * F.sin(F.radians("heading_deg")))
            .withColumn("dy", F.col("dist") * F.cos(F.radians("heading_deg"))))
    rows = running_sum(rows, ["dx", "dy"], key=key, order=[step], bucket=bucket)
    return rows.select(
        key, step, "heading_deg",
        (F.lit(origin_easting) + F.col("dx_cum")).alias("easting"),
        (F.lit(origin_northing) + F.col("dy_cum")).alias("northing"),
    )
