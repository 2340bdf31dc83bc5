"""Per-device arrival-order fuel difference across micro-batches.

The state is every device's last arrival. A batch is joined by those rows, the
batch rule (``arrival_fuel_diff``) runs over both, and the new last arrivals
become the next state. Rows of a busy device are thus spread over tasks by arrival
bucket, as in the batch reports, and no reading is dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.fuel import arrival_fuel_diff
from fleetlens.streaming.state import store_state, stored_state

STATE_COLUMNS = ["id", "seq", "epoch_s", "fuel_level"]
STATE_SCHEMA = "id long, seq long, epoch_s long, fuel_level double"


def fuel_diff_with_state(readings: DataFrame, batch_id: int, state_path: str) -> DataFrame:
    """Add ``fuel_diff`` to one micro-batch of decoded readings and store the
    state that the next batch starts from.

    ``readings`` needs ``STATE_COLUMNS``; all its columns are kept. A device's
    first reading ever gets NULL.
    """
    known = stored_state(readings.sparkSession, state_path, batch_id, STATE_SCHEMA)
    known = known.select(*STATE_COLUMNS, F.lit(True).alias("__known"))
    rows = readings.withColumn("__known", F.lit(False)).unionByName(known, allowMissingColumns=True)
    latest = rows.groupBy("id").agg(F.max_by(F.struct(*STATE_COLUMNS[1:]), F.col("seq")).alias("last"))
    store_state(latest.select("id", "last.*"), state_path, batch_id)
    return arrival_fuel_diff(rows, "epoch_s").where(~F.col("__known")).drop("__known")
