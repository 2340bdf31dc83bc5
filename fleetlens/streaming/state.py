"""State that one micro-batch hands to the next.

It lives beside the query's checkpoint in two folders used in turn: batch n reads what
batch n - 1 wrote and writes the other, so a batch repeated after a failure finds the
same state again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import path_exists


def stored_state(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch before ``batch_id`` left; no rows for the first one."""
    slot, columns = f"{path}/slot={(batch_id - 1) % 2}", schema + ", written_by long"
    if batch_id and path_exists(spark, slot):
        return spark.read.schema(columns).parquet(slot).where(F.col("written_by") == batch_id - 1).drop("written_by")
    return spark.createDataFrame([], schema)


def store_state(rows: DataFrame, path: str, batch_id: int) -> None:
    """Leave ``rows`` for the next batch."""
    (rows.withColumn("written_by", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").parquet(f"{path}/slot={batch_id % 2}"))
