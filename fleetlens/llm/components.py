"""Connected components of a graph of links, kept distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import pinned, remove_written
from fleetlens.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (``a``, ``b``).

    Returns ``node``, ``component`` for nodes with a link. Every round takes
    the smallest label among the neighbours, then the label of that label.
    Each round's labels are a written table, so that Spark plans the next one
    by their true size; the round before is then deleted.
    """
    spark = links.sparkSession
    edges = pinned(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    folder, done = new_work_dir(spark, "components"), 0

    def keep(labels: DataFrame) -> DataFrame:
        path = f"{folder}/{done}"
        labels.write.parquet(path)
        return spark.read.schema(labels.schema).parquet(path)

    labels = keep(edges.groupBy(F.col("a").alias("node"))
                  .agg(F.least(F.min("b"), F.first("a")).alias("component"))
                  .withColumn("changed", F.lit(True)))
    while not labels.where("changed").isEmpty():
        around = (edges.join(labels.select(F.col("node").alias("b"), "component"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("nearby")))
        lower = labels.join(around, "node").withColumn("step", F.least("component", "nearby"))
        jumps = labels.select(F.col("node").alias("step"), F.col("component").alias("jump"))
        new = F.least("step", F.coalesce("jump", "step"))
        done += 1
        labels = keep(lower.join(jumps, "step", "left")
                      .select("node", new.alias("component"), (new != F.col("component")).alias("changed")))
        remove_written(spark, f"{folder}/{done - 1}")
    return labels.select("node", "component")
