"""Reading corpus tables and keeping intermediate ones in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import checkpoint_root, new_work_dir


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's checkpoint folder.

    Later steps read the files, so a lost executor costs a read, not the
    steps before. Spark deletes the files when the DataFrame is let go.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder.

    For small tables that a large scan is joined with: Spark knows the size of
    a written table and so broadcasts it when, and only when, it is small.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself and needs no more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
