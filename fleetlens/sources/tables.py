"""Batch scans of stored tables with their declared schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of parquet
files, optionally partitioned by ``event_date``). Every scan passes the
declared schema, so Spark never samples files to infer one, and keeps column
pruning and filter pushdown to the parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens import schemas
from fleetlens.functions.timeutil import utc_day
from fleetlens.sources.versions import read_current

#: ``batch_id`` of rows that a batch job adds to a table streams write to.
BATCH_JOB = -1


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return path_exists(spark, table_path(root, name))


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read parquet at ``path`` (a file or a folder) with a declared schema.

    Include partition columns such as ``event_date`` in ``schema`` to read a
    partitioned folder; filters on them prune partitions. Of a table whose dates were
    replaced or merged, only the current files are read.
    """
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    rows = read_current(spark, path, fields)
    return spark.read.schema(fields).parquet(path) if rows is None else rows


def read_partitioned(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table written by ``append_partitioned``: the columns of ``schema`` and
    ``event_date``, on which filters prune partitions."""
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    rows = read_parquet(spark, path, StructType([*fields.fields]).add("event_date", "date"))
    return rows.select(*fields.fieldNames(), "event_date")


def append_partitioned(rows: DataFrame, path: str, batch_id: int | None = None,
                       again: bool = False) -> None:
    """Add ``rows`` to a table partitioned by the UTC date of ``timestamp``.

    Tables that streams write to have ``batch_id`` as a second level: a
    micro-batch written again replaces its own partitions, and batch jobs add
    theirs as ``BATCH_JOB``. With ``again`` a batch job, too, replaces what an earlier
    try of the same write has left.
    """
    rows, levels = rows.withColumn("event_date", utc_day("timestamp")), ["event_date"]
    if batch_id is not None:
        rows, levels = rows.withColumn("batch_id", F.lit(batch_id)), ["event_date", "batch_id"]
    replaces = again or batch_id not in (None, BATCH_JOB)
    (rows.write.mode("overwrite" if replaces else "append")
     .option("partitionOverwriteMode", "dynamic" if replaces else "static")
     .partitionBy(*levels).parquet(path))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root``: the declared columns alone, whatever
    partition columns its folder adds."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())
