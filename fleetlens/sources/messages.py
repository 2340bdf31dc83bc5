"""Message streams in the broker layout ``(seq, message_id, key,
publish_time, value)``.

Here the stream is a folder of parquet files read with Structured
Streaming's file source; files are taken oldest first, so a replay written
by ``write_in_order`` arrives in ``seq`` order. On a
cluster with a broker connector the same jobs read ``format("kafka")``
normalised to this layout, with the device id as the message key.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.messages import encode_body
from fleetlens.operators.ordering import number_rows
from fleetlens.sources.tables import hadoop_path, is_file


def read_message_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of deliveries from a parquet file or folder,
    with the declared schema."""
    reader = spark.readStream.schema(schemas.GPS_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      max_offsets_per_trigger: int | None = None,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Deliveries from a Kafka topic keyed by device id, in the layout the
    jobs read. Needs the Kafka connector on the cluster's classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return broker_deliveries(reader.load())


def broker_deliveries(raw: DataFrame) -> DataFrame:
    """Messages with a broker's columns in the layout the jobs read.

    ``seq`` is the partition number in the top bits and the offset below,
    so it rises with arrival within a partition, which holds every message
    of a device; ``message_id`` names topic, partition and offset.
    """
    seq = F.shiftleft(F.col("partition").cast("long"), 40) + F.col("offset")
    message_id = F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"),
                             F.col("offset").cast("string"))
    return raw.select(seq.alias("seq"), message_id.alias("message_id"),
                      F.col("key").cast("string").alias("key"),
                      F.col("timestamp").alias("publish_time"), F.col("value"))


def replay_messages(readings: DataFrame, seq_base: int = 0) -> DataFrame:
    """Recovered readings as deliveries in the stream layout.

    ``value`` is the UTF-8 JSON body a unit sends; ``key`` the device id as
    decimal text; ``message_id`` names the replayed row and
    ``publish_time`` is the reading's own event time. ``seq`` is
    ``seq_base`` plus the row's position in (event time, id, x, y, fuel
    level) order: unique, and rising with event time for every device.
    """
    order = [F.col("epoch_s"), F.col("id"), F.col("x"), F.col("y"), F.col("fuel_level")]
    numbered = number_rows(readings, order, name="__pos")
    seq = F.lit(seq_base) + F.col("__pos")
    body = encode_body(F.col("epoch_s"), F.col("id"), F.col("x"), F.col("y"), F.col("fuel_level"))
    out = numbered.select(seq.cast("long").alias("seq"),
                          F.col("id").cast("string").alias("key"),
                          F.timestamp_seconds("epoch_s").alias("publish_time"),
                          F.encode(body, "UTF-8").alias("value"))
    return out.select("seq", F.concat(F.lit("replay-"), F.col("seq").cast("string"))
                      .alias("message_id"), "key", "publish_time", "value")


def write_in_order(messages: DataFrame, path: str, files: int | None = None) -> None:
    """Append ``messages`` to ``path`` in files that follow one another in ``seq``.

    One write deals the rows by ranges of ``seq``, as many as their size asks for, or
    ``files``, out of readers' sight. The finished files get times in their order, later
    than any in ``path``, so a file-source replay reads them in ``seq`` order whatever its
    files per trigger. Then they appear: a new folder at once, else one by one.
    """
    spark = messages.sparkSession
    fs, folder = hadoop_path(spark, path)
    old = [entry.getModificationTime() for entry in fs.listStatus(folder)] if fs.exists(folder) else None
    staged = f"{path}._staged-{uuid.uuid4().hex[:12]}" if old is None else f"{path}/_staged-{uuid.uuid4().hex[:12]}"
    ranged = messages.repartitionByRange(files, "seq") if files else messages.repartitionByRange("seq")
    ranged.sortWithinPartitions("seq").write.parquet(staged)
    source = hadoop_path(spark, staged)[1]
    written = [entry.getPath() for entry in fs.listStatus(source) if entry.getPath().getName().startswith("part-")]
    written.sort(key=lambda file: int(file.getName().split("-")[1]))
    begin = max(int(time.time() * 1000), *[t + 1 for t in old or [0]])
    for i, file in enumerate(written):
        fs.setTimes(file, begin + i, -1)
    for file in [source] if old is None else written:
        if not fs.rename(file, folder if old is None else hadoop_path(spark, f"{path}/{file.getName()}")[1]):
            raise OSError(f"could not move {file} to {path}")
    if old is not None:
        fs.delete(source, True)
