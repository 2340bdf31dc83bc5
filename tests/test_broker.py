"""The broker stream without a broker: a data source that hands out messages as one
would, with an offset in each partition, read through a restart."""

import json

from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from fleetlens.operators.fuel import arrival_fuel_diff
from fleetlens.sources.messages import broker_deliveries
from fleetlens.streaming.jobs import read_fuel_diffs, start_fuel_diff

PARTITIONS = 3


class Range(InputPartition):
    def __init__(self, number, first, end):
        self.number, self.first, self.end = number, first, end


def message(partition, offset):
    """Made up for the test. Every device sends to one partition; partition 0 is the busiest."""
    device = partition + PARTITIONS * (offset % 2)
    level = (offset * 37 + partition * 11) % 90
    return device, {"timestamp": 1772409600 + offset, "id": device, "x": 1.5, "y": 2.5, "fuel_level": level}


def broker_source(ends):
    """A stand-in for the broker's source; the file ``ends`` holds each partition's end."""
    class Reader(DataSourceStreamReader):
        def initialOffset(self):
            return {str(p): 0 for p in range(PARTITIONS)}

        def latestOffset(self):
            with open(ends) as file:
                return json.load(file)

        def partitions(self, start, end):
            return [Range(int(p), start[p], end[p]) for p in end if end[p] > start[p]]

        def read(self, partition):
            import datetime as dt
            for offset in range(partition.first, partition.end):
                device, body = message(partition.number, offset)
                yield (bytearray(str(device).encode()), bytearray(json.dumps(body).encode()), "readings", partition.number,
                       offset, dt.datetime(2026, 3, 2) + dt.timedelta(seconds=offset), 0)

    class Broker(DataSource):
        @classmethod
        def name(cls):
            return "messages_by_offset"

        def schema(self):
            return ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
                    "timestampType int")

        def streamReader(self, schema):
            return Reader()

    return Broker


def test_broker_stream_goes_on_after_a_restart(spark, workdir):
    ends = f"{workdir}/ends.json"
    spark.dataSource.register(broker_source(ends))
    for stop in ([40, 10, 0], [41, 30, 5], [120, 30, 9]):
        with open(ends, "w") as file:
            json.dump({str(p): n for p, n in enumerate(stop)}, file)
        messages = broker_deliveries(spark.readStream.format("messages_by_offset").load())
        start_fuel_diff(messages, f"{workdir}/out", f"{workdir}/checkpoint", trigger={"once": True}).awaitTermination()
    got = read_fuel_diffs(spark, f"{workdir}/out")
    sent = [(p << 40 | offset, *message(p, offset)) for p, end in enumerate(stop) for offset in range(end)]
    rows = spark.createDataFrame([(seq, i, body["timestamp"], float(body["fuel_level"])) for seq, i, body in sent],
                                 "seq long, id long, epoch_s long, fuel_level double")
    expected = arrival_fuel_diff(rows, "epoch_s").select(*got.columns)
    assert got.count() == len(sent) and got.where(F.col("fuel_diff").isNull()).count() == 6
    assert got.exceptAll(expected).isEmpty()
