"""Replacing dates of a table that others read and write.

A dated table is a folder with one folder per ``event_date``, to which streams and
jobs add files. ``replace_dates`` and ``merge_files`` write the new files of a date
out of readers' sight, below ``_versions``. Then one small list, renamed into
place, says which files they stand for. So readers see a date as it was or as it is now, and
a run that fails changes nothing. Files that others add later are read at once.

Files that a list has replaced are no longer read and never deleted here: a query that
started earlier may still need them. ``replaced_files`` names them for clearing up.
One job at a time may replace dates of a table; of two, the later one fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LISTS, VERSIONS = "_lists", "_versions"
#: How Spark names the folder of rows without a date.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
#: Size that merged files should not exceed.
FILE_BYTES = 128 * 1024 * 1024


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, without those that Spark's readers leave out."""
    fs, folder = _file_system(spark, path)
    found = [entry.getPath().getName() for entry in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(name for name in found if name[0] not in "_.")


def _data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Files below a folder, by their path in it, with their sizes."""
    fs, folder = _file_system(spark, path)
    if not fs.exists(folder):
        return {}
    base, found, files = fs.makeQualified(folder).toString(), {}, fs.listFiles(folder, True)
    while files.hasNext():
        entry = files.next()
        name = entry.getPath().toString()[len(base) + 1:]
        if not any(part[0] in "_." for part in name.split("/")):
            found[name] = entry.getLen()
    return found


def _unit(file: str) -> str:
    """What a file is replaced with: the folder of its micro-batch, which the stream
    may write again under other file names, or else itself."""
    folder = file.rpartition("/")[0]
    return folder if "/batch_id=" in folder and not folder.endswith("=-1") else file


@dataclass
class FileList:
    """For every date that was replaced: ``version``, the name of its new files' folder
    (none if the date is empty), and ``instead``, the files and folders of micro-batches
    that these stand for."""

    number: int = 0
    dates: dict[str, dict] = field(default_factory=dict)


def current_list(spark: SparkSession, path: str) -> FileList:
    """The newest list of a table; an empty one if no date was ever replaced."""
    names = _names(spark, f"{path}/{LISTS}")
    if not names:
        return FileList()
    fs, file = _file_system(spark, f"{path}/{LISTS}/{names[-1]}")
    stream = fs.open(file)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return FileList(int(names[-1].removesuffix(".json")), json.loads(text))


def _publish(spark: SparkSession, path: str, new: FileList) -> None:
    target = f"{path}/{LISTS}/{new.number:010d}.json"
    fs, draft = _file_system(spark, f"{path}/{LISTS}/_{uuid.uuid4().hex}")
    stream = fs.create(draft)
    try:
        stream.write(bytearray(json.dumps(new.dates).encode()))
    finally:
        stream.close()
    if fs.exists(_file_system(spark, target)[1]) or not fs.rename(draft, _file_system(spark, target)[1]):
        raise RuntimeError(f"another job has replaced dates of {path} meanwhile")


def _date_files(spark: SparkSession, path: str, name: str, entry: dict | None) -> dict[str, int]:
    """The current files of one date folder, by their path in the table."""
    own = {f"{name}/{file}": size for file, size in _data_files(spark, f"{path}/{name}").items()}
    if entry:
        instead = set(entry["instead"])
        own = {file: size for file, size in own.items() if _unit(file) not in instead}
        if entry["version"]:
            folder = f"{VERSIONS}/{name}/version={entry['version']}"
            own |= {f"{folder}/{file}": size for file, size in _data_files(spark, f"{path}/{folder}").items()}
    return own


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The current rows of a table some of whose dates were replaced; None if none was,
    so that its folder can be read as it is."""
    dates = current_list(spark, path).dates
    if not dates:
        return None
    added = []
    for name in _names(spark, path):
        if name not in dates:
            added.append(f"{path}/{name}")
        else:
            units = {_unit(f"{name}/{file}") for file in _data_files(spark, f"{path}/{name}")}
            added += [f"{path}/{unit}" for unit in sorted(units - set(dates[name]["instead"]))]
    versions = [f"{path}/{VERSIONS}/{name}/version={entry['version']}" for name, entry in dates.items()
                if entry["version"]]
    parts = [spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.fieldNames())
             for base, paths in ((path, added), (f"{path}/{VERSIONS}", versions)) if paths]
    if not parts:
        return spark.createDataFrame([], schema)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _write_version(rows: DataFrame, path: str) -> tuple[str, set[str]]:
    """Write ``rows`` out of sight; the version's name and its date folders."""
    version = uuid.uuid4().hex[:12]
    folder = f"{path}/{VERSIONS}"
    (rows.withColumn("version", F.lit(version)).write.mode("append").option("partitionOverwriteMode", "static")
     .partitionBy("event_date", "version").parquet(folder))
    spark = rows.sparkSession
    return version, {name for name in _names(spark, folder) if f"version={version}" in _names(spark, f"{folder}/{name}")}


def replace_dates(rows: DataFrame, path: str, covered: Callable[[date], bool] = lambda day: True) -> None:
    """Make ``rows`` (with ``event_date``) all that the table holds for the dates that
    ``covered`` accepts. Dates without rows become empty; other dates stay."""
    spark = rows.sparkSession
    before = current_list(spark, path)
    version, written = _write_version(rows, path)
    dates = dict(before.dates)
    for name in {*_names(spark, path), *before.dates, *written}:
        day = name.partition("=")[2]
        if name in written or (day[:1].isdigit() and covered(date.fromisoformat(day))):
            own = {_unit(f"{name}/{file}") for file in _data_files(spark, f"{path}/{name}")}
            dates[name] = {"version": version if name in written else None, "instead": sorted(own)}
    _publish(spark, path, FileList(before.number + 1, dates))


def merge_files(spark: SparkSession, path: str, schema: StructType, file_bytes: int = FILE_BYTES) -> None:
    """Merge the files of every date into as few as hold its bytes, and at least one.

    ``schema`` names all columns but ``event_date``. Dates that have no more files
    than that are left alone, so running again without new rows changes nothing.
    """
    before = current_list(spark, path)
    files = {name: _date_files(spark, path, name, before.dates.get(name))
             for name in {*_names(spark, path), *before.dates}}
    needed = {name: max(1, -(-sum(own.values()) // file_bytes)) for name, own in files.items()}
    due = [name for name, own in files.items() if len(own) > needed[name]]
    if not due:
        return
    fields = StructType([*schema.fields]).add("event_date", "date")
    # Files are listed first, so rows that arrive from now on are left for the next run.
    rows = [spark.read.schema(fields).option("basePath", base).parquet(*paths).select(*fields.fieldNames())
            for base, paths in (
                (path, [f"{path}/{f}" for name in due for f in files[name] if not f.startswith(VERSIONS)]),
                (f"{path}/{VERSIONS}", [f"{path}/{f}" for name in due for f in files[name] if f.startswith(VERSIONS)]))
            if paths]
    rows = rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])
    # Every file is one task's work; those of a date are numbered from ``__first``.
    starts = accumulate((needed[name] for name in due), initial=0)
    plan = spark.createDataFrame([(name.partition("=")[2], first, needed[name]) for name, first in zip(due, starts)],
                                 "__day string, __first int, __files int")
    task = F.col("__first") + F.pmod(F.xxhash64(*schema.fieldNames()), F.col("__files"))
    # The plan is sent to all tasks: a join that deals rows by date would sort a whole one in one task.
    rows = (rows.join(F.broadcast(plan), F.coalesce(F.col("event_date").cast("string"), F.lit(NO_DATE)) == F.col("__day"))
            .repartitionById(sum(needed[name] for name in due), task.cast("int")).drop("__day", "__first", "__files"))
    version, written = _write_version(rows, path)
    dates = dict(before.dates)
    for name in written:
        known = set(before.dates.get(name, {"instead": []})["instead"])
        dates[name] = {"version": version, "instead": sorted(
            known | {_unit(f) for f in files[name] if not f.startswith(VERSIONS)})}
    _publish(spark, path, FileList(before.number + 1, dates))


def file_counts(spark: SparkSession, path: str) -> dict[str, int]:
    """How many files hold each date now, by the date's folder."""
    dates = current_list(spark, path).dates
    return {name: len(_date_files(spark, path, name, dates.get(name))) for name in {*_names(spark, path), *dates}}


def replaced_files(spark: SparkSession, path: str) -> list[str]:
    """Files of a table that its readers no longer use."""
    dates = current_list(spark, path).dates
    used = {f"{name}/version={entry['version']}" for name, entry in dates.items()}
    old = [f"{VERSIONS}/{file}" for file in _data_files(spark, f"{path}/{VERSIONS}") if file.rpartition("/")[0] not in used]
    return sorted(old + [file for entry in dates.values() for file in entry["instead"]])
