"""Table writes: commits of whole parts, and replacement of partitions in place.

Writes go through Spark's Parquet writer. What else touches files, such as the list of
current folders in :func:`commit_parts`, uses Hadoop's FileSystem API, so it works on HDFS,
object stores and local disks alike.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.getFileStatus(hpath).isFile()


def count_files(spark: SparkSession, path: str) -> int:
    """Number of data files directly in the folder at ``path``; 1 for a file."""
    fs, hpath = _fs_path(spark, path)
    return sum(f.isFile() and f.getPath().getName()[0] not in "._" for f in fs.listStatus(hpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the file at ``path``, or of all files below it."""
    fs, hpath = _fs_path(spark, path)
    return fs.getContentSummary(hpath).getLength()


def _committed_parts(spark: SparkSession, path: str) -> tuple[int, dict[str, list[str]]]:
    """Number and parts of the last commit of the table at ``path``; each part has one or more folders."""
    fs, log = _fs_path(spark, f"{path}/_commits")
    names = sorted(f.getPath().getName() for f in fs.listStatus(log)) if fs.exists(log) else []
    for name in reversed(names):
        stream = fs.open(_fs_path(spark, f"{path}/_commits/{name}")[1])
        try:
            text = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
        if text:  # an empty one was never finished
            return int(name), json.loads(text)
    return int(names[-1]) if names else -1, {}


def _part(column: str, value) -> str:
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def commit_parts(df: DataFrame, path: str, column: str, replaces: list | None = None) -> list[str]:
    """Write ``df`` to the table at ``path``, in parts by ``column``, as one commit.

    The parts in ``df`` and those named in ``replaces`` are replaced; without ``replaces``, rows are
    added to their parts instead. Rows go to a new folder, and a small file that lists the folders of
    all parts makes them current. So a write that fails or is cut off changes nothing, also on object
    stores, and ``df`` may read the table itself. Other parts and earlier commits keep their files.
    One writer per table at a time. Returned are the folders written, one per part.
    """
    spark, folder = df.sparkSession, f"rows-{uuid.uuid4().hex[:12]}"
    df.hint("rebalance", F.col(column)).write.partitionBy(column).parquet(f"{path}/{folder}")
    fs, written = _fs_path(spark, f"{path}/{folder}")
    found = [f.getPath().getName() for f in fs.listStatus(written) if f.isDirectory()]
    number, parts = _committed_parts(spark, path)
    for value in replaces or ():
        parts.pop(_part(column, value), None)
    for part in found:
        parts[part] = [*(parts.get(part, []) if replaces is None else []), folder]
    out = fs.create(_fs_path(spark, f"{path}/_commits/{number + 1:012d}")[1], False)
    try:
        out.write(json.dumps(parts).encode())
    finally:
        out.close()
    return [f"{path}/{folder}/{part}" for part in found]


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders that hold the current rows of a table written by :func:`commit_parts`."""
    return [f"{path}/{folder}/{part}" for part, folders in _committed_parts(spark, path)[1].items() for folder in folders]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has written in this run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def read_parts(spark: SparkSession, path: str, schema: StructType | str, column: str | None = None,
               values: list | None = None) -> DataFrame:
    """Current rows of a table written by :func:`commit_parts`, without the column that parts it.

    With ``values``, only those parts are listed and read.
    """
    parts = _committed_parts(spark, path)[1]
    wanted = parts if values is None else [part for part in (_part(column, value) for value in values) if part in parts]
    folders = [f"{path}/{folder}/{part}" for part in wanted for folder in parts[part]]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def create_table(spark: SparkSession, path: str) -> None:
    """Create the folder of an empty table if absent; readers declare its schema."""
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def read_partitions(spark: SparkSession, path: str, column: str, values: list, schema: StructType | str) -> DataFrame:
    """The rows of some partitions of the table at ``path``, as far as they exist; no other folder is listed or read."""
    fs, table = _fs_path(spark, path)
    there = {f.getPath().getName() for f in fs.listStatus(table)} if fs.exists(table) else set()
    folders = [f"{path}/{part}" for part in (f"{column}={value}" for value in values) if part in there]
    if not folders:  # made without rows from Python, which would start its workers
        return spark.range(0).select(F.from_json(F.lit(None).cast("string"), schema).alias("row")).select("row.*")
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def write_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Write ``df`` partitioned by ``columns``, replacing only the partitions present in ``df``.

    Rows are brought together by partition first. Otherwise each task writes a file to every
    partition that it has rows of. Large partitions are split.
    """
    (df.hint("rebalance", *[F.col(c) for c in columns]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path))


def write_day_partitions(df: DataFrame, path: str, day: str = "day") -> None:
    """Write ``df`` partitioned by ``day``, replacing only the days present in ``df``."""
    write_partitions(df, path, day)


def clear_day_partitions(spark: SparkSession, path: str, days, schema: StructType,
                         day: str = "day") -> None:
    """Replace the given day partitions of the table at ``path`` with empty ones."""
    empty = spark.createDataFrame([], schema)
    for d in days:
        part = f"{path}/{day}={d.isoformat() if isinstance(d, dt.date) else d}"
        if path_exists(spark, part):
            empty.write.mode("overwrite").parquet(part)


def read_day_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a day-partitioned table with a declared schema (``day`` included)."""
    return spark.read.schema(schema).parquet(path)
