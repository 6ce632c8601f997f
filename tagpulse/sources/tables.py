"""Readers for the stored tables, by path, with declared schemas.

A table location is a folder or file readable by Spark's Parquet source. Only
the columns a job selects are read (the scan's ReadSchema shows the pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.schemas import (BATCH_DIGEST_SCHEMA, COUNT_LOG_SCHEMA,
                              SUMMARY_SCHEMA, TOPIC_RECORD_SCHEMA)

POST_MESSAGES = "post_messages"
COUNT_LOG = "tag_counts_log"
WINDOW_SUMMARIES = "window_summaries"
BATCH_DIGESTS = "batch_digests"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder holding ``<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_topic_records(spark: SparkSession, path: str) -> DataFrame:
    """Stored copy of the post topic: one row per record as a reader got it."""
    return spark.read.parquet(path).select(*TOPIC_RECORD_SCHEMA.fieldNames())


def read_count_log(spark: SparkSession, path: str) -> DataFrame:
    """Stored per-micro-batch tag count table."""
    return spark.read.parquet(path).select(*COUNT_LOG_SCHEMA.fieldNames())


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Stored window summary table, counts widened to bigint."""
    df = spark.read.parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name)
                       for f in SUMMARY_SCHEMA.fields])


def read_batch_digests(spark: SparkSession, path: str) -> DataFrame:
    """History of batch-report digests (one row per run)."""
    return spark.read.parquet(path)


def read_jdbc(spark: SparkSession, url: str, table: str, **options) -> DataFrame:
    """Scan a database table. At scale pass ``partitionColumn``, ``lowerBound``,
    ``upperBound`` and ``numPartitions`` so the scan is split across tasks."""
    return spark.read.format("jdbc").options(url=url, dbtable=table, **options).load()


__all__ = ["POST_MESSAGES", "COUNT_LOG", "WINDOW_SUMMARIES", "BATCH_DIGESTS",
           "table_path", "read_parquet", "read_topic_records", "read_count_log",
           "read_summaries", "read_batch_digests", "read_jdbc",
           "SUMMARY_SCHEMA", "BATCH_DIGEST_SCHEMA"]
