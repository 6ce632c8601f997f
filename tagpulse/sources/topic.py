"""The post topic and the result topics.

With the Kafka connector on the classpath, ``format="kafka"`` reads and writes
a real topic. Without it, a topic is a Parquet table with the same record
columns, streamed file by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagpulse.schemas import TOPIC_RECORD_SCHEMA
from tagpulse.sources.store import is_file

# The file source leaves out files that are older than the newest by more than this.
NEVER_TOO_OLD = "1000000d"


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Kafka source columns under the record names the library uses."""
    return df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("topic"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_ts"),
    )


def read_topic_stream(spark: SparkSession, location: str, *, format: str = "files",
                      starting_offsets: str = "earliest",
                      files_per_batch: int = 1, **options) -> DataFrame:
    """Stream of topic records.

    ``format="kafka"``: ``location`` is the topic name and ``options`` carry
    ``kafka.bootstrap.servers`` and any consumer settings (for instance
    ``maxOffsetsPerTrigger``). ``format="files"``: ``location`` is a stored copy of
    the topic, one Parquet file or a folder of them, in any order.
    """
    if format == "kafka":
        raw = (spark.readStream.format("kafka")
               .option("subscribe", location)
               .option("startingOffsets", starting_offsets)
               .options(**options).load())
        return from_kafka_columns(raw)
    stream = (spark.readStream.schema(TOPIC_RECORD_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("maxFileAge", NEVER_TOO_OLD).options(**options))
    if is_file(spark, location):  # a stream reads folders, so the others in this one are left out
        folder, _, name = location.rpartition("/")
        return stream.option("pathGlobFilter", name).parquet(folder)
    return stream.parquet(location)


def write_messages(messages: DataFrame, location: str, *, format: str = "files",
                   mode: str = "append", partition_by: list[str] | None = None,
                   **options) -> None:
    """Publish (key, value) messages to a topic or its folder stand-in.

    ``format="kafka"``: ``location`` is the topic; options carry the servers.
    ``format="files"``: messages land as Parquet under ``location``,
    partitioned by ``partition_by`` columns (for instance the batch id, so a
    replayed batch overwrites its own messages instead of adding copies).
    """
    if format == "kafka":
        (messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
         .write.format("kafka").option("topic", location).options(**options).save())
        return
    writer = messages.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(location)
