"""The whole run: count a stream into new tables, run the batch reports on them, compare both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagpulse import schemas
from tagpulse.functions.windows import utc_day, window_end
from tagpulse.operators import posts as P
from tagpulse.operators import reconcile as R
from tagpulse.plans.reports import run_batch_report, run_comparison
from tagpulse.plans.streams import stream_topic
from tagpulse.sources.reports import read_report
from tagpulse.sources.store import create_table, write_day_partitions
from tagpulse.streaming import pipeline as S

CONSOLE_INTERVAL = "10 seconds"


def count_stream(records: DataFrame, tables: S.StreamTables, trigger_interval: str | None = None,
                 output_mode: str = "append") -> None:
    """Count a stream of topic records into ``tables`` while its posts are shown on the console.

    Without ``trigger_interval``, all records present are read and counting ends. With one, such as
    ``"1 minute"``, it goes on until a query is stopped. Both queries end when one of them ends, and
    an error of either is raised.
    """
    trigger = {"processingTime": trigger_interval} if trigger_interval else None
    counts = S.start_counts(records, tables, trigger=trigger, output_mode=output_mode)
    try:
        # the view has no end of its own, so that it never cuts the counting short
        view = S.start_console(P.decode_posts(records), tables.checkpoint("console"), output_mode,
                               {"processingTime": trigger_interval or CONSOLE_INTERVAL})
    except Exception:
        counts.stop()
        raise
    S.await_any([counts, view])


def collapse_counts(spark: SparkSession, tables: S.StreamTables, path: str) -> None:
    """Write the stream's counts to ``path`` in the form that the batch reports read, one row per window and tag."""
    create_table(spark, path)
    totals = (spark.read.schema(schemas.COUNT_DELTA_SCHEMA).parquet(tables.counts).groupBy("window_start", "hashtag")
              .agg(F.max("processed_at").alias("processed_at"), F.sum("count").alias("tag_count")))
    write_day_partitions(totals.withColumn("window_end", window_end(F.col("window_start")))
                         .withColumn("day", utc_day(F.col("window_start"))), path)


def run_trends(records: DataFrame, tables: S.StreamTables, trigger_interval: str | None = None,
               output_mode: str = "append") -> DataFrame:
    """Count ``records`` (see :func:`count_stream`), report on the stored counts, and compare the sides.

    The batch digest and the comparison are also written as JSON reports beside the tables. Returned
    is one row with what each side found and whether they agree.
    """
    spark = records.sparkSession
    count_stream(records, tables, trigger_interval, output_mode)
    counted = f"{tables.root}/count_table"
    collapse_counts(spark, tables, counted)
    log = spark.read.schema(schemas.COUNT_TABLE_SCHEMA).parquet(counted)
    run_batch_report(spark, log, f"{tables.root}/batch_results")
    summaries = spark.read.schema(schemas.SUMMARY_SCHEMA).parquet(tables.summaries)
    digest = (read_report(spark, f"{tables.root}/batch_results", schemas.BATCH_DIGEST_SCHEMA)
              .withColumn("finished_at", F.current_timestamp()).withColumn("run_id", F.lit(0)))
    compared = run_comparison(spark, R.stream_digest(log, summaries), digest, f"{tables.root}/comparison")
    return compared.select(
        F.col("streaming.total_records").alias("streaming_records"), F.col("streaming.top_hashtag").alias("streaming_top_hashtag"),
        "streaming.window_count", F.col("batch.total_records").alias("batch_records"),
        F.col("batch.top_hashtag").alias("batch_top_hashtag"), "batch.execution_time", "comparison.*")


def trend_run_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    tables, records = stream_topic(spark, folder, "trend_run_end_to_end")
    return run_trends(records, tables)
