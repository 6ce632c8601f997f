"""The batch report job, the comparison job, and reconciliation jobs.

The batch report job reads the stored count table once, keeps it cached for
its three reports, prints them, and writes a one-row JSON digest. The
comparison job puts a digest of the stream's stored output beside the latest
batch digest and writes the result as a JSON report.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import count_log as C
from tagpulse.operators import reconcile as R
from tagpulse.operators import windows as W
from tagpulse.plans.count_log import stored_counts
from tagpulse.plans.posts import counted_posts
from tagpulse.schemas import BATCH_DIGEST_SCHEMA, COMPARISON_SCHEMA
from tagpulse.session import apply_required_conf, run_folder
from tagpulse.sources.reports import read_report, write_report
from tagpulse.sources.tables import (BATCH_DIGESTS, WINDOW_SUMMARIES, read_batch_digests,
                                     read_count_log, read_summaries, table_path)


def run_batch_report(spark: SparkSession, count_log: str | DataFrame, report_path: str,
                     show: bool = True) -> DataFrame:
    """Scan the count table (a path or a DataFrame) once, show the three reports, write the digest.

    ``execution_time`` covers the scan and the reports. Returns the one-row
    digest that was written (execution_time, total_records, top_hashtag).
    """
    apply_required_conf(spark)
    started = time.perf_counter()
    log = read_count_log(spark, count_log) if isinstance(count_log, str) else count_log
    log = log.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = log.count()
        reports = (C.top_tags_by_peak(log), C.most_active_windows(log), C.tag_trend_head(log))
        if show:
            for title, report in zip(("Top tags by peak count", "Most active windows",
                                      "Tag trend sample"), reports):
                print(title)
                report.show(truncate=False)
        top = C.leading_tag_by_peak(log).first()["top_hashtag"]
        elapsed = time.perf_counter() - started
    finally:
        log.unpersist()
    digest = spark.createDataFrame([(float(elapsed), int(total), top)], BATCH_DIGEST_SCHEMA)
    write_report(digest, report_path)
    return digest


def batch_digest(spark: SparkSession, folder: str) -> DataFrame:
    from tagpulse.sources.tables import COUNT_LOG
    report = f"{run_folder(spark, 'batch_digest')}/batch_results"
    return run_batch_report(spark, table_path(folder, COUNT_LOG), report)


def stream_summaries(spark: SparkSession, folder: str) -> DataFrame:
    apply_required_conf(spark)
    return read_summaries(spark, table_path(folder, WINDOW_SUMMARIES))


def digests(spark: SparkSession, folder: str) -> DataFrame:
    apply_required_conf(spark)
    return read_batch_digests(spark, table_path(folder, BATCH_DIGESTS))


def stream_digest(spark: SparkSession, folder: str) -> DataFrame:
    return R.stream_digest(stored_counts(spark, folder), stream_summaries(spark, folder))


def run_comparison(spark: SparkSession, stream: DataFrame, batch_digests: DataFrame,
                   report_path: str) -> DataFrame:
    """Compare the stream digest with the latest batch digest; write and return the report."""
    report = R.compare_digests(stream, R.latest_batch_digest(batch_digests))
    write_report(report, report_path)
    return read_report(spark, report_path, COMPARISON_SCHEMA)


def stream_batch_comparison(spark: SparkSession, folder: str) -> DataFrame:
    report = f"{run_folder(spark, 'stream_batch_comparison')}/comparison"
    return run_comparison(spark, stream_digest(spark, folder), digests(spark, folder), report)


def digest_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.digest_run_stats(digests(spark, folder))


def count_drift(spark: SparkSession, folder: str) -> DataFrame:
    logged = C.count_log_window_totals(stored_counts(spark, folder))
    return R.count_drift(logged, W.hashtag_window_counts(counted_posts(spark, folder)))


def summary_drift(spark: SparkSession, folder: str) -> DataFrame:
    return R.summary_drift(stream_summaries(spark, folder),
                           W.window_summary(counted_posts(spark, folder)))


def summary_log_consistency(spark: SparkSession, folder: str) -> DataFrame:
    totals = C.count_log_window_totals(stored_counts(spark, folder))
    return R.summary_log_consistency(stream_summaries(spark, folder), totals)
