"""Jobs over the stored tag count table (``tag_counts_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import count_log as C
from tagpulse.session import apply_required_conf
from tagpulse.sources.tables import COUNT_LOG, read_count_log, table_path


def stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    apply_required_conf(spark)
    return read_count_log(spark, table_path(folder, COUNT_LOG))


def count_log_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    return C.count_log_window_totals(stored_counts(spark, folder))


def tag_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    return C.tag_window_stats(stored_counts(spark, folder))


def top_tags_by_peak(spark: SparkSession, folder: str) -> DataFrame:
    return C.top_tags_by_peak(stored_counts(spark, folder), k=10)


def window_activity(spark: SparkSession, folder: str) -> DataFrame:
    return C.window_activity(stored_counts(spark, folder))


def most_active_windows(spark: SparkSession, folder: str) -> DataFrame:
    return C.most_active_windows(stored_counts(spark, folder), k=5)


def tag_trend_series(spark: SparkSession, folder: str) -> DataFrame:
    return C.tag_trend_series(stored_counts(spark, folder))


def tag_trend_head(spark: SparkSession, folder: str) -> DataFrame:
    return C.tag_trend_head(stored_counts(spark, folder), k=10)


def tag_totals(spark: SparkSession, folder: str) -> DataFrame:
    return C.tag_totals(stored_counts(spark, folder))


def leading_tag_by_total(spark: SparkSession, folder: str) -> DataFrame:
    return C.leading_tag_by_total(stored_counts(spark, folder))


def leading_tag_by_peak(spark: SparkSession, folder: str) -> DataFrame:
    return C.leading_tag_by_peak(stored_counts(spark, folder))
