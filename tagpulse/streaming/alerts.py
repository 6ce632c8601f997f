"""Live trend alerts: each tag is announced when it enters the trend board after a day's absence."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from tagpulse.functions.windows import utc_day
from tagpulse.operators import trends as T
from tagpulse.operators.messages import encode_alert_messages
from tagpulse.schemas import TAG_ACCOUNTS_SCHEMA
from tagpulse.sources.store import create_table, read_partitions, write_partitions
from tagpulse.sources.topic import write_messages
from tagpulse.streaming.pipeline import coalesce_cached, stateful_posts, touched_days

DAYS_BEFORE = 2  # that an alert looks back on: a day of boards, each with a day of its own as baseline


def alert_batch(root: str):
    """Batch body: store the accounts of windows that closed, then write and publish their alerts.

    Boards are worked out from the stored accounts, so nothing but the tables under ``root`` lasts
    from batch to batch, and a replayed batch replaces its own rows.
    """
    def run(closed: DataFrame, batch_id: int) -> None:
        coalesce_cached(closed)
        counted = (closed.select(F.col("_place0.start").alias("window_start"), "normalized_tag", "accounts")
                   .withColumn("window_day", utc_day(F.col("window_start"))).withColumn("batch_id", F.lit(batch_id))
                   .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            write_partitions(counted, f"{root}/tag_accounts", "window_day", "batch_id")
            days = {day - dt.timedelta(days=n) for day in touched_days(counted) for n in range(DAYS_BEFORE + 1)}
            recent = read_partitions(closed.sparkSession, f"{root}/tag_accounts", "window_day", sorted(days), TAG_ACCOUNTS_SCHEMA)
            alerts = (T.board_entries(T.trend_board(recent.select("window_start", "normalized_tag", "accounts")))
                      .join(counted.select("window_start").distinct(), "window_start", "left_semi")
                      .withColumn("batch_id", F.lit(batch_id)).persist(StorageLevel.MEMORY_AND_DISK))
            write_partitions(alerts, f"{root}/alerts", "batch_id")
            write_messages(encode_alert_messages(alerts).withColumn("batch_id", F.lit(batch_id)),
                           f"{root}/topic_alerts", mode="overwrite", partition_by=["batch_id"])
            alerts.unpersist()
        finally:
            counted.unpersist()
    return run


def start_alerts(records: DataFrame, root: str, trigger: dict | None = None):
    """Start raising alerts over a stream of topic records, as the watermark closes windows."""
    for name in ("tag_accounts", "alerts", "topic_alerts"):
        create_table(records.sparkSession, f"{root}/{name}")
    accounts = T.tag_accounts(stateful_posts(records, fields=("user_id", "hashtags")), F.col("window"))
    return (accounts.writeStream.outputMode("append").foreachBatch(alert_batch(root))
            .option("checkpointLocation", f"{root}/_checkpoints/alerts")
            .trigger(**(trigger or {"availableNow": True})).start())
