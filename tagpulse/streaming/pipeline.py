"""The streaming job, in two modes, plus the ingest stream.

Per-batch mode (the default): each micro-batch's own tag counts per
window are written as deltas keyed by (batch, window, tag); nothing is held in
Spark state, so late posts are never dropped. Deltas and post totals land in
tables partitioned by (window_day, batch_id) with dynamic partition
overwrite, so a replayed batch replaces exactly its own rows: writes are
idempotent, and a restart from the checkpoint neither loses nor double
counts. Cumulative window summaries are recomputed from the deltas of the
days a batch touched (partition pruning) and rewrite those days of the
summary table, last write winning. Messages are published only after the
table writes, keyed so consumers can drop repeats.

Stateful mode: a 10-minute event-time watermark with windowed aggregations
in append mode; each window is emitted once, after the watermark passes its
end, and posts behind the watermark are dropped (counted in the query
progress). Results go to Spark's file sink, which commits exactly once.

Redelivered records (same partition and offset) count once. Per-batch mode keeps
a bit for each offset that it has read in a table by offset block, and reads the blocks
that a batch touches, so that a copy is found however late it comes and a new
record is never taken for one. Stateful mode holds keys until their window closes.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tagpulse.functions.windows import WINDOW, utc_day, window_end, window_start
from tagpulse.operators import messages as E
from tagpulse.operators import posts as P
from tagpulse.operators import windows as W
from tagpulse.operators.lateness import WATERMARK_DELAY
from tagpulse.schemas import (COUNT_DELTA_SCHEMA, DROP_SCHEMA, POST_DELTA_SCHEMA, SEEN_SCHEMA,
                              SUMMARY_BY_DAY_SCHEMA)
from tagpulse.sources.store import (create_table, path_exists, read_partitions, write_day_partitions,
                                    write_partitions)
from tagpulse.sources.topic import write_messages

WORDS_PER_BLOCK = 15_625  # of 64 offsets each, so a block has a million
FEW_COPIES = 100_000  # words with redelivered records of a micro-batch that every task can hold


@dataclass(frozen=True)
class StreamTables:
    """Locations of the tables and topic folders one streaming job writes."""

    root: str

    @property
    def posts(self) -> str:
        return f"{self.root}/posts"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def counts(self) -> str:
        return f"{self.root}/tag_count_deltas"

    @property
    def post_counts(self) -> str:
        return f"{self.root}/post_count_deltas"

    @property
    def summaries(self) -> str:
        return f"{self.root}/window_summaries"

    @property
    def count_topic(self) -> str:
        return f"{self.root}/topic_counts"

    @property
    def summary_topic(self) -> str:
        return f"{self.root}/topic_summaries"

    @property
    def stateful_counts(self) -> str:
        return f"{self.root}/stateful_counts"

    @property
    def stateful_summaries(self) -> str:
        return f"{self.root}/stateful_summaries"

    @property
    def drops(self) -> str:
        return f"{self.root}/watermark_drops"

    def seen(self, query: str) -> str:
        return f"{self.root}/seen_records/{query}"

    def batch_times(self, query: str) -> str:
        return f"{self.root}/batch_times/{query}"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/_checkpoints/{query}"


def unseen_records(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The records of ``batch`` that no earlier batch has brought, once each, noted in the table at ``path``.

    The table has a bit for each offset, 64 of them in a word, so neither a batch nor the table is ever
    sorted or moved record by record. Each block of a million offsets has two slots: a batch takes the
    newer of those that earlier batches left, and writes all bits, its own included, to the other. So a
    replayed batch has the same records again.
    """
    spark = batch.sparkSession
    word, bit = F.shiftright("msg_offset", 6), F.expr("shiftleft(1L, CAST(msg_offset & 63 AS INT))")
    block = F.concat_ws("-", "msg_partition", F.floor(F.col("word") / WORDS_PER_BLOCK))
    # bits that occur an even number of times; if any occurs more than twice, all of the word count as repeated
    even = F.col("own").bitwiseXOR(F.col("odd"))
    repeated = F.when(F.bit_count("own") + F.bit_count(even) == F.col("records"), even).otherwise(F.col("own"))
    own = (batch.groupBy("msg_partition", word.alias("word"))
           .agg(F.bit_or(bit).alias("own"), F.bit_xor(bit).alias("odd"), F.count(F.lit(1)).alias("records"))
           .select("msg_partition", "word", "own", repeated.alias("repeated"), block.alias("block")).persist(StorageLevel.MEMORY_AND_DISK))
    blocks = [r.block for r in own.select("block").distinct().collect()]  # one per million offsets
    noted = (read_partitions(spark, path, "block", blocks, SEEN_SCHEMA).where(F.col("batch_id") < batch_id)
             .groupBy("block", "msg_partition").agg(F.max_by(F.struct("slot", "words"), "batch_id").alias("last"))
             .select("msg_partition", "block", "last.slot", F.inline("last.words")))
    bits = (own.unionByName(noted.withColumnRenamed("offsets", "noted"), allowMissingColumns=True)
            .groupBy("block", "msg_partition", "word")
            .agg(F.bit_or("own").alias("own"), F.coalesce(F.bit_or("repeated"), F.lit(0)).alias("repeated"),
                 F.coalesce(F.bit_or("noted"), F.lit(0)).alias("noted"), F.max("slot").alias("slot"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        copies = (bits.where((F.col("own").bitwiseAND(F.col("noted")) != 0) | (F.col("repeated") != 0))
                  .select(F.col("msg_partition").alias("copied_partition"), F.col("word").alias("copied_word"), "noted", "repeated")
                  .checkpoint())
        both = F.coalesce("own", F.lit(0)).bitwiseOR(F.col("noted"))
        merged = (bits.groupBy("block", "msg_partition")
                  .agg(F.collect_list(F.struct("word", both.alias("offsets"))).alias("words"),
                       F.coalesce(1 - F.max("slot"), F.lit(0)).alias("slot"))
                  .select("msg_partition", "words", F.lit(batch_id).alias("batch_id"), "block", "slot"))
        write_partitions(merged, path, "block", "slot")  # last, since it makes Spark forget what is cached from this table
    finally:
        bits.unpersist()
        own.unpersist()
    found = copies.count()
    if not found:
        return batch
    same_word = (F.col("msg_partition") == F.col("copied_partition")) & (word == F.col("copied_word"))
    if found > FEW_COPIES:
        return P.distinct_records(batch.join(copies, same_word & (F.col("noted").bitwiseAND(bit) != 0), "left_anti"))
    # few copies are sent to the records, not the records moved to meet them
    copies = F.broadcast(copies)
    once = batch.join(copies, same_word & (F.col("noted").bitwiseOR(F.col("repeated")).bitwiseAND(bit) != 0), "left_anti")
    more = F.col("repeated").bitwiseAND(F.bitwise_not("noted")).bitwiseAND(bit) != 0
    return once.unionByName(P.distinct_records(batch.join(copies, same_word & more, "left_semi")))


def batch_time(spark: SparkSession, batch_id: int, path: str) -> Column:
    """When a batch was first processed, to the second; a replay gets the stored time."""
    folder = f"{path}/{batch_id}"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        now = spark.range(1).select(F.date_trunc("second", F.current_timestamp()).alias("processed_at"))
        now.write.mode("overwrite").parquet(folder)
    return F.lit(spark.read.schema("processed_at timestamp").parquet(folder).first()[0])


def coalesce_cached(batch: DataFrame) -> None:
    """Let cached results of a micro-batch have as few partitions as their size needs.

    By default they keep one per shuffle partition, and each later step on them starts as many tasks.
    """
    batch.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")


def decoded_posts(records: DataFrame) -> DataFrame:
    """What counting needs of each topic record, decoded in the stream itself.

    A micro-batch is stored and gone over several times, so it is made small first. Records without
    a time stay, since they are noted as read like all others.
    """
    return P.decode_posts(records, ("hashtags",), keep=P.RECORD_KEY)


def counted_posts(batch: DataFrame) -> DataFrame:
    """Timed posts of a micro-batch of topic records or of :func:`decoded_posts`, which has each record once."""
    posts = decoded_posts(batch) if "msg_value" in batch.columns else batch
    return posts.where(F.col("event_time").isNotNull())


def start_batches(records: DataFrame, tables: StreamTables, name: str, body, trigger: dict | None = None,
                  output_mode: str = "append"):
    """Run ``body(batch, batch_id)`` on every micro-batch, with the records not seen before, once each."""
    def run(batch: DataFrame, batch_id: int) -> None:
        coalesce_cached(batch)
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not batch.isEmpty():
                body(unseen_records(batch, batch_id, tables.seen(name)), batch_id)
        finally:
            batch.unpersist()

    return (records.writeStream.outputMode(output_mode).foreachBatch(run)
            .option("checkpointLocation", tables.checkpoint(name))
            .trigger(**(trigger or {"availableNow": True}))
            .start())


# ---------------------------------------------------------------- ingest

def ingest_batch(tables: StreamTables):
    """Batch body: quarantine bad records, append timed posts by event day."""
    def run(batch: DataFrame, batch_id: int) -> None:
        bad = P.quarantine_bad_messages(batch).withColumn("batch_id", F.lit(batch_id))
        write_partitions(bad, tables.quarantine, "batch_id")
        posts = (P.decode_post_messages(batch).where(F.col("event_time").isNotNull())
                 .withColumn("event_day", utc_day(F.col("event_time")))
                 .withColumn("batch_id", F.lit(batch_id)))
        write_partitions(posts, tables.posts, "event_day", "batch_id")
    return run


def start_ingest(records: DataFrame, tables: StreamTables, trigger: dict | None = None):
    """Start the ingest query over a stream of topic records."""
    create_table(records.sparkSession, tables.posts)
    create_table(records.sparkSession, tables.quarantine)
    return start_batches(records, tables, "ingest", ingest_batch(tables), trigger)


# ---------------------------------------------------------------- per-batch mode

def cumulative_summaries(spark: SparkSession, tables: StreamTables, windows: DataFrame, days: list,
                         size: str = WINDOW) -> DataFrame:
    """Cumulative summaries of ``windows``, which lie in ``days``, from the stored deltas."""
    counts = (read_partitions(spark, tables.counts, "window_day", days, COUNT_DELTA_SCHEMA)
              .join(windows, "window_start", "left_semi")
              .groupBy("window_start", "hashtag").agg(F.sum("count").alias("count")))
    posts = (read_partitions(spark, tables.post_counts, "window_day", days, POST_DELTA_SCHEMA)
             .join(windows, "window_start", "left_semi")
             .groupBy("window_start").agg(F.sum("total_tweets").alias("total_tweets")))
    top = F.min(F.struct((-F.col("count")).alias("neg"), F.col("hashtag").alias("tag")))
    tags = counts.groupBy("window_start").agg(F.count(F.lit(1)).alias("unique_hashtags"),
                                              top.alias("top"))
    return (posts.join(tags, "window_start", "left")
            .select("window_start", window_end(F.col("window_start"), size).alias("window_end"),
                    F.col("total_tweets").cast("bigint").alias("total_tweets"),
                    F.coalesce("unique_hashtags", F.lit(0)).cast("bigint").alias("unique_hashtags"),
                    F.col("top.tag").alias("most_popular_hashtag"),
                    utc_day(F.col("window_start")).alias("window_day")))


def upsert_summaries(spark: SparkSession, fresh: DataFrame, days: list, path: str) -> None:
    """Replace the summaries of the windows in ``fresh``; only their ``days`` are rewritten."""
    stored = read_partitions(spark, path, "window_day", days, SUMMARY_BY_DAY_SCHEMA)
    kept = stored.join(fresh.select("window_start"), "window_start", "left_anti")
    # the write replaces the folders that it reads, so its rows are stored elsewhere first
    write_day_partitions(kept.unionByName(fresh).checkpoint(), path, day="window_day")


def touched_days(df: DataFrame) -> list:
    return sorted(r.window_day for r in df.select("window_day").distinct().collect())


def count_batch(tables: StreamTables, with_summaries: bool = True, size: str = WINDOW):
    """Batch body of per-batch mode: deltas, summaries, then messages."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        groups = (W.window_tag_groups(counted_posts(batch), size).withColumn("window_day", utc_day(F.col("window_start")))
                  .withColumn("batch_id", F.lit(batch_id)).persist(StorageLevel.MEMORY_AND_DISK))
        deltas = (groups.where(F.col("hashtag").isNotNull())
                  .select("window_start", window_end(F.col("window_start"), size).alias("window_end"), "hashtag",
                          F.col("mentions").alias("count"),
                          batch_time(spark, batch_id, tables.batch_times("counts")).alias("processed_at"), "window_day", "batch_id"))
        totals = (groups.groupBy("window_start", "window_day", "batch_id").agg(F.sum("posts").alias("total_tweets"))
                  .select("window_start", window_end(F.col("window_start"), size).alias("window_end"), "total_tweets",
                          "window_day", "batch_id").persist(StorageLevel.MEMORY_AND_DISK))
        try:
            write_partitions(deltas, tables.counts, "window_day", "batch_id")
            write_partitions(totals, tables.post_counts, "window_day", "batch_id")
            counted = deltas.withColumnRenamed("count", "tag_count")
            messages = E.encode_count_messages(counted, batch=F.lit(batch_id))
            write_messages(messages.withColumn("batch_id", F.lit(batch_id)),
                           tables.count_topic, mode="overwrite", partition_by=["batch_id"])
            if with_summaries:
                days = touched_days(totals)
                windows = totals.select("window_start")
                fresh = cumulative_summaries(spark, tables, windows, days, size).checkpoint()
                upsert_summaries(spark, fresh, days, tables.summaries)
                write_messages(E.encode_summary_messages(fresh).withColumn("batch_id", F.lit(batch_id)),
                               tables.summary_topic, mode="overwrite", partition_by=["batch_id"])
        finally:
            for df in (totals, groups):
                df.unpersist()
    return run


def start_counts(records: DataFrame, tables: StreamTables, with_summaries: bool = True,
                 trigger: dict | None = None, output_mode: str = "append"):
    """Start the per-batch counting query (counts and, optionally, summaries)."""
    for path in (tables.counts, tables.post_counts, tables.summaries, tables.count_topic, tables.summary_topic):
        create_table(records.sparkSession, path)
    return start_batches(decoded_posts(records), tables, "counts", count_batch(tables, with_summaries), trigger, output_mode)


def as_written_batch(tables: StreamTables, size: str = WINDOW, rsd: float = 0.05):
    """Batch body of the legacy per-batch summary (last batch wins).

    Each batch overwrites the summaries of the windows it touched with its
    own figures: its post total, its approximate count of distinct tag arrays
    and its leading tag (highest count, then smallest tag).
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        posts = (counted_posts(batch).withColumn("window_start", window_start(F.col("event_time"), size))
                 .persist(StorageLevel.MEMORY_AND_DISK))
        own = posts.groupBy("window_start").agg(
            F.count(F.lit(1)).alias("total_tweets"),
            F.approx_count_distinct("hashtags", rsd).alias("unique_hashtags"))
        top = W.top_tag_per_window(W.hashtag_window_counts(posts.drop("window_start"), size))
        fresh = (own.join(top, "window_start", "left")
                 .select("window_start", window_end(F.col("window_start"), size).alias("window_end"),
                         "total_tweets", "unique_hashtags", "most_popular_hashtag",
                         utc_day(F.col("window_start")).alias("window_day"))).checkpoint()
        posts.unpersist()
        upsert_summaries(batch.sparkSession, fresh, touched_days(fresh), tables.summaries)
    return run


def start_as_written(records: DataFrame, tables: StreamTables, trigger: dict | None = None):
    create_table(records.sparkSession, tables.summaries)
    return start_batches(decoded_posts(records), tables, "as_written", as_written_batch(tables), trigger)


# ---------------------------------------------------------------- stateful mode

def stateful_posts(records: DataFrame, delay: str = WATERMARK_DELAY, size: str = WINDOW, fields=("hashtags",)) -> DataFrame:
    """Distinct timed posts of a record stream with their ``window``, under an event-time watermark.

    The window is part of a record's key, so state lasts until the watermark closes the window,
    and only posts whose window is closed are dropped (and counted in the progress).
    """
    return (P.timed_posts(records, fields, dedupe=False)
            .withWatermark("event_time", delay)
            .withColumn("window", F.window("event_time", size))
            .dropDuplicates([*P.RECORD_KEY, "window"]))


def stateful_counts(posts: DataFrame) -> DataFrame:
    """Tag counts per window, emitted once the watermark closes the window."""
    return (posts.select("window", F.explode("hashtags").alias("hashtag"))
            .where(F.col("hashtag").isNotNull())
            .groupBy("window", "hashtag").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "hashtag", "count"))


def stateful_summaries(posts: DataFrame) -> DataFrame:
    """Window summaries as two chained stateful aggregates (see window_tag_profile)."""
    rows = posts.select("window", F.posexplode_outer("hashtags").alias("pos", "hashtag"))
    per_tag = rows.groupBy("window", "hashtag").agg(
        F.count("hashtag").alias("mentions"),
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("posts"))
    top = F.min(F.when(F.col("hashtag").isNotNull(),
                       F.struct((-F.col("mentions")).alias("neg"), F.col("hashtag").alias("tag"))))
    return (per_tag.groupBy("window")
            .agg(F.sum("posts").alias("total_tweets"), F.count("hashtag").alias("unique_hashtags"),
                 top.alias("top"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    F.col("total_tweets").cast("bigint").alias("total_tweets"),
                    F.col("unique_hashtags").cast("bigint").alias("unique_hashtags"),
                    F.col("top.tag").alias("most_popular_hashtag")))


def stateful_post_totals(posts: DataFrame) -> DataFrame:
    """Posts per window under the watermark; its dropped-row count is in posts."""
    return (posts.groupBy("window").agg(F.count(F.lit(1)).alias("total_tweets"))
            .select(F.col("window.start").alias("window_start"), "total_tweets"))


@contextmanager
def state_partitions(spark: SparkSession, most: int):
    """Let stateful queries that are started within keep their state in ``most`` partitions at most.

    Each micro-batch opens and commits every one of them, also those without new rows, which takes
    longer than the counting if they are many and small. A restarted query keeps the number it began with.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(max(1, min(int(before), most))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def start_stateful(result: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Append a stateful result to a Parquet folder (exactly-once file sink)."""
    create_table(result.sparkSession, path)
    return (result.writeStream.outputMode("append").format("parquet")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def start_console(result: DataFrame, checkpoint: str, output_mode: str = "append",
                  trigger: dict | None = None):
    """Print the first rows of each micro-batch of a stream, for instance of decoded posts.

    Spark's console sink prints the same rows, but first collects the whole micro-batch on the driver.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(truncate=False)

    return (result.writeStream.outputMode(output_mode).foreachBatch(show)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def await_all(queries: list) -> None:
    """Wait until all queries have ended. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def await_any(queries: list) -> None:
    """Wait until one of the queries ends, and stop the others. If it failed, raise its error."""
    try:
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def log_drops(spark: SparkSession, query, path: str) -> None:
    """Write each batch's input rows and rows dropped by the watermark until ``query`` ends.

    The table at ``path`` has one partition per batch and outlives the query, so figures from
    before a restart stay.
    """
    create_table(spark, path)
    last, ended = -1, False
    while not ended:
        ended = query.awaitTermination(2)
        rows = [(p.numInputRows, sum(op.numRowsDroppedByWatermark for op in p.stateOperators), p.batchId)
                for p in query.recentProgress if p.batchId > last]
        if rows:
            last = rows[-1][-1]
            write_partitions(spark.createDataFrame(rows, DROP_SCHEMA), path, "batch_id")
