"""tagpulse: tag counting and trend analytics for streams of social posts, on Spark.

The library decodes raw topic records into posts, counts tags in event-time
windows, summarises windows, ranks tags and periods, writes results to tables
and topics in a replay-safe way, and reconciles streamed output with a batch
recomputation. Every operator is a DataFrame -> DataFrame function so the same
code serves batch jobs and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
