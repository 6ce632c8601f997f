"""Structured Streaming jobs: ingest, per-batch counts and summaries, stateful mode."""
