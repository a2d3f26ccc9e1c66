"""Structured Streaming jobs: ingest shards, running load counts and running run metrics."""
