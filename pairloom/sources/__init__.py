"""Readers for the raw inputs: preference shards (tables or shard folders) and saved JSON reports."""
