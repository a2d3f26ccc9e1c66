"""pairloom: Spark jobs that prepare, profile and evaluate conversational preference data.

The package is a set of DataFrame -> DataFrame operators (``pairloom.operators``),
column helpers (``pairloom.functions``), readers for the raw tables
(``pairloom.sources``), table-level jobs that read a folder of Parquet tables
(``pairloom.plans``) and Structured Streaming jobs (``pairloom.streaming``).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
