"""One job per query over a folder of Parquet tables; each takes ``(spark, tables_dir, ...)``.

Jobs in one application share the tables they materialise (the staged and split pairs, the merged
latest pairs, the deduplicated generations and the default evaluation), so each is computed once.
"""
