"""Structured Streaming versions of the incremental billing jobs.

Every job reads a stream (new Parquet files of a billing table, or new CSV
files), keeps its progress and state in a checkpoint folder, and writes to
stored tables in a way that makes a replayed micro-batch harmless: per-batch
output folders are overwritten by the same batch id, and keyed tables are
updated by replacing whole partitions with recomputed content.
"""
