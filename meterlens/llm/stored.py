"""Intermediate results as tables in the cluster's shared folder, where no lost executor can take them along."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and read it back, which also cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
