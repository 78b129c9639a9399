"""Intermediate tables in the shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civicpulse.sources.tables import fresh_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared folder and read it back."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows, drawn evenly from all partitions; the whole table if it has no more."""
    count = docs.count()
    return docs if count <= rows else docs.sample(rows / count, seed=1)
