"""Loading exported metric CSVs back as typed, published tables.

Daily metric tables are exchanged as CSV files (one per engine). The loader
reads every ``*.csv`` in a folder, types each column from its whole content
and publishes it as ``<prefix>_<lower-case stem>``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.operators.types import apply_column_types, infer_column_types
from civicpulse.sources.files import list_datasets, scan_csv
from civicpulse.sources.sinks import publish_table


def load_csv_directory(spark: SparkSession, folder: str, prefix: str, target: str) -> dict[str, str]:
    """Publish each CSV dataset of ``folder``; returns table name -> version folder."""
    written = {}
    for stem, path in list_datasets(spark, folder, ".csv"):
        raw = scan_csv(spark, path)
        typed = apply_column_types(raw, infer_column_types(raw))
        name = f"{prefix}_{stem.lower()}"
        written[name] = publish_table(typed, name, target)
    return written


def column_profile(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """One row per published table and column: its type and number of nulls."""
    parts = []
    for name, path in written.items():
        df = spark.read.parquet(path)
        nulls = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
        stack = F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.lit(df.schema[c].dataType.simpleString()).alias("type"),
                     F.col(f"`{c}`").cast("bigint").alias("nulls"))
            for c in df.columns
        ]))
        parts.append(nulls.select(F.lit(name).alias("table"), stack))
    return reduce(DataFrame.unionByName, parts)
