"""Aggregations that build metric tables.

The central shape is a *metric table*: one key column (usually a day) and one
column per metric. Metrics from one source are computed in a single
``groupBy().agg()`` so the source is scanned and shuffled once; metrics from
several sources are aligned by unioning narrow per-key partial rows and
summing, which costs one shuffle instead of a chain of outer joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.operators.joins import attach_one_row


def metric_table(df: DataFrame, key: str | Column | list, metrics: dict[str, Column]) -> DataFrame:
    """One row per key with every metric computed in the same aggregate."""
    keys = key if isinstance(key, list) else [key]
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in metrics.items()])


def align_metrics(frames: list[DataFrame], key: str, metrics: list[str]) -> DataFrame:
    """Full-outer alignment of metric tables on ``key`` with 0 for missing values.

    Each frame holds the key and any subset of ``metrics``. Rows are unioned
    and summed per key, so a key present in any frame appears once.
    """
    narrow = [
        f.select(F.col(key), *[
            (F.col(m) if m in f.columns else F.lit(None)).cast("bigint").alias(m) for m in metrics
        ])
        for f in frames
    ]
    unioned = reduce(DataFrame.unionByName, narrow)
    return unioned.groupBy(key).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in metrics]
    )


def first_seen_per_key(df: DataFrame, entity: Column, day: Column, order: Column) -> DataFrame:
    """The day of each entity's first row in ``order``; returns (entity, day)."""
    return (
        df.select(entity.alias("_entity"), day.alias("_day"), order.alias("_order"))
        .where(F.col("_entity").isNotNull())
        .groupBy("_entity")
        .agg(F.min_by("_day", "_order").alias("_day"))
    )


def first_seen_count(df: DataFrame, entity: Column, day: Column, order: Column, name: str, key: str) -> DataFrame:
    """Entities counted once, on the day of their first row in ``order``.

    The per-entity reduction is a partial aggregate (``min_by``), so a hot
    entity is combined map-side and never gathered in one task.
    """
    return (
        first_seen_per_key(df, entity, day, order)
        .groupBy(F.col("_day").alias(key))
        .agg(F.count(F.lit(1)).alias(name))
    )


def rescale_to_total(groups: DataFrame, code: str, value: str, target: DataFrame) -> DataFrame:
    """Share a target total out over groups in proportion to their values.

    ``groups`` has one row per code with its summed ``value``, including a
    row for the null code, whose value counts in the denominator only;
    ``target`` is a one-row frame with column ``target``. Each code gets
    ``value * target / sum of all values`` in floating point, and the highest
    code also gets any positive remainder ``target - sum(shares)``. The
    denominator, the share sum and the highest code are windows over the
    grouped rows (a handful of codes), so the source is scanned once.
    """
    whole = Window.partitionBy()
    with_target = attach_one_row(groups, target)
    scaled = with_target.withColumn("_denom", F.sum(value).over(whole)).withColumn(
        "_share", F.try_divide(F.col(value).cast("double") * F.col("target").cast("double"), F.col("_denom").cast("double"))
    ).where(F.col(code).isNotNull())
    return (
        scaled.withColumn("_shared", F.sum("_share").over(whole))
        .withColumn("_top", F.max(code).over(whole))
        .withColumn(
            "totale",
            F.when(
                F.col(code) == F.col("_top"),
                F.col("_share") + F.greatest(F.col("target") - F.col("_shared"), F.lit(0.0)),
            ).otherwise(F.col("_share")),
        )
        .drop("_share", "_shared", "_top", "_denom", "target")
    )


def growth_over_baseline(df: DataFrame, value: str, year_col: str, baseline_year: int) -> DataFrame:
    """One row: ``(sum - baseline sum) / baseline sum * 100`` truncated toward zero."""
    total = F.sum(value)
    base = F.sum(F.when(F.col(year_col) == baseline_year, F.col(value)))
    growth = F.try_divide((total - base).cast("double"), F.when(base != 0, base).cast("double")) * F.lit(100.0)
    return df.agg(growth.alias("_g")).select(F.col("_g").cast("bigint").alias("crescita"))
