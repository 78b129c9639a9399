"""Projections, unpivots, explodes and rule reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def unpivot_columns(df: DataFrame, ids: list[str], columns: list[str], name: str, value: str) -> DataFrame:
    """Wide to long over an allow-list of columns; values (zeros, nulls) are kept."""
    present = [c for c in columns if c in df.columns]
    return df.unpivot(ids, present, name, value)


def decode(code: Column, labels: dict[int, str], strict: bool = False) -> Column:
    """Label of a code from a fixed list; null for a null or unlisted code.

    With ``strict``, an unlisted non-null code fails the job instead.
    """
    pairs = []
    for k, v in labels.items():
        pairs += [F.lit(k), F.lit(v)]
    label = F.try_element_at(F.create_map(*pairs), code)
    if not strict:
        return label
    unknown = F.raise_error(F.concat(F.lit("unlisted code: "), code.cast("string")))
    return F.when(code.isNotNull() & label.isNull(), unknown).otherwise(label)


def explode_with_ordinal(df: DataFrame, key: Column, arr: Column, order: str, key_name: str, value_name: str) -> DataFrame:
    """One row per list element keyed ``<key>_<n>`` (n from 1).

    When several rows yield the same key, the one with the greatest ``order``
    wins. A null or empty list yields nothing.
    """
    exploded = df.select(key.alias("_base"), F.col(order).alias("_order"), F.posexplode(arr).alias("_pos", "_val"))
    return (
        exploded.withColumn(key_name, F.concat(F.col("_base"), F.lit("_"), (F.col("_pos") + 1).cast("string")))
        .where(F.col(key_name).isNotNull())
        .groupBy(key_name)
        .agg(F.max_by("_val", "_order").alias(value_name))
    )


def flatten_structs(df: DataFrame, delimiter: str = "_") -> DataFrame:
    """Flatten nested structs into top-level columns joined by ``delimiter``; lists stay."""
    def walk(schema: StructType, prefix: list[str]) -> list[Column]:
        cols = []
        for field in schema.fields:
            path = prefix + [field.name]
            if isinstance(field.dataType, StructType):
                cols += walk(field.dataType, path)
            else:
                ref = F.col(".".join(f"`{p}`" for p in path))
                cols.append(ref.alias(delimiter.join(path)))
        return cols

    return df.select(*walk(df.schema, []))


def rule_violations(df: DataFrame, ids: list[str], rules: list[tuple[str, Column, Column]]) -> DataFrame:
    """One row per input row and broken rule: ``ids``, ``rule``, ``value``.

    ``rules`` are (name, broken predicate, offending value). Evaluated in one
    pass with an ``inline`` of the broken rules' structs: no joins, no shuffle.
    """
    structs = [
        F.when(F.coalesce(pred, F.lit(False)), F.struct(F.lit(name).alias("rule"), val.cast("string").alias("value")))
        for name, pred, val in rules
    ]
    return df.select(*ids, F.inline(F.array_compact(F.array(*structs))))


def any_rule_broken(rules: list[tuple[str, Column, Column]]) -> Column:
    """True for rows that break at least one of ``rules``; selects quarantined rows in the same pass."""
    broken = F.lit(False)
    for _, pred, _ in rules:
        broken = broken | F.coalesce(pred, F.lit(False))
    return broken
