"""Column typing of text tables (CSV exports read back as strings).

Each column gets one type for all its rows, decided by a single aggregate
that tests every candidate shape over the whole column at once: boolean,
else bigint (optional sign and digits), else decimal(38,0) for whole numbers
beyond 64 bits, else double, else an ISO instant ``yyyy-MM-ddTHH:mm:ssZ``, else
string. Numbers with more digits than a type holds stay text, so no value is
lost. Empty text is null and does not vote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WHOLE = r"^[+-]?[0-9]+$"
_SHAPES = {
    "boolean": r"^(?i)(true|false)$",
    "bigint": _WHOLE,
    "decimal(38,0)": _WHOLE,
    # Up to 17 digits, the most that a double is written with, after leading zeros.
    "double": r"^[+-]?(?=[0-9.])0*\.?0*(?:[0-9]\.?){0,17}([eE][+-]?[0-9]+)?$",
    "timestamp": r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$",
}


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """The Spark type name each text column of ``df`` should have."""
    checks = []
    for c in df.columns:
        ref = F.col(f"`{c}`")
        present = ref.isNotNull() & (ref != "")
        checks.append(F.count_if(present).alias(f"{c}\u0000n"))
        for t, rx in _SHAPES.items():
            fits = ref.rlike(rx)
            if rx == _WHOLE:
                fits = fits & ref.try_cast(t).isNotNull()
            checks.append(F.count_if(present & ~fits).alias(f"{c}\u0000{t}"))
    row = df.agg(*checks).first()
    types = {}
    for c in df.columns:
        if row[f"{c}\u0000n"] == 0:
            types[c] = "string"
            continue
        types[c] = next((t for t in _SHAPES if row[f"{c}\u0000{t}"] == 0), "string")
    return types


def cast_text(c: str, type_name: str):
    """Column ``c`` cast from text to ``type_name``; empty text becomes null."""
    ref = F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`"))
    if type_name == "boolean":
        return F.lower(ref).try_cast("boolean").alias(c)
    if type_name == "timestamp":
        return F.try_to_timestamp(ref, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")).alias(c)
    if type_name == "string":
        return ref.alias(c)
    return ref.try_cast(type_name).alias(c)


def apply_column_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast every text column of ``df`` to its decided type."""
    return df.select(*[cast_text(c, types[c]) for c in df.columns])
