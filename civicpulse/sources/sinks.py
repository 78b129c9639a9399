"""Writers: published tables, metric CSV exports and JSON exports.

A published table is replaced whole, atomically for readers: each run writes
a new version folder and only then re-points the published view at it, the way
a staging collection is renamed over its target. Older versions stay on disk
untouched, so a reader that already planned a query against them is never
broken, and the folder being read is never the one being written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from civicpulse.sources.tables import new_run_id

DAY_TEXT_FORMAT = "yyyy-MM-dd'T'00:00:00'Z'"


def _quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish_table(df: DataFrame, name: str, target_root: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the new version of table ``name`` and point the catalog at it.

    Returns the version folder. The write never touches an existing folder. The
    published name is a view of the newest one, so its rows, columns and types
    change in a single catalog statement, and readers find the table at every moment.
    """
    spark = df.sparkSession
    path = f"{target_root.rstrip('/')}/{name}/v={new_run_id()}"
    df.write.format(fmt).mode("errorifexists").save(path)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote_ident(name)} AS SELECT * FROM {fmt}.{_quote_ident(path)}")
    return path


def write_split(df: DataFrame, column: str, values: tuple[str, ...], path: str) -> None:
    """Write the rows of ``df`` to one ``column=value`` folder of ``path`` for each of ``values``.

    The folders are those of ``partitionBy(column)``, which would sort each
    task's rows in memory first. Here every folder has a pass of its own over
    ``df``, so a task holds no more rows than the file writer's buffer.
    """
    for value in values:
        df.where(F.col(column).cast("string") == value).drop(column).write.mode("errorifexists").parquet(f"{path}/{column}={value}")


def published_row_counts(spark: SparkSession, written: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """One row per written table with the rows that landed in its version folder.

    The counts are read back from storage, so they report what readers see.
    """
    parts = [
        spark.read.format(fmt).load(path).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table"), F.col("rows").cast("bigint"))
        for name, path in written.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_metrics_csv(df: DataFrame, key: str, path: str, append: bool = False) -> None:
    """Export a metric table as CSV: header, key first, rows sorted by key.

    Date keys are written as midnight instants (``yyyy-MM-ddT00:00:00Z``).
    Values use standard quoting so text with commas or quotes reads back.
    With ``append``, the rows are added as new part files beside the
    existing ones (each part file carries its own header, which readers
    with ``header`` skip), for incremental runs that add only new days.
    """
    key_col: Column = F.col(key)
    if isinstance(df.schema[key].dataType, DateType):
        key_col = F.date_format(key_col, DAY_TEXT_FORMAT)
    others = [c for c in df.columns if c != key]
    (
        df.orderBy(F.col(key))
        .select(key_col.alias(key), *others)
        .write.mode("append" if append else "errorifexists")
        .option("header", True)
        .option("quoteAll", False)
        .option("escape", '"')
        .csv(path)
    )


def export_json(df: DataFrame, path: str) -> None:
    """Write JSON lines with ISO dates and every field present, nulls included."""
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ssXXX")
        .json(path)
    )
