"""Contiguous shards of nearly equal byte size, from global prefix sums.

Rows keep the order in which the input is read. Each input partition is
summed on its own, the few partition totals are added up in order, and a row's
place in the whole table is then its partition's offset plus the running sum
inside the partition. No row order has to be made by a global sort, and no key
of the data decides where a row is processed, so hot keys cannot skew the work.
Only row numbers and sizes are shuffled. They tell where in each partition a
shard begins, and the rows themselves stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.llm.staging import staged
from civicpulse.sources.tables import read_table

ROW_OVERHEAD_BYTES = 16


def balanced_shards(rows: DataFrame, size: Column, shards: int = 40) -> DataFrame:
    """``rows`` with ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard).

    Shards are contiguous runs of the input order, cut where the running byte
    count passes equal shares of the total, so two shards differ by about one
    row's size. A row belongs to the share that holds its middle byte. A null
    size counts as 0. ``slot`` counts from 0 without gaps. An empty table gives
    an empty result; a single row larger than a share leaves other shards empty.
    """
    numbered = staged(
        rows.withColumns({"size": F.coalesce(size.cast("long"), F.lit(0)), "__row": F.monotonically_increasing_id()}),
        "shard-input",
    ).withColumn("__part", F.shiftright("__row", 33))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy("__part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        .select("__part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("__bytes_before"),
                F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__rows_before"),
                F.sum("bytes").over(Window.partitionBy()).alias("__total"))
    )
    inside = Window.partitionBy("__part").orderBy("__row")
    middle = F.col("__bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    share = F.when(F.col("__total") > 0, F.floor(middle / F.col("__total") * shards)).otherwise(0)
    runs = (
        numbered.select("__part", "__row", "size").join(offsets, "__part")
        .withColumn("shard", F.least(share, F.lit(shards - 1)).cast("int"))
        # A row's place in its partition is the lower part of its number.
        .withColumn("__shift", F.col("__rows_before") - F.shiftleft("__part", 33))
        .groupBy("__part", "shard").agg(F.min("__row").alias("start"), F.first("__shift").alias("__shift"))
    )
    first = F.min(F.col("start") + F.col("__shift")).over(Window.partitionBy("shard"))
    # Where each shard starts in each partition, and what turns a row's number into its slot: a row or two per partition.
    starts = staged(
        runs.withColumn("run", F.struct("start", "shard", (F.col("__shift") - first).alias("shift")))
        .groupBy("__part").agg(F.sort_array(F.collect_list("run")).alias("__runs")), "shard-starts")
    run = F.element_at(F.filter("__runs", lambda r: r["start"] <= F.col("__row")), -1)
    return (
        numbered.join(starts, "__part").withColumn("__run", run)
        .withColumns({"shard": F.col("__run.shard"), "slot": F.col("__row") + F.col("__run.shift")})
        .select(*[c for c in rows.columns if c.lower() not in ("size", "shard", "slot")], "size", "shard", "slot")
    )


def document_shards_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal UTF-8 size, with a checksum of each text."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, root, "documents")
    return balanced_shards(docs, F.octet_length(raw) + ROW_OVERHEAD_BYTES, 40).select(
        "doc_id", "size", F.crc32(raw).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
