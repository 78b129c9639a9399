"""Streaming newsletter sign-ups, each address counted once at its first record.

Members are read from the landing folder as they arrive. Each micro-batch is
reduced to the earliest record of every address, and the addresses that the
first-record log does not hold yet are appended to it. The log is thus also the
memory of seen addresses. A batch that runs again after a failure finds its
addresses there and adds nothing. The daily segment table is an aggregate over
the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicpulse.plans.newsletter import clean_members, daily_segments
from civicpulse.sources.schemas import schema_of

FIRST_RECORD_DDL = "address STRING, item_pos BIGINT, day DATE, enteSelect STRING, representative STRING"
_COLUMNS = ["address", "item_pos", "day", "enteSelect", "representative"]


def add_first_records(members: DataFrame, log_dir: str) -> None:
    """Append the earliest record of each address of ``members`` that the log at ``log_dir`` does not hold."""
    firsts = members.groupBy("address").agg(F.min_by(F.struct(*_COLUMNS), "item_pos").alias("first")).select("first.*")
    seen = members.sparkSession.read.schema(FIRST_RECORD_DDL).parquet(log_dir).select("address")
    firsts.join(seen, "address", "left_anti").write.mode("append").parquet(log_dir)


def newsletter_first_records_stream(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that appends each address's first record to ``output_dir``."""
    reader = spark.readStream.schema(schema_of("newsletter_members"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    spark.createDataFrame([], FIRST_RECORD_DDL).write.mode("append").parquet(output_dir)
    return (
        clean_members(reader.parquet(landing_dir)).select(*_COLUMNS)
        .writeStream.foreachBatch(lambda members, _: add_first_records(members, output_dir))
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )


def newsletter_daily_from_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Daily sign-up segments over the first-record log written by the stream."""
    return daily_segments(spark.read.schema(FIRST_RECORD_DDL).parquet(output_dir))
