"""Streaming daily metrics over landing folders, each day emitted once when closed.

Records are read with ``readStream`` from the folder where pages land. Days
are one-day event-time windows keyed by the UTC midnight of the record's
written day. Only the clock closes days: at the end of a reporting period,
:func:`advance_clock` lands one clock record at the period's end, and every
day before it is emitted. Records never close a day, however new they are, so
none is lost for landing late before its period closes. Append mode emits each
closed day exactly once to a file sink, whose commit log (with the checkpoint)
makes a restart emit no day twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicpulse.functions.dates import day_start_instant, epoch_text_day, instant_day
from civicpulse.plans.community import _is_commit, _is_pr, counted_channels, reply_count, with_record_day
from civicpulse.sources.schemas import schema_of
from civicpulse.sources.tables import new_run_id

CLOCK_DDL = "event_ts TIMESTAMP"
#: Longer than any span of records, so that their own watermark never closes a day.
NEVER = "100000 days"
POLICY = "spark.sql.streaming.multipleWatermarkPolicy"


def advance_clock(spark: SparkSession, clock_dir: str, instant: _dt.datetime) -> None:
    """Land one clock record at ``instant`` (UTC) in the stream's own clock folder."""
    row = spark.createDataFrame([(instant.astimezone(_dt.timezone.utc),)], CLOCK_DDL)
    row.coalesce(1).write.mode("append").parquet(clock_dir)


def closing_instant(as_of: str) -> _dt.datetime:
    """The clock instant that closes every day before ``as_of`` and no other."""
    return _dt.datetime.fromisoformat(as_of).replace(tzinfo=_dt.timezone.utc)


def _clock_rows(spark: SparkSession, clock_dir: str, columns: dict[str, str]) -> DataFrame:
    """The clock records as stream rows shaped like the data; the folder is created when missing."""
    spark.createDataFrame([], CLOCK_DDL).write.mode("append").parquet(clock_dir)
    ticks = spark.readStream.schema(CLOCK_DDL).parquet(clock_dir)
    return ticks.select("event_ts", *[F.lit(None).cast(t).alias(c) for c, t in columns.items()])


def _with_clock(events: DataFrame, clock: DataFrame) -> DataFrame:
    """Records and clock ticks in one stream, in which only the ticks move the watermark."""
    return events.withWatermark("event_ts", NEVER).unionByName(clock.withWatermark("event_ts", "0 seconds"))


def _start(daily: DataFrame, checkpoint_dir: str, output_dir: str) -> StreamingQuery:
    """Start the query with the later of the two watermarks, the clock's, in force; the session keeps its setting."""
    conf = daily.sparkSession.conf
    before = conf.get(POLICY)
    conf.set(POLICY, "max")
    try:
        return (
            daily.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint_dir).option("path", output_dir)
            .trigger(availableNow=True).start()
        )
    finally:
        conf.set(POLICY, before)


def _day_of_window() -> F.Column:
    return instant_day(F.col("window.start")).alias("timestamp")


def code_activity_stream(
    spark: SparkSession, landing_dir: str, clock_dir: str, checkpoint_dir: str, output_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the daily code-hosting stream; runs until the landed files are consumed.

    With ``max_files_per_trigger``, all landed files are first read in batches
    of that many, while the clock stands still; the call waits for them. The
    query that it returns then reads the clock with whatever has landed since,
    in one batch, so no day closes before its records are read.
    """
    if max_files_per_trigger:
        _code_query(spark, landing_dir, clock_dir, checkpoint_dir, output_dir, max_files_per_trigger).awaitTermination()
        latest = spark.read.schema(CLOCK_DDL).parquet(clock_dir).agg(F.max("event_ts").cast("double")).first()[0]
        if latest is not None:  # passed over by the first query, so it lands once more
            advance_clock(spark, clock_dir, _dt.datetime.fromtimestamp(latest, _dt.timezone.utc))
    return _code_query(spark, landing_dir, clock_dir, checkpoint_dir, output_dir, None)


def _code_query(
    spark: SparkSession, landing_dir: str, clock_dir: str, checkpoint_dir: str, output_dir: str, max_files: int | None,
) -> StreamingQuery:
    """The stream's query. With ``max_files`` it passes over the clock's records."""
    reader = spark.readStream.schema(schema_of("code_records"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    records = with_record_day(reader.parquet(landing_dir)).where(
        F.col("day").isNotNull() & (F.col("endpoint").isin("repos", "forks", "commits") | _is_pr())
    )
    events = records.select(
        day_start_instant(F.col("day")).alias("event_ts"),
        F.col("endpoint"),
        F.when(_is_commit(), F.col("commit.author.name")).alias("author"),
        _is_pr().alias("is_pr"),
    )
    clock = _clock_rows(spark, clock_dir, {"endpoint": "string", "author": "string", "is_pr": "boolean"})
    if max_files:
        clock = clock.where(F.col("event_ts").isNull())
    # One row of state for each author and day, so no day's authors are held in one place.
    by_author = (
        _with_clock(events, clock)
        .groupBy(F.window("event_ts", "1 day"), "author")
        .agg(
            F.count_if(F.col("endpoint") == "repos").alias("num_repos"),
            F.count_if(F.col("endpoint") == "forks").alias("num_forks"),
            F.count_if(F.col("endpoint") == "commits").alias("num_commits"),
            F.count_if(F.coalesce(F.col("is_pr"), F.lit(False))).alias("num_pr"),
            F.count("endpoint").alias("_records"),
        )
    )
    metrics = ("num_repos", "num_forks", "num_commits", "num_pr", "_records")
    daily = (
        by_author.groupBy(F.window(F.window_time("window"), "1 day"))
        .agg(F.count("author").alias("num_contribs"), *[F.sum(c).alias(c) for c in metrics])
        .where(F.col("_records") > 0)
        .select(_day_of_window(), "num_repos", "num_forks", "num_contribs", "num_commits", "num_pr")
    )
    return _start(daily, checkpoint_dir, output_dir)


def chat_activity_stream(
    spark: SparkSession, landing_dir: str, channels: DataFrame, clock_dir: str, checkpoint_dir: str,
    output_dir: str,
) -> StreamingQuery:
    """Start the daily chat stream: landed messages joined to the static channel list.

    ``channels`` is the batch channel list; its non-archived ids are reduced
    to distinct keys, so the stream-static join never multiplies messages.
    The ids are written once beside the checkpoint, so micro-batches read a
    small table of known size instead of re-deriving it.
    """
    ids = counted_channels(channels).select("channel_id").where(F.col("channel_id").isNotNull()).distinct()
    staged = f"{checkpoint_dir.rstrip('/')}-channels/run={new_run_id()}"
    ids.write.parquet(staged)
    ids = spark.read.parquet(staged)
    messages = spark.readStream.schema(schema_of("chat_records")).parquet(landing_dir).where(F.col("kind") == "message")
    counted = messages.join(ids, "channel_id", "left_semi").withColumn("day", epoch_text_day("ts")).where(
        F.col("day").isNotNull()
    )
    events = counted.select(
        day_start_instant(F.col("day")).alias("event_ts"),
        F.lit(1).cast("bigint").alias("message"),
        reply_count(F.col("replies")).alias("replies"),
    )
    clock = _clock_rows(spark, clock_dir, {"message": "bigint", "replies": "bigint"})
    daily = (
        _with_clock(events, clock)
        .groupBy(F.window("event_ts", "1 day"))
        .agg(
            F.coalesce(F.sum("message"), F.lit(0)).cast("bigint").alias("num_messages"),
            F.coalesce(F.sum("replies"), F.lit(0)).cast("bigint").alias("num_replies"),
        )
        .select(_day_of_window(), "num_messages", "num_replies")
        .where(F.col("num_messages") > 0)
    )
    return _start(daily, checkpoint_dir, output_dir)
