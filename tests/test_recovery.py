"""Late records, changed schemas and failed listings must not lose stored rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from civicpulse.operators.aggregates import rescale_to_total
from civicpulse.sources.schemas import schema_of
from civicpulse.sources.sinks import publish_table
from civicpulse.streaming import daily, newsletter


def land(spark, folder, *days):
    rows = [(i, "repos", "r", f"{day}T10:00:00Z", dt.datetime(2023, 1, 1)) for i, day in enumerate(days)]
    made = spark.createDataFrame(rows, "rec_id long, endpoint string, repo string, created_at string, landed_at timestamp")
    schema = schema_of("code_records")
    made.select(*[F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).write.mode(
        "append").parquet(folder)


def test_stream_keeps_late_records_and_the_next_period(spark, tmp_path):
    landing, clock, state, out = (str(tmp_path / name) for name in ("landing", "clock", "state", "out"))

    def run():
        daily.code_activity_stream(spark, landing, clock, state, out).awaitTermination()
        return {str(r["timestamp"])[:10]: r["num_repos"] for r in spark.read.parquet(out).collect()}

    land(spark, landing, "2022-12-30")
    assert run() == {}
    land(spark, landing, "2022-07-01")  # 182 days behind what has landed
    daily.advance_clock(spark, clock, daily.closing_instant("2023-01-01"))
    run()
    assert run() == {"2022-07-01": 1, "2022-12-30": 1}
    land(spark, landing, "2023-01-01")
    daily.advance_clock(spark, clock, daily.closing_instant("2023-02-01"))
    run()
    assert run() == {"2022-07-01": 1, "2022-12-30": 1, "2023-01-01": 1}


def test_stream_reads_all_files_before_the_clock(spark, tmp_path):
    landing, clock, state, out = (str(tmp_path / name) for name in ("landing", "clock", "state", "out"))
    days = ["2022-12-30", "2022-03-01", "2022-07-01", "2022-03-01"]
    for day in days:
        land(spark, landing, day)
    daily.advance_clock(spark, clock, daily.closing_instant("2023-01-01"))
    for _ in range(2):
        daily.code_activity_stream(spark, landing, clock, state, out, max_files_per_trigger=1).awaitTermination()
    found = {str(r["timestamp"])[:10]: r["num_repos"] for r in spark.read.parquet(out).collect()}
    assert found == {day: days.count(day) for day in days}


def test_stream_counts_each_author_of_a_day_once(spark, tmp_path):
    landing, clock, state, out = (str(tmp_path / name) for name in ("landing", "clock", "state", "out"))
    rows = [(i, "commits", "r", (("Ada", "Bo", None)[i % 3], f"2022-05-0{1 + i // 6}T10:00:00Z"), dt.datetime(2023, 1, 1)) for i in range(12)]
    made = spark.createDataFrame(
        rows, "rec_id long, endpoint string, repo string, commit struct<author_name: string, date: string>, landed_at timestamp")
    author = F.struct(F.struct(F.col("commit.author_name").alias("name"), F.col("commit.date").alias("date")).alias("author"))
    made = made.withColumn("commit", author)
    schema = schema_of("code_records")
    made.select(*[F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).write.parquet(landing)
    daily.advance_clock(spark, clock, daily.closing_instant("2023-01-01"))
    daily.code_activity_stream(spark, landing, clock, state, out).awaitTermination()
    found = sorted((str(r["timestamp"])[:10], r["num_contribs"], r["num_commits"]) for r in spark.read.parquet(out).collect())
    assert found == [("2022-05-01", 2, 6), ("2022-05-02", 2, 6)]


def test_readers_always_find_a_published_table(spark, tmp_path):
    name = f"steady_{tmp_path.name.replace('-', '_')}"
    publish_table(spark.createDataFrame([(1,)], "a long"), name, str(tmp_path))
    statements, run = [], type(spark).sql
    try:
        type(spark).sql = lambda session, text, *args, **options: statements.append(text) or run(session, text, *args, **options)
        publish_table(spark.createDataFrame([("x", 2)], "b string, c int"), name, str(tmp_path))
    finally:
        type(spark).sql = run
    assert len(statements) == 1 and "OR REPLACE" in statements[0]  # columns and rows change in one step
    assert [tuple(r) for r in spark.table(name).collect()] == [("x", 2)]
    spark.sql(f"DROP VIEW {name}")


def test_publishing_again_replaces_columns_and_types(spark, tmp_path):
    name = f"changed_{tmp_path.name.replace('-', '_')}"
    publish_table(spark.createDataFrame([(1,)], "a long"), name, str(tmp_path))
    publish_table(spark.createDataFrame([(1.5, "x")], "a double, b string"), name, str(tmp_path))
    assert [tuple(r) for r in spark.table(name).collect()] == [(1.5, "x")]
    spark.sql(f"DROP VIEW {name}")


def test_rescaling_large_sums(spark):
    groups = spark.createDataFrame([(1, 3 * 10**12), (2, 10**12)], "code int, value long")
    target = spark.createDataFrame([(4 * 10**12,)], "target long")
    rows = rescale_to_total(groups, "code", "value", target).orderBy("code").collect()
    assert [r["totale"] for r in rows] == [3e12, 1e12]


def test_a_repeated_newsletter_batch_adds_nothing(spark, tmp_path):
    log = str(tmp_path / "log")
    spark.createDataFrame([], newsletter.FIRST_RECORD_DDL).write.parquet(log)
    day = dt.date(2022, 1, 1)
    batch = spark.createDataFrame(
        [("a@x.it", 5, day, "late", None), ("a@x.it", 2, day, "first", None), ("b@x.it", 3, day, None, None)], newsletter.FIRST_RECORD_DDL)
    newsletter.add_first_records(batch.where("address = 'b@x.it'"), log)  # a part of the batch was stored before the failure
    for _ in range(2):
        newsletter.add_first_records(batch, log)
    newsletter.add_first_records(spark.createDataFrame([("a@x.it", 9, day, "again", None)], newsletter.FIRST_RECORD_DDL), log)
    assert sorted((r["address"], r["item_pos"]) for r in spark.read.parquet(log).collect()) == [("a@x.it", 2), ("b@x.it", 3)]
