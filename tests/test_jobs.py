"""Jobs on small built rows with the odd cases of each source, and checks without SQL.

The names, codes, places and messages in the rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civicpulse.plans import catalog, community, coverage
from civicpulse.sources.schemas import schema_of
from civicpulse.sources.tables import read_table

UTC = dt.timezone.utc


def _code(spark, rows):
    full = []
    for i, (endpoint, created, author, author_date, pr) in enumerate(rows):
        commit = {"author": {"name": author, "date": author_date}} if endpoint == "commits" else None
        full.append((i, endpoint, "repo-x", None, created, commit, pr, dt.datetime(2023, 1, 5, tzinfo=UTC)))
    return spark.createDataFrame(full, schema_of("code_records"))


def test_code_activity_edges(spark):
    records = _code(spark, [
        ("repos", "2022-12-30T10:00:00Z", None, None, None),
        ("issues", "2022-12-30T11:00:00Z", None, None, None),            # a plain issue creates no day
        ("issues", "2022-12-29T11:00:00Z", None, None, {"url": "u"}),    # a pull request does
        ("commits", None, "Ada", "2022-12-29T01:00:00Z", None),
        ("commits", None, "ada", "2022-12-29T02:00:00Z", None),          # names are case-sensitive
        ("commits", None, "Ada", "2022-12-29T03:00:00Z", None),
        ("forks", "2023-01-01T00:00:01Z", None, None, None),             # on as_of: open day, dropped
        ("forks", "2023-03-01T00:00:00Z", None, None, None),             # future, dropped
        ("members", None, None, None, None),
        ("members", None, None, None, None),
    ])
    got = {r["timestamp"]: r.asDict() for r in community.code_activity(records).collect()}
    assert set(got) == {dt.date(2022, 12, 29), dt.date(2022, 12, 30)}
    assert got[dt.date(2022, 12, 29)]["num_contribs"] == 2 and got[dt.date(2022, 12, 29)]["num_commits"] == 3
    assert got[dt.date(2022, 12, 29)]["num_pr"] == 1 and got[dt.date(2022, 12, 29)]["num_members"] == 0
    assert got[dt.date(2022, 12, 30)]["num_repos"] == 1 and got[dt.date(2022, 12, 30)]["num_members"] == 2


def test_code_activity_with_only_open_days_is_empty(spark):
    records = _code(spark, [("repos", "2023-01-01T10:00:00Z", None, None, None), ("members", None, None, None, None)])
    assert community.code_activity(records).count() == 0


def test_code_changes_since_cut_offs(spark):
    records = _code(spark, [
        ("repos", "2022-06-15T12:00:00Z", None, None, None),    # exactly at since: counts
        ("repos", "2022-06-15T11:59:59Z", None, None, None),    # before: no
        ("commits", None, "Ada", "2022-06-15T23:00:00Z", None),  # day starts before since: no
        ("commits", None, "Ada", "2022-06-16T00:10:00Z", None),  # next midnight is after since: counts
    ])
    got = {r["timestamp"]: (r["num_repos"], r["num_commits"]) for r in
           community.code_changes_since(records, "2022-06-15T12:00:00Z").collect()}
    assert got == {dt.date(2022, 6, 15): (1, 0), dt.date(2022, 6, 16): (0, 1)}


def _brute_rolling(commits: pd.DataFrame) -> dict:
    out = {}
    for d in sorted(set(commits["day"])):
        w = commits[(commits["day"] >= d - dt.timedelta(days=27)) & (commits["day"] <= d)]
        out[d] = (w["name"].nunique(), len(w))
    return out


def test_rolling_contributors_match_brute_force(spark, sf_dir):
    records = read_table(spark, sf_dir, "code_records")
    got = {r["timestamp"]: (r["contributors_28d"], r["commits_28d"]) for r in community.code_contributors_rolling(records).collect()}
    commits = (
        community.with_record_day(records)
        .where((F.col("endpoint") == "commits") & F.col("day").isNotNull() & (F.col("day") < F.lit(dt.date(2023, 1, 1)))
               & F.col("commit.author.name").isNotNull())
        .select("day", F.col("commit.author.name").alias("name")).toPandas()
    )
    assert got == _brute_rolling(commits)


def test_approximate_contributors_within_bounds(spark, sf_dir):
    records = read_table(spark, sf_dir, "code_records")
    approx = {r["timestamp"]: (r["approx_contribs"], r["commits"]) for r in
              community.code_contributors_daily_approx(records).collect()}
    exact = {r["timestamp"]: r for r in community.code_activity(records).collect()}
    assert approx
    for day, (estimate, commits) in approx.items():
        truth = exact[day]["num_contribs"]
        assert commits == exact[day]["num_commits"]
        assert abs(estimate - truth) <= (2 if truth < 40 else 0.05 * truth), (day, estimate, truth)


def test_forum_like_without_count_adds_one(spark):
    forum = spark.createDataFrame([
        ("post", 1, "2020-01-01T10:00:00.000Z", None, None, [{"id": 2, "count": None}, {"id": 2, "count": 4}, {"id": 3, "count": 9}]),
        ("post", 1, "2020-01-01T10:00:00.000Z", None, 5, None),
        ("user", 7, "2020-01-01T09:00:00.000Z", None, None, None),
        ("user", 8, "2019-12-31T09:00:00.000Z", "2020-01-01T08:00:00.000Z", None, None),
    ], schema_of("forum_records"))
    reports = spark.createDataFrame([("forum_topics", "forum", "2020-01-01", 0, ["2020-01-02", "3"])], schema_of("report_rows"))
    got = {r["timestamp"]: r.asDict() for r in community.forum_activity(forum, reports).collect()}
    day = got[dt.date(2020, 1, 1)]
    assert (day["num_posts"], day["num_likes"], day["num_reads"]) == (2, 5, 5)
    assert (day["num_registered_users"], day["num_active_users"]) == (1, 1)
    assert got[dt.date(2020, 1, 2)]["num_topics"] == 3
    unique = community.forum_activity_unique_posts(forum).first()
    assert (unique["num_posts"], unique["num_likes"], unique["num_reads"]) == (1, 5, 5)


def test_chat_counts_each_message_once_and_skips_archived(spark):
    chat = spark.createDataFrame([
        ("channel", "C1", None, None, None, 86400, False, None, None),
        ("channel", "C1", None, None, None, 86400, None, None, None),      # listed twice
        ("channel", "C2", None, None, None, 86400, True, None, None),      # archived
        ("message", "C1", None, None, None, None, None, "172800.5", ["1", "2"]),
        ("message", "C2", None, None, None, None, None, "172800.5", ["1"]),
        ("member", None, "U1", True, False, None, None, None, None),
    ], schema_of("chat_records"))
    got = {r["timestamp"]: tuple(r)[1:] for r in community.chat_activity(chat, as_of="2023-01-01").collect()}
    assert got == {dt.date(1970, 1, 2): (0, 2, 0, 0), dt.date(1970, 1, 3): (0, 0, 1, 2), dt.date(2023, 1, 1): (1, 0, 0, 0)}
    per = {r["channel_id"]: tuple(r)[1:] for r in community.chat_channel_activity(chat).collect()}
    assert per == {"C1": (dt.date(1970, 1, 2), 1, 2, 1)}


def _records(spark, rows):
    return spark.createDataFrame([(i, feed, fields) for i, (feed, fields) in enumerate(rows)], schema_of("migration_records"))


def test_coverage_drops_unreached_regions_and_keeps_codes(spark):
    rows = [
        ("001001", "A", "NA", "Campania", "Installato", 100, "", None, "1/2/2019", None, None, None, None, None, None, 10, None, None, None),
        ("001002", "B", "NA", "Campania", "installato", 300, None, None, None, None, None, None, None, None, None, 5, None, None, None),
        ("002001", "C", "TO", "Piemonte", None, 50, None, None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    rollout = spark.createDataFrame(rows, schema_of("card_rollout"))
    muni = coverage.card_municipalities(rollout)
    first = muni.where(F.col("codice_istat") == "001001").first()
    assert first["installazione_prevista_dal"] == dt.date(1900, 1, 1) and first["data_prima_installazione"] == dt.date(2019, 2, 1)
    assert first["provincia"] == "NA" and first["totale_cie_in_spedizione"] == 0
    regions = coverage.card_coverage_regions(muni).collect()
    assert [(r["Regione"], r["Popolazione"], r["Raggiunta"], r["CIE"], r["%Raggiunta"]) for r in regions] == [("Campania", 400, 100, 15, 25.0)]
    national = coverage.card_coverage_national(coverage.card_coverage_regions(muni)).first()
    assert (national["Popolazione"], national["%CIE"]) == (400, 3.75)
    checks = sorted((r["codice_istat"], r["rule"]) for r in coverage.card_rollout_check(rollout).collect())
    assert checks == [("001002", "state"), ("002001", "state")]


def test_catalogue_edges(spark):
    entries = spark.createDataFrame([
        (1, "app", [1.0, 3.0], ("2020-01-02", ["PA_1", "pa_1", None], ["x"], (["citizens"],), (("PA_9",),))),
        (2, "app", None, ("2020-01-01T10:00:00Z", [], None, None, (("pa_9",),))),
        (3, "lib", [], (None, None, None, None, None)),
    ], schema_of("catalogue_entries"))
    daily = {r["timestamp"]: r for r in catalog.catalog_daily(entries).collect()}
    assert daily[dt.date(2020, 1, 2)]["num_pas"] == 1 and daily[dt.date(2020, 1, 1)]["num_pas"] == 0
    assert daily[dt.date(2020, 1, 2)]["vitality"] == 2.0 and daily[dt.date(2020, 1, 1)]["vitality"] == 0.0
    assert daily[dt.date(2020, 1, 2)]["num_pas_reusing"] == 1
    by_date = {r["timestamp"]: r["num_pas"] for r in catalog.catalog_first_seen_by_date(entries).collect()}
    assert by_date == {dt.date(2020, 1, 1): 1, dt.date(2020, 1, 2): 0}
    registry = spark.createDataFrame([(1, "PA_9", "x", "Lazio"), (2, "pa_9", "y", ""), (3, "pa_1", "z", "Molise")],
                                     schema_of("pa_registry"))
    regions = {r["regione"]: (r["num_pas"], r["num_softwares"]) for r in catalog.catalog_by_region(spark, entries, registry).collect()}
    assert len(regions) == 20 and regions["Lazio"] == (0, 0)
    reuse = {r["regione"]: (r["reusing_pas"], r["used_entries"]) for r in catalog.catalog_reuse_by_region(spark, entries, registry).collect()}
    assert reuse["Molise"] == (1, 1)
    checks = sorted((r["list_pos"], r["rule"]) for r in catalog.catalogue_entry_check(entries, registry).collect())
    assert (3, "release_date") in checks and (2, "vitality") in checks and (1, "slug_repeated") in checks


def test_merge_is_independent_of_the_batch_split(spark, sf_dir):
    records = read_table(spark, sf_dir, "code_records")
    whole = community.merge_records(None, records)
    halves = community.merge_records(community.merge_records(None, records.where(F.col("rec_id") % 2 == 0)),
                                     records.where(F.col("rec_id") % 2 == 1))
    def key(df):
        return sorted((r["first_rec_id"], r["landings"], str(r["first_landed_at"])) for r in df.collect())
    assert key(whole) == key(halves)
    assert whole.agg(F.sum("landings")).first()[0] == records.count()
    again = community.merge_records(whole, records.limit(10))
    assert again.count() == whole.count()
    assert again.agg(F.sum("landings")).first()[0] == records.count() + 10


def test_merges_add_to_the_stored_table_only(spark, sf_dir):
    from civicpulse.sources.tables import fresh_dir

    records = read_table(spark, sf_dir, "code_records")
    root = fresh_dir(spark, "test-merge") + "/records"
    early = records.where(F.col("landed_at") < F.lit(dt.datetime(2021, 1, 1, tzinfo=UTC)))
    late = records.where(F.col("landed_at") >= F.lit(dt.datetime(2021, 1, 1, tzinfo=UTC)))
    community.merge_records_into(spark, root, early)
    before = set(spark.read.parquet(root).inputFiles())
    community.merge_records_into(spark, root, late)
    assert before < set(spark.read.parquet(root).inputFiles())

    def key(df):
        return sorted((r["first_rec_id"], r["landings"]) for r in df.collect())

    merged = community.read_merged_records(spark, root)
    assert key(merged) == key(community.merge_records(None, records))
    community.merge_records_into(spark, root, early.limit(50))
    again = community.read_merged_records(spark, root)
    assert again.count() == merged.count()
    assert again.agg(F.sum("landings")).first()[0] == records.count() + 50
