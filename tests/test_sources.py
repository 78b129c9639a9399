"""Round trips of every scan and sink through a fresh folder."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from civicpulse.plans import exports
from civicpulse.sources import files, sinks
from civicpulse.sources.tables import fresh_dir, shared_dir


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_tsv_keeps_codes_as_text(spark):
    path = os.path.join(_tmp(), "rollout.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Codice ISTAT\tProvincia\tPopolazione\n001001\tNA\t120\n002002\tTO\t\n")
    df = files.scan_tsv(spark, path, "`Codice ISTAT` STRING, Provincia STRING, Popolazione BIGINT")
    assert sorted(tuple(r) for r in df.collect()) == [("001001", "NA", 120), ("002002", "TO", None)]


def test_registry_tsv_drops_the_bom_and_pads_short_rows(spark):
    path = os.path.join(_tmp(), "registry.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\ufeffcod_amm\tdes_amm\tRegione\nc_a001\tComune \"A\"\tLazio\nc_b002\tComune B\n")
    df = files.scan_registry_tsv(spark, path)
    assert df.columns == ["src_pos", "cod_amm", "des_amm", "Regione"]
    assert sorted(tuple(r) for r in df.collect()) == [(0, "c_a001", 'Comune "A"', "Lazio"), (1, "c_b002", "Comune B", None)]


def test_registry_rows_keep_their_place_in_a_split_file(spark):
    folder = _tmp()
    for name, rows in (("a.tsv", range(0, 3000)), ("b.tsv", range(3000, 3500))):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\ufeffcod_amm\tRegione\n" + "".join(f"\n" if i % 7 == 3 else f" c{i}\t\n" for i in rows))
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 3
        found = files.scan_registry_tsv(spark, folder).orderBy("src_pos").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert [tuple(r) for r in found] == [(i, None if i % 7 == 3 else f" c{i}", None) for i in range(3500)]


def test_csv_with_quotes_and_newlines(spark):
    path = os.path.join(_tmp(), "plan.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('codice_istat,nome_comune\n"001","Borgo, ""Alto""\nline"\n')
    assert [tuple(r) for r in files.scan_csv(spark, path).collect()] == [("001", 'Borgo, "Alto"\nline')]


def test_xml_rows_by_name_attribute_or_tag(spark):
    path = os.path.join(_tmp(), "feed.xml")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(
            "<ROWS><ROW><FIELD NAME=\"CODICEISTAT\"> 001 </FIELD><FIELD NAME=\"DENOMINAZIONE\">Borgo</FIELD>"
            "<PROVINCIA>NA</PROVINCIA></ROW>"
            "<ROW><FIELD NAME=\"CODICEISTAT\">002</FIELD><FIELD NAME=\"DENOMINAZIONE\"></FIELD><PROVINCIA>TO</PROVINCIA></ROW></ROWS>"
        )
    rows = sorted((r["fields"]["CODICEISTAT"], r["fields"]["DENOMINAZIONE"], r["fields"]["PROVINCIA"])
                  for r in files.scan_xml_rows(spark, path, "ROW").collect())
    assert rows == [("001", "Borgo", "NA"), ("002", "", "TO")]


def test_xml_rows_without_fields_and_damaged_files(spark):
    path = os.path.join(_tmp(), "feed.xml")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("<A><B/><B><x>\n a &amp; b \u00a0</x><FIELD NAME=''>3</FIELD></B></A>")
    rows = files.scan_xml_rows(spark, path).orderBy("source_pos").collect()
    assert [r["fields"] for r in rows] == [{}, {"x": "a & b", "FIELD": "3"}]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("<A><B><x>1</x></B>")
    with pytest.raises(Exception, match="no element found"):
        files.scan_xml_rows(spark, path).collect()


def test_json_pages_in_folders_and_deep_envelopes(spark):
    folder = _tmp()
    for repo in ("007", "Ünï co"):
        os.makedirs(os.path.join(folder, f"repo={repo}"))
        with open(os.path.join(folder, f"repo={repo}", "1.json"), "w", encoding="utf-8") as fh:
            json.dump({"report": {"data": [{"x": repo, "y": None}], "other": 1}}, fh)
    read = lambda: files.scan_json_pages(
        spark, folder, "STRUCT<report: STRUCT<data: ARRAY<STRUCT<x: STRING, y: BIGINT>>>>", "report.data", ("repo",)).collect()
    assert sorted((r["repo"], r["x"], r["y"]) for r in read()) == [("007", "007", None), ("Ünï co", "Ünï co", None)]
    for damaged in ('{"report": {"data": [{"x": ', " ", '{"report": {}}'):
        with open(os.path.join(folder, "repo=007", "2.json"), "w") as fh:
            fh.write(damaged)
        with pytest.raises(Exception, match="no JSON page|MALFORMED"):
            read()


def test_json_pages_in_many_folders_are_listed_by_few_tasks(spark):
    folder, setting = _tmp(), "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    repos = [f"{i}+%" for i in range(files.LISTING_TASKS + 44)]
    for repo in repos:
        os.makedirs(inside := os.path.join(folder, f"repo={repo.replace('%', '%25')}"))
        with open(os.path.join(inside, "1.json"), "w") as fh:
            json.dump([{"x": repo}], fh)
    before, context = spark.conf.get(setting), spark.sparkContext
    context.setJobGroup(folder, "list pages")
    found = files.scan_json_pages(spark, folder, "STRUCT<x: STRING>", None, ("repo",))
    context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [stage for job in status.getJobIdsForGroup(folder) for stage in status.getJobInfo(job).stageIds]
    assert sum(status.getStageInfo(stage).numTasks for stage in stages) == files.LISTING_TASKS
    assert spark.conf.get(setting) == before
    # No folder is a partition, as Spark compares all partitions with each other.
    assert "repo#" not in found._jdf.queryExecution().optimizedPlan().collectLeaves().head().output().toString()
    assert sorted((r["repo"], r["x"]) for r in found.collect()) == sorted((repo, repo) for repo in repos)


def test_many_small_json_pages_are_read_by_few_tasks(spark):
    folder, setting = _tmp(), "spark.sql.files.maxPartitionBytes"
    pages = files.READING_TASKS + 100
    for i in range(pages):
        with open(os.path.join(folder, f"{i}.json"), "w") as fh:
            json.dump([{"x": str(i)}], fh)
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")  # each page is a partition of its own
    try:
        found = files.scan_json_pages(spark, folder, "STRUCT<x: STRING>", None)
        assert found.rdd.getNumPartitions() == files.READING_TASKS
        assert sorted(int(r["x"]) for r in found.collect()) == list(range(pages))
    finally:
        spark.conf.set(setting, before)


def test_json_pages_bare_arrays_and_envelopes(spark):
    folder = _tmp()
    with open(os.path.join(folder, "page-0001.json"), "w") as fh:
        json.dump([{"created_at": "2020-01-01T00:00:00Z"}, {"created_at": None}], fh)
    bare = files.scan_json_pages(spark, folder, "STRUCT<created_at: STRING>", None)
    assert sorted((r["page_pos"], r["created_at"]) for r in bare.collect()) == [(0, "2020-01-01T00:00:00Z"), (1, None)]
    env_dir = _tmp()
    with open(os.path.join(env_dir, "page-0001.json"), "w") as fh:
        json.dump({"items": [{"address": "a"}, {"address": "b"}]}, fh)
    env = files.scan_json_pages(spark, env_dir, "STRUCT<items: ARRAY<STRUCT<address: STRING>>>", "items")
    assert [r["address"] for r in env.orderBy("page_pos").collect()] == ["a", "b"]


def test_positional_cells_null_past_the_end(spark):
    df = spark.createDataFrame([(["a", "b"],)], "cells ARRAY<STRING>")
    assert tuple(files.positional_cells(df, "cells", ["x", "y", "z"]).select("x", "y", "z").first()) == ("a", "b", None)


def test_publish_replaces_the_table_whole_and_keeps_old_versions(spark):
    target = fresh_dir(spark, "test-publish")
    first = sinks.publish_table(spark.range(5), "test_publish_t", target)
    second = sinks.publish_table(spark.range(2), "test_publish_t", target)
    assert first != second
    assert spark.table("test_publish_t").count() == 2
    assert spark.read.parquet(first).count() == 5
    counts = sinks.published_row_counts(spark, {"t": second}).collect()
    assert [tuple(r) for r in counts] == [("t", 2)]


def test_metrics_csv_round_trip(spark):
    path = os.path.join(_tmp(), "code.csv")
    df = spark.createDataFrame([(dt.date(2022, 1, 2), 3), (dt.date(2022, 1, 1), 1)], "timestamp DATE, n BIGINT")
    sinks.write_metrics_csv(df, "timestamp", path)
    back = files.scan_csv(spark, path).collect()
    assert [tuple(r) for r in back] == [("2022-01-01T00:00:00Z", "1"), ("2022-01-02T00:00:00Z", "3")]
    sinks.write_metrics_csv(spark.createDataFrame([(dt.date(2022, 1, 3), 7)], "timestamp DATE, n BIGINT"), "timestamp", path, append=True)
    back = sorted(tuple(r) for r in files.scan_csv(spark, path).collect())
    assert back[-1] == ("2022-01-03T00:00:00Z", "7") and len(back) == 3


def test_json_export_keeps_nulls(spark):
    path = os.path.join(_tmp(), "out")
    df = spark.createDataFrame([("x", None, dt.date(2020, 2, 3))], "a STRING, b BIGINT, d DATE")
    sinks.export_json(df, path)
    line = spark.read.text(path).first()[0]
    assert json.loads(line) == {"a": "x", "b": None, "d": "2020-02-03"}


def test_shared_dir_comes_from_the_session(spark):
    assert shared_dir(spark) == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")


def test_yaml_records_from_lists_and_keyed_lists(spark):
    folder = _tmp()
    with open(os.path.join(folder, "a.yml"), "w") as fh:
        fh.write("- slug: app\n  publiccode:\n    releaseDate: 2020-01-02\n    usedBy: [c_1, C_1]\n- slug: lib\n")
    rows = files.scan_yaml_records(
        spark, folder, "slug STRING, publiccode STRUCT<releaseDate: STRING, usedBy: ARRAY<STRING>>"
    ).orderBy("source_pos").collect()
    assert [(r["slug"], r["publiccode"]) for r in rows] == [("app", ("2020-01-02", ["c_1", "C_1"])), ("lib", None)]
    odd = ["null", "2021-02-30", "1e5", "yes", "a: b # c", "007", "'q' \"x\"", "two\nlines", "~", "è"]
    with open(os.path.join(folder, "a.yml"), "w") as fh:
        fh.write("".join(f"- slug: {json.dumps(text)}\n  n: [1, 2.5e3, .inf, null]\n" for text in odd) + "- slug: 2021-02-30\n  n: []\n- slug: null\n")
    rows = files.scan_yaml_records(spark, folder, "slug STRING, n ARRAY<DOUBLE>").orderBy("source_pos").collect()
    assert [r["slug"] for r in rows] == [*odd, "2021-02-30", None]
    assert [r["n"] for r in rows][-3:] == [[1.0, 2500.0, float("inf"), None], [], None]
    with open(os.path.join(folder, "a.yml"), "w") as fh:
        fh.write("- slug: [a\n- b")
    with pytest.raises(Exception, match="yaml|while parsing"):
        files.scan_yaml_records(spark, folder, "slug STRING").collect()
    keyed = _tmp()
    with open(os.path.join(keyed, "b.yaml"), "w") as fh:
        fh.write("registrati:\n  - ipa: c_1\n    timestamp: 2020-01-01T10:00:00Z\n  - ipa: c_2\n")
    regs = files.scan_yaml_records(spark, keyed, "ipa STRING, timestamp STRING", key="registrati").orderBy("source_pos").collect()
    assert [r["ipa"] for r in regs] == ["c_1", "c_2"] and regs[0]["timestamp"].startswith("2020-01-01")


def test_yaml_and_xml_exports_are_parsed_once(spark):
    lists, feeds = _tmp(), _tmp()
    for i in range(2):
        with open(os.path.join(lists, f"{i}.yml"), "w") as fh:
            fh.write(f"- slug: a{i}\n- slug: b{i}\n")
    os.makedirs(os.path.join(feeds, "feed=plan"))
    with open(os.path.join(feeds, "feed=plan", "1.xml"), "w") as fh:
        fh.write("<ROWS><ROW><a>1</a></ROW><ROW><a>2</a></ROW></ROWS>")
    catalogue, migration = exports.catalogue_list(spark, lists), exports.migration_feeds(spark, feeds)
    assert [(r["src_pos"], r["slug"]) for r in catalogue.orderBy("src_pos").collect()] == [(0, "a0"), (1, "b0"), (2, "a1"), (3, "b1")]
    assert [(r["src_pos"], r["fields"]) for r in migration.orderBy("src_pos").collect()] == [(0, {"a": "1"}), (1, {"a": "2"})]
    # Places are numbered in two passes over the records; neither may parse the files again.
    for found in (catalogue, migration):
        assert "MapInPandas" not in found._jdf.queryExecution().executedPlan().toString()


def test_published_tables_follow_the_warehouse_setting(spark):
    target = _tmp()
    spark.conf.set("civicpulse.warehouse", target)
    try:
        assert shared_dir(spark) == target
        path = sinks.publish_table(spark.range(3), "test_warehouse_t", f"{shared_dir(spark)}/published")
        assert path.startswith(target) and spark.table("test_warehouse_t").count() == 3
    finally:
        spark.conf.unset("civicpulse.warehouse")
    assert shared_dir(spark) != target


def test_split_write_streams_rows_into_partition_folders(spark, tmp_path):
    rows = spark.createDataFrame([(1, "good"), (2, "bad"), (3, "good"), (4, "good")], "id INT, state STRING")
    sinks.write_split(rows, "state", ("good", "bad"), f"{tmp_path}/split")
    back = spark.read.schema(rows.schema).parquet(f"{tmp_path}/split")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    assert spark.read.parquet(f"{tmp_path}/split/state=bad").collect() == [(2,)]
