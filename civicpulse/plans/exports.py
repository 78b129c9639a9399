"""From raw exports to typed record tables.

Each function reads one kind of export as its source delivers it: JSON pages in
folders, a YAML list, tab-separated files and XML feeds. Schemas are declared,
codes stay text, and records keep the place that later jobs order them by. A
damaged file fails the job, so no table is ever replaced by half an export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.sources.files import (
    parsed_once, scan_json_pages, scan_registry_tsv, scan_tsv, scan_xml_rows, scan_yaml_records, with_list_position,
)
from civicpulse.sources.schemas import schema_of
from civicpulse.sources.sinks import publish_table, published_row_counts, write_split
from civicpulse.sources.tables import fresh_dir

CARD_LINE = ("codice_istat", "comune", "provincia", "regione", "stato_comune", "popolazione", "totale_cie_emesse")


def code_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Code-hosting records from pages in ``endpoint=.../repo=...`` folders, each a JSON array."""
    columns = schema_of("code_records")
    inside = ", ".join(
        f"{f.name}: {'STRING' if f.name == 'landed_at' else f.dataType.simpleString()}" for f in columns if f.name not in ("endpoint", "repo"))
    pages = scan_json_pages(spark, folder, f"STRUCT<{inside}>", None, ("endpoint", "repo"))
    return pages.withColumn("landed_at", F.col("landed_at").cast("timestamp")).select(*columns.names)


def forum_report_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Daily values of the forum reports, whose pages lie in ``report=...`` folders and hold their values under ``report.data``."""
    page = "STRUCT<report: STRUCT<data: ARRAY<STRUCT<x: STRING, y: BIGINT>>>>"
    # The folder is renamed after reading, as the page's envelope has the same name.
    return scan_json_pages(spark, folder, page, "report.data", ("report",)).select(
        "report", F.col("x").alias("day"), F.col("y").alias("value"))


def catalogue_list(spark: SparkSession, folder: str) -> DataFrame:
    """The software catalogue from its YAML list, each entry with its place in the whole list as ``src_pos``."""
    entry = schema_of("catalogue_entries")
    fields = [f for f in entry if f.name != "list_pos"]
    records = scan_yaml_records(spark, folder, type(entry)(fields))
    return with_list_position(parsed_once(records)).select("src_pos", *[f.name for f in fields])


def registry_export(spark: SparkSession, path: str) -> DataFrame:
    """The PA registry with the place of each row as ``src_pos``; a later row is newer."""
    return scan_registry_tsv(spark, path).select("src_pos", "cod_amm", "des_amm", "Regione")


def card_rollout_export(spark: SparkSession, path: str) -> DataFrame:
    """The municipality card rollout, with codes and dates as text and typed counts."""
    return scan_tsv(spark, path, schema_of("card_rollout"), quoted_lines=True)


def migration_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The registry-migration feeds from XML files in ``feed=...`` folders, each record with its place in its feed as ``src_pos``."""
    records = scan_xml_rows(spark, folder).withColumn("feed", F.url_decode(F.regexp_extract("source_file", "/feed=([^/]*)/", 1)))
    return with_list_position(parsed_once(records), "feed").select("feed", "src_pos", "fields")


def exports_refresh(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load all exports under ``folder`` and replace their published tables; one row per table with its number of rows.

    The exports lie in sub-folders named like the tables. If a file is damaged,
    the job fails and that table stays as it was.
    """
    loads = {
        "code_pages_load": code_pages,
        "forum_report_pages_load": forum_report_pages,
        "catalogue_yaml_load": catalogue_list,
        "registry_export_load": registry_export,
        "card_rollout_load": card_rollout_export,
        "migration_feeds_load": migration_feeds,
    }
    written = {name: publish_table(load(spark, f"{folder}/{name}"), name, target) for name, load in loads.items()}
    return published_row_counts(spark, written)


def card_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of archived card rollout exports in ``exported_at=...`` folders, with their fields and ``reason`` if they are bad.

    A line is bad if it has not exactly seven fields, no municipality code, or a
    count that is neither empty nor a whole number of 64 bits.
    """
    lines = spark.read.format("text").schema("value STRING, exported_at STRING").load(folder)
    cells = F.split("value", "\t", -1)
    field = {name: F.get(cells, F.lit(i)) for i, name in enumerate(CARD_LINE)}
    wrong = lambda text: (text != "") & (~text.rlike("^[0-9]+$") | text.try_cast("bigint").isNull())
    reason = (
        F.when(F.size(cells) != len(CARD_LINE), "fields")
        .when(field["codice_istat"].rlike("^ *$"), "code")
        .when(wrong(field["popolazione"]) | wrong(field["totale_cie_emesse"]), "number")
    )
    counts = ("popolazione", "totale_cie_emesse")
    typed = [(F.nullif(text, F.lit("")).try_cast("bigint") if name in counts else F.nullif(text, F.lit(""))).alias(name) for name, text in field.items()]
    return lines.select(F.col("exported_at").cast("timestamp").alias("exported_at"), F.col("value").alias("line"), reason.alias("reason"), *typed)


def card_exports_load(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Publish the good lines of all archived exports as ``card_exports_load``, and return the bad ones from their quarantine table."""
    stage = fresh_dir(spark, "quarantine/card_exports")
    write_split(card_export_lines(spark, folder).withColumn("bad", F.col("reason").isNotNull()), "bad", ("true", "false"), stage)
    lines = spark.read.schema("exported_at TIMESTAMP, line STRING, reason STRING, bad BOOLEAN, " + ", ".join(
        f"{name} {'BIGINT' if name in ('popolazione', 'totale_cie_emesse') else 'STRING'}" for name in CARD_LINE)).parquet(stage)
    publish_table(lines.where("not bad").select("exported_at", *CARD_LINE), "card_exports_load", target)
    return lines.where("bad").select("exported_at", "line", "reason")
