"""Scans of delimited, XML and JSON exports as they arrive from the registries.

Each scan declares its schema (or reads every value as text) so that codes
with leading zeros and the province code ``NA`` stay text, and adds nothing
that would need a second pass over the files.
"""

from __future__ import annotations

import io
import json
import sys
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, FractionalType, IntegralType, MapType, StructType,
)

from civicpulse.sources.tables import fresh_dir

#: Tasks that list the folders of one level; Spark would start up to 10,000, nearly one for each folder.
LISTING_TASKS = 256
#: Tasks that read JSON pages, or as many as the cluster has cores; Spark would start one for some 30 small pages.
READING_TASKS = 1_000
_listing = threading.Lock()


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Files are listed by ``LISTING_TASKS`` tasks at most while this is open; the session's own setting holds again afterwards."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with _listing:
        before = spark.conf.get(setting)
        spark.conf.set(setting, min(int(before), LISTING_TASKS))
        try:
            yield
        finally:
            spark.conf.set(setting, before)


def scan_tsv(spark: SparkSession, path: str, schema: StructType | str, quoted_lines: bool = False) -> DataFrame:
    """A tab-separated file with a header, read with a declared schema.

    Quotation marks inside quoted values are doubled, and empty values are
    null. With ``quoted_lines``, quoted values may hold line breaks; a file is
    then read by one task. A header or row that does not fit the schema fails the job.
    """
    return (
        spark.read.option("sep", "\t").option("header", True).option("enforceSchema", False).option("escape", '"')
        .option("nullValue", "").option("mode", "FAILFAST").option("multiLine", quoted_lines)
        .schema(schema).csv(path)
    )


def parsed_once(records: DataFrame) -> DataFrame:
    """``records``, kept in the shared folder, so that jobs that use them more than once don't parse their files again."""
    stage = fresh_dir(records.sparkSession, "staging/records")
    records.write.parquet(stage)
    return records.sparkSession.read.schema(records.schema).parquet(stage)


def with_list_position(records: DataFrame, *groups: str) -> DataFrame:
    """``records`` with ``src_pos``: the place of each in its whole list, from 0, over all files in the order of their names.

    ``source_pos`` is the place within ``source_file``. Each value of ``groups`` has a list of its own.
    ``records`` are read twice, see ``parsed_once``.
    """
    before = Window.partitionBy(*groups).orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = records.groupBy(*groups, "source_file").agg((F.max("source_pos") + 1).alias("rows"))
    starts = sizes.select(*groups, "source_file", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    return records.join(starts, [*groups, "source_file"]).withColumn("src_pos", F.col("start") + F.col("source_pos")).drop("start")


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files as ``source_file``, ``source_pos`` (from 0) and ``value``, with files still split over many tasks.

    A task reads the blocks of a file in order, so a line's place follows from
    its place in its block and the number of lines in the blocks before. Lines
    are kept in the shared folder in between, so both are taken from one reading.
    """
    stage = fresh_dir(spark, "staging/lines")
    spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    ).write.parquet(stage)
    lines = spark.read.parquet(stage)
    before = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("source_file", "block").agg(F.min("line").alias("first"), F.count("*").alias("lines")).select(
        "source_file", "block", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(blocks, ["source_file", "block"]).select("source_file", (F.col("line") + F.col("shift")).alias("source_pos"), "value")


def scan_registry_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The PA registry export: UTF-8 TSV with a byte-order mark and no quoting, in the order of the file.

    Every value is text, and an empty one is null; short rows get nulls for
    their missing trailing fields. ``src_pos`` is the row's place, from 0. All
    files under ``path`` have the same header.
    """
    lines = numbered_lines(spark, path)
    header = lines.where("source_pos = 0").orderBy("source_file").first()
    names = header["value"].lstrip("\ufeff").split("\t") if header else []
    rows = with_list_position(lines.where("source_pos > 0").withColumn("source_pos", F.col("source_pos") - 1))
    cells = F.split("value", "\t", -1)
    return rows.select("src_pos", *[F.nullif(F.get(cells, F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(names)])


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """A quoted comma-separated file with a header; every value is text."""
    return (
        spark.read.option("header", True).option("quote", '"').option("escape", '"')
        .option("multiLine", True).csv(path)
    )


def _whole_files(spark: SparkSession, path: str, parse, ddl: str) -> DataFrame:
    """Rows that ``parse`` makes of each file's content; files are read whole, each by one task."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows = []
                for pos, record in enumerate(parse(content)):
                    rows.append((name, pos, record))
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=["source_file", "source_pos", "record"])
                        rows = []
                yield pd.DataFrame(rows, columns=["source_file", "source_pos", "record"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "content")
    return files.mapInPandas(read, f"source_file STRING, source_pos BIGINT, record {ddl}")


def scan_xml_rows(spark: SparkSession, path: str, row_tag: str | None = None) -> DataFrame:
    """XML files whose root holds one element per record, as ``fields: map<string,string>``.

    A field is named by its ``NAME`` attribute (``<FIELD NAME="X">v</FIELD>``)
    or, without one, by its tag (``<X>v</X>``). Values stay text, without white
    space at both ends, and an element without text is ``''``. A record without
    fields has an empty map. With ``row_tag``, other elements are left out.
    ``source_file`` and ``source_pos`` tell where a record stood. A file that is
    not well-formed fails the job.
    """
    def records(content: bytes) -> Iterator[dict[str, str]]:
        depth, root = 0, None
        for event, element in ElementTree.iterparse(io.BytesIO(content), ("start", "end")):
            depth += 1 if event == "start" else -1
            root = element if root is None else root
            if event == "end" and depth == 1:
                if row_tag in (None, element.tag):
                    yield {field.get("NAME") or field.tag: "".join(field.itertext()).strip() for field in element}
                root.clear()

    return _whole_files(spark, path, records, "MAP<STRING, STRING>").withColumnRenamed("record", "fields")


def _typed_node(node, kind: DataType):
    """A YAML node as the value that its declared type asks for; text is taken as written, whatever it looks like."""
    if node.tag == "tag:yaml.org,2002:null":
        return None
    if isinstance(kind, StructType):
        kinds = {field.name: field.dataType for field in kind}
        return {key.value: _typed_node(value, kinds[key.value]) for key, value in node.value if key.value in kinds}
    if isinstance(kind, MapType):
        return {key.value: _typed_node(value, kind.valueType) for key, value in node.value}
    if isinstance(kind, ArrayType):
        return [_typed_node(value, kind.elementType) for value in node.value]
    if not isinstance(node.value, str):
        raise ValueError(f"expected {kind.simpleString()} at {node.start_mark}")
    if isinstance(kind, IntegralType):
        return int(node.value)
    if isinstance(kind, FractionalType):
        return float(node.value.replace(".inf", "inf").replace(".nan", "nan"))
    return node.value.lower() in ("true", "yes", "on") if isinstance(kind, BooleanType) else node.value


def scan_yaml_records(spark: SparkSession, path: str, record_schema: StructType | str, key: str | None = None) -> DataFrame:
    """Records of YAML files: a top-level list, or the list under ``key``.

    Files are read whole (a YAML document cannot be split), so parallelism
    comes from many files. The declared schema decides how each value is read:
    a text field keeps its exact text, also where that looks like a date or a
    number. ``source_file`` and ``source_pos`` give each record's place. A file
    that is not valid YAML, or a value that does not fit the schema, fails the job.
    """
    schema = StructType.fromDDL(record_schema) if isinstance(record_schema, str) else record_schema

    def records(content: bytes) -> Iterator[str]:
        import yaml

        node = yaml.compose(content, getattr(yaml, "CSafeLoader", yaml.SafeLoader))
        if node is not None and key is not None:
            node = next((value for name, value in node.value if name.value == key), None)
        if node is not None and node.tag != "tag:yaml.org,2002:null":
            for record in _typed_node(node, ArrayType(schema)):
                yield json.dumps(record)

    return _whole_files(spark, path, records, "STRING").select(
        "source_file", "source_pos", F.from_json("record", schema, {"mode": "FAILFAST"}).alias("r")
    ).select("source_file", "source_pos", "r.*")


def _folder_value(path: Column, name: str) -> Column:
    """The text that stands for ``name`` in the folder ``name=...`` of ``path``, with escaped signs restored as in Spark's partitions."""
    # The path is a URL, in which signs that Spark escaped in a folder's name are escaped once more.
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    raw = F.regexp_extract(plain, f"(?s)^.*/\\Q{name}\\E=([^/]+)/", 1)
    parts = F.split(raw, "%(?=[0-9A-Fa-f]{2})")
    sign = lambda part: F.char(F.conv(F.substring(part, 1, 2), 16, 10).cast("int"))
    text = F.array_join(F.transform(parts, lambda part, i: F.when(i == 0, part).otherwise(F.concat(sign(part), F.substr(part, F.lit(3))))), "")
    missing = F.raise_error(F.concat(F.lit(f"no folder {name}=... above the page "), path))
    return F.when(raw == "", missing).when(raw != "__HIVE_DEFAULT_PARTITION__", text)


def scan_json_pages(spark: SparkSession, path: str, page_schema: StructType | str, items: str | None, folders: tuple[str, ...] = ()) -> DataFrame:
    """Flatten landed JSON pages into one row per record.

    A page is either a bare array of records (``items=None``) or an object that
    holds the array in the field ``items``, which may lie deeper
    (``report.data``). The output keeps the page's file and the record's
    position in it, which together give the landing order. ``folders`` names
    columns that stand in the path only (``repo=x/page.json``); they stay
    text. A page that is not valid JSON, or has no array there, fails the job.
    """
    # Folder names are taken from the paths: Spark's own discovery of partitions takes time with the square of their number.
    reader = spark.read.format("text").option("wholetext", True).option("recursiveFileLookup", bool(folders)).schema("value STRING")
    with _few_listing_tasks(spark):
        files = reader.load(path)
    page_file = F.col("_metadata.file_path")
    pages = files.select("value", page_file.alias("page_file"), *[_folder_value(page_file, name).alias(name) for name in folders])
    pages = pages.coalesce(max(READING_TASKS, spark.sparkContext.defaultParallelism))
    if items is None and isinstance(page_schema, str):
        page_schema = f"ARRAY<{page_schema}>"
    found: Column = F.from_json("value", page_schema, {"mode": "FAILFAST"})
    for name in items.split(".") if items else []:
        found = found.getField(name)
    missing = F.raise_error(F.concat(F.lit("no JSON page with a list of records: "), "page_file"))
    records = pages.select("page_file", *folders, F.coalesce(found, missing).alias("records"))
    return records.select("page_file", *folders, F.posexplode("records").alias("page_pos", "record")).select(
        "page_file", "page_pos", *folders, "record.*"
    )


# Ship the parsers by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def positional_cells(df: DataFrame, cells: str, names: list[str]) -> DataFrame:
    """Name array cells by position; a cell past the end of the row is null."""
    return df.withColumns({name: F.get(F.col(cells), i) for i, name in enumerate(names)})


def list_datasets(spark: SparkSession, folder: str, suffix: str) -> list[tuple[str, str]]:
    """(stem, path) for each entry of ``folder`` whose name ends with ``suffix``.

    An entry may be one file or a folder of part files written by Spark.
    The listing is a ``binaryFile`` scan that reads paths only (no file
    contents); only the distinct entry names come back to the driver.
    """
    base = folder.rstrip("/")
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(base)
        .select("path")
    )
    # The entry is the first path element below the folder, whatever scheme prefix the scan adds.
    pattern = r"^(.*?\Q" + base.split(":", 1)[-1].lstrip("/") + r"\E)/([^/]+)"
    entry, prefix = F.regexp_extract("path", pattern, 2), F.regexp_extract("path", pattern, 1)
    names = files.select(entry.alias("name"), prefix.alias("prefix")).distinct().collect()
    found = []
    for row in names:
        name = row["name"]
        if name and name.endswith(suffix) and not name.startswith((".", "_")):
            stem = name[: -len(suffix)] if suffix else name
            found.append((stem, f"{row['prefix']}/{name}"))
    return sorted(found)
