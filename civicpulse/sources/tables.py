"""Scans of the landed tables and of the shared working folder."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from civicpulse.sources.schemas import TABLE_DDL, schema_of


def table_path(root: str, table: str) -> str:
    """Location of a landed table under ``root``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one landed table from ``root`` with its declared schema.

    Column pruning and filters written after this call reach the Parquet
    scan, so jobs select only what they use.
    """
    reader = spark.read
    if table in TABLE_DDL:
        reader = reader.schema(schema_of(table))
    return reader.parquet(table_path(root, table))


def exact_names_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` in which column names that differ only in case are different columns.

    Spark writes a table with such names to files only from a session of this
    kind. The settings of ``spark`` itself stay as they are.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.caseSensitive", True)
    return session


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for published tables, stream state and staging.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``), which every executor can reach.
    ``civicpulse.warehouse`` may point published output elsewhere.
    """
    override = spark.conf.get("civicpulse.warehouse", None)
    if override:
        return override.rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    active = spark.sparkContext.getCheckpointDir()
    if active:
        return active.rstrip("/")
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir to a folder all executors can reach"
    )


def new_run_id() -> str:
    """A sortable id for one run, used to name the folders the run creates."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A folder under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/civicpulse/{purpose}/run={new_run_id()}"
