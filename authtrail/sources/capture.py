"""Capture exports and catalog tables, always read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.schemas import BOOKMARKS, DATABASES, PROGRAM_RULES, RAW, RAW_COLUMNS


def _table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def event_log_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read exported capture events (Parquet or JSON lines) with the fixed raw schema.

    Every row is kept as it is: null and unparseable payloads included, nothing
    trimmed, no type inferred. ``path`` may be a file, a folder or a glob over rolled
    exports.
    """
    reader = spark.read.schema(RAW)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    return reader.format(fmt).load(path).select(*RAW_COLUMNS)


def read_capture(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One capture table (``login_capture`` or ``failure_capture``) of a table folder."""
    return event_log_scan(spark, _table_path(root, table))


def read_databases(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(DATABASES).parquet(_table_path(root, "server_databases"))


def read_bookmarks(spark: SparkSession, root: str, tracker: str | None = None) -> DataFrame:
    marks = spark.read.schema(BOOKMARKS).parquet(_table_path(root, "capture_bookmarks"))
    if tracker is not None:
        marks = marks.filter(F.col("tracker") == tracker)
    return marks


def read_program_rules(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(PROGRAM_RULES).parquet(_table_path(root, "program_rules"))
