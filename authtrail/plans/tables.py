"""The input tables of a table folder, read with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from authtrail.sources.capture import read_bookmarks, read_capture, read_databases, read_program_rules


@dataclass
class Tables:
    spark: SparkSession
    root: str

    @property
    def login_capture(self) -> DataFrame:
        return read_capture(self.spark, self.root, "login_capture")

    @property
    def failure_capture(self) -> DataFrame:
        return read_capture(self.spark, self.root, "failure_capture")

    @property
    def databases(self) -> DataFrame:
        return read_databases(self.spark, self.root)

    @property
    def rules(self) -> DataFrame:
        return read_program_rules(self.spark, self.root)

    def bookmarks(self, tracker: str | None = None) -> DataFrame:
        return read_bookmarks(self.spark, self.root, tracker)

    def login_capture_path(self) -> str:
        return f"{self.root.rstrip('/')}/login_capture.parquet"

    def failure_capture_path(self) -> str:
        return f"{self.root.rstrip('/')}/failure_capture.parquet"
