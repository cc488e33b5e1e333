"""Streaming jobs over a table folder: run until caught up, then return the result.

Each job writes its sink and checkpoint to a new folder under the session's
checkpoint folder, so rerunning it with the same folder resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.plans.tables import Tables
from authtrail.schemas import IDENTITY_TEXT, LEDGER_COLUMNS, REGISTRY_SCHEMA
from authtrail.sources.store import ChangedRowsTable, run_folder
from authtrail.streaming import queries as sq


def registry_stream_run(spark: SparkSession, root: str, folder: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None, source_path: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    raw = sq.capture_stream(spark, source_path or t.login_capture_path(), max_files_per_trigger)
    registry = ChangedRowsTable(spark, f"{folder}/registry", REGISTRY_SCHEMA, "identity_key")
    q = sq.start_registry_stream(raw, lambda: t.databases, lambda: t.rules, registry, f"{folder}/rejects", f"{folder}/checkpoint", trigger)
    q.awaitTermination()
    return registry.read()


def stream_logins(spark: SparkSession, root: str) -> DataFrame:
    """The registry kept current from the login capture read as a stream."""
    return registry_stream_run(spark, root, run_folder(spark, "stream-logins"))


def ledger_stream_run(spark: SparkSession, root: str, folder: str, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None, source_path: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    raw = sq.capture_stream(spark, source_path or t.failure_capture_path(), max_files_per_trigger)
    q = sq.start_ledger_stream(raw, lambda: t.databases, f"{folder}/ledger", f"{folder}/checkpoint", trigger)
    q.awaitTermination()
    return sq.read_batches(spark, f"{folder}/ledger")


def stream_failures(spark: SparkSession, root: str) -> DataFrame:
    """The ledger appended continuously from the failure capture; rejects share the sink."""
    sink = ledger_stream_run(spark, root, run_folder(spark, "stream-failures"))
    return sink.filter(F.size("reasons") == 0).select(*LEDGER_COLUMNS)


def _valid_logins(t: Tables, folder: str, trigger: dict | None, max_files_per_trigger: int | None, source_path: str | None) -> DataFrame:
    """Bring the stream of valid logins up to date and return it as a source for the next one."""
    raw = sq.capture_stream(t.spark, source_path or t.login_capture_path(), max_files_per_trigger)
    path = f"{folder}/valid-logins"
    sq.start_valid_login_stream(raw, lambda: t.databases, lambda: t.rules, path, f"{folder}/valid-checkpoint", trigger).awaitTermination()
    return sq.valid_login_stream(t.spark, path)


def first_login_stream_run(spark: SparkSession, root: str, folder: str, delay: str = "6 hours",
                           trigger: dict | None = None, max_files_per_trigger: int | None = None,
                           source_path: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    daily = sq.first_login_per_day_stream(_valid_logins(t, folder, trigger, max_files_per_trigger, source_path), delay)
    q = sq._start(daily, f"{folder}/checkpoint", trigger, format="parquet", outputMode="append",
                  option=("path", f"{folder}/out"))
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/out").select(
        "source_id", *IDENTITY_TEXT, "is_dac", "event_date", "first_login"
    )


def stream_first_login_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Each identity's first login per day, emitted once a 6-hour watermark closes the day."""
    return first_login_stream_run(spark, root, run_folder(spark, "stream-first-login-per-day"))


def alerts_stream_run(spark: SparkSession, root: str, folder: str, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None, source_path: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    alerts = sq.new_identity_alerts(_valid_logins(t, folder, trigger, max_files_per_trigger, source_path))
    q = sq._start(alerts, f"{folder}/checkpoint", trigger, format="parquet", outputMode="append", option=("path", f"{folder}/alerts"))
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/alerts").select("source_id", *IDENTITY_TEXT, "is_dac", "first_seen")


def stream_new_identity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Each connection identity once, the first time the login stream shows it."""
    return alerts_stream_run(spark, root, run_folder(spark, "stream-new-identity-alerts"))


def failures_per_hour_run(spark: SparkSession, root: str, folder: str, delay: str = "2 hours",
                          trigger: dict | None = None, max_files_per_trigger: int | None = None,
                          source_path: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    raw = sq.capture_stream(spark, source_path or t.failure_capture_path(), max_files_per_trigger)
    ledger = sq.ledger_stream(raw, t.databases).filter(F.size("reasons") == 0)
    q = sq._start(sq.failures_per_hour_stream(ledger, delay), f"{folder}/checkpoint", trigger,
                  format="parquet", outputMode="append", option=("path", f"{folder}/out"))
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/out").select("source_id", "window_start", "window_end", "n_failures")


def stream_failures_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly failed-login counts per server, emitted when each hour closes (2-hour watermark)."""
    return failures_per_hour_run(spark, root, run_folder(spark, "stream-failures-per-hour"))


#: Jobs of this module that take (spark, table folder).
JOBS = [
    "stream_logins",
    "stream_failures",
    "stream_first_login_per_day",
    "stream_new_identity_alerts",
    "stream_failures_per_hour",
]
