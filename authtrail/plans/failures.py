"""Failure-side jobs: parsing, filtering, extraction and the failed-login ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.operators import failures as fl
from authtrail.operators import reports as rp
from authtrail.operators import shred
from authtrail.operators.quality import split
from authtrail.plans.logins import _write_rejects, registry_rebuild
from authtrail.plans.tables import Tables
from authtrail.schemas import LEDGER_SCHEMA, RAW_COLUMNS
from authtrail.sources.store import LedgerStore, run_folder


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return fl.ledger_backfill_rows(t.failure_capture, t.databases)


def shred_errors(spark: SparkSession, root: str) -> DataFrame:
    """Typed error rows: client actions, error number, severity, state, message, destination."""
    return shred.shred_errors(_t(spark, root).failure_capture)


def failed_login_filter(spark: SparkSession, root: str) -> DataFrame:
    """Error rows that are real failed logins (not the state 1 copies)."""
    return fl.failed_login_filter(shred_errors(spark, root))


def buffer_destination_filter(spark: SparkSession, root: str) -> DataFrame:
    """Error rows whose destination text starts with BUFFER."""
    return fl.buffer_destination_filter(shred_errors(spark, root))


def extract_login_name(spark: SparkSession, root: str) -> DataFrame:
    """The attempted login name of each error row's message."""
    out = fl.extract_login_name(shred_errors(spark, root))
    return out.select("source_id", "file_name", "file_offset", "event_data", "message", "login_name")


def extract_client_address(spark: SparkSession, root: str) -> DataFrame:
    """The client address of each error row's message."""
    out = fl.extract_client_address(shred_errors(spark, root))
    return out.select("source_id", "file_name", "file_offset", "event_data", "message", "client_net_address")


def failure_event_keys(spark: SparkSession, root: str) -> DataFrame:
    """Replay-safe key and copy count of each distinct raw failure event."""
    return fl.failure_event_keys(_t(spark, root).failure_capture)


def quarantine_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failure rows the ledger cannot store, with reasons; written apart from the ledger."""
    t = _t(spark, root)
    _, rejects = fl.quarantine_failures(t.failure_capture, t.databases)
    return _write_rejects(rejects, run_folder(spark, "quarantine-failures"))


def ledger_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Build the ledger from the whole failure capture; write rejects and the ledger.

    Returns the ledger as written (partitioned by event_date), read back.
    """
    t = _t(spark, root)
    folder = run_folder(spark, "ledger-backfill")
    # Each output parses the capture anew: a kept copy would be as large as the capture.
    classified = fl.candidate_failures(t.failure_capture, t.databases)
    valid, rejects = split(classified, F.col("category") == F.lit("failure"))
    _write_rejects(rejects, folder)
    store = LedgerStore(spark, f"{folder}/ledger", LEDGER_SCHEMA)
    store.append(fl.ledger_rows(valid))
    return store.read()


def ledger_append(
    spark: SparkSession,
    root: str,
    stored_before: dt.datetime = dt.datetime(2026, 10, 16),
    batch_from: dt.datetime = dt.datetime(2026, 10, 12),
) -> DataFrame:
    """Append an overlapping replay batch to a stored ledger; stored failures are skipped.

    The stored ledger holds failures before ``stored_before``; the batch holds those at
    or after ``batch_from``.
    """
    rows = ledger_rows(spark, root)
    store = LedgerStore(spark, f"{run_folder(spark, 'ledger-append')}/ledger", LEDGER_SCHEMA)
    store.append(rows.filter(F.col("failed_at") < F.lit(stored_before)))
    batch = rows.filter(F.col("failed_at") >= F.lit(batch_from))
    store.append(fl.ledger_new_rows(store.read(), batch))
    return store.read()


def recent_failures(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The most recent failed logins of the ledger."""
    return rp.recent_failures(ledger_rows(spark, root), n)


def oldest_events(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The oldest raw failure events."""
    return rp.oldest_events(_t(spark, root).failure_capture, n).select(*RAW_COLUMNS)


def failures_by_client_address(spark: SparkSession, root: str) -> DataFrame:
    """Failed logins per client address across the fleet."""
    return rp.failures_by_client_address(ledger_rows(spark, root))


def failures_by_login_daily(spark: SparkSession, root: str) -> DataFrame:
    """Failed logins per server, login name and day."""
    return rp.failures_by_login_daily(ledger_rows(spark, root))


def failure_hourly_bursts(spark: SparkSession, root: str, threshold: int = 20) -> DataFrame:
    """Client addresses with at least ``threshold`` failures in one clock hour."""
    return rp.failure_hourly_bursts(ledger_rows(spark, root), threshold)


def ledger_lookup_by_login(spark: SparkSession, root: str, login: str = "sa") -> DataFrame:
    """All failed logins of one login name, case-insensitively."""
    return rp.ledger_lookup_by_login(ledger_rows(spark, root), login)


def failed_logins_never_succeeded(spark: SparkSession, root: str) -> DataFrame:
    """Login names that failed on a server but never logged in there."""
    return rp.failed_logins_never_succeeded(ledger_rows(spark, root), registry_rebuild(spark, root))


def source_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per server: login volume, identities, failures and time range."""
    from authtrail.operators import registry as rg

    t = _t(spark, root)
    reg = rg.registry_from_capture(t.login_capture, t.databases, t.rules, with_counts=True)
    return rp.source_activity_summary(t.login_capture, t.failure_capture, reg, ledger_rows(spark, root))


# Reference SQL (DuckDB over the same tables), used by the tests. The key is the
# SHA-256 of the length-prefixed fields joined by '|', as the job computes it.

FAILURE_EVENT_KEYS_SQL = """
SELECT source_id, file_name, file_offset, event_data,
       sha256(concat_ws('|',
         coalesce(CAST(length(source_id) AS VARCHAR) || ':' || source_id, '~'),
         coalesce(CAST(length(file_name) AS VARCHAR) || ':' || file_name, '~'),
         coalesce(CAST(length(CAST(file_offset AS VARCHAR)) AS VARCHAR) || ':' || CAST(file_offset AS VARCHAR), '~'),
         coalesce(CAST(length(event_data) AS VARCHAR) || ':' || event_data, '~'))) AS event_key,
       count(*) AS n_copies
FROM failure_capture
WHERE event_data IS NOT NULL
GROUP BY source_id, file_name, file_offset, event_data
"""


def failures_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Failed logins per server and stated reason (locked, expired, bad password...)."""
    t = _t(spark, root)
    valid, _ = split(fl.candidate_failures(t.failure_capture, t.databases), F.col("category") == F.lit("failure"))
    return rp.failures_by_reason(valid)


def client_address_daily_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per client address and day: failures, servers and login names."""
    return rp.client_address_daily_spread(ledger_rows(spark, root))


#: Jobs of this module that take (spark, table folder).
JOBS = [
    "shred_errors",
    "failed_login_filter",
    "buffer_destination_filter",
    "extract_login_name",
    "extract_client_address",
    "failure_event_keys",
    "quarantine_failures",
    "ledger_backfill",
    "ledger_append",
    "recent_failures",
    "oldest_events",
    "failures_by_client_address",
    "failures_by_login_daily",
    "failure_hourly_bursts",
    "ledger_lookup_by_login",
    "failed_logins_never_succeeded",
    "source_activity_summary",
    "failures_by_reason",
    "client_address_daily_spread",
]
