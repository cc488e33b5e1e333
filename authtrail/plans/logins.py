"""Login-side jobs: parsing, validation, daily candidates and the registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.operators import logins as lo
from authtrail.operators import registry as rg
from authtrail.operators import reports as rp
from authtrail.operators import shred
from authtrail.plans.tables import Tables
from authtrail.schemas import REGISTRY_COLUMNS, REGISTRY_SCHEMA, REJECT_COLUMNS
from authtrail.sources.capture import event_log_scan as scan
from authtrail.sources.store import VersionedTable, run_folder, write_table


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def valid_login_rows(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rg.valid_logins(t.login_capture, t.databases, t.rules)


def event_log_scan(spark: SparkSession, root: str) -> DataFrame:
    """The login capture as exported: declared schema, every row, values unchanged."""
    return scan(spark, _t(spark, root).login_capture_path())


def select_event_kind(spark: SparkSession, root: str, name: str = "login") -> DataFrame:
    """Well-formed raw events of one kind (``login`` by default)."""
    raw = _t(spark, root).login_capture
    return shred.select_event_kind(raw, name).select(*raw.columns)


def shred_logins(spark: SparkSession, root: str) -> DataFrame:
    """Typed login rows: the nine registry fields plus the raw columns."""
    return shred.shred_logins(_t(spark, root).login_capture)


def decode_login_fields(spark: SparkSession, root: str) -> DataFrame:
    """Login rows with the user name defaulted and both flags decoded."""
    return lo.decode_login_fields(shred_logins(spark, root))


def drop_cached_logins(spark: SparkSession, root: str) -> DataFrame:
    """Decoded login rows without cached connections."""
    return lo.drop_cached_logins(decode_login_fields(spark, root))


def normalize_program(spark: SparkSession, root: str) -> DataFrame:
    """Decoded login rows with ``program_name`` after the program rules."""
    t = _t(spark, root)
    out = lo.normalize_program(lo.decode_login_fields(shred.shred_logins(t.login_capture)), t.rules)
    return out.select(
        "source_id", "file_name", "file_offset", "timestamp_utc", "event_data",
        "client_app_name", "session_nt_username", "program_name",
    )


def event_time_columns(spark: SparkSession, root: str) -> DataFrame:
    """Stored event time and UTC activity day of each login event."""
    out = lo.event_time_columns(shred_logins(spark, root))
    return out.select("source_id", "file_name", "file_offset", "event_data", "event_time", "event_date")


def legacy_time_rounding(spark: SparkSession, root: str) -> DataFrame:
    """Event times rounded to 1/300 second as the old store kept them."""
    out = lo.legacy_time_rounding(shred_logins(spark, root))
    return out.select(
        "source_id", "file_name", "file_offset", "event_data", "event_timestamp", "stored_time", "event_date"
    )


def resolve_database(spark: SparkSession, root: str) -> DataFrame:
    """Each login event with its database name from its server's catalog."""
    t = _t(spark, root)
    out = lo.resolve_database(shred.shred_logins(t.login_capture), t.databases)
    return out.select("source_id", "file_name", "file_offset", "event_data", "database_id", "db_name")


def identity_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """The identity key of every valid login row."""
    return valid_login_rows(spark, root).select("source_id", "file_name", "file_offset", "event_data", "identity_key")


def _write_rejects(rejects: DataFrame, folder: str) -> DataFrame:
    return write_table(rejects.select(*REJECT_COLUMNS), f"{folder}/rejects")


def quarantine_logins(spark: SparkSession, root: str) -> DataFrame:
    """Login rows the registry cannot store, with reasons; written apart from valid rows."""
    t = _t(spark, root)
    return _write_rejects(rg.login_rejects(t.login_capture, t.databases, t.rules), run_folder(spark, "quarantine-logins"))


def first_login_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Each identity's earliest valid login per UTC day."""
    t = _t(spark, root)
    return rg.daily_from_capture(t.login_capture, t.databases, t.rules)


def first_login_per_day_raw(spark: SparkSession, root: str) -> DataFrame:
    """First login per day per raw key, before rules, catalog and checks."""
    return rg.first_login_per_day_raw(drop_cached_logins(spark, root))


def registry_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The registry over the whole login capture (names looked up after aggregating)."""
    t = _t(spark, root)
    return rg.registry_from_capture(t.login_capture, t.databases, t.rules)


def registry_rebuild_legacy_times(spark: SparkSession, root: str) -> DataFrame:
    """The registry with first_seen and last_active rounded as the old store kept them."""
    from authtrail.functions.times import legacy_stored_time

    reg = registry_rebuild(spark, root)
    return reg.withColumns(
        {"first_seen": legacy_stored_time(F.col("first_seen")), "last_active": legacy_stored_time(F.col("last_active"))}
    ).select(*REGISTRY_COLUMNS)


def connection_overview(spark: SparkSession, root: str, n: int = 250) -> DataFrame:
    """Which clients connect, since when, and when last active: the n most recent."""
    return rp.recent_connections(registry_rebuild(spark, root), n)


def registry_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Build the registry from the whole capture, write rejects and the first snapshot.

    Returns the snapshot as written, read back.
    """
    t = _t(spark, root)
    folder = run_folder(spark, "registry-backfill")
    store = VersionedTable(spark, f"{folder}/registry", REGISTRY_SCHEMA)
    # Each output parses the capture anew: a kept copy would be as large as the capture.
    events = rg.login_events(t.login_capture, t.rules)
    _write_rejects(rg.rejects_from_events(events, t.databases), folder)
    return store.write(rg.registry_from_events(events, t.databases), 1)


def registry_lookup_by_login(spark: SparkSession, root: str, login: str = "gw_pool") -> DataFrame:
    """All registered identities of one login name, case-insensitively."""
    return rp.registry_lookup_by_login(registry_rebuild(spark, root), login)


def dac_connections(spark: SparkSession, root: str) -> DataFrame:
    """Identities that used the dedicated administrator connection."""
    return rp.dac_connections(registry_rebuild(spark, root))


def dormant_identities(
    spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 11, 1), days: int = 14
) -> DataFrame:
    """Identities idle for two weeks before ``as_of``."""
    return rp.dormant_identities(registry_rebuild(spark, root), as_of, days)


def new_identities_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Identities first seen per server and day."""
    return rp.new_identities_per_day(registry_rebuild(spark, root))


def active_days_per_identity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct UTC days with a valid login, per identity."""
    reg = rg.registry_from_daily(first_login_per_day(spark, root), with_days=True)
    return rp.active_days_per_identity(reg)


def approx_distinct_identities_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct identities per server, without building the registry.

    The sketch runs over the name-resolved first-level groups (about one row per
    identity), so neither the final merge nor a per-row catalog lookup is needed.
    """
    t = _t(spark, root)
    groups = rg.groups_from_events(rg.login_events(t.login_capture, t.rules), t.databases, merge=False)
    return rp.approx_distinct_identities_per_source(groups.select(F.col("f.source_id").alias("source_id"), "identity_key"))


def heavy_client_hosts(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Client hosts sending at least 1% of all valid logins."""
    t = _t(spark, root)
    counted = rg.registry_from_capture(t.login_capture, t.databases, t.rules, with_counts=True)
    return rp.heavy_client_hosts(counted, min_share, count_column="n_rows")


def program_label_usage(spark: SparkSession, root: str) -> DataFrame:
    """How much each program rule collapses, per server and label."""
    t = _t(spark, root)
    rows = lo.drop_cached_logins(lo.decode_login_fields(shred.shred_logins(t.login_capture)))
    return rp.program_label_usage(lo.normalize_program(rows, t.rules, label_column="rule_label"))


def ordered_candidates(spark: SparkSession, root: str) -> DataFrame:
    """All daily candidates in time order, the debug listing of a run."""
    return rp.ordered_candidates(first_login_per_day(spark, root))


def newest_events(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The newest raw login events."""
    return rp.newest_events(_t(spark, root).login_capture, n)


# Reference SQL (DuckDB over the same tables), used by the tests.

EVENT_LOG_SCAN_SQL = """
SELECT source_id, file_name, file_offset, timestamp_utc, event_data FROM login_capture
"""


#: Jobs of this module that take (spark, table folder).
JOBS = [
    "event_log_scan",
    "select_event_kind",
    "shred_logins",
    "decode_login_fields",
    "drop_cached_logins",
    "normalize_program",
    "event_time_columns",
    "legacy_time_rounding",
    "resolve_database",
    "identity_fingerprint",
    "quarantine_logins",
    "first_login_per_day",
    "first_login_per_day_raw",
    "registry_rebuild",
    "registry_rebuild_legacy_times",
    "connection_overview",
    "registry_backfill",
    "registry_lookup_by_login",
    "dac_connections",
    "dormant_identities",
    "new_identities_per_day",
    "active_days_per_identity",
    "approx_distinct_identities_per_source",
    "heavy_client_hosts",
    "program_label_usage",
    "ordered_candidates",
    "newest_events",
]
