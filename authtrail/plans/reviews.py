"""Jobs for account, database and change reviews, and reports on stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.operators import logins as lo
from authtrail.operators import registry as rg
from authtrail.operators import reports as rp
from authtrail.operators import reviews as rv
from authtrail.operators import shred
from authtrail.plans.failures import ledger_backfill, ledger_rows
from authtrail.plans.logins import registry_backfill
from authtrail.plans.runs import TrackerStores
from authtrail.plans.tables import Tables
from authtrail.schemas import REGISTRY_SCHEMA
from authtrail.sources.archive import CaptureArchive, archived_manifest
from authtrail.sources.store import VersionedTable, run_folder, write_table


def database_usage(spark: SparkSession, root: str) -> DataFrame:
    """Which catalog databases clients connect to, and which nobody uses."""
    t = Tables(spark, root)
    return rv.database_usage(shred.shred_logins(t.login_capture), t.databases)


def database_move_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which databases have to move together in a migration, because the same clients use them."""
    t = Tables(spark, root)
    return rv.database_move_groups(rg.registry_from_capture(t.login_capture, t.databases, t.rules), t.databases)


def stored_account_report(spark: SparkSession, root: str) -> DataFrame:
    """Use and failures of each login name, from the registry and ledger that two backfills write."""
    return rv.account_report(registry_backfill(spark, root), ledger_backfill(spark, root))


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Failed logins in a row per server and login name, and the success that ended them."""
    t = Tables(spark, root)
    successes = lo.drop_cached_logins(lo.decode_login_fields(shred.shred_logins(t.login_capture)))
    return rv.failure_streaks(ledger_rows(spark, root), successes)


def registry_snapshot_diff(
    spark: SparkSession, root: str,
    old_before: dt.date = dt.date(2026, 10, 20), new_from: dt.date = dt.date(2026, 10, 10),
) -> DataFrame:
    """New, vanished and refreshed identities between two stored registry versions.

    The old version holds logins before the day ``old_before``, the new one those since ``new_from``.
    """
    t = Tables(spark, root)
    folder = run_folder(spark, "registry-snapshot-diff")
    daily = write_table(rg.daily_from_capture(t.login_capture, t.databases, t.rules), f"{folder}/daily")
    store = VersionedTable(spark, f"{folder}/registry", REGISTRY_SCHEMA)
    store.write(rg.registry_from_daily(daily.where(F.col("event_date") < F.lit(old_before))), 1)
    store.write(rg.registry_from_daily(daily.where(F.col("event_date") >= F.lit(new_from))), 2)
    return rv.registry_diff(store.read(1), store.read(2))


def registry_relabel(spark: SparkSession, root: str) -> DataFrame:
    """Apply the program rules to a registry stored without them, as a new snapshot."""
    t = Tables(spark, root)
    store = VersionedTable(spark, f"{run_folder(spark, 'registry-relabel')}/registry", REGISTRY_SCHEMA)
    before = store.write(rg.registry_from_capture(t.login_capture, t.databases, rules=()), 1)
    return store.write(rv.relabel_registry(before, t.rules), 2)


def capture_archive(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite both captures as an archive by tracker, server and day; returns its manifest."""
    t = Tables(spark, root)
    folder = run_folder(spark, "capture-archive")
    archives = {tracker: CaptureArchive(spark, folder, tracker) for tracker in ("logins", "failures")}
    archives["logins"].append(t.login_capture)
    archives["failures"].append(t.failure_capture)
    return archived_manifest(list(archives.values()))


def stored_report(stores: TrackerStores, name: str, login: str = "") -> DataFrame:
    """One of STORED_REPORTS on the tables that tracking runs keep; no capture is read."""
    registry, ledger = stores.registry.read, stores.ledger.read
    reports = {
        "recent_connections": lambda: rp.recent_connections(registry()),
        "recent_failures": lambda: rp.recent_failures(ledger()),
        "registry_lookup_by_login": lambda: rp.registry_lookup_by_login(registry(), login),
        "ledger_lookup_by_login": lambda: rp.ledger_lookup_by_login(ledger(), login),
        "accounts": lambda: rv.account_report(registry(), ledger()),
    }
    return reports[name]()


STORED_REPORTS = ["recent_connections", "recent_failures", "registry_lookup_by_login", "ledger_lookup_by_login", "accounts"]

#: Jobs of this module that take (spark, table folder).
JOBS = ["database_usage", "database_move_groups", "stored_account_report", "failure_streaks", "registry_snapshot_diff", "registry_relabel", "capture_archive"]
