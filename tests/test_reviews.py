"""Archive, stored reports and reviews on rows made up for the test, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from authtrail.operators import failures as fl
from authtrail.operators import reviews as rv
from authtrail.plans import reviews, runs
from authtrail.schemas import LEDGER_SCHEMA
from authtrail.sources.store import LedgerStore, run_folder
from tests.builders import bookmarks, databases, error_xml, login_xml, raw_rows

FAMILY = "logs/trk_s1_20261001_"
OLD, NEW = f"{FAMILY}_0_1.xel", f"{FAMILY}_0_2.xel"


def _failure(offset, time, user="bob", file=OLD):
    message = f"Login failed for user '{user}'. Reason: Locked. [CLIENT: 10.0.0.{offset}]"
    return ("s1", file, offset, time, error_xml(time, message))


def _login(offset, time, **fields):
    return ("s1", OLD, offset, time, login_xml(time, **fields))


def test_append_that_stopped_halfway_loses_no_repeated_row(spark):
    store = LedgerStore(spark, f"{run_folder(spark, 'test-append')}/ledger", LEDGER_SCHEMA)
    assert store.read().count() == 0
    batch = fl.ledger_backfill_rows(raw_rows(spark, [_failure(1, "2026-10-01T08:00:00Z")] * 3), databases(spark))
    # Stands for a write that ended early: one of three equal rows, and no commit.
    batch.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("event_date").parquet(
        store.attempts.new_path(1))
    assert store.read().count() == 0
    store.append(fl.ledger_new_rows(store.read(below=1), batch), 1)
    store.append(fl.ledger_new_rows(store.read(below=1), batch), 1)
    assert store.read().count() == 3
    later = fl.ledger_backfill_rows(raw_rows(spark, [_failure(1, "2026-10-01T08:00:00Z"), _failure(2, "2026-10-02T08:00:00Z")]), databases(spark))
    store.append(fl.ledger_new_rows(store.read(), later))
    assert store.read().count() == 4


def test_streaks_end_with_the_next_success(spark):
    from authtrail.operators.logins import decode_login_fields, drop_cached_logins
    from authtrail.operators.shred import shred_logins

    failed = [
        _failure(1, "2026-10-01T08:00:00Z"), _failure(1, "2026-10-01T08:30:00Z", "BOB "), _failure(2, "2026-10-01T09:10:00Z"),
        _failure(3, "2026-10-01T09:20:00Z"), _failure(4, "2026-10-05T00:00:00Z"), _failure(5, "2026-10-01T08:00:00Z", "eve"), _failure(6, "2026-10-01T08:00:00Z", "")]
    passed = [_login(1, "2026-10-01T07:00:00Z"), _login(2, "2026-10-01T09:10:00Z", user="Bob"), _login(3, "2026-10-03T10:00:00Z"),
              _login(4, "2026-10-06T00:00:00Z", cached="true")]
    ledger = fl.ledger_backfill_rows(raw_rows(spark, failed), databases(spark))
    streaks = rv.failure_streaks(ledger, drop_cached_logins(decode_login_fields(shred_logins(raw_rows(spark, passed))))).collect()
    at = lambda day, hour, minute=0: dt.datetime(2026, 10, day, hour, minute)
    assert {tuple(r) for r in streaks} == {
        ("s1", "bob", at(1, 8), at(1, 9, 10), 3, 2, at(1, 9, 10)), ("s1", "bob", at(1, 9, 20), at(1, 9, 20), 1, 1, at(3, 10)),
        ("s1", "bob", at(5, 0), at(5, 0), 1, 1, None), ("s1", "eve", at(1, 8), at(1, 8), 1, 1, None)}


def test_reports_come_from_the_stored_tables(spark):
    stores = runs.TrackerStores(spark, run_folder(spark, "test-reports"))
    logins = raw_rows(spark, [
        _login(1, "2026-10-01T07:00:00Z"), _login(2, "2026-10-02T07:00:00Z", user="BOB"), _login(3, "2026-10-03T07:00:00Z", host="HOST-2"), _login(4, "2026-10-01T06:00:00Z", user="amy")])
    failed = raw_rows(spark, [_failure(1, "2026-10-04T08:00:00Z", "Bob"), _failure(2, "2026-10-05T08:00:00Z", "eve")])
    login_run = runs.run_login_tracker(spark, logins, databases(spark), (), stores)
    runs.run_failure_tracker(spark, failed, databases(spark), stores)
    metrics = {r["stage"]: r["n_rows"] for r in login_run.metrics.collect()}
    assert metrics == {"purged": 0, "read": 4, "bookmarked": 1, "staged": 4, "rejected": 0, "updated": 0, "inserted": 3}

    at = lambda day, hour: dt.datetime(2026, 10, day, hour)
    accounts = reviews.stored_report(stores, "accounts")
    assert {tuple(r) for r in accounts.collect()} == {
        ("bob", 1, 2, 2, at(1, 7), at(3, 7), 1, at(4, 8)), ("amy", 1, 1, 1, at(1, 6), at(1, 6), 0, None), ("eve", 0, 0, 0, None, None, 1, at(5, 8))}
    assert [r["host_name"] for r in reviews.stored_report(stores, "recent_connections").collect()][:2] == ["HOST-2", "HOST-1"]
    assert [r["login_name"] for r in reviews.stored_report(stores, "recent_failures").collect()] == ["eve", "Bob"]
    assert reviews.stored_report(stores, "registry_lookup_by_login", "BOB").count() == 2
    assert reviews.stored_report(stores, "ledger_lookup_by_login", "bob").count() == 1


@pytest.fixture(scope="module")
def registry(spark):
    from authtrail.operators.registry import registry_from_capture

    rows = [_login(1, "2026-10-01T07:00:00Z", app="mail-1"), _login(2, "2026-10-03T09:00:00Z", app="Mail-2"), _login(3, "2026-10-03T08:00:00Z", app="mail-3"),
            _login(4, "2026-10-02T08:00:00Z", app="billing")]
    return registry_from_capture(raw_rows(spark, rows), databases(spark), ())


def test_relabelled_identities_merge_and_others_stay(registry):
    merged = rv.relabel_registry(registry, [("client_app_name", "MAIL-", "mail")])
    found = {r["program_name"]: (r["first_seen"].day, r["last_active"]) for r in merged.collect()}
    assert found == {"mail": (1, dt.datetime(2026, 10, 3, 8)), "billing": (2, dt.datetime(2026, 10, 2, 8))}
    assert rv.relabel_registry(registry, ()).exceptAll(registry).isEmpty()


def test_registry_diff_is_empty_for_equal_versions_and_mirrored_when_swapped(registry):
    old, new = registry.where("program_name <> 'billing'"), registry.where("program_name <> 'mail-1'")
    change = lambda a, b: {r["program_name"]: r["change"] for r in rv.registry_diff(a, b).collect()}
    assert change(registry, registry) == {}
    assert change(old, new) == {"billing": "new", "mail-1": "vanished"}
    assert change(new, old) == {"billing": "vanished", "mail-1": "new"}


def test_key_audit_finds_drift_on_either_side(spark, registry):
    from authtrail.operators.registry import daily_from_capture, fingerprint_audit

    daily = daily_from_capture(raw_rows(spark, [_login(1, "2026-10-04T07:00:00Z", app="billing")]), databases(spark), ())
    drifted = lambda df: df.withColumn("identity_key", F.reverse("identity_key"))
    assert fingerprint_audit(daily, registry).isEmpty()
    for pair in ((drifted(daily), registry), (daily, drifted(registry))):
        assert [r["program_name"] for r in fingerprint_audit(*pair).collect()] == ["billing"]
