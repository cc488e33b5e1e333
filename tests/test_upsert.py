"""Incremental upserts converge to the one-pass rebuild and are replay-safe."""

import datetime as dt

from pyspark.sql import functions as F

from authtrail.operators import registry as rg
from authtrail.plans import logins as login_jobs
from authtrail.plans import runs
from tests.builders import databases, login_xml, raw_rows
from tests.conftest import data_dir

F1 = "logs/trk_logins_s1_20260901__0_1.xel"


def _daily(spark, rows):
    return rg.first_login_per_day(rg.valid_logins(raw_rows(spark, rows), databases(spark)))


def _row(ts, **kw):
    return ("s1", F1, 0, ts, login_xml(ts, **kw))


def test_late_event_does_not_lower_times(spark):
    reg = rg.registry_rebuild(rg.valid_logins(raw_rows(spark, [_row("2026-10-02T09:00:00Z")]), databases(spark)))
    out = rg.registry_upsert(reg, _daily(spark, [_row("2026-10-01T08:00:00Z")])).first()
    assert out.first_seen == out.last_active == dt.datetime(2026, 10, 2, 9)


def test_new_identity_with_two_days_is_inserted_once(spark):
    empty = spark.createDataFrame([], rg.registry_rebuild(rg.valid_logins(raw_rows(spark, [_row("2026-10-01T08:00:00Z")]), databases(spark))).schema)
    out = rg.registry_upsert(empty, _daily(spark, [_row("2026-10-01T08:00:00Z"), _row("2026-10-02T09:00:00Z")])).collect()
    assert len(out) == 1 and out[0].last_active == dt.datetime(2026, 10, 2, 9)


def test_split_batches_equal_rebuild_and_replay_changes_nothing(spark):
    root = data_dir("odd")
    full = login_jobs.registry_rebuild(spark, root)
    upserted = runs.registry_upsert(spark, root)
    assert upserted.exceptAll(full).count() == 0 and full.exceptAll(upserted).count() == 0
    registry, daily = runs._registry_and_batch(spark, root, runs.SPLIT_AT, runs.REPLAY_FROM)
    once = rg.registry_upsert(registry, daily)
    twice = rg.registry_upsert(once, daily)
    assert once.exceptAll(twice).count() == 0 and rg.registry_changes(once, daily).count() == 0


def test_last_active_never_decreases(spark):
    registry, daily = runs._registry_and_batch(spark, data_dir("odd"), runs.SPLIT_AT, runs.REPLAY_FROM)
    refreshed = rg.refresh_last_active(registry, daily).alias("n")
    j = refreshed.join(registry.alias("o"), "identity_key")
    assert j.filter(F.col("n.last_active") < F.col("o.last_active")).count() == 0
    assert refreshed.count() == registry.count()


def test_fingerprint_audit_finds_only_drifted_keys(spark):
    root = data_dir("odd")
    audit = runs.fingerprint_audit(spark, root)
    assert audit.count() > 0
    assert audit.filter(~F.lower("host_name").endswith("7")).count() == 0
    valid = login_jobs.valid_login_rows(spark, root)
    assert rg.fingerprint_audit(rg.first_login_per_day(valid), rg.registry_rebuild(valid)).count() == 0


def test_daily_replay_equals_rebuild(spark):
    root = data_dir("sf0.001")
    a, b = runs.daily_registry_replay(spark, root), login_jobs.registry_rebuild(spark, root)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_retried_runs_lose_and_double_nothing(spark):
    root = data_dir("odd")
    one = runs.track_logins(spark, root)
    again = runs.login_run_replay(spark, root)
    assert one.exceptAll(again).count() == 0 and again.exceptAll(one).count() == 0
    ledger = runs.track_failures(spark, root)
    replayed = runs.failure_run_replay(spark, root)
    assert ledger.exceptAll(replayed).count() == 0 and replayed.exceptAll(ledger).count() == 0


def test_registry_from_daily_equals_rebuild(spark):
    valid = login_jobs.valid_login_rows(spark, data_dir("odd"))
    a, b = rg.registry_from_daily(rg.first_login_per_day(valid)), rg.registry_rebuild(valid)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_split_off_midnight_matches_too(spark):
    root = data_dir("odd")
    split, start = dt.datetime(2026, 10, 16, 7, 30), dt.datetime(2026, 10, 12, 13, 0)
    upserted = rg.registry_upsert(*runs._registry_and_batch(spark, root, split, start))
    full = login_jobs.registry_rebuild(spark, root)
    assert upserted.exceptAll(full).count() == 0 and full.exceptAll(upserted).count() == 0
