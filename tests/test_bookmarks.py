"""Resuming at bookmarks, stale marks, appends and retention."""

import datetime as dt

from authtrail.operators import bookmarks as bm
from tests.builders import bookmarks, raw_rows

FAM = "logs/trk_logins_s1_20260901_"
A = FAM + "_0_100.xel"
B = FAM + "_0_200.xel"


def _raw(spark):
    return raw_rows(spark, [
        ("s1", A, 0, "2026-10-01T08:00:00Z", "x"),
        ("s1", A, 512, "2026-10-01T09:00:00Z", "x"),
        ("s1", A, 512, "2026-10-01T09:00:00Z", "x"),
        ("s1", B, 0, "2026-10-01T07:00:00Z", "late"),
        ("s1", "nounderscores.xel", 0, "2026-10-01T07:00:00Z", "y"),
    ])


def test_log_family(spark):
    got = {r.file_name: r.log_family for r in bm.log_family(_raw(spark)).collect()}
    assert got[A] == FAM and got["nounderscores.xel"] == "nounderscores.xel"


def test_resume_keeps_rows_strictly_past_the_mark(spark):
    marks = bookmarks(spark, [("s1", "logins", FAM, "2026-10-01T09:00:00Z", A, 0)])
    got = sorted((r.file_name, r.file_offset) for r in bm.resume_scan(_raw(spark), marks, "logins").collect())
    assert got == [(A, 512), (A, 512), (B, 0), ("nounderscores.xel", 0)]


def test_stale_mark_rereads_the_whole_family(spark):
    marks = bookmarks(spark, [
        ("s1", "logins", FAM, "2026-10-01T06:00:00Z", A, 512),
        ("s1", "logins", FAM, "2026-10-01T10:00:00Z", FAM + "_0_150.xel", 0),
    ])
    assert bm.stale_bookmark_rescan(_raw(spark), marks, "logins").count() == 5
    assert bm.resume_scan(_raw(spark), marks, "logins").count() == 2


def test_high_water_mark_is_newest_time_not_furthest_position(spark):
    hwm = {r.log_family: r for r in bm.batch_high_water_mark(_raw(spark)).collect()}
    assert (hwm[FAM].file_name, hwm[FAM].file_offset) == (A, 512)


def test_append_twice_equals_once_and_empty_batch_adds_nothing(spark):
    marks = bookmarks(spark, [("s1", "logins", FAM, "2026-09-30T09:00:00Z", A, 0)])
    once = bm.bookmark_append(marks, _raw(spark), "logins")
    twice = bm.bookmark_append(once, _raw(spark), "logins")
    assert once.count() == 3 and twice.count() == 3
    assert bm.bookmark_append(marks, _raw(spark).limit(0), "logins").count() == 1


def test_retention_edge_and_quiet_family(spark):
    marks = bookmarks(spark, [
        ("s1", "logins", FAM, "2026-10-01T09:59:59Z", A, 0),
        ("s1", "logins", FAM, "2026-10-01T10:00:00Z", A, 512),
        ("s2", "logins", "quiet_", "2026-09-28T10:00:00Z", "quiet__0_1.xel", 0),
    ])
    kept = bm.bookmark_retention(marks, dt.datetime(2026, 10, 2, 10, 45))
    assert sorted(r.timestamp_utc for r in kept.collect()) == [dt.datetime(2026, 9, 28, 10), dt.datetime(2026, 10, 1, 10)]
