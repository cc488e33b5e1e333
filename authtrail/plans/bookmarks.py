"""Bookmark jobs: families, newest marks, resuming, appending and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from authtrail.operators import bookmarks as bm
from authtrail.plans.tables import Tables
from authtrail.schemas import BOOKMARKS
from authtrail.sources.store import VersionedTable, run_folder

#: As-of time of the sample bookmark log (the first run after it).
DEFAULT_NOW = dt.datetime(2026, 10, 21, 0, 30)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def log_family(spark: SparkSession, root: str) -> DataFrame:
    """Log family of each distinct (server, file) of both captures."""
    t = _t(spark, root)
    files = t.login_capture.select("source_id", "file_name").unionByName(
        t.failure_capture.select("source_id", "file_name")
    )
    return bm.log_family(files.distinct()).select("source_id", "file_name", "log_family")


def latest_bookmark(spark: SparkSession, root: str) -> DataFrame:
    """Newest bookmark per server, tracker and log family."""
    return bm.latest_bookmark(_t(spark, root).bookmarks())


def batch_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Newest-timestamp position per server and family of the whole login capture."""
    return bm.batch_high_water_mark(_t(spark, root).login_capture)


def resume_scan(spark: SparkSession, root: str) -> DataFrame:
    """Login capture rows past their family's newest bookmark."""
    t = _t(spark, root)
    return bm.resume_scan(t.login_capture, t.bookmarks("logins"))


def stale_bookmark_rescan(spark: SparkSession, root: str) -> DataFrame:
    """As ``resume_scan``, rereading families whose marked file has vanished."""
    t = _t(spark, root)
    return bm.stale_bookmark_rescan(t.login_capture, t.bookmarks("logins"))


def bookmark_append(spark: SparkSession, root: str) -> DataFrame:
    """The bookmark log after recording the rows a stale-aware resume reads."""
    t = _t(spark, root)
    marks = t.bookmarks()
    batch = bm.stale_bookmark_rescan(t.login_capture, marks, "logins")
    store = VersionedTable(spark, f"{run_folder(spark, 'bookmark-append')}/bookmarks", BOOKMARKS)
    store.write(marks, 1)
    return store.write(bm.bookmark_append(store.read(1), batch, "logins"), 2)


def bookmark_retention(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The bookmark log after purging marks older than the retention cutoff."""
    marks = _t(spark, root).bookmarks()
    store = VersionedTable(spark, f"{run_folder(spark, 'bookmark-retention')}/bookmarks", BOOKMARKS)
    store.write(marks, 1)
    return store.write(bm.bookmark_retention(store.read(1), now), 2)


def bookmark_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each family's capture is ahead of its newest bookmark."""
    t = _t(spark, root)
    return bm.bookmark_lag(t.bookmarks(), {"logins": t.login_capture, "failures": t.failure_capture})


# Reference SQL (DuckDB over the same tables, registered under their names), used by
# the tests to check the jobs above.

_FAMILY = "CASE WHEN instr(file_name, '__') > 0 THEN substr(file_name, 1, instr(file_name, '__')) ELSE file_name END"

LOG_FAMILY_SQL = f"""
SELECT DISTINCT source_id, file_name, {_FAMILY} AS log_family
FROM (SELECT source_id, file_name FROM login_capture
      UNION ALL SELECT source_id, file_name FROM failure_capture)
"""

LATEST_BOOKMARK_SQL = """
SELECT source_id, tracker, log_family, timestamp_utc, file_name, file_offset
FROM (SELECT *, row_number() OVER (PARTITION BY source_id, tracker, log_family
                                   ORDER BY timestamp_utc DESC, file_name DESC, file_offset DESC) AS rn
      FROM capture_bookmarks)
WHERE rn = 1
"""

BATCH_HIGH_WATER_MARK_SQL = f"""
SELECT source_id, log_family, timestamp_utc, file_name, file_offset
FROM (SELECT source_id, {_FAMILY} AS log_family, timestamp_utc, file_name, file_offset,
             row_number() OVER (PARTITION BY source_id, {_FAMILY}
                                ORDER BY timestamp_utc DESC, file_name DESC, file_offset DESC) AS rn
      FROM login_capture)
WHERE rn = 1
"""

_LOGIN_MARKS = """
marks AS (
  SELECT source_id, log_family, file_name AS mark_file, file_offset AS mark_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY source_id, log_family
                                     ORDER BY timestamp_utc DESC, file_name DESC, file_offset DESC) AS rn
        FROM capture_bookmarks WHERE tracker = 'logins')
  WHERE rn = 1
)"""

_PAST = "(m.mark_file IS NULL OR r.file_name > m.mark_file OR (r.file_name = m.mark_file AND r.file_offset > m.mark_offset))"

RESUME_SCAN_SQL = f"""
WITH {_LOGIN_MARKS},
rows AS (SELECT *, {_FAMILY} AS log_family FROM login_capture)
SELECT r.source_id, r.file_name, r.file_offset, r.timestamp_utc, r.event_data
FROM rows r LEFT JOIN marks m ON r.source_id = m.source_id AND r.log_family = m.log_family
WHERE {_PAST}
"""

_LIVE_MARKS = """
live AS (
  SELECT * FROM marks m
  WHERE EXISTS (SELECT 1 FROM login_capture c WHERE c.source_id = m.source_id AND c.file_name = m.mark_file)
)"""

STALE_BOOKMARK_RESCAN_SQL = f"""
WITH {_LOGIN_MARKS}, {_LIVE_MARKS},
rows AS (SELECT *, {_FAMILY} AS log_family FROM login_capture)
SELECT r.source_id, r.file_name, r.file_offset, r.timestamp_utc, r.event_data
FROM rows r LEFT JOIN live m ON r.source_id = m.source_id AND r.log_family = m.log_family
WHERE {_PAST}
"""

BOOKMARK_APPEND_SQL = f"""
WITH {_LOGIN_MARKS}, {_LIVE_MARKS},
rows AS (SELECT *, {_FAMILY} AS log_family FROM login_capture),
batch AS (
  SELECT r.* FROM rows r LEFT JOIN live m ON r.source_id = m.source_id AND r.log_family = m.log_family
  WHERE {_PAST}
),
fresh AS (
  SELECT source_id, 'logins' AS tracker, log_family, timestamp_utc, file_name, file_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY source_id, log_family
                                     ORDER BY timestamp_utc DESC, file_name DESC, file_offset DESC) AS rn
        FROM batch)
  WHERE rn = 1
)
SELECT source_id, tracker, log_family, timestamp_utc, file_name, file_offset FROM capture_bookmarks
UNION ALL
SELECT f.* FROM fresh f
WHERE NOT EXISTS (SELECT 1 FROM capture_bookmarks b
                  WHERE b.source_id = f.source_id AND b.tracker = f.tracker AND b.log_family = f.log_family AND b.timestamp_utc = f.timestamp_utc)
"""

BOOKMARK_RETENTION_SQL = """
SELECT source_id, tracker, log_family, timestamp_utc, file_name, file_offset
FROM (SELECT *, max(timestamp_utc) OVER (PARTITION BY source_id, tracker, log_family) AS newest
      FROM capture_bookmarks)
WHERE timestamp_utc >= TIMESTAMP '2026-10-20 00:00:00' OR timestamp_utc = newest
"""

BOOKMARK_LAG_SQL = f"""
WITH newest AS (
  SELECT source_id, tracker, log_family, timestamp_utc, file_name, file_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY source_id, tracker, log_family
                                     ORDER BY timestamp_utc DESC, file_name DESC, file_offset DESC) AS rn
        FROM capture_bookmarks)
  WHERE rn = 1
),
rows AS (
  SELECT 'logins' AS tracker, source_id, {_FAMILY} AS log_family, file_name, file_offset, timestamp_utc FROM login_capture
  UNION ALL
  SELECT 'failures', source_id, {_FAMILY}, file_name, file_offset, timestamp_utc FROM failure_capture
),
marked AS (
  SELECT n.*, NOT EXISTS (SELECT 1 FROM rows r WHERE r.tracker = n.tracker AND r.source_id = n.source_id
                          AND r.file_name = n.file_name) AS is_stale
  FROM newest n
)
SELECT m.source_id, m.tracker, m.log_family, m.timestamp_utc AS mark_time,
       max(r.timestamp_utc) AS newest_event,
       count(CASE WHEN m.is_stale OR r.file_name > m.file_name
                       OR (r.file_name = m.file_name AND r.file_offset > m.file_offset) THEN 1 END) AS unread_rows,
       m.is_stale
FROM marked m LEFT JOIN rows r
  ON r.tracker = m.tracker AND r.source_id = m.source_id AND r.log_family = m.log_family
GROUP BY m.source_id, m.tracker, m.log_family, m.timestamp_utc, m.is_stale
"""


#: Jobs of this module that take (spark, table folder).
JOBS = [
    "log_family",
    "latest_bookmark",
    "batch_high_water_mark",
    "resume_scan",
    "stale_bookmark_rescan",
    "bookmark_append",
    "bookmark_retention",
    "bookmark_lag",
]
