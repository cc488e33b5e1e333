"""Jobs whose result plain SQL can state agree with that SQL run in DuckDB."""

import pytest

from authtrail.plans import bookmarks, failures, logins
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

CASES = [
    (logins.event_log_scan, logins.EVENT_LOG_SCAN_SQL),
    (failures.failure_event_keys, failures.FAILURE_EVENT_KEYS_SQL),
    (bookmarks.log_family, bookmarks.LOG_FAMILY_SQL),
    (bookmarks.latest_bookmark, bookmarks.LATEST_BOOKMARK_SQL),
    (bookmarks.batch_high_water_mark, bookmarks.BATCH_HIGH_WATER_MARK_SQL),
    (bookmarks.resume_scan, bookmarks.RESUME_SCAN_SQL),
    (bookmarks.stale_bookmark_rescan, bookmarks.STALE_BOOKMARK_RESCAN_SQL),
    (bookmarks.bookmark_append, bookmarks.BOOKMARK_APPEND_SQL),
    (bookmarks.bookmark_retention, bookmarks.BOOKMARK_RETENTION_SQL),
    (bookmarks.bookmark_lag, bookmarks.BOOKMARK_LAG_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), duckdb_rows(root, sql))
