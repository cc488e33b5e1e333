"""XML-based jobs agree with DuckDB SQL that cuts fields out of the exported payloads."""

import pytest

from authtrail.plans import failures, logins, reference_sql as sql, reviews, runs
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

CASES = [
    (logins.shred_logins, sql.SHRED_LOGINS_SQL),
    (failures.shred_errors, sql.SHRED_ERRORS_SQL),
    (logins.select_event_kind, sql.SELECT_EVENT_KIND_SQL),
    (logins.decode_login_fields, sql.DECODE_LOGIN_FIELDS_SQL),
    (logins.normalize_program, sql.NORMALIZE_PROGRAM_SQL),
    (logins.legacy_time_rounding, sql.LEGACY_TIME_ROUNDING_SQL),
    (logins.resolve_database, sql.RESOLVE_DATABASE_SQL),
    (logins.identity_fingerprint, sql.IDENTITY_FINGERPRINT_SQL),
    (logins.first_login_per_day, sql.FIRST_LOGIN_PER_DAY_SQL),
    (logins.registry_rebuild, sql.REGISTRY_REBUILD_SQL),
    (logins.registry_rebuild_legacy_times, sql.REGISTRY_REBUILD_LEGACY_TIMES_SQL),
    (logins.active_days_per_identity, sql.ACTIVE_DAYS_PER_IDENTITY_SQL),
    (logins.heavy_client_hosts, sql.HEAVY_CLIENT_HOSTS_SQL),
    (logins.program_label_usage, sql.PROGRAM_LABEL_USAGE_SQL),
    (failures.extract_login_name, sql.EXTRACT_LOGIN_NAME_SQL),
    (failures.extract_client_address, sql.EXTRACT_CLIENT_ADDRESS_SQL),
    (failures.ledger_backfill, sql.LEDGER_BACKFILL_SQL),
    (failures.failed_logins_never_succeeded, sql.FAILED_LOGINS_NEVER_SUCCEEDED_SQL),
    (failures.source_activity_summary, sql.SOURCE_ACTIVITY_SUMMARY_SQL),
    (failures.failures_by_reason, sql.FAILURES_BY_REASON_SQL),
    (logins.quarantine_logins, sql.QUARANTINE_LOGINS_SQL),
    (failures.quarantine_failures, sql.QUARANTINE_FAILURES_SQL),
    (logins.first_login_per_day_raw, sql.FIRST_LOGIN_PER_DAY_RAW_SQL),
    (runs.refresh_last_active, sql.REFRESH_LAST_ACTIVE_SQL),
    (runs.new_identities, sql.NEW_IDENTITIES_SQL),
    (runs.registry_run_changes, sql.REGISTRY_RUN_CHANGES_SQL),
    (runs.fingerprint_audit, sql.FINGERPRINT_AUDIT_SQL),
    (runs.login_run_metrics, sql.LOGIN_RUN_METRICS_SQL),
    (runs.failure_run_metrics, sql.FAILURE_RUN_METRICS_SQL),
    (runs.track_logins, sql.TRACK_LOGINS_SQL),
    (runs.track_failures, sql.TRACK_FAILURES_SQL),
    (reviews.database_usage, sql.DATABASE_USAGE_SQL),
    (reviews.database_move_groups, sql.DATABASE_MOVE_GROUPS_SQL),
    (reviews.stored_account_report, sql.ACCOUNT_REPORT_SQL),
    (reviews.failure_streaks, sql.FAILURE_STREAKS_SQL),
    (reviews.registry_snapshot_diff, sql.REGISTRY_SNAPSHOT_DIFF_SQL),
    (reviews.registry_relabel, sql.REGISTRY_RELABEL_SQL),
    (reviews.capture_archive, sql.CAPTURE_ARCHIVE_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, query):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), duckdb_rows(root, query))
