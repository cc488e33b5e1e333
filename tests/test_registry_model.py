"""The registry and ledger jobs agree with the pure-Python model on the given tables."""

import pyarrow.parquet as pq
import pytest

from authtrail.plans import logins as login_jobs
from tests import model
from tests.conftest import data_dir


def _rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _rules(root):
    return [(r["column_name"], r["prefix"], r["label"]) for r in sorted(_rows(root, "program_rules"), key=lambda r: r["rule_order"])]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_registry_rebuild_matches_model(spark, folder):
    root = data_dir(folder)
    valid, rejects = model.login_rows(_rows(root, "login_capture"), _rows(root, "server_databases"), _rules(root))
    expected = model.registry(valid)
    got = login_jobs.registry_rebuild(spark, root).collect()
    assert len(got) == len(expected)
    by_identity = {
        (r.source_id, *[model.fold(r[c]) for c in model.IDENTITY], r.is_dac): r for r in got
    }
    assert set(by_identity) == set(expected)
    for ident, (row, first_seen, last_active) in expected.items():
        g = by_identity[ident]
        assert (g.first_seen, g.last_active) == (first_seen, last_active)
        assert [g[c] for c in model.IDENTITY] == [row[c] for c in model.IDENTITY]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quarantine_and_daily_counts_match_model(spark, folder):
    root = data_dir(folder)
    valid, rejects = model.login_rows(_rows(root, "login_capture"), _rows(root, "server_databases"), _rules(root))
    assert login_jobs.quarantine_logins(spark, root).count() == len(rejects)
    assert login_jobs.first_login_per_day(spark, root).count() == len(model.daily(valid))
    assert login_jobs.identity_fingerprint(spark, root).count() == len(valid)


LEDGER_TEXT = ["source_id", "host_name", "program_name", "db_name", "nt_user_name", "login_name",
               "original_login_name", "client_net_address", "failed_at", "event_data"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ledger_matches_model(spark, folder):
    from authtrail.plans import failures as failure_jobs
    import collections

    root = data_dir(folder)
    rows, rejects = model.ledger(_rows(root, "failure_capture"), _rows(root, "server_databases"))
    got = failure_jobs.ledger_backfill(spark, root).collect()
    want = collections.Counter(tuple(r[c] for c in LEDGER_TEXT) for r in rows)
    have = collections.Counter(tuple(r[c] for c in LEDGER_TEXT) for r in got)
    assert want == have
    assert all(r.event_date == r.failed_at.date() and len(r.event_key) == 64 for r in got)
    assert failure_jobs.quarantine_failures(spark, root).count() == rejects
