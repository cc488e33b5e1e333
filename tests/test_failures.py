"""Failure filters, message extraction, quarantine and ledger appends."""

import datetime as dt

import pytest

from authtrail.operators import failures as fl
from authtrail.schemas import LEDGER_SCHEMA
from authtrail.sources.store import LedgerStore, run_folder
from tests.builders import databases, error_xml, raw_rows

F1 = "logs/trk_failed_s1_20260901__0_1.xel"
R = ". Reason: Password did not match that for the login provided."

# Made-up failed-login messages and addresses.
MESSAGES = [
    (f"Login failed for user 'bob'{R} [CLIENT: 10.0.0.7]", "bob", "10.0.0.7"),
    (f"Login failed for user 'bob'{R} [CLIENT: fe80::1]", "bob", "fe80::1"),
    (f"Login failed for user 'bob'{R} [CLIENT: <local machine>]", "bob", "<local machine>"),
    (f"Login failed for user ''{R} [CLIENT: 10.0.0.7]", "", "10.0.0.7"),
    (f"Login failed for user 'O'Neil'{R} [CLIENT: 10.0.0.7]", "O", "10.0.0.7"),
    ("Login failed for user 'bob'. Reason: Locked. [CLIENT: 10.0.0.7]  ", "bob", "10.0.0.7"),
    ("LOGIN FAILED FOR user 'bob'.", "bob", None),
    ("Login failed.", None, None),
    ("Login failed for user 'bob'. Reason: " + "r" * 220 + " [CLIENT: 10.0.0.7]", "bob", "10.0.0.7"),
]


@pytest.mark.parametrize("message,name,address", MESSAGES)
def test_message_extraction(spark, message, name, address):
    df = spark.createDataFrame([(message,)], "message string")
    row = fl.extract_client_address(fl.extract_login_name(df)).first()
    assert (row.login_name, row.client_net_address) == (name, address)


def test_filters_and_quarantine(spark):
    ok = f"Login failed for user 'bob'{R} [CLIENT: 10.0.0.7]"
    rows = [
        ("s1", F1, 0, "2026-10-01T08:00:00Z", error_xml("2026-10-01T08:00:00Z", ok, state=1)),
        ("s1", F1, 0, "2026-10-01T08:00:00Z", error_xml("2026-10-01T08:00:00Z", ok, state=8)),
        ("s1", F1, 0, "2026-10-01T08:00:00Z", error_xml("2026-10-01T08:00:00Z", ok, state=200)),
        ("s1", F1, 1, "2026-10-01T08:00:00Z", error_xml("2026-10-01T08:00:00Z", ok, severity=16)),
        ("s1", F1, 2, "2026-10-01T08:00:00Z", error_xml("2026-10-01T08:00:00Z", ok, destination="USER")),
        ("s1", F1, 3, "2026-10-01T08:00:00Z", error_xml("2026-10-01T08:00:00Z", ok, destination="buffer")),
        ("s1", F1, 4, "2026-10-01T08:00:00Z", error_xml("2026-10-01T08:00:00Z", "Login failed.")),
        ("s1", F1, 5, "2026-10-01T08:00:00Z", None),
    ]
    ledger, rejects = fl.quarantine_failures(raw_rows(spark, rows), databases(spark))
    got = sorted((r.file_offset if False else r.event_key, r.login_name) for r in ledger.collect())
    assert len(got) == 3
    reasons = sorted((r.file_offset, tuple(r.reasons)) for r in rejects.collect())
    assert reasons == [
        (4, ("login_name is null", "client_net_address is null")),
        (5, ("event_data is null",)),
    ]


def test_identical_failures_are_kept_and_replays_skipped(spark):
    ok = f"Login failed for user 'bob'{R} [CLIENT: 10.0.0.7]"
    row = ("s1", F1, 0, "2026-10-01T08:00:00Z", error_xml("2026-10-01T08:00:00Z", ok))
    other = ("s1", F1, 0, "2026-10-02T08:00:00Z", error_xml("2026-10-02T08:00:00Z", ok))
    batch = fl.ledger_backfill_rows(raw_rows(spark, [row, row]), databases(spark))
    store = LedgerStore(spark, f"{run_folder(spark, 'test-ledger')}/ledger", LEDGER_SCHEMA)
    store.append(fl.ledger_new_rows(store.read(), batch))
    assert store.read().count() == 2
    replay = fl.ledger_backfill_rows(raw_rows(spark, [row, row, other]), databases(spark))
    store.append(fl.ledger_new_rows(store.read(), replay))
    rows = store.read().collect()
    assert len(rows) == 3 and {r.event_date for r in rows} == {dt.date(2026, 10, 1), dt.date(2026, 10, 2)}


def test_ledger_replay_check_prunes_by_date(spark):
    store = LedgerStore(spark, f"{run_folder(spark, 'test-ledger-plan')}/ledger", LEDGER_SCHEMA)
    ok = f"Login failed for user 'bob'{R} [CLIENT: 10.0.0.7]"
    row = ("s1", F1, 0, "2026-10-01T08:00:00Z", error_xml("2026-10-01T08:00:00Z", ok))
    store.append(fl.ledger_backfill_rows(raw_rows(spark, [row]), databases(spark)))
    plan = fl.ledger_new_rows(store.read(), fl.ledger_backfill_rows(raw_rows(spark, [row]), databases(spark)))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "event_date" in text and "Cartesian" not in text


def test_failure_reason_is_first_sentence(spark):
    from authtrail.operators.failures import failure_reason

    msgs = [
        "Login failed for user 'a'. Reason: The account is locked out. [CLIENT: 10.0.0.1]",
        "Login failed for user 'a'. Reason: The account is locked out. Additional diagnostic detail: x. [CLIENT: 10.0.0.1]",
        "Login failed for user 'a'.",
    ]
    df = spark.createDataFrame([(m,) for m in msgs], "message string")
    got = [r.r for r in df.select(failure_reason(df.message).alias("r")).collect()]
    assert got == ["The account is locked out.", "The account is locked out.", None]
