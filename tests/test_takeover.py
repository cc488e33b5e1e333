"""Taking over an older registry and planning moves, on rows made up for the test."""

import datetime as dt

import pytest

from authtrail.operators import registry as rg
from authtrail.operators import reviews as rv
from authtrail.plans.runs import TrackerStores, run_login_tracker, take_over_registry
from authtrail.schemas import IDENTITY_TEXT
from tests.builders import databases, login_xml, raw_rows

LEGACY = "source_id string, " + ", ".join(f"{c} string" for c in IDENTITY_TEXT) + ", is_dac boolean, registered timestamp_ntz, updated timestamp_ntz"


def _at(day, hour):
    return dt.datetime(2026, 10, day, hour)


def test_runs_go_on_from_a_registry_taken_over(spark, tmp_path):
    bob = ("HOST-1", "billing", "Sales", "CORP\\bob", "bob", "CORP\\bob")
    legacy = spark.createDataFrame([
        ("s1", *bob, False, _at(3, 9), _at(5, 8)), ("s1", *[n.upper() + " " for n in bob], False, _at(2, 7), _at(5, 6)),
        ("s1", *bob, False, _at(4, 1), _at(4, 1)), ("s1", *bob, True, _at(1, 1), _at(1, 1))], LEGACY)
    stores = TrackerStores(spark, str(tmp_path))
    taken = {r["is_dac"]: r for r in take_over_registry(legacy, stores).collect()}
    assert len(taken) == 2 and taken[False]["host_name"] == "HOST-1 "
    assert (taken[False]["first_seen"], taken[False]["last_active"]) == (_at(2, 7), _at(5, 6))
    with pytest.raises(ValueError):
        take_over_registry(legacy, stores)
    time = "2026-10-20T10:00:00.000Z"
    raw = raw_rows(spark, [("s1", "trk__0_1.xel", 0, time, login_xml(time)), ("s1", "trk__0_1.xel", 1, time, login_xml(time, user="eve"))])
    after = run_login_tracker(spark, raw, databases(spark), (), stores).result.collect()
    assert sorted((r["login_name"].strip().lower(), r["is_dac"], r["first_seen"], r["last_active"]) for r in after) == [
        ("bob", False, _at(2, 7), _at(20, 10)), ("bob", True, _at(1, 1), _at(1, 1)), ("eve", False, _at(20, 10), _at(20, 10))]
    assert rg.registry_from_legacy(legacy.limit(0)).count() == 0


def test_databases_of_one_client_move_together_but_not_those_of_shared_tools(spark):
    catalog = [(f"s{k}", 5, name) for k in range(1, 6) for name in ("Sales ", "HR", "master")] + [("s1", 9, "sales")]
    uses = [("s1", "SALES", "app"), ("s2", "hr", "App "), ("s2", "hr", "web"), ("s3", "sales", "web"), ("s3", "gone", "app"), ("s1", "master", "dba"), ("s4", "hr", "dba")]
    uses += [(f"s{k}", "HR", "backup") for k in range(1, 5)]
    registry = spark.createDataFrame([(s, d, "h", "p", c) for s, d, c in uses], "source_id string, db_name string, host_name string, program_name string, login_name string")
    found = {(r[0], r[1]): tuple(r)[2:] for r in rv.database_move_groups(registry, databases(spark, catalog)).collect()}
    alone = lambda server, name, clients: {(server, name): (clients, f"{server}/{name}", 1)}
    assert found == {
        ("s1", "sales"): (1, "s1/sales", 3), ("s2", "hr"): (3, "s1/sales", 3), ("s3", "sales"): (1, "s1/sales", 3),
        **alone("s1", "hr", 1), **alone("s2", "sales", 0), **alone("s3", "hr", 1), **alone("s4", "hr", 2), **alone("s4", "sales", 0),
        **alone("s5", "hr", 0), **alone("s5", "sales", 0)}
