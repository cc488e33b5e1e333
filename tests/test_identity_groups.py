"""Looking database names up after aggregating gives exactly the row-by-row results."""

import pytest
from pyspark.sql import functions as F

from authtrail.operators import registry as rg
from authtrail.plans.tables import Tables
from tests.builders import databases, login_xml, raw_rows
from tests.conftest import data_dir


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_two_level_equals_row_level(spark, folder):
    t = Tables(spark, data_dir(folder))
    valid, rejects = rg.quarantine_logins(t.login_capture, t.databases, t.rules)
    _same(rg.registry_from_capture(t.login_capture, t.databases, t.rules), rg.registry_rebuild(valid))
    _same(rg.daily_from_capture(t.login_capture, t.databases, t.rules), rg.first_login_per_day(valid))
    counted = rg.registry_from_capture(t.login_capture, t.databases, t.rules, with_counts=True)
    assert counted.agg(F.sum("n_rows")).first()[0] == valid.count()
    sort = F.array_sort("reasons").alias("reasons")
    cols = ["source_id", "file_name", "file_offset", "timestamp_utc", "event_data"]
    _same(rg.login_rejects(t.login_capture, t.databases, t.rules).select(*cols, sort), rejects.select(*cols, sort))


def test_two_databases_with_one_folded_name_merge(spark):
    f = "logs/trk_logins_s1_20260901__0_1.xel"
    rows = [
        ("s1", f, 0, "2026-10-01T08:00:00Z", login_xml("2026-10-01T08:00:00Z", db=5)),
        ("s1", f, 1, "2026-10-01T07:00:00Z", login_xml("2026-10-01T07:00:00Z", db=6)),
        ("s1", f, 2, "2026-10-01T06:00:00Z", login_xml("2026-10-01T06:00:00Z", db=None)),
    ]
    cat = databases(spark, [("s1", 5, "Sales"), ("s1", 6, "sales ")])
    (r,) = rg.registry_from_capture(raw_rows(spark, rows), cat).collect()
    assert (r.db_name, r.first_seen.hour) == ("sales ", 7)
    rejects = rg.login_rejects(raw_rows(spark, rows), cat).collect()
    assert [(x.file_offset, x.reasons) for x in rejects] == [(2, ["db_name is null"])]


def test_of_logins_at_one_position_the_smallest_payload_gives_the_spelling(spark):
    f, t = "logs/trk_logins_s1_20260901__0_1.xel", "2026-10-01T08:00:00Z"
    spellings = ["Host-1", "HOST-1", "host-1 ", "host-1"]
    rows = [("s1", f, 0, t, login_xml(t, host=h, db=5 + k % 2)) for k, h in enumerate(spellings)]
    cat = databases(spark, [("s1", 5, "Sales"), ("s1", 6, "sales")])
    for build in (rg.registry_from_capture, rg.daily_from_capture):
        (row,) = build(raw_rows(spark, rows), cat).collect()
        assert (row.host_name, row.db_name) == ("HOST-1", "sales")
