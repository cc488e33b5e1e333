"""Payloads and times at the edge of what is readable, for logins and failures alike."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from authtrail.functions.times import parse_event_timestamp
from authtrail.operators.shred import parse_capture, select_event_kind
from authtrail.schemas import RAW


def _raw(spark, payloads):
    moment = dt.datetime(2026, 10, 5)
    return spark.createDataFrame([("s", "f", k, moment, p) for k, p in enumerate(payloads)], RAW)


@pytest.mark.parametrize("kind", ["login", "error_reported"])
def test_one_root_element_and_nothing_after_it(spark, kind):
    event = f'<event name="{kind}"><data name="a"><value>1</value></data></event>'
    cases = [
        (event, True, True),
        (f"<?xml version='1.0'?>\n<!-- exported -->{event} <!-- end -->\n", True, True),
        (f'<event name="{kind}"/>', True, True),
        (f"{event}junk", False, False),
        (f"{event}junk<", False, False),
        (event + event, False, False),
        (f'<event name="{kind}"/><event name="{kind}"/>', False, False),
        (f'<foo name="{kind}"/>', True, False),
        (f'<foo name="{kind}"><value>1</value></foo>', True, False),
        (event.replace("1", "<![CDATA[</event> <event>]]>"), True, True),
        (f"{event}<!-- another </event> -->", True, True),
        (f"<!DOCTYPE event>{event}", True, True),
        (f"<?xml version='1.0'?><!-- </event> -->\n<!DOCTYPE event [<!ELEMENT event ANY>]>\n{event}", True, True),
        (f" <?xml version='1.0'?>{event}", False, False),
        (f"{event}<other/>", False, False),
        (f"{event}<!-- open", False, False),
        (f"{event}</payload><payload>", False, False),
        (f"{event}<payload_end/>", False, False),
        (f"{event}<![CDATA[text]]>", False, False),
        ("<event", False, False),
        ("", False, False),
        (None, False, False),
    ]
    raw = _raw(spark, [c[0] for c in cases])
    ok = [r[0] for r in parse_capture(raw).orderBy("file_offset").select(F.coalesce("xml_ok", F.lit(False))).collect()]
    assert ok == [c[1] for c in cases]
    found = {r[0] for r in select_event_kind(raw, kind).select("file_offset").collect()}
    assert found == {k for k, c in enumerate(cases) if c[2]}


def test_event_times_need_a_time_and_apply_an_offset(spark):
    cases = {
        "2026-10-05T10:00:00.1234567Z": dt.datetime(2026, 10, 5, 10, 0, 0, 123456),
        "2026-10-05T10:00:00": dt.datetime(2026, 10, 5, 10),
        "2026-10-05T10:00:00+02:00": dt.datetime(2026, 10, 5, 8),
        "2026-10-05T23:30:00.5-0130": dt.datetime(2026, 10, 6, 1, 0, 0, 500000),
        "2026-10-05": None,
        "soon": None,
        None: None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", parse_event_timestamp(F.col("t"))).collect()
    assert {r[0]: r[1] for r in rows} == cases


def test_reading_a_capture_moves_no_rows(spark, tmp_path):
    from authtrail.plans.bookmarks import resume_scan
    from authtrail.plans.logins import newest_events
    from tests.conftest import data_dir

    for job in (newest_events, resume_scan):
        assert "RoundRobin" not in job(spark, data_dir("sf0.001"))._jdf.queryExecution().toString()


def test_elements_without_a_kind_are_neither_logins_nor_rejects(spark):
    from authtrail.operators.registry import quarantine_logins
    from tests.builders import databases

    raw = _raw(spark, ["<event/>", "<other name='login'/>", "<event name='logout'/>"])
    valid, rejects = quarantine_logins(raw, databases(spark))
    assert valid.count() == 0 and rejects.count() == 0
