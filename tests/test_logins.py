"""Login parsing, decoding, rules, validation and registry cases."""

import datetime as dt

from pyspark.sql import functions as F

from authtrail.operators import logins as lo
from authtrail.operators import registry as rg
from authtrail.operators import shred
from tests.builders import databases, login_xml, raw_rows

F1 = "logs/trk_logins_s1_20260901__0_1.xel"
F2 = "logs/trk_logins_s1_20260901__0_2.xel"


def _registry(spark, rows, rules=lo.DEFAULT_PROGRAM_RULES):
    valid = rg.valid_logins(raw_rows(spark, rows), databases(spark), rules)
    return sorted(rg.registry_rebuild(valid).collect(), key=lambda r: r.first_seen)


def test_shred_reads_first_action_decodes_entities_and_keeps_spaces(spark):
    payload = login_xml("2026-10-01T08:00:00.1234567Z", host=" H1 ", app="a & b <x>",
                        extra_actions=[("client_hostname", "SECOND")])
    row = shred.shred_logins(raw_rows(spark, [("s1", F1, 0, "2026-10-01T08:00:00Z", payload)])).first()
    assert row.client_hostname == " H1 "
    assert row.client_app_name == "a & b <x>"
    assert row.event_timestamp == dt.datetime(2026, 10, 1, 8, 0, 0, 123456)
    assert row.database_id == 5


def test_missing_and_empty_values(spark):
    payload = login_xml("2026-10-01T08:00:00.123Z", user="", omit=("nt_username", "database_id"))
    row = shred.shred_logins(raw_rows(spark, [("s1", F1, 0, "2026-10-01T08:00:00Z", payload)])).first()
    assert row.username == "" and row.nt_username is None and row.database_id is None


def test_select_event_kind_skips_bad_payloads_and_other_kinds(spark):
    rows = [
        ("s1", F1, 0, "2026-10-01T08:00:00Z", login_xml("2026-10-01T08:00:00Z")),
        ("s1", F1, 0, "2026-10-01T08:00:00Z", login_xml("2026-10-01T08:00:00Z", kind="logout")),
        ("s1", F1, 0, "2026-10-01T08:00:00Z", login_xml("2026-10-01T08:00:00Z")[:60]),
        ("s1", F1, 0, "2026-10-01T08:00:00Z", None),
        ("s1", F1, 0, "2026-10-01T08:00:00Z", '<evt name="login"></evt>'),
    ]
    assert shred.select_event_kind(raw_rows(spark, rows), "login").count() == 1


def test_decode_flags(spark):
    flags = ["true", "True", "TRUE", "true  ", "false", "0", "1", None]
    df = spark.createDataFrame([(f, f, None) for f in flags], "is_dac string, is_cached string, username string")
    got = [(r.is_dac, r.username) for r in lo.decode_login_fields(df).collect()]
    assert got == [(True, "")] * 4 + [(False, "")] * 4


def test_normalize_program_first_rule_wins_and_is_case_insensitive(spark):
    rules = [("client_app_name", "DatabaseMail - ", "DatabaseMail"), ("session_nt_username", "CORP\\SVC_BUS", "service-bus")]
    df = spark.createDataFrame(
        [("databasemail - 7", "corp\\svc_bus1"), ("app", "CORP\\svc_bus2"), ("app", None), (None, "x")],
        "client_app_name string, session_nt_username string",
    )
    got = [r.program_name for r in lo.normalize_program(df, rules).collect()]
    assert got == ["DatabaseMail", "service-bus", "app", None]


def test_same_day_keeps_first_login(spark):
    rows = [
        ("s1", F1, 0, "2026-10-01T08:00:00Z", login_xml("2026-10-01T08:00:00Z")),
        ("s1", F1, 512, "2026-10-01T17:00:00Z", login_xml("2026-10-01T17:00:00Z")),
    ]
    (r,) = _registry(spark, rows)
    assert r.first_seen == r.last_active == dt.datetime(2026, 10, 1, 8)


def test_next_day_moves_last_active_to_first_login_of_latest_day(spark):
    rows = [
        ("s1", F1, 0, "2026-10-01T08:00:00Z", login_xml("2026-10-01T08:00:00Z")),
        ("s1", F1, 512, "2026-10-02T18:00:00Z", login_xml("2026-10-02T18:00:00Z")),
        ("s1", F1, 1024, "2026-10-02T09:00:00Z", login_xml("2026-10-02T09:00:00Z")),
    ]
    (r,) = _registry(spark, rows)
    assert (r.first_seen, r.last_active) == (dt.datetime(2026, 10, 1, 8), dt.datetime(2026, 10, 2, 9))


def test_changing_program_names_collapse_and_case_and_padding_fold(spark):
    rows = [
        ("s1", F1, 0, "2026-10-01T08:00:00Z", login_xml("2026-10-01T08:00:00Z", app="DatabaseMail - 1")),
        ("s1", F1, 512, "2026-10-01T09:00:00Z", login_xml("2026-10-01T09:00:00Z", app="DatabaseMail - 2", host="host-1 ")),
    ]
    (r,) = _registry(spark, rows)
    assert (r.program_name, r.host_name) == ("DatabaseMail", "HOST-1")


def test_cached_missing_user_and_bad_rows(spark):
    rows = [
        ("s1", F1, 0, "2026-10-01T08:00:00Z", login_xml("2026-10-01T08:00:00Z", cached="true")),
        ("s1", F1, 1, "2026-10-01T08:00:00Z", login_xml("2026-10-01T08:00:00Z", omit=("username",))),
        ("s1", F1, 2, "2026-10-01T08:00:00Z", login_xml("2026-10-01T08:00:00Z", omit=("client_hostname",))),
        ("s1", F1, 3, "2026-10-01T08:00:00Z", login_xml("2026-10-01T08:00:00Z", db=99)),
        ("s1", F1, 4, "2026-10-01T08:00:00Z", login_xml("2026-10-01T08:00:00Z", app="x" * 129)),
        ("s1", F1, 5, "2026-10-01T08:00:00Z", "<event name='login'><data"),
        ("s1", F1, 6, "2026-10-01T08:00:00Z", login_xml("not a time")),
    ]
    raw = raw_rows(spark, rows)
    valid, rejects = rg.quarantine_logins(raw, databases(spark))
    assert [r.login_name for r in valid.collect()] == [""]
    reasons = {r.file_offset: r.reasons for r in rejects.collect()}
    assert sorted(reasons) == [2, 3, 4, 5, 6]
    assert reasons[2] == ["host_name is null"] and reasons[3] == ["db_name is null"]
    assert reasons[4] == ["program_name longer than 128"]
    assert reasons[6] == ["event_timestamp is null"]


def test_repeated_rows_change_nothing_and_ties_go_to_smallest_file(spark):
    a = ("s1", F2, 0, "2026-10-01T08:00:00Z", login_xml("2026-10-01T08:00:00Z", host="HOST-1"))
    b = ("s1", F1, 0, "2026-10-01T08:00:00Z", login_xml("2026-10-01T08:00:00Z", host="host-1"))
    (r,) = _registry(spark, [a, a, b, b])
    assert r.host_name == "host-1"
    daily = rg.first_login_per_day(rg.valid_logins(raw_rows(spark, [a, a, b]), databases(spark))).collect()
    assert len(daily) == 1 and daily[0].file_name == F1


def test_identity_key_field_boundaries_matter(spark):
    base = dict(source_id="s1", program_name="p", db_name="d", nt_user_name="n", login_name="l",
                original_login_name="o", is_dac=False)
    df = spark.createDataFrame([dict(base, host_name="ab", program_name="c"), dict(base, host_name="a", program_name="bc"),
                                dict(base, host_name="AB  ", program_name="C")])
    keys = [r.k for r in df.select(rg.identity_key_column().alias("k")).collect()]
    assert keys[0] != keys[1] and keys[0] == keys[2] and len(keys[0]) == 64


def test_legacy_rounding(spark):
    times = [dt.datetime(2026, 10, 1, 23, 59, 59, us) for us in (991000, 992000, 995000, 999000)]
    df = spark.createDataFrame([(t,) for t in times], "event_timestamp timestamp_ntz")
    got = [(r.stored_time, r.event_date) for r in lo.legacy_time_rounding(df).collect()]
    ms = [990, 993, 997]
    assert [g[0] for g in got[:3]] == [dt.datetime(2026, 10, 1, 23, 59, 59, m * 1000) for m in ms]
    assert got[3] == (dt.datetime(2026, 10, 2), dt.date(2026, 10, 1))


def test_times_do_not_depend_on_session_time_zone(spark):
    rows = [("s1", F1, 0, "2026-03-08T02:30:00Z", login_xml("2026-03-08T02:30:00.5Z"))]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        valid = rg.valid_logins(raw_rows(spark, rows), databases(spark))
        r = valid.select("event_timestamp", "event_date").first()
        rounded = lo.legacy_time_rounding(valid).select("stored_time").first().stored_time
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.event_timestamp == dt.datetime(2026, 3, 8, 2, 30, 0, 500000)
    assert r.event_date == dt.date(2026, 3, 8)
    assert rounded == dt.datetime(2026, 3, 8, 2, 30, 0, 500000)


def test_plan_parses_once_and_has_no_python_or_cartesian(spark):
    rows = [("s1", F1, 0, "2026-10-01T08:00:00Z", login_xml("2026-10-01T08:00:00Z"))]
    valid = rg.valid_logins(raw_rows(spark, rows), databases(spark))
    plan = rg.registry_rebuild(valid).filter(F.col("is_dac"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_xml(") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "Cartesian" not in plan


def test_event_log_scan_reads_json_exports_with_the_fixed_schema(spark):
    import pathlib
    import tempfile

    from authtrail.sources.capture import event_log_scan

    tmp_path = pathlib.Path(tempfile.mkdtemp(prefix="authtrail-json-"))
    lines = [
        '{"source_id": "s1", "file_name": "a__0_1.xel", "file_offset": 512, '
        '"timestamp_utc": "2026-10-01T08:00:00.123456", "event_data": "<event name=\\"login\\"/>"}',
        '{"source_id": "s1", "file_name": "a__0_1.xel", "file_offset": 1024, "timestamp_utc": "2026-10-01T09:00:00", "event_data": null}',
    ]
    path = tmp_path / "export.json"
    path.write_text("\n".join(lines))
    df = event_log_scan(spark, str(path), "json")
    assert df.dtypes == [("source_id", "string"), ("file_name", "string"), ("file_offset", "bigint"),
                         ("timestamp_utc", "timestamp_ntz"), ("event_data", "string")]
    rows = df.collect()
    assert rows[0].timestamp_utc == dt.datetime(2026, 10, 1, 8, 0, 0, 123456) and rows[1].event_data is None
