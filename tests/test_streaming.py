"""Streams equal their batch jobs, also when stopped and restarted from the checkpoint."""

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from authtrail.functions.text import fold
from authtrail.plans import failures as failure_jobs
from authtrail.plans import logins as login_jobs
from authtrail.schemas import IDENTITY_TEXT, LEDGER_COLUMNS
from authtrail.sources.store import run_folder
from authtrail.streaming import jobs
from tests.conftest import data_dir

SPLIT = dt.datetime(2026, 10, 16)


def _feed(folder, root, table, part):
    """Write the first (part 1) or second (part 2) time range of a capture as one file."""
    t = pq.read_table(f"{root}/{table}.parquet")
    ts = t.column("timestamp_utc")
    mask = pc.less(ts, SPLIT) if part == 1 else pc.greater_equal(ts, SPLIT)
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local, exist_ok=True)
    pq.write_table(t.filter(mask), f"{local}/part-{part}.parquet")


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_registry_stream_survives_restart(spark):
    root = data_dir("odd")
    out = run_folder(spark, "test-stream-logins")
    src = f"{out}/source"
    _feed(src, root, "login_capture", 1)
    first = jobs.registry_stream_run(spark, root, out, source_path=src)
    _feed(src, root, "login_capture", 2)
    final = jobs.registry_stream_run(spark, root, out, source_path=src)
    again = jobs.registry_stream_run(spark, root, out, source_path=src)
    expected = login_jobs.registry_rebuild(spark, root)
    _same(final, expected)
    _same(again, expected)
    assert 0 < first.count() < final.count()
    assert final.groupBy("identity_key").count().filter("count > 1").count() == 0


def test_ledger_stream_survives_restart_without_duplicates(spark):
    root = data_dir("odd")
    out = run_folder(spark, "test-stream-failures")
    src = f"{out}/source"
    _feed(src, root, "failure_capture", 1)
    jobs.ledger_stream_run(spark, root, out, source_path=src)
    _feed(src, root, "failure_capture", 2)
    jobs.ledger_stream_run(spark, root, out, source_path=src)
    sink = jobs.ledger_stream_run(spark, root, out, source_path=src)
    ledger = sink.filter(F.size("reasons") == 0).select(*LEDGER_COLUMNS)
    _same(ledger, failure_jobs.ledger_rows(spark, root))
    assert sink.filter(F.size("reasons") > 0).count() > 0


def test_new_identity_alerts_emit_each_identity_once(spark):
    root = data_dir("odd")
    out = run_folder(spark, "test-stream-alerts")
    src = f"{out}/source"
    _feed(src, root, "login_capture", 1)
    jobs.alerts_stream_run(spark, root, out, source_path=src)
    _feed(src, root, "login_capture", 2)
    alerts = jobs.alerts_stream_run(spark, root, out, source_path=src)
    expected = login_jobs.registry_rebuild(spark, root).select(*alerts.columns)
    _same(alerts, expected)


def test_first_login_stream_emits_closed_days(spark):
    root = data_dir("odd")
    got = jobs.first_login_stream_run(spark, root, run_folder(spark, "test-stream-daily"))
    daily = login_jobs.first_login_per_day(spark, root)
    newest = login_jobs.valid_login_rows(spark, root).agg(F.max("event_timestamp")).first()[0]
    last_closed = (newest - dt.timedelta(hours=6)).date()
    expected = daily.filter(F.col("event_date") < F.lit(last_closed)).select(
        "source_id", *[fold(F.col(c)).alias(c) for c in IDENTITY_TEXT], "is_dac", "event_date",
        F.col("event_timestamp").alias("first_login"),
    )
    _same(got, expected)


def test_failures_per_hour_stream_emits_closed_hours(spark):
    root = data_dir("odd")
    got = jobs.failures_per_hour_run(spark, root, run_folder(spark, "test-stream-hourly"))
    ledger = failure_jobs.ledger_rows(spark, root)
    newest = ledger.agg(F.max("failed_at")).first()[0]
    from authtrail.functions.times import hour_start

    per_hour = ledger.groupBy("source_id", hour_start(F.col("failed_at")).alias("window_start")).agg(
        F.count("*").alias("n_failures")
    )
    cutoff = newest - dt.timedelta(hours=2)
    expected = per_hour.select(
        "source_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "n_failures"
    ).filter(F.col("window_end") <= F.lit(cutoff))
    _same(got, expected)


def test_a_database_and_a_rule_added_while_the_stream_runs_take_effect(spark):
    from authtrail.schemas import DATABASES, RAW, REGISTRY_SCHEMA
    from authtrail.sources.store import ChangedRowsTable
    from authtrail.streaming import queries

    def event(minute, database):
        action = "".join(f'<action name="{k}"><value>{v}</value></action>' for k, v in {
            "client_app_name": f"Sync - {minute}", "client_hostname": "h", "database_id": database, "nt_username": "n",
            "session_nt_username": "s", "username": "u"}.items())
        return f'<event name="login" timestamp="2026-10-05T10:0{minute}:00.000Z">{action}</event>'

    out = run_folder(spark, "test-stream-catalog")
    for k in (1, 2):
        row = ("srv", "f_0_1.xel", k, dt.datetime(2026, 10, 5, 10, k), event(k, k))
        spark.createDataFrame([row], RAW).coalesce(1).write.mode("append").parquet(f"{out}/source")
    reads = []

    def databases():
        reads.append(1)
        return spark.createDataFrame([("srv", k + 1, f"db{k + 1}") for k in range(len(reads))], DATABASES)

    def rules():
        return [("client_app_name", "Sync - ", "Sync")] if len(reads) > 1 else []

    registry = ChangedRowsTable(spark, f"{out}/registry", REGISTRY_SCHEMA, "identity_key")
    stream = queries.capture_stream(spark, f"{out}/source", max_files_per_trigger=1)
    queries.start_registry_stream(stream, databases, rules, registry, f"{out}/rejects", f"{out}/checkpoint").awaitTermination()
    rows = {(r["db_name"], r["program_name"]) for r in registry.read().collect()}
    assert len(reads) == 2
    assert rows == {("db1", "Sync - 1"), ("db2", "Sync")}

    reads.clear()
    queries.start_valid_login_stream(stream, databases, rules, f"{out}/valid", f"{out}/valid-checkpoint").awaitTermination()
    alerts = queries.new_identity_alerts(queries.valid_login_stream(spark, f"{out}/valid"))
    queries._start(alerts, f"{out}/alert-checkpoint", None, format="parquet", outputMode="append", option=("path", f"{out}/alerts")).awaitTermination()
    assert {(r["db_name"], r["program_name"]) for r in spark.read.parquet(f"{out}/alerts").collect()} == rows
