"""Runs that share a store folder continue one another."""

from pyspark.sql import functions as F

from authtrail.plans import failures, logins, runs
from authtrail.sources.store import run_folder
from tests.conftest import data_dir


def test_second_run_reads_only_new_rows_and_trackers_keep_their_own_bookmarks(spark):
    root, store = data_dir("odd"), run_folder(spark, "test-lasting-store")
    registry = runs.track_logins(spark, root, store).count()
    ledger = runs.track_failures(spark, root, store).count()
    batches = runs.TrackerStores(spark, store)
    marks = {t: table.read().count() for t, table in batches.bookmarks.items()}
    assert registry and ledger and all(marks.values())

    def newest_batch(tracker):
        committed = runs.Attempts(spark, f"{store}/batches/{tracker}", "run=").committed()
        return spark.read.parquet(committed[max(committed)])

    first = {t: newest_batch(t).count() for t in runs.TRACKERS}
    assert runs.track_failures(spark, root, store).count() == ledger
    assert runs.track_logins(spark, root, store).count() == registry
    for tracker, table in batches.bookmarks.items():
        assert newest_batch(tracker).count() < first[tracker]
        assert table.read().where(F.col("tracker") != tracker).count() == 0 and table.read().count() > 0


def test_scheduled_runs_end_where_a_backfill_does(spark):
    root = data_dir("odd")
    rows = runs.scheduled_tracking_runs(spark, root).collect()
    last = {t: {r["source_id"]: r["rows_stored"] for r in rows if r["run_number"] == 2 and r["tracker"] == t} for t in runs.TRACKERS}
    for tracker, table in (("logins", logins.registry_rebuild(spark, root)), ("failures", failures.ledger_backfill(spark, root))):
        expected = {r["source_id"]: r["count"] for r in table.groupBy("source_id").count().collect()}
        assert {k: v for k, v in last[tracker].items() if v} == expected
    read = {(r["run_number"], r["tracker"]): 0 for r in rows}
    for r in rows:
        read[r["run_number"], r["tracker"]] += r["rows_read"]
    assert all(read[2, t] < spark.read.parquet(f"{root}/{c}.parquet").count() for t, c in (("logins", "login_capture"), ("failures", "failure_capture")))


def test_a_run_parses_every_payload_once(spark, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    for module, name in ((runs.rg, "classify_logins"), (runs.fl, "candidate_failures")):
        monkeypatch.setattr(module, name, lambda raw, *others, parse=getattr(module, name): parse(raw.mapInArrow(count, raw.schema), *others))
    for run in (runs._login_run, runs._failure_run):
        before = parsed.value
        assert run(spark, data_dir("odd"))[1].batch.count() == parsed.value - before > 0
