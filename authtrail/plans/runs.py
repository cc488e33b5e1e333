"""Incremental runs of the login and failure trackers, and the queries built on them.

One run: read each family's capture past its newest bookmark (all of it when the
mark is stale), classify the rows, write the rejects, update the registry (a new
snapshot version) or append to the ledger, and only then record the new bookmarks
and purge old ones. Writing the bookmark last makes a run that stops early safe to
retry: the retry reads the same rows, and both the registry upsert and the ledger
append are idempotent.

A run's number is the bookmark version it will write. A retried run gets the same
number, reads the registry version below it and writes a new attempt of its own
version, which readers then prefer; nothing is overwritten.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authtrail.functions.text import log_family
from authtrail.operators import bookmarks as bm
from authtrail.operators import failures as fl
from authtrail.operators import registry as rg
from authtrail.operators import reports as rp
from authtrail.operators.quality import split
from authtrail.plans.tables import Tables
from authtrail.schemas import (
    BOOKMARK_COLUMNS,
    BOOKMARKS,
    DAILY_SCHEMA,
    LEDGER_SCHEMA,
    RAW_COLUMNS,
    REGISTRY_COLUMNS,
    REGISTRY_SCHEMA,
    REJECT_COLUMNS,
)
from authtrail.sources.archive import CaptureArchive
from authtrail.sources.store import Attempts, LedgerStore, VersionedTable, run_folder, write_table

DEFAULT_NOW = dt.datetime(2026, 10, 21, 0, 30)
TRACKERS = ("logins", "failures")
LOGIN_STAGES = ["purged", "read", "bookmarked", "staged", "rejected", "updated", "inserted"]
FAILURE_STAGES = ["purged", "read", "bookmarked", "failed_logins", "rejected", "inserted"]


@dataclass
class RunResult:
    batch: DataFrame
    result: DataFrame
    rejects: DataFrame
    bookmarks: DataFrame
    metrics: DataFrame


class TrackerStores:
    """The stores of one deployment: registry, ledger, bookmarks and rejects."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.registry = VersionedTable(spark, f"{self.folder}/registry", REGISTRY_SCHEMA)
        # A table for each tracker: both jobs may run at the same time.
        self.bookmarks = {t: VersionedTable(spark, f"{self.folder}/bookmarks/{t}", BOOKMARKS) for t in TRACKERS}
        self.ledger = LedgerStore(spark, f"{self.folder}/ledger", LEDGER_SCHEMA)
        self.archives = {t: CaptureArchive(spark, f"{self.folder}/archive", t) for t in TRACKERS}

    def rejects_path(self, tracker: str, run: int) -> str:
        return Attempts(self.spark, f"{self.folder}/rejects/{tracker}", "run=").new_path(run)

    def run_path(self, kind: str, run: int) -> str:
        """A new folder for one attempt of run ``run``'s ``kind`` output (metrics, staging)."""
        return Attempts(self.spark, f"{self.folder}/{kind}", "run=").new_path(run)

    def seed_bookmarks(self, marks: DataFrame) -> None:
        """Start the bookmark logs that are still missing from an existing one (version 1)."""
        for tracker, table in self.bookmarks.items():
            if table.latest_version() is None:
                table.write(marks.filter(F.col("tracker") == tracker).select(*BOOKMARK_COLUMNS), 1)


def take_over_registry(legacy: DataFrame, stores: TrackerStores) -> DataFrame:
    """Start the registry of new stores from an older one; the next login run goes on from there.

    ``legacy`` is as :func:`authtrail.operators.registry.registry_from_legacy` takes it. Stores
    that have a registry already are left as they are, with an error.
    """
    if stores.registry.latest_version() is not None:
        raise ValueError(f"{stores.folder} has a registry already")
    return stores.registry.write(rg.registry_from_legacy(legacy), 0)


def _counts(df: DataFrame, stage: str) -> DataFrame:
    return df.groupBy("source_id").agg(F.count("*").alias("n_rows")).withColumn("stage", F.lit(stage))


def run_metrics(sources: DataFrame, stages: list[str], parts: list[DataFrame]) -> DataFrame:
    """One row per source and stage, zero counts included (stages are exploded, not joined)."""
    grid = sources.select("source_id", F.explode(F.array(*[F.lit(s) for s in stages])).alias("stage"))
    counted = parts[0]
    for p in parts[1:]:
        counted = counted.unionByName(p)
    counted = counted.groupBy("source_id", "stage").agg(F.sum("n_rows").alias("n_rows"))
    return grid.join(counted, ["source_id", "stage"], "left").select(
        "source_id", "stage", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )


def _record_bookmarks(
    stores: TrackerStores, run: int, marks: DataFrame, batch: DataFrame, tracker: str, now: dt.datetime
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Append the batch's marks, apply retention, write version ``run`` of the tracker's bookmarks.

    Returns (bookmarks after, marks added, marks purged).
    """
    key = bm.BOOKMARK_KEY
    appended = bm.bookmark_append(marks, batch, tracker)
    after = stores.bookmarks[tracker].write(bm.bookmark_retention(appended, now), run)
    added = appended.join(marks.select(*key), key, "left_anti")
    purged = appended.join(after.select(*key), key, "left_anti")
    return after, added, purged


def _unread(capture: DataFrame | CaptureArchive, marks: DataFrame, tracker: str) -> DataFrame:
    """Rows past the bookmarks: an archive opens only the parts that hold some, a plain capture is read as a whole."""
    return capture.unread(marks) if isinstance(capture, CaptureArchive) else bm.stale_bookmark_rescan(capture, marks, tracker)


def _servers(capture: DataFrame | CaptureArchive) -> DataFrame:
    rows = capture.contents() if isinstance(capture, CaptureArchive) else capture
    return rows.select("source_id").distinct()


def run_login_tracker(
    spark: SparkSession,
    raw: DataFrame | CaptureArchive,
    databases: DataFrame,
    rules,
    stores: TrackerStores,
    now: dt.datetime = DEFAULT_NOW,
    write_bookmarks: bool = True,
) -> RunResult:
    """One incremental login run against ``stores``."""
    marks_version = stores.bookmarks["logins"].latest_version()
    run = (marks_version or 0) + 1
    marks = stores.bookmarks["logins"].read(marks_version)
    # The batch is what arrived since the last run; written with its parsed payloads, it is neither looked for nor parsed again.
    classified = write_table(rg.classify_logins(_unread(raw, marks, "logins"), databases, rules), stores.run_path("batches/logins", run))
    batch = classified.select(*RAW_COLUMNS)
    valid, rejects = split(classified, F.col("category") == F.lit("login"))
    rejects = write_table(rejects.select(*REJECT_COLUMNS), stores.rejects_path("logins", run))
    daily = rg.first_login_per_day(valid)

    before = stores.registry.read(below=run)
    upserted = rg._upsert(before, daily).persist(StorageLevel.MEMORY_AND_DISK)
    registry = stores.registry.write(upserted.select(*REGISTRY_COLUMNS), run)

    if write_bookmarks:
        after, added, purged = _record_bookmarks(stores, run, marks, batch, "logins", now)
    else:
        after, added, purged = marks, marks.limit(0), marks.limit(0)
    changes = upserted.filter(F.col("change").isNotNull())
    metrics = run_metrics(
        _servers(raw),
        LOGIN_STAGES,
        [
            _counts(purged, "purged"),
            _counts(batch, "read"),
            _counts(added, "bookmarked"),
            _counts(daily, "staged"),
            _counts(rejects, "rejected"),
            _counts(changes.filter(F.col("change") == "refreshed"), "updated"),
            _counts(changes.filter(F.col("change") == "inserted"), "inserted"),
        ],
    )
    metrics = write_table(metrics, stores.run_path("metrics/logins", run))
    upserted.unpersist()
    return RunResult(batch, registry, rejects, after, metrics)


def run_failure_tracker(
    spark: SparkSession,
    raw: DataFrame | CaptureArchive,
    databases: DataFrame,
    stores: TrackerStores,
    now: dt.datetime = DEFAULT_NOW,
    write_bookmarks: bool = True,
) -> RunResult:
    """One incremental failure run against ``stores``."""
    marks_version = stores.bookmarks["failures"].latest_version()
    run = (marks_version or 0) + 1
    marks = stores.bookmarks["failures"].read(marks_version)
    batch = write_table(_unread(raw, marks, "failures"), stores.run_path("batches/failures", run))
    # Most events are no failed logins, so those that are take little room beside the batch and are parsed once.
    classified = write_table(fl.candidate_failures(batch, databases), stores.run_path("candidates/failures", run))
    valid, rejects = split(classified, F.col("category") == F.lit("failure"))
    rejects = write_table(rejects.select(*REJECT_COLUMNS), stores.rejects_path("failures", run))
    new_rows = fl.ledger_new_rows(stores.ledger.read(below=run), fl.ledger_rows(valid))
    new_rows = write_table(new_rows, stores.run_path("staging/failures", run))
    stores.ledger.append(new_rows, run)

    if write_bookmarks:
        after, added, purged = _record_bookmarks(stores, run, marks, batch, "failures", now)
    else:
        after, added, purged = marks, marks.limit(0), marks.limit(0)
    metrics = run_metrics(
        _servers(raw),
        FAILURE_STAGES,
        [
            _counts(purged, "purged"),
            _counts(batch, "read"),
            _counts(added, "bookmarked"),
            _counts(classified.filter(F.col("category") == "failure"), "failed_logins"),
            _counts(rejects, "rejected"),
            _counts(new_rows, "inserted"),
        ],
    )
    metrics = write_table(metrics, stores.run_path("metrics/failures", run))
    return RunResult(batch, stores.ledger.read(), rejects, after, metrics)


def _found(capture: DataFrame, stores: TrackerStores, tracker: str, archived: bool) -> DataFrame | CaptureArchive:
    """The capture itself, or the store's archive after what is new in the capture was added to it."""
    if archived:
        stores.archives[tracker].append(capture)
    return stores.archives[tracker] if archived else capture


def _login_run(spark: SparkSession, root: str, write_bookmarks: bool = True, stores: TrackerStores | None = None,
               now: dt.datetime = DEFAULT_NOW, archived: bool = False):
    t = Tables(spark, root)
    stores = stores or TrackerStores(spark, run_folder(spark, "track-logins"))
    stores.seed_bookmarks(t.bookmarks())
    return stores, run_login_tracker(spark, _found(t.login_capture, stores, "logins", archived), t.databases, t.rules, stores, now, write_bookmarks)


def _failure_run(spark: SparkSession, root: str, write_bookmarks: bool = True, stores: TrackerStores | None = None,
                 now: dt.datetime = DEFAULT_NOW, archived: bool = False):
    t = Tables(spark, root)
    stores = stores or TrackerStores(spark, run_folder(spark, "track-failures"))
    stores.seed_bookmarks(t.bookmarks())
    return stores, run_failure_tracker(spark, _found(t.failure_capture, stores, "failures", archived), t.databases, stores, now, write_bookmarks)


def _lasting(spark: SparkSession, store: str | None) -> dict:
    """Arguments of a run on the lasting store in folder ``store``, as of now; none without a folder."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return {"stores": TrackerStores(spark, store), "now": now, "archived": True} if store else {}


def track_logins(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One incremental login run; returns the registry.

    With a ``store`` folder the run adds new capture rows to the archive there and continues
    in it where the last run ended; without, it starts from an empty registry.
    """
    return _login_run(spark, root, **_lasting(spark, store))[1].result


def track_failures(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One incremental failure run; returns the ledger. ``store`` is as for track_logins."""
    return _failure_run(spark, root, **_lasting(spark, store))[1].result


def login_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per server and stage of one login run."""
    return _login_run(spark, root)[1].metrics


def failure_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per server and stage of one failure run."""
    return _failure_run(spark, root)[1].metrics


def recent_connections(spark: SparkSession, root: str, n: int = 250) -> DataFrame:
    """The most recently active identities of the registry an incremental run leaves."""
    return rp.recent_connections(track_logins(spark, root), n)


def login_run_replay(spark: SparkSession, root: str) -> DataFrame:
    """A login run stopped before its bookmark write, then run again: nothing lost or doubled."""
    stores, _ = _login_run(spark, root, write_bookmarks=False)
    return _login_run(spark, root, stores=stores)[1].result


def failure_run_replay(spark: SparkSession, root: str) -> DataFrame:
    """A failure run stopped before its bookmark write, then run again: no duplicates."""
    stores, _ = _failure_run(spark, root, write_bookmarks=False)
    return _failure_run(spark, root, stores=stores)[1].result


def _first_half(capture: DataFrame) -> DataFrame:
    """Rows of the first half of every log family's files, as an earlier run would have found them."""
    family = [F.col("source_id"), log_family(F.col("file_name")).alias("family")]
    files = capture.select(*family, "file_name").distinct()
    by_family = Window.partitionBy("source_id", "family")
    early = files.withColumn("n", F.row_number().over(by_family.orderBy("file_name"))).withColumn("all", F.count("*").over(by_family))
    return capture.join(early.filter(F.col("n") <= F.ceil(F.col("all") / 2)), ["source_id", "file_name"], "left_semi").select(*capture.columns)


def scheduled_tracking_runs(spark: SparkSession, root: str) -> DataFrame:
    """Both trackers run twice on one store, the second time with new files: rows read and stored per server."""
    t = Tables(spark, root)
    folder = run_folder(spark, "scheduled-runs")
    stores = TrackerStores(spark, folder)
    reports = []
    for number in (1, 2):
        for tracker, capture in (("logins", t.login_capture), ("failures", t.failure_capture)):
            found = _first_half(capture) if number == 1 else capture
            if tracker == "logins":
                done = run_login_tracker(spark, found, t.databases, t.rules, stores)
            else:
                done = run_failure_tracker(spark, found, t.databases, stores)
            read = done.metrics.filter(F.col("stage") == "read").select("source_id", F.col("n_rows").alias("rows_read"))
            stored = done.result.groupBy("source_id").agg(F.count("*").alias("rows_stored"))
            report = capture.select("source_id").distinct().join(read, "source_id", "left").join(stored, "source_id", "left")
            reports.append(write_table(report.select(
                F.lit(number).alias("run_number"), F.lit(tracker).alias("tracker"), "source_id",
                F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
                F.coalesce("rows_stored", F.lit(0)).cast("long").alias("rows_stored"),
            ), f"{folder}/reports/{number}-{tracker}"))
    return reduce(DataFrame.union, reports)


def archive_and_track(
    spark: SparkSession, captures: dict[str, DataFrame], databases: DataFrame, rules, stores: TrackerStores, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Archive what is new in the captures (by tracker), then let each tracker go on from its bookmarks in the archive.

    Returns per tracker and server the rows archived, the unread rows and the days they lie
    in, and the rows of the registry or ledger afterwards.
    """
    reports = []
    for tracker, capture in captures.items():
        archive = stores.archives[tracker]
        archived = archive.append(capture).groupBy("source_id").agg(F.sum("n_rows").alias("rows_archived"))
        if tracker == "logins":
            done = run_login_tracker(spark, archive, databases, rules, stores, now)
        else:
            done = run_failure_tracker(spark, archive, databases, stores, now)
        read = done.batch.groupBy("source_id").agg(F.count("*").alias("rows_read"), F.count_distinct(F.to_date("timestamp_utc")).alias("parts_read"))
        stored = done.result.groupBy("source_id").agg(F.count("*").alias("rows_stored"))
        report = _servers(archive)
        for counts in (archived, read, stored):
            report = report.join(counts, "source_id", "left")
        reports.append(write_table(report.fillna(0).select(
            F.lit(tracker).alias("tracker"), "source_id", "rows_archived", "rows_read", "parts_read", "rows_stored"), stores.run_path(f"reports/{tracker}", 1)))
    return reduce(DataFrame.union, reports)


# Upserts of an overlapping batch onto a registry built from earlier rows.
SPLIT_AT = dt.datetime(2026, 10, 16)
REPLAY_FROM = dt.datetime(2026, 10, 12)


def _is_midnight(t: dt.datetime) -> bool:
    return t == dt.datetime.combine(t.date(), dt.time())


def _registry_and_batch(spark: SparkSession, root: str, split_at: dt.datetime, replay_from: dt.datetime):
    """Registry of valid logins before ``split_at``; daily candidates from ``replay_from`` on.

    When both bounds are midnights, whole days fall on either side, so both come from
    one set of daily candidates, which is written once; the logins are parsed once.
    """
    t = Tables(spark, root)
    if _is_midnight(split_at) and _is_midnight(replay_from):
        daily = write_table(rg.daily_from_capture(t.login_capture, t.databases, t.rules), run_folder(spark, "daily-candidates"))
        registry = rg.registry_from_daily(daily.filter(F.col("event_timestamp") < F.lit(split_at)))
        return registry, daily.filter(F.col("event_timestamp") >= F.lit(replay_from))
    valid = rg.valid_logins(t.login_capture, t.databases, t.rules)
    registry = rg.registry_rebuild(valid.filter(F.col("event_timestamp") < F.lit(split_at)))
    daily = rg.first_login_per_day(valid.filter(F.col("event_timestamp") >= F.lit(replay_from)))
    return registry, daily


def refresh_last_active(
    spark: SparkSession, root: str, split_at: dt.datetime = SPLIT_AT, replay_from: dt.datetime = REPLAY_FROM
) -> DataFrame:
    """Known identities' last activity moved forward by an overlapping batch; no inserts."""
    return rg.refresh_last_active(*_registry_and_batch(spark, root, split_at, replay_from))


def new_identities(
    spark: SparkSession, root: str, split_at: dt.datetime = SPLIT_AT, replay_from: dt.datetime = REPLAY_FROM
) -> DataFrame:
    """Batch identities the registry lacks, one new registry row each."""
    registry, daily = _registry_and_batch(spark, root, split_at, replay_from)
    return rg.new_identities(daily, registry)


def registry_upsert(
    spark: SparkSession, root: str, split_at: dt.datetime = SPLIT_AT, replay_from: dt.datetime = REPLAY_FROM
) -> DataFrame:
    """Registry after an overlapping batch, written as a new snapshot version."""
    registry, daily = _registry_and_batch(spark, root, split_at, replay_from)
    store = VersionedTable(spark, f"{run_folder(spark, 'registry-upsert')}/registry", REGISTRY_SCHEMA)
    before = store.write(registry, 1)
    return store.write(rg.registry_upsert(before, daily), 2)


def registry_run_changes(
    spark: SparkSession, root: str, split_at: dt.datetime = SPLIT_AT, replay_from: dt.datetime = REPLAY_FROM
) -> DataFrame:
    """What one upsert changed: inserted and refreshed identities."""
    return rg.registry_changes(*_registry_and_batch(spark, root, split_at, replay_from))


def fingerprint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Key drift check against a registry whose keys were altered for some hosts.

    Keys of registry rows whose host name ends in 7 are reversed, which must be found.
    """
    t = Tables(spark, root)
    daily = rg.daily_from_capture(t.login_capture, t.databases, t.rules)
    registry = rg.registry_from_daily(daily)
    drifted = registry.withColumn(
        "identity_key",
        F.when(F.lower(F.col("host_name")).endswith("7"), F.reverse("identity_key")).otherwise(F.col("identity_key")),
    )
    return rg.fingerprint_audit(daily, drifted)


def daily_registry_replay(spark: SparkSession, root: str) -> DataFrame:
    """Backfill by one upsert per day in day order, one snapshot version per day.

    The daily candidates are staged once, partitioned by day, so each step reads only
    its own day.
    """
    t = Tables(spark, root)
    folder = run_folder(spark, "daily-registry-replay")
    staged = write_table(rg.daily_from_capture(t.login_capture, t.databases, t.rules), f"{folder}/daily",
                         partition_by=["event_date"])
    staged = spark.read.schema(DAILY_SCHEMA).parquet(f"{folder}/daily")
    days = [r["event_date"] for r in staged.select("event_date").distinct().orderBy("event_date").collect()]
    store = VersionedTable(spark, f"{folder}/registry", REGISTRY_SCHEMA)
    registry = store.read()
    for version, day in enumerate(days, start=1):
        registry = store.write(rg.registry_upsert(registry, staged.filter(F.col("event_date") == F.lit(day))), version)
    return registry


#: Jobs of this module that take (spark, table folder).
JOBS = [
    "track_logins",
    "track_failures",
    "scheduled_tracking_runs",
    "login_run_metrics",
    "failure_run_metrics",
    "recent_connections",
    "login_run_replay",
    "failure_run_replay",
    "refresh_last_active",
    "new_identities",
    "registry_upsert",
    "registry_run_changes",
    "fingerprint_audit",
    "daily_registry_replay",
]
