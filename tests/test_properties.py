"""Properties that must hold for any input: completeness and independence from layout."""

from pyspark.sql import functions as F

from authtrail.operators import failures as fl
from authtrail.operators import registry as rg
from authtrail.plans import logins as login_jobs
from authtrail.plans.tables import Tables
from tests.conftest import data_dir


def test_classified_logins_give_back_the_input(spark):
    t = Tables(spark, data_dir("odd"))
    raw = t.login_capture
    classified = rg.classify_logins(raw, t.databases, t.rules)
    counts = {r.category: r.n for r in classified.groupBy("category").agg(F.count("*").alias("n")).collect()}
    valid, rejects = rg.quarantine_logins(raw, t.databases, t.rules)
    assert sum(counts.values()) == raw.count()
    assert valid.count() + rejects.count() + counts.get("cached", 0) + counts.get("other", 0) == raw.count()
    raw_cols = ["source_id", "file_name", "file_offset", "timestamp_utc", "event_data"]
    back = valid.select(*raw_cols).unionByName(rejects.select(*raw_cols)).unionByName(
        classified.filter(F.col("category").isin("cached", "other")).select(*raw_cols)
    )
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_classified_failures_give_back_the_input(spark):
    t = Tables(spark, data_dir("odd"))
    ledger, rejects = fl.quarantine_failures(t.failure_capture, t.databases)
    others = fl.classify_failures(t.failure_capture, t.databases).filter(
        (F.col("category") == "other") & (F.size("reasons") == 0)
    )
    assert ledger.count() + rejects.count() + others.count() == t.failure_capture.count()


def test_partition_count_does_not_change_results(spark):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(login_jobs.registry_rebuild(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    a, b = (sorted(r, key=lambda x: x.identity_key) for r in results)
    assert a == b


def test_session_time_zone_does_not_change_results(spark):
    root = data_dir("odd")
    results = []
    try:
        for tz in ("UTC", "Asia/Kathmandu"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(sorted(login_jobs.registry_rebuild_legacy_times(spark, root).collect(), key=lambda x: x.identity_key))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1]


def test_approximate_identity_counts_are_within_five_percent(spark):
    for folder in ("odd", "sf0.1"):
        root = data_dir(folder)
        exact = {r.source_id: r.n for r in login_jobs.registry_rebuild(spark, root).groupBy("source_id").agg(F.count("*").alias("n")).collect()}
        approx = {r.source_id: r.n_identities_approx for r in login_jobs.approx_distinct_identities_per_source(spark, root).collect()}
        assert set(exact) == set(approx)
        assert all(abs(approx[s] - exact[s]) <= 0.05 * exact[s] for s in exact)
