"""Versioned snapshots: retries add attempts, readers take the latest committed one."""

import os

from pyspark.sql import types as T

from authtrail.sources.store import Attempts, ChangedRowsTable, VersionedTable, run_folder


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_retry_writes_a_new_attempt_and_deletes_nothing(spark):
    folder = run_folder(spark, "test-store")
    table = VersionedTable(spark, f"{folder}/t", spark.range(1).schema)
    table.write(spark.range(3), 1)
    assert table.read().count() == 3
    table.write(spark.range(5), 1)
    assert table.committed_versions() == [1] and table.read().count() == 5
    assert len(os.listdir(_local(f"{folder}/t"))) == 2
    table.write(spark.range(7), 2)
    assert table.read(below=2).count() == 5 and table.read().count() == 7


def test_uncommitted_attempt_is_ignored(spark):
    folder = run_folder(spark, "test-store-partial")
    attempts = Attempts(spark, f"{folder}/t", "v=")
    attempts.write(spark.range(2), 1)
    partial = _local(attempts.new_path(2))
    os.makedirs(partial)
    assert sorted(attempts.committed()) == [1]


def test_changed_rows_merge_into_the_latest_snapshot(spark):
    table = ChangedRowsTable(spark, f"{run_folder(spark, 'test-changes')}/t", T.StructType.fromDDL("k string, n int"), "k")
    rows = lambda **pairs: spark.createDataFrame(list(pairs.items()), "k string, n int")
    read = lambda *version: {r["k"]: r["n"] for r in table.read(*version).collect()}
    assert read() == {}
    table.write_changes(rows(a=1, b=1), 1)
    table.write_changes(rows(b=2, c=2), 2)
    table.write_changes(rows(c=9), 3)
    table.write_changes(rows(a=3), 3)  # the same version again, after a restart
    assert read() == {"a": 3, "b": 2, "c": 2} and read(1) == {"a": 1, "b": 1}
    table.compact(below=4, after=5)
    assert not table.attempts.committed()
    table.compact(below=3, after=2)
    assert list(table.attempts.committed()) == [2] and read() == {"a": 3, "b": 2, "c": 2} and read(2) == {"a": 1, "b": 2, "c": 2}
    assert table.committed_versions() == [1, 2, 3] and len(table._since_snapshot(3)[1]) == 1
