"""Shredded fields agree with the standard library's XML parser on every row."""

import collections

import pyarrow.parquet as pq
import pytest

from authtrail.plans import failures as failure_jobs
from authtrail.plans import logins as login_jobs
from tests import model
from tests.conftest import data_dir


def _counter(rows, cols):
    return collections.Counter(tuple(r[c] for c in cols) for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_shred_logins_matches_model(spark, folder):
    root = data_dir(folder)
    raw = pq.read_table(f"{root}/login_capture.parquet").to_pylist()
    df = login_jobs.shred_logins(spark, root)
    cols = df.columns
    assert _counter([r.asDict() for r in df.collect()], cols) == _counter(model.shred(raw, "login"), cols)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_shred_errors_matches_model(spark, folder):
    root = data_dir(folder)
    raw = pq.read_table(f"{root}/failure_capture.parquet").to_pylist()
    df = failure_jobs.shred_errors(spark, root)
    cols = df.columns
    assert _counter([r.asDict() for r in df.collect()], cols) == _counter(model.shred(raw, "error_reported"), cols)
