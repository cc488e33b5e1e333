"""Jobs that point reviewers to what is odd, and the export for outside analysts."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from authtrail.operators import registry as rg
from authtrail.operators import reports as rp
from authtrail.operators import triage as tr
from authtrail.plans.failures import ledger_rows
from authtrail.plans.tables import Tables
from authtrail.sources.store import run_folder, write_table


def new_connection_triage(spark: SparkSession, root: str) -> DataFrame:
    """What was new about each connection when it first appeared: account, server, host or program."""
    t = Tables(spark, root)
    return tr.new_connection_triage(rg.registry_from_capture(t.login_capture, t.databases, t.rules))


def mistyped_login_names(spark: SparkSession, root: str) -> DataFrame:
    """Failed login names unknown on their server, with the real accounts that are one typo away."""
    t = Tables(spark, root)
    registry = rg.registry_from_capture(t.login_capture, t.databases, t.rules)
    ledger = write_table(ledger_rows(spark, root).select("source_id", "login_name", "host_name", "failed_at"), run_folder(spark, "failed-names"))
    return tr.mistyped_login_names(rp.failed_logins_never_succeeded(ledger, registry), ledger, registry)


def unusual_login_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a server's login capture holds far more or far fewer events than usual."""
    return tr.unusual_login_hours(Tables(spark, root).login_capture)


def shareable_login_export(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Write logins and failures under stable pseudonyms, as files to hand over.

    The secret comes from the argument or the environment variable EXPORT_SECRET; keep it to
    get the same pseudonyms again. Without either, a new one is made up and forgotten.
    """
    t = Tables(spark, root)
    secret = secret or os.environ.get("EXPORT_SECRET") or secrets.token_hex(32)
    events = tr.shareable_events(rg.valid_logins(t.login_capture, t.databases, t.rules), ledger_rows(spark, root), secret)
    return write_table(events, run_folder(spark, "shareable-export"))


#: Jobs of this module that take (spark, table folder).
JOBS = ["new_connection_triage", "mistyped_login_names", "unusual_login_hours", "shareable_login_export"]
