"""Listings and summaries over the registry, the ledger and the raw captures.

Top-k listings use ``orderBy(...).limit(n)``, which Spark runs as a per-partition
top-k followed by a merge of k rows per partition; nothing else is collected.
Summaries aggregate partially on the map side before they shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.functions.text import fold
from authtrail.functions.times import hour_start
from authtrail.schemas import DAILY_COLUMNS, IDENTITY_TEXT, REGISTRY_COLUMNS


def newest_events(raw: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` raw events with the greatest capture time."""
    return raw.orderBy(F.col("timestamp_utc").desc()).limit(n)


def oldest_events(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` raw events with the smallest capture time."""
    return raw.orderBy(F.col("timestamp_utc").asc()).limit(n)


def ordered_candidates(daily: DataFrame) -> DataFrame:
    """All daily candidates by time, then identity key (a range-partitioned global sort)."""
    return daily.select(*DAILY_COLUMNS).orderBy("event_timestamp", "identity_key")


def recent_connections(registry: DataFrame, n: int = 250) -> DataFrame:
    """The ``n`` most recently active identities."""
    return registry.select(*REGISTRY_COLUMNS).orderBy(F.col("last_active").desc()).limit(n)


def recent_failures(ledger: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recent failed logins."""
    return ledger.orderBy(F.col("failed_at").desc()).limit(n)


def registry_lookup_by_login(registry: DataFrame, login: str) -> DataFrame:
    """Registered identities of one login name, ignoring case and trailing spaces."""
    return registry.filter(fold(F.col("login_name")) == fold(F.lit(login)))


def ledger_lookup_by_login(ledger: DataFrame, login: str) -> DataFrame:
    """Failed logins of one login name, ignoring case and trailing spaces."""
    return ledger.filter(fold(F.col("login_name")) == fold(F.lit(login)))


def dac_connections(registry: DataFrame) -> DataFrame:
    """Identities that used the dedicated administrator connection."""
    return registry.filter(F.col("is_dac"))


def dormant_identities(registry: DataFrame, as_of: dt.datetime, days: int = 14) -> DataFrame:
    """Identities idle for ``days`` before ``as_of``, with the idle day count."""
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    cutoff = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    cols = [c for c in REGISTRY_COLUMNS if c != "identity_key"]
    return registry.filter(F.col("last_active") < cutoff).select(
        *cols, F.datediff(F.to_date(as_of_col), F.to_date("last_active")).alias("idle_days")
    )


def new_identities_per_day(registry: DataFrame) -> DataFrame:
    """Identities first seen per server and UTC day."""
    return registry.groupBy("source_id", F.to_date("first_seen").alias("first_seen_date")).agg(
        F.count("*").alias("n_identities")
    )


def failures_by_client_address(ledger: DataFrame) -> DataFrame:
    """Failed logins per client address (exact text) across the fleet."""
    return ledger.groupBy("client_net_address").agg(
        F.count("*").alias("n_failures"),
        F.count_distinct("source_id").alias("n_sources"),
        F.count_distinct("login_name").alias("n_login_names"),
        F.min("failed_at").alias("first_failed"),
        F.max("failed_at").alias("last_failed"),
    )


def failures_by_login_daily(ledger: DataFrame) -> DataFrame:
    """Failed logins per server, folded login name and day."""
    return ledger.groupBy("source_id", fold(F.col("login_name")).alias("login_name"), "event_date").agg(
        F.count("*").alias("n_failures")
    )


def failure_hourly_bursts(ledger: DataFrame, threshold: int = 20) -> DataFrame:
    """Client addresses with at least ``threshold`` failures within one clock hour."""
    grouped = ledger.groupBy("client_net_address", hour_start(F.col("failed_at")).alias("hour_start")).agg(
        F.count("*").alias("n_failures"), F.count_distinct("login_name").alias("n_login_names")
    )
    return grouped.filter(F.col("n_failures") >= threshold)


def failed_logins_never_succeeded(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Folded login names that failed on a server and never logged in there.

    Both sides are reduced to (server, name) before the anti join.
    """
    failed = ledger.groupBy("source_id", fold(F.col("login_name")).alias("login_name")).agg(
        F.count("*").alias("n_failures"),
        F.min("failed_at").alias("first_failed"),
        F.max("failed_at").alias("last_failed"),
    )
    known = registry.select("source_id", fold(F.col("login_name")).alias("login_name")).distinct()
    return failed.join(known, ["source_id", "login_name"], "left_anti")


def program_label_usage(labelled: DataFrame, label_column: str = "rule_label") -> DataFrame:
    """Events and distinct raw program names per server and matched rule label."""
    matched = labelled.filter(F.col(label_column).isNotNull())
    return matched.groupBy("source_id", F.col(label_column).alias("label")).agg(
        F.count("*").alias("n_events"), F.count_distinct("client_app_name").alias("n_raw_programs")
    )


def active_days_per_identity(registry_with_days: DataFrame) -> DataFrame:
    """Distinct UTC days with a valid login per identity (from ``registry_rebuild`` extras)."""
    return registry_with_days.select("source_id", *IDENTITY_TEXT, "is_dac", "n_active_days")


def approx_distinct_identities_per_source(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct identities per server (one small shuffle)."""
    return valid.groupBy("source_id").agg(
        F.approx_count_distinct("identity_key", rsd=rsd).cast("double").alias("n_identities_approx")
    )


def heavy_client_hosts(valid: DataFrame, min_share: float = 0.01, count_column: str | None = None) -> DataFrame:
    """Client hosts (folded) sending at least ``min_share`` of all valid logins.

    ``valid`` holds valid login rows, or rows that stand for ``count_column`` of them
    (such as registry rows with their row counts).

    Counts per host are combined on the map side, so the hot host costs one row per
    task; the total is a scalar subquery over the per-host counts, whose shuffle Spark
    reuses.
    """
    count = F.sum(count_column) if count_column else F.count("*")
    per_host = valid.groupBy(fold(F.col("host_name")).alias("host_name")).agg(count.alias("n"))
    total = per_host.select(F.sum("n")).scalar()
    shares = per_host.select("host_name", (F.col("n") / total).cast("double").alias("share_approx"))
    return shares.filter(F.col("share_approx") >= min_share)


def source_activity_summary(
    login_raw: DataFrame, failure_raw: DataFrame, registry_with_counts: DataFrame, ledger: DataFrame
) -> DataFrame:
    """One row per server: raw and valid logins, identities, failures, captured time range.

    Each part is a per-server aggregate; they are stacked and summed, so no part is
    joined row by row.
    """
    zero = F.lit(0).cast("long")
    parts = [
        login_raw.groupBy("source_id").agg(
            F.count("*").alias("n_raw_logins"),
            F.min("timestamp_utc").alias("first_event"),
            F.max("timestamp_utc").alias("last_event"),
        ),
        failure_raw.groupBy("source_id").agg(
            F.min("timestamp_utc").alias("first_event"), F.max("timestamp_utc").alias("last_event")
        ),
        registry_with_counts.groupBy("source_id").agg(
            F.sum("n_rows").alias("n_valid_logins"), F.count("*").alias("n_identities")
        ),
        ledger.groupBy("source_id").agg(F.count("*").alias("n_failures")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.groupBy("source_id").agg(
        F.coalesce(F.sum("n_raw_logins"), zero).cast("long").alias("n_raw_logins"),
        F.coalesce(F.sum("n_valid_logins"), zero).cast("long").alias("n_valid_logins"),
        F.coalesce(F.sum("n_identities"), zero).cast("long").alias("n_identities"),
        F.coalesce(F.sum("n_failures"), zero).cast("long").alias("n_failures"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )


def failures_by_reason(failures_with_message: DataFrame) -> DataFrame:
    """Failed logins per server and stated reason, with distinct login names and addresses.

    Tells locked or expired accounts apart from bad passwords and unknown logins.
    """
    from authtrail.operators.failures import failure_reason

    rows = failures_with_message.withColumn("reason", failure_reason(F.col("message")))
    return rows.groupBy("source_id", "reason").agg(
        F.count("*").alias("n_failures"),
        F.count_distinct("login_name").alias("n_login_names"),
        F.count_distinct("client_net_address").alias("n_client_addresses"),
        F.min("failed_at").alias("first_failed"),
        F.max("failed_at").alias("last_failed"),
    )


def client_address_daily_spread(ledger: DataFrame) -> DataFrame:
    """Per client address and day: failures, distinct servers and distinct login names.

    One address failing on many servers under many names in a day is spraying
    guesses across the fleet.
    """
    return ledger.groupBy("client_net_address", "event_date").agg(
        F.count("*").alias("n_failures"),
        F.count_distinct("source_id").alias("n_sources"),
        F.count_distinct("login_name").alias("n_login_names"),
    )
