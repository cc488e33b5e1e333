"""Failure ledger: real failed logins with the login name and client address cut out.

All transforms here are row-level, so they need no shuffle; only the ledger append's
replay check joins with the stored ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.functions.keys import event_key
from authtrail.operators.logins import resolve_database
from authtrail.operators.quality import FAILURE_NAME_CHECKS, payload_reasons, split, value_checks
from authtrail.operators.shred import error_fields, parse_capture
from authtrail.schemas import LEDGER_COLUMNS, RAW_COLUMNS

#: Attempted login name: the text between the first two apostrophes after the first
#: "Login failed for " (any case). A name holding an apostrophe is cut at it.
LOGIN_NAME_PATTERN = r"(?i)Login failed for [^']*'([^']*)'"

#: Client address: the trailing "[CLIENT: ...]" part of the message.
CLIENT_ADDRESS_PATTERN = r"\[CLIENT: ([^\]]*)\]\s*$"

#: A real failed login: error 18456 at severity 14. State 1 is the redundant copy
#: every failure also raises.
FAILED_LOGIN_ERROR = 18456
FAILED_LOGIN_SEVERITY = 14


def _first_match(text: Column, pattern: str) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def failed_login_filter(errors: DataFrame) -> DataFrame:
    """Severity 14, error 18456 and state above 1; a null in any of them drops the row."""
    return errors.filter(is_failed_login())


def is_failed_login() -> Column:
    cond = (
        (F.col("severity") == FAILED_LOGIN_SEVERITY)
        & (F.col("error_number") == FAILED_LOGIN_ERROR)
        & (F.col("state") > 1)
    )
    return F.coalesce(cond, F.lit(False))


def is_buffer_destination() -> Column:
    return F.coalesce(F.upper(F.col("destination")).startswith("BUFFER"), F.lit(False))


def buffer_destination_filter(errors: DataFrame) -> DataFrame:
    """Destination text starting with BUFFER in any case; null drops the row."""
    return errors.filter(is_buffer_destination())


def extract_login_name(errors: DataFrame) -> DataFrame:
    """Add ``login_name`` cut from the full message; no match or null message gives null."""
    return errors.withColumn("login_name", _first_match(F.col("message"), LOGIN_NAME_PATTERN))


def extract_client_address(errors: DataFrame) -> DataFrame:
    """Add ``client_net_address`` from the trailing [CLIENT: ...]; no match gives null."""
    return errors.withColumn("client_net_address", _first_match(F.col("message"), CLIENT_ADDRESS_PATTERN))


def with_event_key(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "event_key", event_key(F.col("source_id"), F.col("file_name"), F.col("file_offset"), F.col("event_data"))
    )


def failure_event_keys(raw: DataFrame) -> DataFrame:
    """One row per distinct (source, file, offset, payload) with its key and copy count."""
    keyed = raw.filter(F.col("event_data").isNotNull())
    counted = keyed.groupBy("source_id", "file_name", "file_offset", "event_data").agg(F.count("*").alias("n_copies"))
    return with_event_key(counted).select(
        "source_id", "file_name", "file_offset", "event_data", "event_key", "n_copies"
    )


def failure_events(raw: DataFrame) -> DataFrame:
    """Every raw failure row once, with a ``category`` and the ledger's columns but for ``db_name``.

    Categories: ``malformed``, ``other`` (not a real failed login to the buffer) and ``failure``.
    """
    shredded = parse_capture(raw.select(*RAW_COLUMNS), lambda event: [event["_name"].alias("kind"), *error_fields(event)])
    shredded = shredded.withColumn("is_error", F.col("xml_ok") & F.col("kind").eqNullSafe("error_reported"))
    return shredded.select(
        *RAW_COLUMNS,
        F.when(~F.col("xml_ok"), F.lit("malformed"))
        .when(F.col("is_error") & is_failed_login() & is_buffer_destination(), F.lit("failure"))
        .otherwise(F.lit("other"))
        .alias("category"),
        F.col("client_hostname").alias("host_name"),
        F.col("client_app_name").alias("program_name"),
        "database_id",
        F.col("nt_username").alias("nt_user_name"),
        _first_match(F.col("message"), LOGIN_NAME_PATTERN).alias("login_name"),
        F.col("session_nt_username").alias("original_login_name"),
        _first_match(F.col("message"), CLIENT_ADDRESS_PATTERN).alias("client_net_address"),
        F.col("event_timestamp").alias("failed_at"),
        "message",
    )


def classify_failures(raw: DataFrame, databases: DataFrame) -> DataFrame:
    """:func:`failure_events` with database names and the ``reasons`` why a row cannot be stored."""
    return _checked(failure_events(raw), databases)


def candidate_failures(raw: DataFrame, databases: DataFrame) -> DataFrame:
    """As :func:`classify_failures`, without events of category ``other``.

    Those are most of a capture and reach no output, so they are dropped before database
    names are looked up.
    """
    return _checked(failure_events(raw).filter(F.col("category") != F.lit("other")), databases)


def _checked(events: DataFrame, databases: DataFrame) -> DataFrame:
    rows = resolve_database(events, databases)
    checks = value_checks(FAILURE_NAME_CHECKS, not_null=["failed_at"])
    reasons = F.coalesce(
        payload_reasons(F.col("event_data"), F.col("category") != F.lit("malformed")),
        F.when(F.col("category") == F.lit("failure"), checks),
        F.array().cast("array<string>"),
    )
    return rows.withColumn("reasons", reasons)


#: The reason of a failed-login message: the first sentence after "Reason: " (any
#: further diagnostic detail is left out, so one reason gives one group).
REASON_PATTERN = r"Reason: (.+?\.)(?=\s|$)"


def failure_reason(message: Column) -> Column:
    """Reason text of a failed-login message; null when it states none."""
    return _first_match(message, REASON_PATTERN)


def ledger_rows(valid_failures: DataFrame) -> DataFrame:
    """Ledger columns of valid failures: adds ``event_date`` and ``event_key``."""
    return with_event_key(valid_failures.withColumn("event_date", F.to_date("failed_at"))).select(*LEDGER_COLUMNS)


def quarantine_failures(raw: DataFrame, databases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ledger rows, rejects) of a batch of raw failure events."""
    valid, rejects = split(candidate_failures(raw, databases), F.col("category") == F.lit("failure"))
    return ledger_rows(valid), rejects


def ledger_backfill_rows(raw: DataFrame, databases: DataFrame) -> DataFrame:
    """The ledger rows of a batch; repeated input rows give repeated ledger rows."""
    return quarantine_failures(raw, databases)[0]


def ledger_new_rows(ledger: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows whose ``event_key`` the stored ledger lacks; repeats within the batch kept.

    ``event_date`` is a function of the keyed event, so only the stored partitions of
    the batch's dates can hold a match: the ledger is first semi-joined with those
    dates (a handful of rows), which lets Spark prune its partitions at run time, and
    then anti-joined on (event_date, event_key).
    """
    dates = batch.select("event_date").distinct()
    stored = ledger.select("event_date", "event_key").join(dates, "event_date", "left_semi")
    return batch.join(stored, ["event_date", "event_key"], "left_anti").select(*LEDGER_COLUMNS)


def ledger_append(ledger: DataFrame, batch: DataFrame) -> DataFrame:
    """The ledger after appending the batch's new rows."""
    return ledger.select(*LEDGER_COLUMNS).unionByName(ledger_new_rows(ledger, batch))
