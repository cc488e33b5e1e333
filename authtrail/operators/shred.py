"""Parsing capture payloads into typed event rows.

The payload is parsed once per row, inside a generator: a filter on one of its fields
cannot be pushed below it and repeat the parse.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.functions.times import parse_event_timestamp
from authtrail.functions.xml import action_value, data_text, data_value, parse_payload
from authtrail.schemas import RAW_COLUMNS

#: The six client actions both event kinds carry.
ACTIONS = ["client_hostname", "client_app_name", "username", "nt_username", "session_nt_username"]


def parse_capture(raw: DataFrame, fields: Callable[[Column], list[Column]] | None = None) -> DataFrame:
    """Raw rows plus ``xml_ok`` (well-formed) and the ``fields`` of the event, by default ``event`` itself.

    A root element of another name is no event: its fields are null.
    """
    payload = parse_payload(F.col("event_data"), fields) if fields else parse_payload(F.col("event_data"))
    return raw.select(*raw.columns, F.explode(payload).alias("payload")).select(*raw.columns, "payload.*")


def select_event_kind(raw: DataFrame, name: str, fields: Callable[[Column], list[Column]] | None = None) -> DataFrame:
    """Well-formed events whose root ``name`` attribute equals ``name`` (case matters).

    Null and malformed payloads are not returned; the quarantine reports them.
    Repeated rows are kept. ``fields`` is as for parse_capture.
    """
    events = parse_capture(raw, lambda event: [event["_name"].alias("kind"), *(fields(event) if fields else [event.alias("event")])])
    return events.filter(F.col("xml_ok") & (F.col("kind") == F.lit(name))).drop("kind")


def client_fields(event: Column) -> list[Column]:
    """What every event tells about its client, and its time."""
    return [
        *[action_value(event, a).alias(a) for a in ACTIONS],
        action_value(event, "database_id").try_cast("int").alias("database_id"),
        parse_event_timestamp(event["_timestamp"]).alias("event_timestamp"),
    ]


def login_fields(event: Column) -> list[Column]:
    """The nine fields of a login event that the registry needs."""
    flags = [data_value(event, name).alias(name) for name in ("is_dac", "is_cached")]
    *client, time = client_fields(event)
    return [*client, *flags, time]


def error_fields(event: Column) -> list[Column]:
    """Client fields of an error event, its numbers, the full message and the ``text`` of its destination."""
    numbers = [data_value(event, name).try_cast("int").alias(name) for name in ("error_number", "severity", "state")]
    return [*client_fields(event), *numbers, data_value(event, "message").alias("message"), data_text(event, "destination").alias("destination")]


def shred_logins(raw: DataFrame) -> DataFrame:
    """One typed row per well-formed ``login`` event: the nine fields the registry needs."""
    return select_event_kind(raw.select(*RAW_COLUMNS), "login", login_fields).drop("xml_ok")


def shred_errors(raw: DataFrame) -> DataFrame:
    """One typed row per well-formed ``error_reported`` event."""
    return select_event_kind(raw.select(*RAW_COLUMNS), "error_reported", error_fields).drop("xml_ok")
