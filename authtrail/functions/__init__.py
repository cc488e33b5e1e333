"""Column expressions shared by the operators. All are JVM built-ins."""

from authtrail.functions.keys import event_key, identity_key
from authtrail.functions.text import fold, log_family
from authtrail.functions.times import (
    hour_start,
    instant_to_ntz,
    legacy_stored_time,
    ntz_micros,
    ntz_to_instant,
    parse_event_timestamp,
)
from authtrail.functions.xml import action_value, data_text, data_value, parse_payload

__all__ = [
    "action_value",
    "data_text",
    "data_value",
    "event_key",
    "fold",
    "hour_start",
    "identity_key",
    "instant_to_ntz",
    "legacy_stored_time",
    "log_family",
    "ntz_micros",
    "ntz_to_instant",
    "parse_payload",
    "parse_event_timestamp",
]
