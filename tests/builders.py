"""Build small raw capture rows for tests. All names and addresses are made up."""

from __future__ import annotations

import datetime as dt
from xml.sax.saxutils import escape, quoteattr

from authtrail.schemas import RAW, BOOKMARKS, DATABASES

ACTIONS = ["client_hostname", "client_app_name", "username", "nt_username", "session_nt_username", "database_id"]


def _child(tag, name, value=None, text=None):
    inner = ""
    if value is not None:
        inner += f"<value>{escape(str(value))}</value>"
    if text is not None:
        inner += f"<text>{escape(str(text))}</text>"
    return f"<{tag} name={quoteattr(name)}>{inner}</{tag}>"


def login_xml(ts: str, host="HOST-1", app="billing", user="bob", nt="CORP\\bob", session="CORP\\bob",
              db=5, dac="false", cached="false", kind="login", omit=(), extra_actions=()):
    data = [_child("data", "is_cached", cached), _child("data", "is_dac", dac)]
    values = dict(zip(ACTIONS, [host, app, user, nt, session, db]))
    actions = [_child("action", a, values[a]) for a in ACTIONS if a not in omit and values[a] is not ...]
    actions += [_child("action", a, v) for a, v in extra_actions]
    return f'<event name="{kind}" timestamp="{ts}">' + "".join(data + actions) + "</event>"


def error_xml(ts: str, message: str, state=8, severity=14, error=18456, destination="BUFFER, ERRORLOG",
              host="HOST-1", app="billing", user="bob", nt="CORP\\bob", session="CORP\\bob", db=5):
    data = [
        _child("data", "error_number", error),
        _child("data", "severity", severity),
        _child("data", "state", state),
        _child("data", "destination", "0x00000002", destination),
        _child("data", "message", message),
    ]
    values = dict(zip(ACTIONS, [host, app, user, nt, session, db]))
    actions = [_child("action", a, values[a]) for a in ACTIONS]
    return '<event name="error_reported" timestamp="' + ts + '">' + "".join(data + actions) + "</event>"


def ts_of(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.rstrip("Z"))


def raw_rows(spark, rows):
    """rows: (source_id, file_name, file_offset, timestamp text, payload)."""
    data = [(s, f, o, ts_of(t) if t else None, p) for s, f, o, t, p in rows]
    return spark.createDataFrame(data, RAW)


def databases(spark, rows=(("s1", 5, "Sales"), ("s1", 6, "HR"))):
    return spark.createDataFrame(list(rows), DATABASES)


def bookmarks(spark, rows):
    data = [(s, tr, fam, ts_of(t), f, o) for s, tr, fam, t, f, o in rows]
    return spark.createDataFrame(data, BOOKMARKS)
