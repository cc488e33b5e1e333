"""A slow, independent pure-Python model of the registry and ledger rules.

It parses payloads with the standard library's XML parser and applies the rules row
by row, so tests can compare the Spark jobs with it on small inputs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import xml.etree.ElementTree as ET

MAX_NAME = 128
MAX_ADDRESS = 48
LOGIN_RE = re.compile(r"Login failed for [^']*'([^']*)'", re.IGNORECASE)
ADDRESS_RE = re.compile(r"\[CLIENT: ([^\]]*)\]\s*$")
DEFAULT_RULES = [("client_app_name", "DatabaseMail - ", "DatabaseMail")]


def parse(payload):
    """(ok, root) for a payload; ok is False for null or malformed XML; other elements are events of no kind."""
    if payload is None:
        return False, None
    try:
        root = ET.fromstring(payload)
    except ET.ParseError:
        return False, None
    return True, root if root.tag == "event" else ET.Element(root.tag)


def _first(root, tag, name, child="value"):
    for el in root.findall(tag):
        if el.get("name") == name:
            v = el.find(child)
            if v is None:
                return None
            return v.text or ""
    return None


def _int(s):
    if s is None:
        return None
    try:
        if not re.fullmatch(r"\s*[+-]?\d+\s*", s):
            return None
        v = int(s)
        return v if -(2**31) <= v < 2**31 else None
    except ValueError:
        return None


def parse_ts(s):
    if s is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?Z", s)
    if not m:
        return None
    frac = (m.group(7) or "")[:6].ljust(6, "0")
    try:
        return dt.datetime(*[int(m.group(i)) for i in range(1, 7)], int(frac))
    except ValueError:
        return None


def flag(s):
    return s is not None and s.rstrip(" ").lower() == "true"


def fold(s):
    return None if s is None else s.rstrip(" ").lower()


def label_for(row, rules):
    for column, prefix, label in rules:
        v = row[column]
        if v is not None and v.upper().startswith(prefix.upper()):
            return label
    return None


def login_rows(raw, databases, rules=DEFAULT_RULES):
    """Classify raw rows: returns (valid, rejects) with the registry columns on valid rows."""
    catalog = {(d["source_id"], d["database_id"]): d["db_name"] for d in databases}
    valid, rejects = [], []
    for r in raw:
        ok, root = parse(r["event_data"])
        if not ok:
            rejects.append(r)
            continue
        if root.get("name") != "login":
            continue
        a = {n: _first(root, "action", n) for n in
             ["client_hostname", "client_app_name", "username", "nt_username", "session_nt_username"]}
        if flag(_first(root, "data", "is_cached")):
            continue
        a["username"] = a["username"] if a["username"] is not None else ""
        dbid = _int(_first(root, "action", "database_id"))
        row = {
            **r,
            "host_name": a["client_hostname"],
            "program_name": label_for(a, rules) or a["client_app_name"],
            "db_name": catalog.get((r["source_id"], dbid)) if dbid is not None else None,
            "nt_user_name": a["nt_username"],
            "login_name": a["username"],
            "original_login_name": a["session_nt_username"],
            "is_dac": flag(_first(root, "data", "is_dac")),
            "event_timestamp": parse_ts(root.get("timestamp")),
        }
        names = ["host_name", "program_name", "db_name", "nt_user_name", "login_name", "original_login_name"]
        bad = any(row[n] is None or len(row[n]) > MAX_NAME for n in names) or row["event_timestamp"] is None
        (rejects if bad else valid).append(row)
    return valid, rejects


IDENTITY = ["host_name", "program_name", "db_name", "nt_user_name", "login_name", "original_login_name"]


def identity(row):
    return (row["source_id"], *[fold(row[c]) for c in IDENTITY], row["is_dac"])


def _order(row):
    return (row["event_timestamp"], row["file_name"], row["file_offset"], row["event_data"])


def daily(valid):
    best = {}
    for r in valid:
        k = (identity(r), r["event_timestamp"].date())
        if k not in best or _order(r) < _order(best[k]):
            best[k] = r
    return best


def registry(valid):
    """identity -> (spelled row of first_seen, first_seen, last_active)."""
    out = {}
    for (ident, day), r in sorted(daily(valid).items(), key=lambda kv: _order(kv[1])):
        if ident not in out:
            out[ident] = [r, r["event_timestamp"], r["event_timestamp"], day]
        elif day > out[ident][3]:
            out[ident][2], out[ident][3] = r["event_timestamp"], day
        elif day == out[ident][3] and r["event_timestamp"] < out[ident][2]:
            out[ident][2] = r["event_timestamp"]
    return {k: (v[0], v[1], v[2]) for k, v in out.items()}


def ledger(raw, databases):
    """Ledger rows (list of dicts) and the number of rejects of a batch of failure events."""
    catalog = {(d["source_id"], d["database_id"]): d["db_name"] for d in databases}
    rows, rejects = [], 0
    for r in raw:
        ok, root = parse(r["event_data"])
        if not ok:
            rejects += 1
            continue
        if root.get("name") != "error_reported":
            continue
        sev, err, state = (_int(_first(root, "data", n)) for n in ["severity", "error_number", "state"])
        dest = _first(root, "data", "destination", "text")
        if not (sev == 14 and err == 18456 and state is not None and state > 1):
            continue
        if dest is None or not dest.upper().startswith("BUFFER"):
            continue
        msg = _first(root, "data", "message")
        m1 = LOGIN_RE.search(msg) if msg is not None else None
        m2 = ADDRESS_RE.search(msg) if msg is not None else None
        dbid = _int(_first(root, "action", "database_id"))
        row = {
            "source_id": r["source_id"],
            "host_name": _first(root, "action", "client_hostname"),
            "program_name": _first(root, "action", "client_app_name"),
            "db_name": catalog.get((r["source_id"], dbid)) if dbid is not None else None,
            "nt_user_name": _first(root, "action", "nt_username"),
            "login_name": m1.group(1) if m1 else None,
            "original_login_name": _first(root, "action", "session_nt_username"),
            "client_net_address": m2.group(1) if m2 else None,
            "failed_at": parse_ts(root.get("timestamp")),
            "event_data": r["event_data"],
        }
        names = ["host_name", "program_name", "db_name", "nt_user_name", "login_name", "original_login_name"]
        bad = any(row[n] is None or len(row[n]) > MAX_NAME for n in names)
        bad = bad or row["client_net_address"] is None or len(row["client_net_address"]) > MAX_ADDRESS
        bad = bad or row["failed_at"] is None
        if bad:
            rejects += 1
        else:
            rows.append(row)
    return rows, rejects


def legacy_round(t):
    us = t.microsecond
    ms = ((us * 3 + 5000) // 10000 * 10 + 1) // 3
    return t.replace(microsecond=0) + dt.timedelta(milliseconds=ms)


def sha(*parts):
    return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()


LOGIN_FIELDS = ["client_hostname", "client_app_name", "username", "nt_username", "session_nt_username"]


def shred(raw, kind):
    """Typed rows of one event kind, field by field, as the shredding jobs define them."""
    out = []
    for r in raw:
        ok, root = parse(r["event_data"])
        if not ok or root.get("name") != kind:
            continue
        row = dict(r)
        for a in LOGIN_FIELDS:
            row[a] = _first(root, "action", a)
        row["database_id"] = _int(_first(root, "action", "database_id"))
        row["event_timestamp"] = parse_ts(root.get("timestamp"))
        if kind == "login":
            row["is_dac"] = _first(root, "data", "is_dac")
            row["is_cached"] = _first(root, "data", "is_cached")
        else:
            for n in ["error_number", "severity", "state"]:
                row[n] = _int(_first(root, "data", n))
            row["message"] = _first(root, "data", "message")
            row["destination"] = _first(root, "data", "destination", "text")
        out.append(row)
    return out
