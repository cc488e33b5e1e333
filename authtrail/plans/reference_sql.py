"""DuckDB SQL stating what the XML-based jobs return, used by the tests.

DuckDB has no XML reader, so payload fields are cut out with patterns that fit the
exported form (``<action name="..." ...><value>...</value></action>``; a well-formed
payload is one ``event`` element). That makes the SQL an independent check of the
Spark parsing on exports of that form; it is not a general XML parser.
"""

from __future__ import annotations

_WELL_FORMED = (
    "event_data IS NOT NULL AND regexp_matches(event_data, '^\\s*<event[\\s/>]') "
    "AND regexp_matches(event_data, '</event>\\s*$')"
)


def _unescape(expr: str) -> str:
    return (
        f"replace(replace(replace(replace(replace({expr}, '&lt;', '<'), '&gt;', '>'), "
        f"'&quot;', '\"'), '&apos;', ''''), '&amp;', '&')"
    )


def _child(tag: str, name: str, child: str = "value") -> str:
    """Text of ``child`` of the first ``tag`` element with that name; null when absent."""
    head = f'<{tag} name="{name}"[^>]*>(?:<value>[^<]*</value>)?' if child == "text" else f'<{tag} name="{name}"[^>]*>'
    pattern = f"{head}<{child}>([^<]*)</{child}>"
    return (
        f"CASE WHEN regexp_matches(event_data, '{pattern}') "
        f"THEN {_unescape(f'regexp_extract(event_data, {chr(39)}{pattern}{chr(39)}, 1)')} END"
    )


def _attr(name: str) -> str:
    return f"regexp_extract(event_data, '^\\s*<event [^>]*?\\b{name}=\"([^\"]*)\"', 1)"


_EVENT_TIME = (
    "TRY_CAST(regexp_replace(regexp_replace(" + _attr("timestamp") + ", '(\\.\\d{6})\\d+', '\\1'), 'Z$', '') "
    "AS TIMESTAMP)"
)

_ACTIONS = ["client_hostname", "client_app_name", "username", "nt_username", "session_nt_username"]


def _shred(table: str, kind: str, extra: list[str]) -> str:
    cols = ",\n  ".join(
        [f"{_child('action', a)} AS {a}" for a in _ACTIONS]
        + [f"TRY_CAST({_child('action', 'database_id')} AS INTEGER) AS database_id"]
        + extra
    )
    return f"""
SELECT source_id, file_name, file_offset, timestamp_utc, event_data,
  {cols}
FROM {table}
WHERE {_WELL_FORMED} AND {_attr('name')} = '{kind}'
"""


SHRED_LOGINS_SQL = _shred(
    "login_capture",
    "login",
    [
        f"{_child('data', 'is_dac')} AS is_dac",
        f"{_child('data', 'is_cached')} AS is_cached",
        f"{_EVENT_TIME} AS event_timestamp",
    ],
)

SHRED_ERRORS_SQL = _shred(
    "failure_capture",
    "error_reported",
    [
        f"{_EVENT_TIME} AS event_timestamp",
        f"TRY_CAST({_child('data', 'error_number')} AS INTEGER) AS error_number",
        f"TRY_CAST({_child('data', 'severity')} AS INTEGER) AS severity",
        f"TRY_CAST({_child('data', 'state')} AS INTEGER) AS state",
        f"{_child('data', 'message')} AS message",
        f"{_child('data', 'destination', 'text')} AS destination",
    ],
)

_TEXT = ["host_name", "program_name", "db_name", "nt_user_name", "login_name", "original_login_name"]


def _field(expr: str) -> str:
    return f"CAST(length({expr}) AS VARCHAR) || ':' || {expr}"


_IDENTITY_KEY = (
    "sha256(concat_ws('|', " + _field("source_id") + ", "
    + ", ".join(_field(f"lower(rtrim({c}))") for c in _TEXT)
    + ", '1:' || CASE WHEN is_dac THEN '1' ELSE '0' END))"
)

_FLAG = "coalesce(lower(rtrim({c})) = 'true', false)"

def _valid_logins(source: str = "login_capture") -> str:
    return _VALID_LOGINS_TEMPLATE.replace("__SHRED__", _shred(source, "login", _LOGIN_EXTRA))


_LOGIN_EXTRA = [
    f"{_child('data', 'is_dac')} AS is_dac",
    f"{_child('data', 'is_cached')} AS is_cached",
    f"{_EVENT_TIME} AS event_timestamp",
]

_VALID_LOGINS_TEMPLATE = f"""
shredded AS (__SHRED__),
decoded AS (
  SELECT s.*, coalesce(username, '') AS login_name,
         {_FLAG.format(c='is_dac')} AS dac, {_FLAG.format(c='is_cached')} AS cached,
         (SELECT r.label FROM program_rules r
          WHERE (r.column_name = 'client_app_name' AND starts_with(upper(s.client_app_name), upper(r.prefix)))
             OR (r.column_name = 'session_nt_username' AND starts_with(upper(s.session_nt_username), upper(r.prefix)))
          ORDER BY r.rule_order LIMIT 1) AS rule_label
  FROM shredded s
),
logins AS (
  SELECT d.source_id, d.file_name, d.file_offset, d.event_data, d.event_timestamp,
         d.client_hostname AS host_name, coalesce(d.rule_label, d.client_app_name) AS program_name,
         c.db_name, d.nt_username AS nt_user_name, d.login_name, d.session_nt_username AS original_login_name,
         d.dac AS is_dac, CAST(d.event_timestamp AS DATE) AS event_date
  FROM decoded d
  LEFT JOIN (SELECT source_id, database_id, min(db_name) AS db_name FROM server_databases GROUP BY ALL) c
    ON c.source_id = d.source_id AND c.database_id = d.database_id
  WHERE NOT d.cached
),
valid AS (
  SELECT *, {_IDENTITY_KEY} AS identity_key FROM logins
  WHERE {' AND '.join(f'{c} IS NOT NULL AND length({c}) <= 128' for c in _TEXT)} AND event_timestamp IS NOT NULL
)"""

_VALID_LOGINS = _valid_logins()

_ORDER = "(event_timestamp, file_name, file_offset, event_data)"
_SPELLED = ["source_id", *_TEXT, "is_dac"]

FIRST_LOGIN_PER_DAY_SQL = f"""
WITH {_VALID_LOGINS}
SELECT {', '.join(f'arg_min({c}, {_ORDER}) AS {c}' for c in _SPELLED)},
       event_date, min(event_timestamp) AS event_timestamp,
       arg_min(file_name, {_ORDER}) AS file_name, arg_min(file_offset, {_ORDER}) AS file_offset, identity_key
FROM valid GROUP BY identity_key, event_date
"""

REGISTRY_REBUILD_SQL = f"""
WITH {_VALID_LOGINS},
dated AS (SELECT *, max(event_date) OVER (PARTITION BY identity_key) AS last_day FROM valid)
SELECT {', '.join(f'arg_min({c}, {_ORDER}) AS {c}' for c in _SPELLED)},
       min(event_timestamp) AS first_seen,
       min(event_timestamp) FILTER (WHERE event_date = last_day) AS last_active,
       identity_key
FROM dated GROUP BY identity_key
"""

_ERROR_EXTRA = [
    f"{_EVENT_TIME} AS event_timestamp",
    f"TRY_CAST({_child('data', 'error_number')} AS INTEGER) AS error_number",
    f"TRY_CAST({_child('data', 'severity')} AS INTEGER) AS severity",
    f"TRY_CAST({_child('data', 'state')} AS INTEGER) AS state",
    f"{_child('data', 'message')} AS message",
    f"{_child('data', 'destination', 'text')} AS destination",
]


def _ledger(source: str = "failure_capture") -> str:
    return _LEDGER_TEMPLATE.replace("__SHRED__", _shred(source, "error_reported", _ERROR_EXTRA))


_LEDGER_TEMPLATE = f"""
WITH shredded AS (__SHRED__),
failures AS (
  SELECT s.source_id, s.client_hostname AS host_name, s.client_app_name AS program_name, c.db_name,
         s.nt_username AS nt_user_name,
         CASE WHEN regexp_matches(message, '(?i)Login failed for [^'']*''([^'']*)''')
              THEN regexp_extract(message, '(?i)Login failed for [^'']*''([^'']*)''', 1) END AS login_name,
         s.session_nt_username AS original_login_name,
         CASE WHEN regexp_matches(message, '\\[CLIENT: ([^\\]]*)\\]\\s*$')
              THEN regexp_extract(message, '\\[CLIENT: ([^\\]]*)\\]\\s*$', 1) END AS client_net_address,
         s.event_timestamp AS failed_at, s.event_data, s.file_name, s.file_offset
  FROM shredded s
  LEFT JOIN (SELECT source_id, database_id, min(db_name) AS db_name FROM server_databases GROUP BY ALL) c
    ON c.source_id = s.source_id AND c.database_id = s.database_id
  WHERE s.severity = 14 AND s.error_number = 18456 AND s.state > 1 AND starts_with(upper(s.destination), 'BUFFER')
)
SELECT source_id, {', '.join(_TEXT)}, client_net_address, failed_at, event_data,
       CAST(failed_at AS DATE) AS event_date,
       sha256(concat_ws('|', {_field('source_id')}, {_field('file_name')},
                        {_field('CAST(file_offset AS VARCHAR)')}, {_field('event_data')})) AS event_key
FROM failures
WHERE {' AND '.join(f'{c} IS NOT NULL AND length({c}) <= 128' for c in _TEXT)}
  AND client_net_address IS NOT NULL AND length(client_net_address) <= 48 AND failed_at IS NOT NULL
"""

LEDGER_BACKFILL_SQL = _ledger()


# Queries over the registry and the ledger.

def _registry_cte(source: str = "login_capture") -> str:
    return _REGISTRY_TEMPLATE.replace("__VALID__", _valid_logins(source))


_REGISTRY_TEMPLATE = f"""__VALID__,
dated AS (SELECT *, max(event_date) OVER (PARTITION BY identity_key) AS last_day FROM valid),
registry AS (
  SELECT {', '.join(f'arg_min({c}, {_ORDER}) AS {c}' for c in _SPELLED)},
         min(event_timestamp) AS first_seen,
         min(event_timestamp) FILTER (WHERE event_date = last_day) AS last_active,
         identity_key, count(*) AS n_rows, count(DISTINCT event_date) AS n_active_days
  FROM dated GROUP BY identity_key
)"""

_REGISTRY_CTE = _registry_cte()

_REGISTRY_COLS = ", ".join([*_SPELLED, "first_seen", "last_active", "identity_key"])

_LEDGER_CTE = f"ledger AS ({LEDGER_BACKFILL_SQL})"
_LEDGER_COLS = ", ".join(["source_id", *_TEXT, "client_net_address", "failed_at", "event_data", "event_date", "event_key"])

CONNECTION_OVERVIEW_SQL = f"""
WITH {_REGISTRY_CTE}
SELECT {_REGISTRY_COLS} FROM registry ORDER BY last_active DESC LIMIT 250
"""

REGISTRY_LOOKUP_BY_LOGIN_SQL = f"""
WITH {_REGISTRY_CTE}
SELECT {_REGISTRY_COLS} FROM registry WHERE lower(rtrim(login_name)) = 'gw_pool'
"""

DAC_CONNECTIONS_SQL = f"""
WITH {_REGISTRY_CTE}
SELECT {_REGISTRY_COLS} FROM registry WHERE is_dac
"""

DORMANT_IDENTITIES_SQL = f"""
WITH {_REGISTRY_CTE}
SELECT {', '.join([*_SPELLED, 'first_seen', 'last_active'])},
       CAST(DATE '2026-11-01' - CAST(last_active AS DATE) AS INTEGER) AS idle_days
FROM registry WHERE last_active < TIMESTAMP '2026-10-18 00:00:00'
"""

NEW_IDENTITIES_PER_DAY_SQL = f"""
WITH {_REGISTRY_CTE}
SELECT source_id, CAST(first_seen AS DATE) AS first_seen_date, count(*) AS n_identities
FROM registry GROUP BY ALL
"""

ACTIVE_DAYS_PER_IDENTITY_SQL = f"""
WITH {_REGISTRY_CTE}
SELECT {', '.join(_SPELLED)}, n_active_days FROM registry
"""

HEAVY_CLIENT_HOSTS_SQL = f"""
WITH {_VALID_LOGINS},
per_host AS (SELECT lower(rtrim(host_name)) AS host_name, count(*) AS n FROM valid GROUP BY ALL)
SELECT host_name, CAST(n AS DOUBLE) / (SELECT sum(n) FROM per_host) AS share_approx
FROM per_host WHERE CAST(n AS DOUBLE) / (SELECT sum(n) FROM per_host) >= 0.01
"""

RECENT_FAILURES_SQL = f"""
WITH {_LEDGER_CTE}
SELECT {_LEDGER_COLS} FROM ledger ORDER BY failed_at DESC LIMIT 100
"""

LEDGER_LOOKUP_BY_LOGIN_SQL = f"""
WITH {_LEDGER_CTE}
SELECT {_LEDGER_COLS} FROM ledger WHERE lower(rtrim(login_name)) = 'sa'
"""

FAILURES_BY_CLIENT_ADDRESS_SQL = f"""
WITH {_LEDGER_CTE}
SELECT client_net_address, count(*) AS n_failures, count(DISTINCT source_id) AS n_sources,
       count(DISTINCT login_name) AS n_login_names, min(failed_at) AS first_failed, max(failed_at) AS last_failed
FROM ledger GROUP BY client_net_address
"""

FAILURES_BY_LOGIN_DAILY_SQL = f"""
WITH {_LEDGER_CTE}
SELECT source_id, lower(rtrim(login_name)) AS login_name, event_date, count(*) AS n_failures
FROM ledger GROUP BY ALL
"""

FAILURE_HOURLY_BURSTS_SQL = f"""
WITH {_LEDGER_CTE}
SELECT client_net_address, date_trunc('hour', failed_at) AS hour_start, count(*) AS n_failures,
       count(DISTINCT login_name) AS n_login_names
FROM ledger GROUP BY ALL HAVING count(*) >= 20
"""

FAILED_LOGINS_NEVER_SUCCEEDED_SQL = f"""
WITH {_REGISTRY_CTE}, {_LEDGER_CTE}
SELECT l.source_id, lower(rtrim(l.login_name)) AS login_name, count(*) AS n_failures,
       min(l.failed_at) AS first_failed, max(l.failed_at) AS last_failed
FROM ledger l
WHERE NOT EXISTS (SELECT 1 FROM registry r WHERE r.source_id = l.source_id
                  AND lower(rtrim(r.login_name)) = lower(rtrim(l.login_name)))
GROUP BY ALL
"""

SOURCE_ACTIVITY_SUMMARY_SQL = f"""
WITH {_REGISTRY_CTE}, {_LEDGER_CTE},
sources AS (SELECT source_id FROM login_capture UNION SELECT source_id FROM failure_capture),
times AS (SELECT source_id, timestamp_utc FROM login_capture UNION ALL SELECT source_id, timestamp_utc FROM failure_capture)
SELECT s.source_id,
  (SELECT count(*) FROM login_capture c WHERE c.source_id = s.source_id) AS n_raw_logins,
  coalesce((SELECT sum(n_rows) FROM registry r WHERE r.source_id = s.source_id), 0)::BIGINT AS n_valid_logins,
  (SELECT count(*) FROM registry r WHERE r.source_id = s.source_id) AS n_identities,
  (SELECT count(*) FROM ledger l WHERE l.source_id = s.source_id) AS n_failures,
  (SELECT min(timestamp_utc) FROM times t WHERE t.source_id = s.source_id) AS first_event,
  (SELECT max(timestamp_utc) FROM times t WHERE t.source_id = s.source_id) AS last_event
FROM sources s
"""

FAILURES_BY_REASON_SQL = f"""
WITH shredded AS ({SHRED_ERRORS_SQL}), {_LEDGER_CTE}
SELECT l.source_id,
       CASE WHEN regexp_matches(s.message, 'Reason: (.+?\\.)(\\s|$)') THEN regexp_extract(s.message, 'Reason: (.+?\\.)(\\s|$)', 1) END AS reason,
       count(*) AS n_failures, count(DISTINCT l.login_name) AS n_login_names,
       count(DISTINCT l.client_net_address) AS n_client_addresses, min(l.failed_at) AS first_failed, max(l.failed_at) AS last_failed
FROM ledger l JOIN (SELECT DISTINCT source_id, event_data, message FROM shredded) s
  USING (source_id, event_data)
GROUP BY ALL
"""

# Row-level login and failure steps.

_DECODED = f"""
shredded AS ({SHRED_LOGINS_SQL}),
decoded AS (
  SELECT source_id, file_name, file_offset, timestamp_utc, event_data, client_hostname, client_app_name,
         coalesce(username, '') AS username, nt_username, session_nt_username, database_id,
         {_FLAG.format(c='is_dac')} AS is_dac, {_FLAG.format(c='is_cached')} AS is_cached, event_timestamp
  FROM shredded
)"""

DECODE_LOGIN_FIELDS_SQL = f"WITH {_DECODED} SELECT * FROM decoded"

DROP_CACHED_LOGINS_SQL = f"WITH {_DECODED} SELECT * FROM decoded WHERE NOT is_cached"

_RULE_LABEL = """(SELECT r.label FROM program_rules r
   WHERE (r.column_name = 'client_app_name' AND starts_with(upper(d.client_app_name), upper(r.prefix)))
      OR (r.column_name = 'session_nt_username' AND starts_with(upper(d.session_nt_username), upper(r.prefix)))
   ORDER BY r.rule_order LIMIT 1)"""

NORMALIZE_PROGRAM_SQL = f"""
WITH {_DECODED}
SELECT source_id, file_name, file_offset, timestamp_utc, event_data, client_app_name, session_nt_username,
       coalesce({_RULE_LABEL}, client_app_name) AS program_name
FROM decoded d
"""

PROGRAM_LABEL_USAGE_SQL = f"""
WITH {_DECODED},
labelled AS (SELECT d.*, {_RULE_LABEL} AS label FROM decoded d WHERE NOT is_cached)
SELECT source_id, label, count(*) AS n_events, count(DISTINCT client_app_name) AS n_raw_programs
FROM labelled WHERE label IS NOT NULL GROUP BY ALL
"""

EVENT_TIME_COLUMNS_SQL = f"""
WITH shredded AS ({SHRED_LOGINS_SQL})
SELECT source_id, file_name, file_offset, event_data, event_timestamp AS event_time,
       CAST(event_timestamp AS DATE) AS event_date
FROM shredded
"""

_LEGACY = """(date_trunc('second', {t}) + to_milliseconds(
    (((CAST(epoch_us({t}) % 1000000 AS BIGINT) * 3 + 5000) // 10000 * 10 + 1) // 3)))"""

LEGACY_TIME_ROUNDING_SQL = f"""
WITH shredded AS ({SHRED_LOGINS_SQL})
SELECT source_id, file_name, file_offset, event_data, event_timestamp,
       {_LEGACY.format(t='event_timestamp')} AS stored_time, CAST(event_timestamp AS DATE) AS event_date
FROM shredded WHERE event_timestamp IS NOT NULL
"""

REGISTRY_REBUILD_LEGACY_TIMES_SQL = f"""
WITH {_REGISTRY_CTE}
SELECT {', '.join(_SPELLED)}, {_LEGACY.format(t='first_seen')} AS first_seen,
       {_LEGACY.format(t='last_active')} AS last_active, identity_key
FROM registry
"""

RESOLVE_DATABASE_SQL = f"""
WITH shredded AS ({SHRED_LOGINS_SQL})
SELECT s.source_id, s.file_name, s.file_offset, s.event_data, s.database_id, c.db_name
FROM shredded s
LEFT JOIN (SELECT source_id, database_id, min(db_name) AS db_name FROM server_databases GROUP BY ALL) c
  ON c.source_id = s.source_id AND c.database_id = s.database_id
"""

IDENTITY_FINGERPRINT_SQL = f"""
WITH {_VALID_LOGINS}
SELECT source_id, file_name, file_offset, event_data, identity_key FROM valid
"""

SELECT_EVENT_KIND_SQL = f"""
SELECT source_id, file_name, file_offset, timestamp_utc, event_data FROM login_capture
WHERE {_WELL_FORMED} AND {_attr('name')} = 'login'
"""

_ERRORS = f"shredded AS ({SHRED_ERRORS_SQL})"

FAILED_LOGIN_FILTER_SQL = f"""
WITH {_ERRORS} SELECT * FROM shredded WHERE severity = 14 AND error_number = 18456 AND state > 1
"""

BUFFER_DESTINATION_FILTER_SQL = f"""
WITH {_ERRORS} SELECT * FROM shredded WHERE starts_with(upper(destination), 'BUFFER')
"""

EXTRACT_LOGIN_NAME_SQL = f"""
WITH {_ERRORS}
SELECT source_id, file_name, file_offset, event_data, message,
       CASE WHEN regexp_matches(message, '(?i)Login failed for [^'']*''([^'']*)''')
            THEN regexp_extract(message, '(?i)Login failed for [^'']*''([^'']*)''', 1) END AS login_name
FROM shredded
"""

EXTRACT_CLIENT_ADDRESS_SQL = f"""
WITH {_ERRORS}
SELECT source_id, file_name, file_offset, event_data, message,
       CASE WHEN regexp_matches(message, '\\[CLIENT: ([^\\]]*)\\]\\s*$')
            THEN regexp_extract(message, '\\[CLIENT: ([^\\]]*)\\]\\s*$', 1) END AS client_net_address
FROM shredded
"""

CLIENT_ADDRESS_DAILY_SPREAD_SQL = f"""
WITH {_LEDGER_CTE}
SELECT client_net_address, event_date, count(*) AS n_failures, count(DISTINCT source_id) AS n_sources,
       count(DISTINCT login_name) AS n_login_names
FROM ledger GROUP BY ALL
"""

NEWEST_EVENTS_SQL = """
SELECT source_id, file_name, file_offset, timestamp_utc, event_data FROM login_capture
ORDER BY timestamp_utc DESC LIMIT 50
"""

OLDEST_EVENTS_SQL = """
SELECT source_id, file_name, file_offset, timestamp_utc, event_data FROM failure_capture
ORDER BY timestamp_utc ASC LIMIT 10
"""


# Incremental runs: the registry and the ledger over the rows a stale-aware resume
# reads (the bookmark log's newest mark per family, unless its file is gone).

_FAMILY = "CASE WHEN instr(file_name, '__') > 0 THEN substr(file_name, 1, instr(file_name, '__')) ELSE file_name END"


def _batch(capture: str, tracker: str) -> str:
    return f"""
marks AS (
  SELECT source_id, log_family, file_name AS mark_file, file_offset AS mark_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY source_id, log_family
                                     ORDER BY timestamp_utc DESC, file_name DESC, file_offset DESC) AS rn
        FROM capture_bookmarks WHERE tracker = '{tracker}')
  WHERE rn = 1
),
live AS (
  SELECT * FROM marks m
  WHERE EXISTS (SELECT 1 FROM {capture} c WHERE c.source_id = m.source_id AND c.file_name = m.mark_file)
),
batch AS (
  SELECT r.source_id, r.file_name, r.file_offset, r.timestamp_utc, r.event_data
  FROM (SELECT *, {_FAMILY} AS log_family FROM {capture}) r
  LEFT JOIN live m ON r.source_id = m.source_id AND r.log_family = m.log_family
  WHERE m.mark_file IS NULL OR r.file_name > m.mark_file
        OR (r.file_name = m.mark_file AND r.file_offset > m.mark_offset)
)"""


TRACK_LOGINS_SQL = f"""
WITH {_batch('login_capture', 'logins')}, {_registry_cte('batch')}
SELECT {_REGISTRY_COLS} FROM registry
"""

RECENT_CONNECTIONS_SQL = f"""
WITH {_batch('login_capture', 'logins')}, {_registry_cte('batch')}
SELECT {_REGISTRY_COLS} FROM registry ORDER BY last_active DESC LIMIT 250
"""

TRACK_FAILURES_SQL = f"""
WITH {_batch('failure_capture', 'failures')}, ledger AS ({_ledger('batch')})
SELECT {_LEDGER_COLS} FROM ledger
"""

ORDERED_CANDIDATES_SQL = FIRST_LOGIN_PER_DAY_SQL.rstrip() + "\nORDER BY event_timestamp, identity_key\n"

NEW_IDENTITY_ALERTS_SQL = f"""
WITH {_REGISTRY_CTE}
SELECT {', '.join(_SPELLED)}, first_seen FROM registry
"""


# Quarantines: the reasons, in the order and wording the jobs use.


def _reasons(checks: list[tuple[str, int | None]]) -> str:
    items = []
    for column, limit in checks:
        items.append(f"CASE WHEN {column} IS NULL THEN '{column} is null' END")
        if limit is not None:
            items.append(f"CASE WHEN length({column}) > {limit} THEN '{column} longer than {limit}' END")
    return f"list_filter([{', '.join(items)}], lambda x: x IS NOT NULL)"


_PAYLOAD_REASONS = (
    "CASE WHEN event_data IS NULL THEN ['event_data is null'] "
    f"WHEN NOT ({_WELL_FORMED}) THEN ['event_data is not well-formed xml'] END"
)

_LOGIN_CHECKS = [(c, 128) for c in ["host_name", "program_name", "nt_user_name", "login_name", "original_login_name"]]

QUARANTINE_LOGINS_SQL = f"""
WITH {_VALID_LOGINS_TEMPLATE.replace('__SHRED__', _shred('login_capture', 'login', _LOGIN_EXTRA)).split('valid AS (')[0].rstrip().rstrip(',')},
checked AS (
  SELECT source_id, file_name, file_offset, event_data,
         list_concat({_reasons(_LOGIN_CHECKS + [('event_timestamp', None)])}, {_reasons([('db_name', 128)])}) AS reasons
  FROM logins
)
SELECT c.source_id, c.file_name, c.file_offset, l.timestamp_utc, c.event_data, c.reasons
FROM checked c JOIN (SELECT DISTINCT source_id, file_name, file_offset, timestamp_utc, event_data FROM login_capture) l
  USING (source_id, file_name, file_offset, event_data)
WHERE len(c.reasons) > 0
UNION ALL
SELECT source_id, file_name, file_offset, timestamp_utc, event_data, {_PAYLOAD_REASONS} AS reasons
FROM login_capture WHERE event_data IS NULL OR NOT ({_WELL_FORMED})
"""

_FAILURE_CHECKS = [(c, 128) for c in _TEXT] + [("client_net_address", 48), ("failed_at", None)]

QUARANTINE_FAILURES_SQL = f"""
{_LEDGER_TEMPLATE.replace('__SHRED__', _shred('failure_capture', 'error_reported', _ERROR_EXTRA)).split(chr(10) + 'SELECT source_id, ' + ', '.join(_TEXT))[0]}
SELECT f.source_id, f.file_name, f.file_offset, l.timestamp_utc, f.event_data, {_reasons(_FAILURE_CHECKS)} AS reasons
FROM failures f JOIN (SELECT DISTINCT source_id, file_name, file_offset, timestamp_utc, event_data FROM failure_capture) l
  USING (source_id, file_name, file_offset, event_data)
WHERE len({_reasons(_FAILURE_CHECKS)}) > 0
UNION ALL
SELECT source_id, file_name, file_offset, timestamp_utc, event_data, {_PAYLOAD_REASONS} AS reasons
FROM failure_capture WHERE event_data IS NULL OR NOT ({_WELL_FORMED})
"""

FIRST_LOGIN_PER_DAY_RAW_SQL = f"""
WITH {_DECODED},
rows AS (SELECT *, CAST(event_timestamp AS DATE) AS event_date FROM decoded
         WHERE NOT is_cached AND event_timestamp IS NOT NULL)
SELECT source_id,
       {', '.join(f'arg_min({c}, {_ORDER}) AS {c}' for c in ['client_hostname', 'client_app_name', 'username', 'nt_username', 'session_nt_username'])},
       database_id, is_dac, is_cached, event_date, min(event_timestamp) AS event_timestamp
FROM rows
GROUP BY source_id, lower(rtrim(client_hostname)), lower(rtrim(client_app_name)), lower(rtrim(username)),
         lower(rtrim(nt_username)), lower(rtrim(session_nt_username)), database_id, is_dac, is_cached, event_date
"""

# Upserts of the rows from 2026-10-12 onto the registry of the rows before 2026-10-16.

_SPLIT = f"""{_VALID_LOGINS},
old_rows AS (SELECT *, max(event_date) OVER (PARTITION BY identity_key) AS last_day
             FROM valid WHERE event_timestamp < TIMESTAMP '2026-10-16 00:00:00'),
before AS (
  SELECT {', '.join(f'arg_min({c}, {_ORDER}) AS {c}' for c in _SPELLED)},
         min(event_timestamp) AS first_seen,
         min(event_timestamp) FILTER (WHERE event_date = last_day) AS last_active, identity_key
  FROM old_rows GROUP BY identity_key
),
batch AS (
  SELECT identity_key, event_date, min(event_timestamp) AS t,
         {', '.join(f'arg_min({c}, {_ORDER}) AS {c}' for c in _SPELLED)}
  FROM valid WHERE event_timestamp >= TIMESTAMP '2026-10-12 00:00:00' GROUP BY identity_key, event_date
),
latest AS (SELECT identity_key, arg_max(t, event_date) AS t FROM batch GROUP BY identity_key),
refreshed AS (
  SELECT b.*, CASE WHEN l.t IS NOT NULL AND b.first_seen < l.t AND b.last_active < CAST(CAST(l.t AS DATE) AS TIMESTAMP)
                   THEN l.t ELSE b.last_active END AS new_last_active
  FROM before b LEFT JOIN latest l USING (identity_key)
),
inserted AS (
  SELECT {', '.join(f'arg_min({c}, t) AS {c}' for c in _SPELLED)}, min(t) AS first_seen,
         arg_max(t, event_date) AS last_active, identity_key
  FROM batch WHERE identity_key NOT IN (SELECT identity_key FROM before) GROUP BY identity_key
)"""

REFRESH_LAST_ACTIVE_SQL = f"""
WITH {_SPLIT}
SELECT {', '.join(_SPELLED)}, first_seen, new_last_active AS last_active, identity_key FROM refreshed
"""

NEW_IDENTITIES_SQL = f"""
WITH {_SPLIT}
SELECT {_REGISTRY_COLS} FROM inserted
"""

REGISTRY_RUN_CHANGES_SQL = f"""
WITH {_SPLIT}
SELECT {', '.join(_SPELLED)}, 'refreshed' AS change, first_seen, last_active AS old_last_active,
       new_last_active AS last_active
FROM refreshed WHERE new_last_active <> last_active
UNION ALL
SELECT {', '.join(_SPELLED)}, 'inserted', first_seen, NULL, last_active FROM inserted
"""

FINGERPRINT_AUDIT_SQL = f"""
WITH {_REGISTRY_CTE},
drifted AS (
  SELECT *, CASE WHEN ends_with(lower(host_name), '7') THEN reverse(identity_key) ELSE identity_key END AS stored_key
  FROM registry
),
daily AS ({FIRST_LOGIN_PER_DAY_SQL.replace('WITH ' + _VALID_LOGINS, 'SELECT * FROM (WITH ' + _VALID_LOGINS, 1)}))
SELECT {', '.join(f'r.{c}' for c in _SPELLED)}, r.first_seen, d.event_timestamp
FROM drifted r JOIN daily d
  ON r.source_id = d.source_id AND r.is_dac = d.is_dac
 AND {' AND '.join(f'lower(rtrim(r.{c})) = lower(rtrim(d.{c}))' for c in _TEXT)}
 AND r.first_seen <= d.event_timestamp AND r.stored_key <> d.identity_key
"""

# Windowed streams: the days and hours a watermark has closed.

STREAM_FIRST_LOGIN_PER_DAY_SQL = f"""
WITH {_VALID_LOGINS}
SELECT source_id, {', '.join(f'lower(rtrim({c})) AS {c}' for c in _TEXT)}, is_dac, event_date,
       min(event_timestamp) AS first_login
FROM valid
WHERE CAST(event_date AS TIMESTAMP) + INTERVAL 1 DAY
      <= (SELECT max(event_timestamp) FROM valid) - INTERVAL 6 HOUR
GROUP BY ALL
"""

STREAM_FAILURES_PER_HOUR_SQL = f"""
WITH {_LEDGER_CTE}
SELECT source_id, date_trunc('hour', failed_at) AS window_start,
       date_trunc('hour', failed_at) + INTERVAL 1 HOUR AS window_end, count(*) AS n_failures
FROM ledger
WHERE date_trunc('hour', failed_at) + INTERVAL 1 HOUR <= (SELECT max(failed_at) FROM ledger) - INTERVAL 2 HOUR
GROUP BY ALL
"""


# Run metrics: per source of the capture and stage, as of 2026-10-21 00:30 (retention
# cutoff 2026-10-20 00:00), from the bookmark log's marks of the tracker.


def _bookmark_stages(capture: str, tracker: str) -> str:
    return f"""
sources AS (SELECT DISTINCT source_id FROM {capture}),
fresh AS (
  SELECT source_id, '{tracker}' AS tracker, log_family, timestamp_utc, file_name, file_offset
  FROM (SELECT *, {_FAMILY} AS log_family,
               row_number() OVER (PARTITION BY source_id, {_FAMILY}
                                  ORDER BY timestamp_utc DESC, file_name DESC, file_offset DESC) AS rn
        FROM batch)
  WHERE rn = 1
),
added AS (
  SELECT f.* FROM fresh f
  WHERE NOT EXISTS (SELECT 1 FROM capture_bookmarks b WHERE b.source_id = f.source_id
                    AND b.tracker = f.tracker AND b.timestamp_utc = f.timestamp_utc)
),
appended AS (
  SELECT source_id, tracker, log_family, timestamp_utc, file_name, file_offset
  FROM capture_bookmarks WHERE tracker = '{tracker}'
  UNION ALL SELECT * FROM added
),
purged AS (
  SELECT * FROM (SELECT *, max(timestamp_utc) OVER (PARTITION BY source_id, tracker, log_family) AS newest
                 FROM appended)
  WHERE NOT (timestamp_utc >= TIMESTAMP '2026-10-20 00:00:00' OR timestamp_utc = newest)
),
malformed AS (SELECT source_id FROM batch WHERE event_data IS NULL OR NOT ({_WELL_FORMED}))"""


def _grid(capture_stages: list[str]) -> str:
    values = ", ".join(f"('{s}')" for s in capture_stages)
    return f"""
SELECT s.source_id, g.stage, coalesce(c.n, 0) AS n_rows
FROM sources s CROSS JOIN (VALUES {values}) g(stage)
LEFT JOIN counts c ON c.source_id = s.source_id AND c.stage = g.stage
"""


LOGIN_RUN_METRICS_SQL = f"""
WITH {_batch('login_capture', 'logins')}, {_registry_cte('batch')}, {_bookmark_stages('login_capture', 'logins')},
rejected AS (
  SELECT source_id FROM logins
  WHERE len(list_concat({_reasons(_LOGIN_CHECKS + [('event_timestamp', None)])}, {_reasons([('db_name', 128)])})) > 0
  UNION ALL SELECT source_id FROM malformed
),
counts AS (
  SELECT source_id, 'purged' AS stage, count(*) AS n FROM purged GROUP BY 1
  UNION ALL SELECT source_id, 'read', count(*) FROM batch GROUP BY 1
  UNION ALL SELECT source_id, 'bookmarked', count(*) FROM added GROUP BY 1
  UNION ALL SELECT source_id, 'staged', count(DISTINCT (identity_key, event_date)) FROM valid GROUP BY 1
  UNION ALL SELECT source_id, 'rejected', count(*) FROM rejected GROUP BY 1
  UNION ALL SELECT source_id, 'inserted', count(*) FROM registry GROUP BY 1
)
{_grid(['purged', 'read', 'bookmarked', 'staged', 'rejected', 'updated', 'inserted'])}
"""

_FAILURE_CTES = (
    _LEDGER_TEMPLATE.replace("__SHRED__", _shred("batch", "error_reported", _ERROR_EXTRA))
    .split("\nSELECT source_id, " + ", ".join(_TEXT))[0]
    .replace("WITH ", "", 1)
)

FAILURE_RUN_METRICS_SQL = f"""
WITH {_batch('failure_capture', 'failures')}, {_FAILURE_CTES}, {_bookmark_stages('failure_capture', 'failures')},
checked AS (SELECT source_id, len({_reasons(_FAILURE_CHECKS)}) AS n_reasons FROM failures),
counts AS (
  SELECT source_id, 'purged' AS stage, count(*) AS n FROM purged GROUP BY 1
  UNION ALL SELECT source_id, 'read', count(*) FROM batch GROUP BY 1
  UNION ALL SELECT source_id, 'bookmarked', count(*) FROM added GROUP BY 1
  UNION ALL SELECT source_id, 'failed_logins', count(*) FROM checked GROUP BY 1
  UNION ALL SELECT source_id, 'rejected', count(*) FROM
    (SELECT source_id FROM checked WHERE n_reasons > 0 UNION ALL SELECT source_id FROM malformed) GROUP BY 1
  UNION ALL SELECT source_id, 'inserted', count(*) FROM checked WHERE n_reasons = 0 GROUP BY 1
)
{_grid(['purged', 'read', 'bookmarked', 'failed_logins', 'rejected', 'inserted'])}
"""


# Reviews.

DATABASE_USAGE_SQL = f"""
WITH shredded AS ({SHRED_LOGINS_SQL})
SELECT d.source_id, d.database_id, d.db_name, count(s.source_id) AS n_logins,
       count(DISTINCT lower(rtrim(s.client_hostname))) AS n_hosts,
       min(s.event_timestamp) AS first_login, max(s.event_timestamp) AS last_login
FROM server_databases d LEFT JOIN shredded s ON s.source_id = d.source_id AND s.database_id = d.database_id
GROUP BY d.source_id, d.database_id, d.db_name
"""

DATABASE_MOVE_GROUPS_SQL = f"""
WITH RECURSIVE {_REGISTRY_CTE},
catalog AS (SELECT DISTINCT source_id, lower(rtrim(db_name)) AS db_name, source_id || '/' || lower(rtrim(db_name)) AS node
            FROM server_databases WHERE lower(rtrim(db_name)) NOT IN ('master', 'tempdb', 'model', 'msdb')),
uses AS (SELECT DISTINCT c.node, c.source_id, lower(rtrim(host_name)) || chr(1) || lower(rtrim(program_name)) || chr(1) || lower(rtrim(login_name)) AS client
         FROM registry r JOIN catalog c ON c.source_id = r.source_id AND c.db_name = lower(rtrim(r.db_name))),
tools AS (SELECT client FROM uses GROUP BY client HAVING count(DISTINCT source_id) > 3),
ties AS (SELECT DISTINCT a.node AS a, b.node AS b FROM uses a JOIN uses b USING (client) WHERE client NOT IN (SELECT client FROM tools)),
reached AS (SELECT node, node AS other FROM catalog UNION SELECT r.node, t.b FROM reached r JOIN ties t ON t.a = r.other),
placed AS (SELECT node, min(other) AS move_group, count(*) AS n_databases FROM reached GROUP BY node)
SELECT c.source_id, c.db_name, (SELECT count(*) FROM uses u WHERE u.node = c.node) AS n_clients, move_group, n_databases
FROM catalog c JOIN placed USING (node)
"""

ACCOUNT_REPORT_SQL = f"""
WITH {_REGISTRY_CTE}, {_LEDGER_CTE},
used AS (SELECT lower(rtrim(login_name)) AS login_name, count(DISTINCT source_id) AS n_servers,
                count(DISTINCT lower(rtrim(host_name))) AS n_hosts, count(*) AS n_identities,
                min(first_seen) AS first_seen, max(last_active) AS last_active FROM registry GROUP BY 1),
failed AS (SELECT lower(rtrim(login_name)) AS login_name, count(*) AS n_failures, max(failed_at) AS last_failed
           FROM ledger GROUP BY 1)
SELECT login_name, coalesce(n_servers, 0) AS n_servers, coalesce(n_hosts, 0) AS n_hosts,
       coalesce(n_identities, 0) AS n_identities, first_seen, last_active,
       coalesce(n_failures, 0) AS n_failures, last_failed
FROM used FULL JOIN failed USING (login_name)
"""

FAILURE_STREAKS_SQL = f"""
WITH {_DECODED}, {_LEDGER_CTE},
successes AS (SELECT DISTINCT source_id, lower(rtrim(username)) AS login_name, event_timestamp AS at
              FROM decoded WHERE NOT is_cached AND event_timestamp IS NOT NULL),
failed AS (SELECT source_id, lower(rtrim(login_name)) AS login_name, failed_at, client_net_address
           FROM ledger WHERE rtrim(login_name) <> ''),
followed AS (SELECT f.*, s.at AS succeeded_at FROM failed f ASOF LEFT JOIN successes s
             ON f.source_id = s.source_id AND f.login_name = s.login_name AND f.failed_at <= s.at)
SELECT source_id, login_name, min(failed_at) AS first_failed, max(failed_at) AS last_failed, count(*) AS n_failures,
       count(DISTINCT client_net_address) AS n_addresses, succeeded_at
FROM followed GROUP BY source_id, login_name, succeeded_at
"""


def _registry_of(days: str) -> str:
    """A registry over the valid logins of some days."""
    dated = "dated AS (SELECT *, max(event_date) OVER (PARTITION BY identity_key) AS last_day FROM valid"
    return _REGISTRY_CTE.replace(dated, f"{dated} WHERE {days}")


REGISTRY_SNAPSHOT_DIFF_SQL = f"""
WITH old AS (WITH {_registry_of("event_date < DATE '2026-10-20'")} SELECT * FROM registry),
new AS (WITH {_registry_of("event_date >= DATE '2026-10-10'")} SELECT * FROM registry)
SELECT {', '.join(f'CASE WHEN n.identity_key IS NULL THEN o.{c} ELSE n.{c} END AS {c}' for c in _SPELLED)},
       CASE WHEN o.identity_key IS NULL THEN 'new' WHEN n.identity_key IS NULL THEN 'vanished' ELSE 'refreshed' END AS change,
       o.first_seen AS old_first_seen, o.last_active AS old_last_active, n.first_seen, n.last_active
FROM old o FULL JOIN new n ON o.identity_key = n.identity_key
WHERE o.last_active IS DISTINCT FROM n.last_active
"""

REGISTRY_RELABEL_SQL = f"""
WITH {_REGISTRY_CTE.replace('program_rules r', '(SELECT * FROM program_rules WHERE false) r')},
named AS (
  SELECT * REPLACE (coalesce((SELECT p.label FROM program_rules p
      WHERE (p.column_name = 'client_app_name' AND starts_with(upper(g.program_name), upper(p.prefix)))
         OR (p.column_name = 'session_nt_username' AND starts_with(upper(g.original_login_name), upper(p.prefix)))
      ORDER BY p.rule_order LIMIT 1), g.program_name) AS program_name)
  FROM registry g
),
keyed AS (SELECT * REPLACE ({_IDENTITY_KEY} AS identity_key) FROM named),
latest AS (SELECT *, max(CAST(last_active AS DATE)) OVER (PARTITION BY identity_key) AS last_day FROM keyed)
SELECT {', '.join(f"arg_min({c}, (first_seen, {', '.join(_SPELLED)})) AS {c}" for c in _SPELLED)}, min(first_seen) AS first_seen,
       min(last_active) FILTER (WHERE CAST(last_active AS DATE) = last_day) AS last_active, identity_key
FROM latest GROUP BY identity_key
"""

CAPTURE_ARCHIVE_SQL = f"""
SELECT tracker, source_id, {_FAMILY} AS log_family, CAST(timestamp_utc AS DATE) AS event_date, count(*) AS n_rows,
       min(timestamp_utc) AS first_event, max(timestamp_utc) AS last_event, min(file_name) AS first_file, max(file_name) AS last_file
FROM (SELECT 'logins' AS tracker, * FROM login_capture UNION ALL SELECT 'failures', * FROM failure_capture)
GROUP BY ALL
"""
