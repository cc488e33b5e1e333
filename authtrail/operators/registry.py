"""Connection registry: validation, daily first logins, rebuild and incremental upsert.

An *identity* is the server plus the six identity texts (host, program, database,
NT user, login, original login), compared with trailing spaces removed and
lower-cased, plus the DAC flag. ``identity_key`` is its SHA-256.

Rows are picked with ``min(struct(order..., payload...))`` inside ``groupBy``: Spark
aggregates partially on the map side before the shuffle, so a hot identity (one
client host may send a tenth of all logins) collapses to one row per task before it
moves, and no window has to hold a whole group.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.functions.keys import identity_key
from authtrail.functions.text import fold
from authtrail.operators.logins import (
    DEFAULT_PROGRAM_RULES,
    decode_login_fields,
    normalize_program,
    resolve_database,
)
from authtrail.operators.quality import payload_reasons, split, value_checks
from authtrail.operators.shred import login_fields, parse_capture
from authtrail.sources.store import run_folder, write_table
from authtrail.schemas import DAILY_COLUMNS, IDENTITY_TEXT, MAX_NAME_LENGTH, RAW_COLUMNS, REGISTRY_COLUMNS

_SPELLED = ["source_id", *IDENTITY_TEXT, "is_dac"]
_POSITION = ["event_timestamp", "file_name", "file_offset"]


def identity_key_column() -> Column:
    return identity_key(*[F.col(c) for c in ["source_id", *IDENTITY_TEXT, "is_dac"]])


def identity_fingerprint(df: DataFrame) -> DataFrame:
    """Add ``identity_key``: SHA-256 of the server, the six folded identity texts and the DAC flag."""
    return df.withColumn("identity_key", identity_key_column())


#: Checks on a login row's own fields, and the catalog check on its database name.
ROW_CHECKS = {n: MAX_NAME_LENGTH for n in IDENTITY_TEXT if n != "db_name"}
DB_CHECKS = {"db_name": MAX_NAME_LENGTH}


def login_events(
    raw: DataFrame, rules: DataFrame | Iterable[Sequence[str]] = DEFAULT_PROGRAM_RULES
) -> DataFrame:
    """Every raw row once, categorised and checked on everything except the catalog.

    Categories: ``malformed`` (null or bad payload), ``other`` (another event kind),
    ``cached`` (cached login) and ``login``. Login rows carry ``host_name``,
    ``program_name`` (after the rules), ``nt_user_name``, ``login_name`` (decoded user
    name), ``original_login_name``, ``database_id``, ``is_dac``, ``event_timestamp``
    and ``event_date``; ``row_reasons`` lists failed checks of the row's own fields.
    """
    shredded = parse_capture(raw.select(*RAW_COLUMNS), lambda event: [event["_name"].alias("kind"), *login_fields(event)])
    shredded = shredded.withColumn("is_login", F.col("xml_ok") & F.col("kind").eqNullSafe("login"))
    rows = normalize_program(decode_login_fields(shredded), rules).select(
        *RAW_COLUMNS,
        F.when(~F.col("xml_ok"), F.lit("malformed"))
        .when(~F.col("is_login"), F.lit("other"))
        .when(F.col("is_cached"), F.lit("cached"))
        .otherwise(F.lit("login"))
        .alias("category"),
        F.col("client_hostname").alias("host_name"),
        "program_name",
        F.col("nt_username").alias("nt_user_name"),
        F.col("username").alias("login_name"),
        F.col("session_nt_username").alias("original_login_name"),
        "database_id",
        "is_dac",
        "event_timestamp",
        F.to_date("event_timestamp").alias("event_date"),
    )
    row_reasons = F.coalesce(
        payload_reasons(F.col("event_data"), F.col("category") != F.lit("malformed")),
        F.when(F.col("category") == F.lit("login"), value_checks(ROW_CHECKS, not_null=["event_timestamp"])),
        F.array().cast("array<string>"),
    )
    return rows.withColumn("row_reasons", row_reasons)


def classify_logins(
    raw: DataFrame,
    databases: DataFrame,
    rules: DataFrame | Iterable[Sequence[str]] = DEFAULT_PROGRAM_RULES,
) -> DataFrame:
    """Every raw row once, with a ``category``, its ``reasons`` and, per row, ``db_name``.

    As :func:`login_events`, plus the database name looked up per row and its check.
    Valid login rows also get ``identity_key``. The per-row lookup suits incremental
    batches; whole-capture aggregates use :func:`identity_groups`, which looks names up
    after aggregating.
    """
    rows = resolve_database(login_events(raw, rules), databases)
    is_login = F.col("category") == F.lit("login")
    reasons = F.when(is_login, F.concat(F.col("row_reasons"), value_checks(DB_CHECKS))).otherwise(F.col("row_reasons"))
    rows = rows.withColumn("reasons", reasons).drop("row_reasons")
    return rows.withColumn("identity_key", F.when(is_login & (F.size("reasons") == 0), identity_key_column()))


def catalog_status(pairs: DataFrame, databases: DataFrame) -> DataFrame:
    """Database name and catalog check (``db_reasons``) for (source_id, database_id) pairs."""
    return resolve_database(pairs, databases).withColumn("db_reasons", value_checks(DB_CHECKS))


def login_rejects(
    raw: DataFrame,
    databases: DataFrame,
    rules: DataFrame | Iterable[Sequence[str]] = DEFAULT_PROGRAM_RULES,
) -> DataFrame:
    """Rejected raw rows with reasons, without looking names up row by row.

    The catalog is consulted once per distinct (server, database id) that login rows
    name; only pairs that fail (unknown ids, names over 128 characters, usually a
    handful) are joined back to the rows.
    """
    return rejects_from_events(login_events(raw, rules), databases)


def rejects_from_events(events: DataFrame, databases: DataFrame) -> DataFrame:
    """:func:`login_rejects` from already classified :func:`login_events` rows."""
    is_login = F.col("category") == F.lit("login")
    pairs = events.filter(is_login).select("source_id", "database_id").distinct()
    bad = catalog_status(pairs, databases).filter(F.size("db_reasons") > 0).select(
        F.col("source_id").alias("_bad_source"), F.col("database_id").alias("_bad_db"), "db_reasons"
    )
    cond = (F.col("source_id") == F.col("_bad_source")) & F.col("database_id").eqNullSafe(F.col("_bad_db"))
    j = events.join(bad, cond, "left")
    reasons = F.when(is_login, F.concat(F.col("row_reasons"), F.coalesce(F.col("db_reasons"), F.array().cast("array<string>"))))
    reasons = reasons.otherwise(F.col("row_reasons"))
    out = j.withColumn("reasons", reasons)
    return out.filter(F.size("reasons") > 0).select(*RAW_COLUMNS, "reasons")


_ROW_TEXT = ["host_name", "program_name", "nt_user_name", "login_name", "original_login_name"]


def identity_groups(
    raw: DataFrame,
    databases: DataFrame,
    rules: DataFrame | Iterable[Sequence[str]] = DEFAULT_PROGRAM_RULES,
    per_day: bool = False,
) -> DataFrame:
    """Valid logins aggregated per identity (and day), names looked up after aggregating.

    First level: valid rows grouped by server, folded texts, DAC flag and *database id*
    (plus day), combining on the map side, so one row per group and task is shuffled. Second
    level: those groups (about one per identity) get their database name from the
    catalog, the name check, the identity key, and are merged by identity. The result
    equals grouping the valid rows by identity directly. Columns: ``identity_key``,
    [``event_date``], ``f`` (earliest row: time, file, offset and spellings),
    ``l`` (first login of the latest day) and ``n_rows``.
    """
    return groups_from_events(login_events(raw, rules), databases, per_day)


def groups_from_events(
    events: DataFrame, databases: DataFrame, per_day: bool = False, merge: bool = True
) -> DataFrame:
    """:func:`identity_groups` from already classified :func:`login_events` rows.

    With ``merge=False`` the name-resolved first-level groups are returned unmerged
    (several rows may share an ``identity_key``), which suits distinct counts.

    Of logins at one time, file and offset, the smallest payload gives the spelling. Payloads
    are too long to carry through the aggregation for that. Instead, a group remembers the
    smallest and the greatest hash of the spellings at its first position; merged groups are
    written, and payloads are read only for those where the two differ.
    """
    ok = events.filter((F.col("category") == F.lit("login")) & (F.size("row_reasons") == 0))
    keys = [F.col("source_id")] + [fold(F.col(c)).alias(f"_k_{c}") for c in _ROW_TEXT]
    keys += [F.col("is_dac"), F.col("database_id")] + ([F.col("event_date")] if per_day else [])
    spelling = F.xxhash64(*_ROW_TEXT)
    pre = ok.groupBy(*keys).agg(
        _pick_first(_POSITION, ["source_id", *_ROW_TEXT, "is_dac"]).alias("p"),
        F.min(F.struct(*_POSITION, spelling.alias("h"))).alias("low"), F.min(F.struct(*_POSITION, F.bitwise_not(spelling).alias("h"))).alias("high"),
        latest_day_first_login().alias("l"), F.count("*").alias("n"))
    resolved = catalog_status(pre, databases).filter(F.size("db_reasons") == 0)
    spelled = {c: F.col("db_name") if c == "db_name" else F.col(f"p.{c}") for c in _SPELLED}
    position = [F.col(f"p.{c}").alias(c) for c in _POSITION]
    ends = F.xxhash64("low.h", "db_name"), F.xxhash64(F.bitwise_not("high.h"), F.col("db_name"))
    group = ["identity_key"] + (["event_date"] if per_day else [])
    staged = resolved.select(
        identity_key(*[spelled[c] for c in _SPELLED]).alias("identity_key"), *group[1:],
        F.struct(*position, *[spelled[c].alias(c) for c in _SPELLED]).alias("f"),
        F.struct(*position, F.least(*ends).alias("h")).alias("low"), F.struct(*position, F.bitwise_not(F.greatest(*ends)).alias("h")).alias("high"), "l", "n")
    if not merge:
        return staged.drop("low", "high")
    merged = staged.groupBy(*group).agg(*[F.min(c).alias(c) for c in ("f", "low", "high", "l")], F.sum("n").alias("n_rows"))
    merged = write_table(merged.withColumn("tied", F.col("low.h") != F.bitwise_not("high.h")).drop("low", "high"), run_folder(merged.sparkSession, "identity-groups"))
    tied = merged.filter("tied").select(*group, *[F.col(f"f.{c}").alias(c) for c in _POSITION], F.col("f.source_id").alias("source_id"))
    if tied.isEmpty():
        return merged.drop("tied")
    rows = identity_fingerprint(resolve_database(ok.join(tied.select("source_id", *_POSITION).distinct(), ["source_id", *_POSITION], "left_semi"), databases))
    settled = rows.join(tied.drop("source_id"), [*group, *_POSITION], "left_semi").groupBy(*group).agg(
        F.min(F.struct("event_data", F.struct(*_POSITION, *_SPELLED).alias("f")))["f"].alias("settled"))
    return merged.join(settled, group, "left").withColumn("f", F.coalesce("settled", "f")).drop("tied", "settled")


def registry_from_capture(
    raw: DataFrame,
    databases: DataFrame,
    rules: DataFrame | Iterable[Sequence[str]] = DEFAULT_PROGRAM_RULES,
    with_counts: bool = False,
) -> DataFrame:
    """``registry_rebuild`` of a whole capture via :func:`identity_groups`.

    With ``with_counts`` the valid-row count of each identity is kept as ``n_rows``.
    """
    return registry_from_events(login_events(raw, rules), databases, with_counts)


def registry_from_events(events: DataFrame, databases: DataFrame, with_counts: bool = False) -> DataFrame:
    """:func:`registry_from_capture` from already classified :func:`login_events` rows."""
    g = groups_from_events(events, databases)
    return g.select(
        *[F.col(f"f.{c}").alias(c) for c in _SPELLED],
        F.col("f.event_timestamp").alias("first_seen"),
        F.col("l.ts").alias("last_active"),
        "identity_key",
        *(["n_rows"] if with_counts else []),
    )


def daily_from_capture(
    raw: DataFrame,
    databases: DataFrame,
    rules: DataFrame | Iterable[Sequence[str]] = DEFAULT_PROGRAM_RULES,
) -> DataFrame:
    """``first_login_per_day`` of a whole capture via :func:`identity_groups`."""
    g = identity_groups(raw, databases, rules, per_day=True)
    return g.select(
        *[F.col(f"f.{c}").alias(c) for c in _SPELLED],
        "event_date",
        F.col("f.event_timestamp").alias("event_timestamp"),
        F.col("f.file_name").alias("file_name"),
        F.col("f.file_offset").alias("file_offset"),
        "identity_key",
    ).select(*DAILY_COLUMNS)


def quarantine_logins(
    raw: DataFrame,
    databases: DataFrame,
    rules: DataFrame | Iterable[Sequence[str]] = DEFAULT_PROGRAM_RULES,
) -> tuple[DataFrame, DataFrame]:
    """(valid login rows, rejects). Cached logins and other kinds are in neither."""
    classified = classify_logins(raw, databases, rules)
    return split(classified, F.col("category") == F.lit("login"))


def valid_logins(
    raw: DataFrame,
    databases: DataFrame,
    rules: DataFrame | Iterable[Sequence[str]] = DEFAULT_PROGRAM_RULES,
) -> DataFrame:
    """Uncached, well-formed login rows that pass every check, with ``identity_key``."""
    return quarantine_logins(raw, databases, rules)[0]


def _pick_first(order: list[str], payload: list[str]) -> Column:
    return F.min(F.struct(*[F.col(c) for c in order + payload]))


def first_login_per_day(valid: DataFrame) -> DataFrame:
    """Each identity's earliest login per UTC day: the registry's candidates.

    Ties go to the smallest file name, then offset, then payload. Spellings are that
    row's. Repeated rows yield one row.
    """
    order = ["event_timestamp", "file_name", "file_offset", "event_data"]
    payload = [c for c in _SPELLED]
    picked = valid.groupBy("identity_key", "event_date").agg(_pick_first(order, payload).alias("r"))
    return picked.select(
        *[F.col(f"r.{c}").alias(c) for c in _SPELLED],
        "event_date",
        F.col("r.event_timestamp").alias("event_timestamp"),
        F.col("r.file_name").alias("file_name"),
        F.col("r.file_offset").alias("file_offset"),
        "identity_key",
    ).select(*DAILY_COLUMNS)


def first_login_per_day_raw(decoded_uncached: DataFrame) -> DataFrame:
    """The old daily grouping: first login per day per raw key, before rules and checks.

    Raw key: source, host, captured program name, the three user names (each folded),
    database id and both flags; nulls group together. Null times are left out.
    """
    texts = ["client_hostname", "client_app_name", "username", "nt_username", "session_nt_username"]
    rows = decoded_uncached.filter(F.col("event_timestamp").isNotNull()).withColumn(
        "event_date", F.to_date("event_timestamp")
    )
    keys = [F.col("source_id")] + [fold(F.col(t)).alias(f"_k_{t}") for t in texts]
    keys += [F.col("database_id"), F.col("is_dac"), F.col("is_cached"), F.col("event_date")]
    order = ["event_timestamp", "file_name", "file_offset", "event_data"]
    picked = rows.groupBy(*keys).agg(_pick_first(order, texts).alias("r"))
    return picked.select(
        "source_id",
        *[F.col(f"r.{t}").alias(t) for t in texts],
        "database_id",
        "is_dac",
        "is_cached",
        "event_date",
        F.col("r.event_timestamp").alias("event_timestamp"),
    )


def latest_day_first_login(date_col: str = "event_date", ts_col: str = "event_timestamp") -> Column:
    """min over (-day, time): the earliest time of the latest day."""
    return F.min(F.struct((-F.unix_date(F.col(date_col))).alias("neg_day"), F.col(ts_col).alias("ts")))


def registry_rebuild(valid: DataFrame, extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """What the incremental upserts converge to, from valid login rows in one pass.

    One row per identity: ``first_seen`` is its earliest login; ``last_active`` is the
    first login of its latest active day (not its latest login). Spellings come from
    the row giving ``first_seen``, with the same tie-breaks as the daily candidates.
    ``extra_aggs`` adds further aggregates of the same pass (for reports).
    """
    order = ["event_timestamp", "file_name", "file_offset", "event_data"]
    aggs = [_pick_first(order, _SPELLED).alias("f"), latest_day_first_login().alias("l")]
    aggs += [v.alias(k) for k, v in (extra_aggs or {}).items()]
    grouped = valid.groupBy("identity_key").agg(*aggs)
    return grouped.select(
        *[F.col(f"f.{c}").alias(c) for c in _SPELLED],
        F.col("f.event_timestamp").alias("first_seen"),
        F.col("l.ts").alias("last_active"),
        "identity_key",
        *(extra_aggs or {}).keys(),
    )


def registry_from_daily(daily: DataFrame, with_days: bool = False) -> DataFrame:
    """The registry from daily candidates (equal to ``registry_rebuild`` of their valid rows).

    Daily candidates are far fewer than logins; use this when the candidates are
    computed anyway, so the logins are parsed and shuffled once. With ``with_days``
    the number of active days (``n_active_days``) is kept.
    """
    batch = _batch_per_identity(daily, with_days)
    return batch.select(
        *[F.col(f"b_first.{c}").alias(c) for c in _SPELLED],
        F.col("b_first.event_timestamp").alias("first_seen"),
        F.col("b_last.ts").alias("last_active"),
        "identity_key",
        *(["n_active_days"] if with_days else []),
    )


def registry_from_legacy(legacy: DataFrame) -> DataFrame:
    """The registry from one that repeats identities and has no identity keys.

    ``legacy`` has the identity columns and two times, ``registered`` and ``updated``. An
    identity keeps its earliest registration, spelled as there, and the first update of its
    latest updated day.
    """
    rows = legacy.select(*_SPELLED, "registered", "updated", F.to_date("updated").alias("updated_day"), identity_key_column().alias("identity_key"))
    merged = rows.groupBy("identity_key").agg(
        _pick_first(["registered"], _SPELLED).alias("f"), latest_day_first_login("updated_day", "updated").alias("l"))
    return merged.select(*[F.col(f"f.{c}").alias(c) for c in _SPELLED], F.col("f.registered").alias("first_seen"), F.col("l.ts").alias("last_active"), "identity_key")


def _batch_per_identity(daily: DataFrame, with_days: bool = False) -> DataFrame:
    """Per identity of a batch of daily candidates: earliest row and latest day's login."""
    first = F.min(F.struct(*[F.col(c) for c in ["event_timestamp", "file_name", "file_offset", *_SPELLED]]))
    aggs = [first.alias("b_first"), latest_day_first_login().alias("b_last")]
    if with_days:
        aggs.append(F.count("*").alias("n_active_days"))
    return daily.groupBy("identity_key").agg(*aggs)


def _upsert(registry: DataFrame, daily: DataFrame) -> DataFrame:
    """Registry full-outer-joined with the batch; new values plus ``change`` and the old time."""
    batch = _batch_per_identity(daily)
    reg = registry.select(*REGISTRY_COLUMNS).withColumn("_in_registry", F.lit(True))
    j = reg.join(batch, "identity_key", "full_outer")
    known = F.col("_in_registry").isNotNull()
    t = F.col("b_last.ts")
    refresh = (
        known
        & t.isNotNull()
        & (F.col("first_seen") < t)
        & (F.col("last_active") < F.to_date(t).cast("timestamp_ntz"))
    )
    cols = {c: F.when(known, F.col(c)).otherwise(F.col(f"b_first.{c}")) for c in _SPELLED}
    cols["first_seen"] = F.when(known, F.col("first_seen")).otherwise(F.col("b_first.event_timestamp"))
    cols["last_active"] = F.when(refresh, t).when(known, F.col("last_active")).otherwise(t)
    out = j.select(
        *[v.alias(k) for k, v in cols.items()],
        "identity_key",
        F.when(~known, F.lit("inserted")).when(refresh, F.lit("refreshed")).alias("change"),
        F.col("last_active").alias("old_last_active"),
    )
    return out


def refresh_last_active(registry: DataFrame, daily: DataFrame) -> DataFrame:
    """Move known identities' ``last_active`` to the first login of their latest batch day.

    It moves when ``first_seen`` is before that login and ``last_active`` is before
    that day's midnight, so at most once per day. No inserts; first_seen, spellings
    and keys never change.
    """
    batch = _batch_per_identity(daily).select("identity_key", "b_last")
    j = registry.select(*REGISTRY_COLUMNS).join(batch, "identity_key", "left")
    t = F.col("b_last.ts")
    refresh = t.isNotNull() & (F.col("first_seen") < t) & (F.col("last_active") < F.to_date(t).cast("timestamp_ntz"))
    return j.withColumn("last_active", F.when(refresh, t).otherwise(F.col("last_active"))).select(*REGISTRY_COLUMNS)


def new_identities(daily: DataFrame, registry: DataFrame) -> DataFrame:
    """One registry row per batch identity the registry lacks (even with several days)."""
    fresh = daily.join(registry.select("identity_key"), "identity_key", "left_anti")
    return registry_from_daily(fresh)


def registry_upsert(registry: DataFrame, daily: DataFrame) -> DataFrame:
    """Apply a batch of daily candidates: refresh known identities, insert new ones.

    Replay-safe: applying the same batch again changes nothing.
    """
    return _upsert(registry, daily).select(*REGISTRY_COLUMNS)


def changed_registry_rows(registry: DataFrame, daily: DataFrame) -> DataFrame:
    """The registry rows that an upsert inserts or refreshes, as they are afterwards.

    Only the registry rows of the batch's identities take part, so the work after reading the
    registry grows with the batch.
    """
    known = registry.join(daily.select("identity_key").distinct(), "identity_key", "left_semi")
    return _upsert(known, daily).filter(F.col("change").isNotNull()).select(*REGISTRY_COLUMNS)


def registry_changes(registry: DataFrame, daily: DataFrame) -> DataFrame:
    """What an upsert changes: inserted identities and refreshed ones, with the old time."""
    out = _upsert(registry, daily).filter(F.col("change").isNotNull())
    return out.select(
        *_SPELLED,
        "change",
        "first_seen",
        F.when(F.col("change") == "inserted", F.lit(None)).otherwise(F.col("old_last_active")).alias("old_last_active"),
        "last_active",
    )


def fingerprint_audit(daily: DataFrame, registry: DataFrame) -> DataFrame:
    """Key drift: registry rows and candidates equal on every identity column, keys differ.

    Pairs need equal source, DAC flag and folded texts, and the registry's first_seen
    at or before the candidate's time. The registry holds one row per identity, so each
    candidate meets at most one row; the join is on the identity recomputed from the
    columns of either side, so drift is found on both.
    """
    reg = registry.select(
        *_SPELLED,
        "first_seen",
        F.col("identity_key").alias("stored_key"),
        identity_key_column().alias("match_key"),
    ).alias("r")
    cand = daily.select(
        identity_key_column().alias("match_key"),
        F.col("identity_key").alias("candidate_key"),
        F.col("event_timestamp").alias("candidate_time"),
        *[fold(F.col(c)).alias(f"c_{c}") for c in IDENTITY_TEXT],
        F.col("source_id").alias("c_source_id"),
        F.col("is_dac").alias("c_is_dac"),
    ).alias("c")
    r, c = (lambda n: F.col(f"r.{n}")), (lambda n: F.col(f"c.{n}"))
    cond = [r("match_key") == c("match_key"), r("source_id") == c("c_source_id"), r("is_dac") == c("c_is_dac")]
    cond += [fold(r(n)) == c(f"c_{n}") for n in IDENTITY_TEXT]
    cond += [r("first_seen") <= c("candidate_time"), r("stored_key") != c("candidate_key")]
    j = reg.join(cand, cond, "inner")
    return j.select(*[r(n).alias(n) for n in _SPELLED], r("first_seen").alias("first_seen"),
                    c("candidate_time").alias("event_timestamp"))
