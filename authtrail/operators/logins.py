"""Login event transforms: decoding, program-name rules, database lookup, times."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.functions.text import starts_with_ci
from authtrail.functions.times import legacy_stored_time

#: Default program-name rule: every Database Mail session reports a new program name,
#: so they are collapsed to one label. (column, case-insensitive prefix, label).
DEFAULT_PROGRAM_RULES = [("client_app_name", "DatabaseMail - ", "DatabaseMail")]

_RULE_COLUMNS = {"client_app_name", "session_nt_username"}


def _flag(c: Column) -> Column:
    return F.coalesce(F.lower(F.rtrim(c)) == F.lit("true"), F.lit(False))


def decode_login_fields(logins: DataFrame) -> DataFrame:
    """Missing user name becomes ''; ``is_dac``/``is_cached`` are true only for the text true.

    The flags ignore case and trailing spaces; null, '1', '0' and anything else are false.
    """
    return logins.withColumns(
        {
            "username": F.coalesce(F.col("username"), F.lit("")),
            "is_dac": _flag(F.col("is_dac")),
            "is_cached": _flag(F.col("is_cached")),
        }
    )


def drop_cached_logins(logins: DataFrame) -> DataFrame:
    """Drop cached logins, which carry no user names."""
    return logins.filter(~F.col("is_cached"))


def program_rules_list(rules: DataFrame | Iterable[Sequence[str]]) -> list[tuple[str, str, str]]:
    """Rules as (column, prefix, label) in rule order.

    A rule table is configuration that people write; it is read to the driver once to
    build one expression, whatever the number of rules.
    """
    if isinstance(rules, DataFrame):
        rows = rules.orderBy("rule_order").collect()
        listed = [(r["column_name"], r["prefix"], r["label"]) for r in rows]
    else:
        listed = [tuple(r) for r in rules]
    for column, _, _ in listed:
        if column not in _RULE_COLUMNS:
            raise ValueError(f"program rule on unknown column {column!r}")
    return listed


def program_rule_label(rules: list[tuple[str, str, str]]) -> Column:
    """Label of the first matching rule, or null. A null column value matches nothing."""
    expr = None
    for column, prefix, label in rules:
        cond = F.coalesce(starts_with_ci(F.col(column), prefix), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(None).cast("string") if expr is None else expr


def normalize_program(
    logins: DataFrame,
    rules: DataFrame | Iterable[Sequence[str]] = DEFAULT_PROGRAM_RULES,
    label_column: str | None = None,
) -> DataFrame:
    """Add ``program_name``: the first matching rule's label, else ``client_app_name``.

    A rule matches when its column starts with its prefix, ignoring case. The prefix
    is literal text; its backslash is an ordinary character. With ``label_column``
    the matched label (null for no match) is also kept.
    """
    label = program_rule_label(program_rules_list(rules))
    out = logins.withColumn("program_name", F.coalesce(label, F.col("client_app_name")))
    if label_column:
        out = out.withColumn(label_column, label)
    return out


def resolve_database(events: DataFrame, databases: DataFrame) -> DataFrame:
    """Add ``db_name`` from the event's server catalog; unknown or null ids give null.

    The catalog holds one row per (source_id, database_id), so each event keeps exactly
    one row (copies of a catalog row are reduced to one first). Spark broadcasts the
    catalog when its size allows and otherwise shuffles.
    """
    catalog = databases.groupBy(
        F.col("source_id").alias("_db_source"), F.col("database_id").alias("_db_id")
    ).agg(F.min("db_name").alias("db_name"))
    cond = (F.col("source_id") == F.col("_db_source")) & (F.col("database_id") == F.col("_db_id"))
    return events.join(catalog, cond, "left").drop("_db_source", "_db_id")


def event_time_columns(events: DataFrame) -> DataFrame:
    """Add ``event_time`` (microseconds kept) and ``event_date``, its UTC calendar date."""
    return events.withColumns(
        {"event_time": F.col("event_timestamp"), "event_date": F.to_date(F.col("event_timestamp"))}
    )


def legacy_time_rounding(events: DataFrame) -> DataFrame:
    """Add ``stored_time``: the event time rounded to 1/300 second as the old store kept it.

    ``event_date`` still comes from the unrounded time.
    """
    return events.filter(F.col("event_timestamp").isNotNull()).withColumns(
        {
            "stored_time": legacy_stored_time(F.col("event_timestamp")),
            "event_date": F.to_date(F.col("event_timestamp")),
        }
    )
