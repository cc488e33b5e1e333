"""What deserves a second look: new kinds of connections, mistyped names, unusual hours; and an export for outsiders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.functions.text import fold
from authtrail.functions.times import hour_start
from authtrail.schemas import IDENTITY_TEXT

#: Hours count as unusual beyond this many times the usual spread.
SPREADS = 3


def new_connection_triage(registry: DataFrame) -> DataFrame:
    """What was new about each registered connection when it first appeared.

    A connection's login name is new, or its server, host or program is new for that name, if
    no connection of the name had it earlier on any server. ``n_new`` counts the new ones, so
    the odd connections sort first. The first times are aggregated before they are joined back,
    so a service account that connects from everywhere is in no single task.
    """
    name = {"login_key": fold(F.col("login_name")), "host_key": fold(F.col("host_name")), "program_key": fold(F.col("program_name"))}
    rows = registry.select("source_id", *IDENTITY_TEXT, "is_dac", "first_seen").withColumns(name)
    result, flags = rows, {"new_login": [], "new_server": ["source_id"], "new_host": ["host_key"], "new_program": ["program_key"]}
    for flag, of in flags.items():
        first = rows.groupBy("login_key", *of).agg(F.min("first_seen").alias(flag))
        result = result.join(first, ["login_key", *of]).withColumn(flag, F.col("first_seen") == F.col(flag))
    count = reduce(Column.__add__, [F.col(flag).cast("int") for flag in flags])
    return result.select("source_id", *IDENTITY_TEXT, "is_dac", "first_seen", *flags, count.alias("n_new"))


def _shortened(name: Column) -> Column:
    """The name itself and everything that is left of it without one character."""
    without = F.transform(F.sequence(F.lit(1), F.length(name)), lambda k: F.concat(F.substring(name, F.lit(1), k - 1), F.substr(name, k + 1)))
    return F.array_distinct(F.concat(F.array(name), without))


def _one_typo(a: Column, b: Column) -> Column:
    """True if one character inserted, deleted or replaced, or two neighbours swapped, turn ``a`` into ``b``."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda k: F.concat(
        F.substring(a, F.lit(1), k - 1), F.substring(a, k + 1, F.lit(1)), F.substring(a, k, F.lit(1)), F.substr(a, k + 2)) == b)
    distance = F.levenshtein(a, b)
    return (distance == 1) | ((distance == 2) & (F.length(a) == F.length(b)) & swapped)


def mistyped_login_names(unknown: DataFrame, ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Failed login names that no account of their server has, with the accounts one typo away.

    ``unknown`` has source_id and login_name (folded). Two names one typo apart have a
    shortened form in common, so an equality join on these finds them without comparing all
    names. ``n_known_host`` counts the failures from hosts that the account also uses.
    """
    account = registry.select("source_id", fold(F.col("login_name")).alias("account_name"), fold(F.col("host_name")).alias("host")).distinct()
    names = unknown.where("login_name <> ''").select("source_id", "login_name", F.explode(_shortened(F.col("login_name"))).alias("form"))
    accounts = account.where("account_name <> ''").select("source_id", "account_name").distinct()
    accounts = accounts.select("*", F.explode(_shortened(F.col("account_name"))).alias("form"))
    pairs = names.join(accounts, ["source_id", "form"]).select("source_id", "login_name", "account_name").distinct()
    pairs = pairs.where(_one_typo(F.col("login_name"), F.col("account_name")))
    failures = ledger.groupBy("source_id", fold(F.col("login_name")).alias("login_name"), fold(F.col("host_name")).alias("host")).agg(F.count("*").alias("n"))
    known = account.withColumn("known", F.lit(True))
    return pairs.join(failures, ["source_id", "login_name"]).join(known, ["source_id", "account_name", "host"], "left").groupBy(
        "source_id", "login_name", "account_name").agg(
        F.sum("n").alias("n_failures"), F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).alias("n_known_host"))


def unusual_login_hours(capture: DataFrame) -> DataFrame:
    """Hours in which a server's capture holds far more or far fewer events than in the same hour of other weeks.

    Repeated rows count once, whatever their payload. A server has all hours of every day on
    which any server has rows, so silence shows. ``usual`` is the median over the hours of one
    weekday and hour of day, ``spread`` the median distance from it.
    """
    payload = F.sha2("event_data", 256).alias("payload")
    events = capture.select("source_id", "file_name", "file_offset", "timestamp_utc", payload).distinct()
    counts = events.groupBy("source_id", hour_start(F.col("timestamp_utc")).alias("hour_start")).agg(F.count("*").alias("n_events"))
    days = [row[0] for row in capture.select(F.to_date("timestamp_utc")).distinct().collect()]  # the days of the capture, a few thousand at most
    days = F.array(*map(F.lit, days)) if days else F.array().cast("array<date>")
    hours = capture.select("source_id").distinct().select("source_id", F.explode(days).alias("day")).select(
        "source_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), "day")
    hours = hours.select("source_id", "hour", F.weekday("day").alias("weekday"), (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours="hour")).alias("hour_start"))
    found = hours.join(counts, ["source_id", "hour_start"], "left").fillna(0, ["n_events"])
    alike = ["source_id", "weekday", "hour"]
    found = found.join(found.groupBy(*alike).agg(F.median("n_events").alias("usual")), alike)
    distance = F.abs(F.col("n_events") - F.col("usual"))
    found = found.join(found.groupBy(*alike).agg(F.median(distance).alias("spread")), alike)
    return found.where(distance > SPREADS * F.greatest("spread", F.lit(1.0))).select("source_id", "hour_start", "n_events", "usual", "spread")


def pseudonym(value: Column, secret: str) -> Column:
    """A stand-in for a name or address that nobody can match to likely values without the secret.

    Values that differ only in case and trailing spaces get the same one; empty ones stay empty.
    """
    name = fold(value)
    keyed = F.sha2(F.concat(F.lit(secret), F.sha2(F.concat(F.lit(secret), name), 256)), 256)
    return F.when(name == "", F.lit("")).otherwise(F.substring(keyed, 1, 32))


def shareable_events(logins: DataFrame, ledger: DataFrame, secret: str) -> DataFrame:
    """Valid logins and failures with servers, people, hosts and addresses replaced by pseudonyms.

    One secret gives the same pseudonyms in every column and for later captures.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    hide = lambda name: pseudonym(F.col(name), secret).alias(name)

    def shared(rows: DataFrame, tracker: str, address: Column, time: str) -> DataFrame:
        return rows.select(F.lit(tracker).alias("tracker"), hide("source_id"), hide("host_name"), "program_name", "db_name", hide("nt_user_name"),
                           hide("login_name"), hide("original_login_name"), address.alias("client_net_address"), F.col(time).alias("event_time"))

    return shared(logins, "logins", F.lit(None).cast("string"), "event_timestamp").union(
        shared(ledger, "failures", hide("client_net_address"), "failed_at"))
