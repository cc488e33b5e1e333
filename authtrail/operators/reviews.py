"""Reviews of accounts, databases and failed logins across the fleet, and of registry versions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authtrail.functions.text import fold
from authtrail.functions.times import hour_start
from authtrail.operators.components import connected_components
from authtrail.operators.logins import normalize_program
from authtrail.operators.registry import identity_fingerprint, latest_day_first_login
from authtrail.schemas import IDENTITY_TEXT, REGISTRY_COLUMNS
from authtrail.sources.store import run_folder, write_table

_IDENTITY = ["source_id", *IDENTITY_TEXT, "is_dac"]

SYSTEM_DATABASES = ["master", "tempdb", "model", "msdb"]
#: A client that uses databases on more servers than this is a shared tool, such as monitoring or backup.
MOST_SERVERS = 3


def database_usage(logins: DataFrame, databases: DataFrame) -> DataFrame:
    """Logins, client hosts and time range of every catalog database, also of unused ones.

    ``logins`` are shredded login events, cached ones included. Events of databases that the
    catalog lacks count nowhere.
    """
    used = logins.groupBy("source_id", "database_id").agg(
        F.count("*").alias("n_logins"),
        F.countDistinct(fold(F.col("client_hostname"))).alias("n_hosts"),
        F.min("event_timestamp").alias("first_login"),
        F.max("event_timestamp").alias("last_login"),
    )
    return databases.join(used, ["source_id", "database_id"], "left").select(
        "source_id", "database_id", "db_name",
        F.coalesce("n_logins", F.lit(0)).alias("n_logins"), F.coalesce("n_hosts", F.lit(0)).alias("n_hosts"),
        "first_login", "last_login",
    )


def database_move_groups(registry: DataFrame, databases: DataFrame) -> DataFrame:
    """Which databases have to move together in a migration, because the same clients use them.

    A client is a host, program and login name; its databases form one group, also across
    servers, and groups with a database in common are one. Shared tools tie nothing together but
    count as clients. Names are compared and shown without trailing spaces and in lower case;
    system databases are left out, and a database that nobody uses is a group of its own.
    ``move_group`` is the first database of the group, as server and name.

    Each client's databases are tied to the first of them only, so there are no more ties than uses.
    """
    client = ["host_name", "program_name", "login_name"]
    name = fold(F.col("db_name")).alias("db_name")
    catalog = databases.select("source_id", name).where(~F.col("db_name").isin(SYSTEM_DATABASES)).distinct()
    catalog = catalog.withColumn("database", F.concat_ws("/", "source_id", "db_name"))
    uses = registry.select("source_id", name, *[fold(F.col(c)).alias(c) for c in client]).distinct().join(catalog, ["source_id", "db_name"])
    uses = write_table(uses, run_folder(registry.sparkSession, "database-clients"))
    applications = uses.groupBy(*client).agg(F.min("database").alias("a"), F.countDistinct("source_id").alias("servers")).where(F.col("servers") <= MOST_SERVERS)
    tied = connected_components(uses.join(applications, client).select("a", F.col("database").alias("b")))
    placed = catalog.join(tied.withColumnRenamed("node", "database"), "database", "left").withColumn("move_group", F.coalesce("component", "database"))
    return (
        placed.join(uses.groupBy("database").agg(F.count("*").alias("n_clients")), "database", "left")
        .join(placed.groupBy("move_group").agg(F.count("*").alias("n_databases")), "move_group")
        .select("source_id", "db_name", F.coalesce("n_clients", F.lit(0)).alias("n_clients"), "move_group", "n_databases")
    )


def account_report(registry: DataFrame, ledger: DataFrame) -> DataFrame:
    """Where each login name is used, since when, and how often it failed, over all servers.

    Names are compared and shown without trailing spaces and in lower case. A name that only
    one of the tables holds has zero counts and null times for the other.
    """
    name = fold(F.col("login_name")).alias("login_name")
    used = registry.groupBy(name).agg(
        F.countDistinct("source_id").alias("n_servers"),
        F.countDistinct(fold(F.col("host_name"))).alias("n_hosts"),
        F.count("*").alias("n_identities"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_active").alias("last_active"),
    )
    failed = ledger.groupBy(name).agg(F.count("*").alias("n_failures"), F.max("failed_at").alias("last_failed"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return used.join(failed, "login_name", "full_outer").select(
        "login_name", count("n_servers"), count("n_hosts"), count("n_identities"), "first_seen", "last_active",
        count("n_failures"), "last_failed",
    )


def failure_streaks(ledger: DataFrame, logins: DataFrame) -> DataFrame:
    """Failed logins of a name on a server, grouped by the successful login that ended them.

    A failure belongs to the earliest success of its server and name at or after it;
    ``succeeded_at`` is null for failures that none follows. ``logins`` are decoded, uncached
    login events. Empty names are left out.

    The next success is looked for within the failure's clock hour first, then among the
    first successes of later hours. So a name that logs in all the time is split into hours,
    and only one row per hour has to be ordered as a whole.
    """
    key = ["source_id", "login_name"]
    failed = ledger.select("source_id", fold(F.col("login_name")).alias("login_name"), F.col("failed_at").alias("at"),
                           F.lit(None).cast("timestamp_ntz").alias("success"), "client_net_address")
    successes = logins.select("source_id", fold(F.col("username")).alias("login_name"), F.col("event_timestamp").alias("at")).distinct()
    events = failed.unionByName(successes.withColumns({"success": F.col("at"), "client_net_address": F.lit(None).cast("string")}))
    events = events.where((F.col("login_name") != "") & F.col("at").isNotNull()).withColumn("hour", hour_start(F.col("at")))

    later = Window.partitionBy(*key).orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(*key, "hour").agg(F.min("success").alias("first_success"))
    hours = hours.select(*key, "hour", F.min("first_success").over(later).alias("next_success"))
    from_here = Window.partitionBy(*key, "hour").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    followed = events.withColumn("in_hour", F.min("success").over(from_here)).where("success is null").join(hours, [*key, "hour"])
    return followed.groupBy(*key, F.coalesce("in_hour", "next_success").alias("succeeded_at")).agg(
        F.min("at").alias("first_failed"),
        F.max("at").alias("last_failed"),
        F.count("*").alias("n_failures"),
        F.countDistinct("client_net_address").alias("n_addresses"),
    ).select(*key, "first_failed", "last_failed", "n_failures", "n_addresses", "succeeded_at")


def registry_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Identities that are new, vanished or refreshed between two versions of a registry.

    Refreshed means another ``last_active``; other spellings or another ``first_seen`` alone
    are no change. Names are spelled as in the new version, those of vanished identities as
    in the old one.
    """
    both = old.alias("o").join(new.alias("n"), F.col("o.identity_key") == F.col("n.identity_key"), "full_outer")
    in_old, in_new = F.col("o.identity_key").isNotNull(), F.col("n.identity_key").isNotNull()
    change = F.when(~in_old, F.lit("new")).when(~in_new, F.lit("vanished")).when(
        F.col("o.last_active") != F.col("n.last_active"), F.lit("refreshed"))
    return both.select(
        *[F.when(in_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in _IDENTITY],
        change.alias("change"),
        F.col("o.first_seen").alias("old_first_seen"), F.col("o.last_active").alias("old_last_active"),
        F.col("n.first_seen").alias("first_seen"), F.col("n.last_active").alias("last_active"),
    ).where("change is not null")


def relabel_registry(registry: DataFrame, rules: DataFrame | Iterable[Sequence[str]]) -> DataFrame:
    """Apply program rules to a stored registry and merge the identities they make equal.

    A merged identity keeps its earliest ``first_seen``, with that row's spellings, and the
    first login of its latest active day. Without rules nothing changes.
    """
    named = registry.withColumns({"client_app_name": F.col("program_name"), "session_nt_username": F.col("original_login_name")})
    keyed = identity_fingerprint(normalize_program(named, rules)).withColumn("event_date", F.to_date("last_active"))
    merged = keyed.groupBy("identity_key").agg(
        F.min(F.struct("first_seen", *_IDENTITY)).alias("f"), latest_day_first_login(ts_col="last_active").alias("l"))
    return merged.select("f.*", F.col("l.ts").alias("last_active"), "identity_key").select(*REGISTRY_COLUMNS)
