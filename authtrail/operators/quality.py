"""Quarantine: rows the registry or the ledger cannot store, each with its reasons.

Instead of failing a whole batch on one bad value, every row is classified in one
pass and gets a ``reasons`` array naming each failed check; valid rows have an empty
array. ``split`` then gives the valid rows and the rejects (raw columns plus reasons).
Valid rows plus rejects plus the rows that are not checked (cached logins, other
event kinds) give back the input exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.schemas import MAX_ADDRESS_LENGTH, MAX_NAME_LENGTH, RAW_COLUMNS


def payload_reasons(event_data: Column, xml_ok: Column) -> Column:
    return F.when(event_data.isNull(), F.array(F.lit("event_data is null"))).when(
        ~xml_ok, F.array(F.lit("event_data is not well-formed xml"))
    )


def value_checks(names: dict[str, int], not_null: list[str] = ()) -> Column:
    """Reasons for null or over-long values (``names`` maps column to maximum length)."""
    checks = []
    for name, limit in names.items():
        c = F.col(name)
        checks.append(F.when(c.isNull(), F.lit(f"{name} is null")))
        checks.append(F.when(F.length(c) > limit, F.lit(f"{name} longer than {limit}")))
    for name in not_null:
        checks.append(F.when(F.col(name).isNull(), F.lit(f"{name} is null")))
    return F.array_compact(F.array(*checks))


LOGIN_NAME_CHECKS = {
    n: MAX_NAME_LENGTH
    for n in ["host_name", "program_name", "db_name", "nt_user_name", "login_name", "original_login_name"]
}
FAILURE_NAME_CHECKS = {**LOGIN_NAME_CHECKS, "client_net_address": MAX_ADDRESS_LENGTH}


def split(classified: DataFrame, checked: Column) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejects) of a classified frame; ``checked`` marks rows that are checked."""
    valid = classified.filter(checked & (F.size("reasons") == 0))
    rejects = classified.filter(F.size("reasons") > 0).select(*RAW_COLUMNS, "reasons")
    return valid, rejects
