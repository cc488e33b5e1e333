"""Stable SHA-256 keys.

Each field is written as ``<length>:<text>`` (or ``~`` for null) so that field
boundaries matter: ('ab', 'c') and ('a', 'bc') give different keys.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from authtrail.functions.text import fold


def _field(c: Column) -> Column:
    s = c.cast("string")
    return F.coalesce(F.concat(F.length(s).cast("string"), F.lit(":"), s), F.lit("~"))


def sha256_of(*cols: Column) -> Column:
    """Lower-case hex SHA-256 of the length-prefixed fields."""
    return F.sha2(F.concat_ws("|", *[_field(c) for c in cols]), 256)


def identity_key(
    source_id: Column,
    host_name: Column,
    program_name: Column,
    db_name: Column,
    nt_user_name: Column,
    login_name: Column,
    original_login_name: Column,
    is_dac: Column,
) -> Column:
    """Join key of a connection identity, blind to case and trailing spaces."""
    texts = [host_name, program_name, db_name, nt_user_name, login_name, original_login_name]
    return sha256_of(
        source_id,
        *[fold(t) for t in texts],
        F.when(is_dac, F.lit("1")).when(~is_dac, F.lit("0")),
    )


def event_key(source_id: Column, file_name: Column, file_offset: Column, event_data: Column) -> Column:
    """Replay-safe identity of one raw event: its position and its payload."""
    return sha256_of(source_id, file_name, file_offset, event_data)
