"""Text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(c: Column) -> Column:
    """Comparison form of a name: trailing spaces removed, lower-cased."""
    return F.lower(F.rtrim(c))


def log_family(file_name: Column) -> Column:
    """Rollover-free root of a capture file name.

    The name up to and including the first underscore of its first ``__``; the whole
    name when it has no ``__``.
    """
    pos = F.instr(file_name, "__")
    return F.when(pos > 0, F.substring(file_name, F.lit(1), pos)).otherwise(file_name)


def starts_with_ci(c: Column, prefix: str) -> Column:
    """Case-insensitive prefix test; the prefix is literal text (no wildcards)."""
    return F.upper(c).startswith(prefix.upper())
