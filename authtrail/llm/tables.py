"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.sources.store import run_folder, write_table

_ROW_BITS = 33
#: Most marks that ids are reduced to before rows are joined with them (16 bytes each on every executor).
ID_MARKS = 1 << 22


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return it read back.

    What follows starts from the written rows: a lost executor costs no earlier step again,
    and rows that depend on how the work was divided stay as they were first computed.
    """
    return write_table(df, run_folder(df.sparkSession, name))


def _by_mark(rows: DataFrame, ids: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` may be among ``ids``, and rows whose column is not; no row is moved."""
    def mark(key):
        return F.pmod(F.xxhash64(key.cast("long")), F.lit(ID_MARKS))

    marks = F.broadcast(ids.where(F.col(column).isNotNull()).select(mark(F.col(column)).alias("_mark")).distinct())
    held = rows[column].isNotNull() & (mark(rows[column]) == marks["_mark"])
    return rows.join(marks, held, "left_semi"), rows.join(marks, held, "left_anti")


def with_ids(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows whose ``column``, a whole number, is among ``ids`` (a table with that column).

    A plain join with more ids than Spark broadcasts shuffles all rows, long texts included.
    Here every executor gets a bounded number of marks made from the ids, and only rows with
    such a mark are joined. Many more ids than ``ID_MARKS`` make more rows move, never wrong ones stay.
    """
    return _by_mark(rows, ids, column)[0].join(ids.select(column), column, "left_semi").select(*rows.columns)


def without_ids(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows whose ``column`` is null or not among ``ids``; moves as few rows as ``with_ids``.

    ``rows`` are read twice, so they should be stored or cheap to make.
    """
    marked, others = _by_mark(rows, ids, column)
    return others.union(marked.join(ids.select(column), column, "left_anti").select(*rows.columns))


def numbered(df: DataFrame, order: list, name: str, row_number: str = "row_number") -> DataFrame:
    """Number all rows from 0 in the given order, whatever their number, and store them.

    Rows are split by ranges of the order, so no task sees more than its share; a count per
    range then gives each range's first number. Rows equal in the whole order are numbered
    in any order.
    """
    spread = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(spread.withColumn("_place", F.monotonically_increasing_id()), name)
    part = F.shiftright("_place", _ROW_BITS).alias("_part")
    counts = placed.groupBy(part).agg(F.count("*").alias("_rows")).orderBy("_part").collect()
    first, total = {}, 0
    for row in counts:
        first[row["_part"]] = total
        total += row["_rows"]
    starts = df.sparkSession.createDataFrame(list(first.items()) or [(0, 0)], "_part long, _start long")
    return placed.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(
        row_number, F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    ).drop("_part", "_start", "_place")


def most_frequent(counts: DataFrame, column: str, limit: int) -> DataFrame:
    """The rows with the highest counts, ``limit`` rows at most and never part of a tie.

    A histogram of the counts gives the lowest count that still fits, so nothing is sorted.
    Counts within 3% of one another share a bar.
    """
    bar = F.floor(F.log2(F.col(column).cast("double")) * 24)
    left, lowest = limit, None
    for row in counts.where(F.col(column) > 0).groupBy(bar.alias("bar")).agg(F.count("*").alias("n")).orderBy(F.desc("bar")).collect():
        left -= row["n"]
        if left < 0:
            break
        lowest = row["bar"]
    return counts.where((F.col(column) > 0) & (bar >= lowest)) if lowest is not None else counts.limit(0)


def sample_of(df: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, or all if there are fewer, picked by a hash of ``key``.

    The same rows are picked however they are stored, and none is sorted or moved for it.
    """
    rows = df.count()
    share = 1.0 if rows <= size else size / rows
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))
