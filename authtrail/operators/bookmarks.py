"""Bookmarks: where each server's capture was last read, per tracker and log family.

A bookmark is the (file, offset) of the newest event of a run's batch; resuming keeps
rows strictly past it, comparing file name first (by code point), then offset. The
log family is the rollover-free root of the file name, so each capture session of a
server (a reinstall starts a new one) has its own bookmarks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authtrail.functions.text import log_family as log_family_of
from authtrail.schemas import BOOKMARK_COLUMNS

#: What tells one bookmark from another.
BOOKMARK_KEY = ["source_id", "tracker", "log_family", "timestamp_utc"]

#: Bookmarks older than the current UTC hour minus this many hours are purged.
RETENTION_HOURS = 24


def log_family(raw: DataFrame) -> DataFrame:
    """Add ``log_family``, the file name's rollover-free root."""
    return raw.withColumn("log_family", log_family_of(F.col("file_name")))


def _newest(cols: list[str]) -> Column:
    return F.max(F.struct(*[F.col(c) for c in cols]))


def latest_bookmark(marks: DataFrame) -> DataFrame:
    """Newest bookmark per (source, tracker, log family)."""
    newest = _newest(["timestamp_utc", "file_name", "file_offset"]).alias("m")
    picked = marks.groupBy("source_id", "tracker", "log_family").agg(newest)
    return picked.select(
        "source_id", "tracker", "log_family",
        F.col("m.timestamp_utc").alias("timestamp_utc"),
        F.col("m.file_name").alias("file_name"),
        F.col("m.file_offset").alias("file_offset"),
    ).select(*BOOKMARK_COLUMNS)


def batch_high_water_mark(raw: DataFrame) -> DataFrame:
    """Position of the newest-timestamp event per (source, log family) of a batch.

    Ties go to the greatest file name, then offset. With late rows this need not be
    the furthest position.
    """
    newest = _newest(["timestamp_utc", "file_name", "file_offset"]).alias("m")
    picked = log_family(raw).groupBy("source_id", "log_family").agg(newest)
    return picked.select(
        "source_id", "log_family",
        F.col("m.timestamp_utc").alias("timestamp_utc"),
        F.col("m.file_name").alias("file_name"),
        F.col("m.file_offset").alias("file_offset"),
    )


def _marks_for(marks: DataFrame, tracker: str | None) -> DataFrame:
    if tracker is not None:
        marks = marks.filter(F.col("tracker") == tracker)
    return latest_bookmark(marks).select(
        "source_id",
        "log_family",
        F.col("file_name").alias("mark_file"),
        F.col("file_offset").alias("mark_offset"),
    )


def past_marks(raw: DataFrame, newest_marks: DataFrame) -> DataFrame:
    """Rows past their family's mark (mark_file, mark_offset); all rows of a family without one."""
    rows = log_family(raw)
    j = rows.join(newest_marks, ["source_id", "log_family"], "left")
    past = F.struct(F.col("file_name"), F.col("file_offset")) > F.struct(F.col("mark_file"), F.col("mark_offset"))
    return j.filter(F.col("mark_file").isNull() | past).select(*raw.columns)


def resume_scan(raw: DataFrame, marks: DataFrame, tracker: str | None = None) -> DataFrame:
    """Rows past their family's newest bookmark; all rows of a family without one."""
    return past_marks(raw, _marks_for(marks, tracker))


def present_files(raw: DataFrame) -> DataFrame:
    """Distinct (source, file) of a capture; map-side combined, so it stays small."""
    return raw.select("source_id", F.col("file_name").alias("mark_file")).distinct()


def live_marks(raw: DataFrame, marks: DataFrame, tracker: str | None = None) -> DataFrame:
    """Newest marks whose file is still present in the capture of the same source."""
    newest = _marks_for(marks, tracker)
    return newest.join(present_files(raw), ["source_id", "mark_file"], "left_semi")


def stale_bookmark_rescan(raw: DataFrame, marks: DataFrame, tracker: str | None = None) -> DataFrame:
    """As ``resume_scan``, but a family whose newest mark names a vanished file is reread whole."""
    return past_marks(raw, live_marks(raw, marks, tracker))


def new_bookmarks(batch: DataFrame, tracker: str) -> DataFrame:
    """One bookmark per (source, family) with at least one batch row; empty batch, none."""
    hwm = batch_high_water_mark(batch)
    return hwm.withColumn("tracker", F.lit(tracker)).select(*BOOKMARK_COLUMNS)


def bookmark_append(marks: DataFrame, batch: DataFrame, tracker: str) -> DataFrame:
    """Bookmarks after recording the batch; a mark already present is not added twice.

    Log families have their own marks, also where their newest events have the same time.
    """
    fresh = new_bookmarks(batch, tracker)
    fresh = fresh.join(marks.select(*BOOKMARK_KEY), BOOKMARK_KEY, "left_anti")
    return marks.select(*BOOKMARK_COLUMNS).unionByName(fresh.select(*BOOKMARK_COLUMNS))


def retention_cutoff(now: dt.datetime, hours: int = RETENTION_HOURS) -> dt.datetime:
    """``now`` floored to the hour, minus ``hours``."""
    return now.replace(minute=0, second=0, microsecond=0) - dt.timedelta(hours=hours)


def bookmark_retention(marks: DataFrame, now: dt.datetime, hours: int = RETENTION_HOURS) -> DataFrame:
    """Keep marks at or after the cutoff, and each family's newest mark even if older."""
    cutoff = F.lit(retention_cutoff(now, hours)).cast("timestamp_ntz")
    family = Window.partitionBy("source_id", "tracker", "log_family")
    newest = F.max("timestamp_utc").over(family)
    kept = marks.withColumn("_newest", newest).filter(
        (F.col("timestamp_utc") >= cutoff) | (F.col("timestamp_utc") == F.col("_newest"))
    )
    return kept.select(*BOOKMARK_COLUMNS)


def bookmark_lag(marks: DataFrame, captures: dict[str, DataFrame]) -> DataFrame:
    """Per bookmark family: newest event, rows a stale-aware resume would read, staleness.

    ``captures`` maps a tracker name to its raw capture.
    """
    out = None
    for tracker, raw in captures.items():
        newest = latest_bookmark(marks.filter(F.col("tracker") == tracker))
        present = present_files(raw).withColumn("_present", F.lit(True))
        newest = newest.join(
            present.withColumnRenamed("mark_file", "file_name"), ["source_id", "file_name"], "left"
        ).withColumn("is_stale", F.col("_present").isNull())
        rows = log_family(raw).select("source_id", "log_family", "file_name", "file_offset", "timestamp_utc")
        j = rows.join(
            newest.select(
                "source_id", "log_family",
                F.col("file_name").alias("mark_file"), F.col("file_offset").alias("mark_offset"), "is_stale",
            ),
            ["source_id", "log_family"],
            "inner",
        )
        past = F.struct(F.col("file_name"), F.col("file_offset")) > F.struct(F.col("mark_file"), F.col("mark_offset"))
        per_family = j.groupBy("source_id", "log_family").agg(
            F.max("timestamp_utc").alias("newest_event"),
            F.count(F.when(F.col("is_stale") | past, 1)).alias("unread_rows"),
        )
        lag = newest.join(per_family, ["source_id", "log_family"], "left").select(
            "source_id",
            F.lit(tracker).alias("tracker"),
            "log_family",
            F.col("timestamp_utc").alias("mark_time"),
            "newest_event",
            F.coalesce(F.col("unread_rows"), F.lit(0)).cast("long").alias("unread_rows"),
            "is_stale",
        )
        out = lag if out is None else out.unionByName(lag)
    return out
