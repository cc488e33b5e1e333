"""Streaming queries over capture exports that arrive as files.

* The registry stream applies one replay-safe upsert per micro-batch in
  ``foreachBatch``; micro-batch ``n`` writes the changed rows of registry version
  ``n + 1`` and reads the version below its own, so a batch re-run after a restart
  writes a new attempt of the same version instead of applying its rows twice.
* The ledger stream is stateless and writes to a checkpointed file sink, which
  commits each micro-batch exactly once.
* Daily first logins and hourly failure counts use event-time windows with
  watermarks. Watermarks need zoned timestamps, so UTC wall-clock times are turned
  into instants explicitly (independent of the session time zone) and back.
* Daily first logins and new-identity alerts are chains of two streams. The first looks
  database names up per micro-batch and writes valid logins; the second reads these. The
  first may write a micro-batch twice around a restart, which neither of the others minds.
* New-identity alerts keep one flag per identity as streaming state, so a micro-batch costs
  what its own identities cost, however many came before. State never expires.

Late rows are never dropped by the registry, ledger and alert streams.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from authtrail.functions.text import fold
from authtrail.functions.times import instant_to_ntz, ntz_to_instant
from authtrail.operators import failures as fl
from authtrail.operators import registry as rg
from authtrail.operators.logins import program_rules_list
from authtrail.operators.quality import split
from authtrail.schemas import IDENTITY_TEXT, LEDGER_COLUMNS, RAW, REJECT_COLUMNS
from authtrail.sources.store import Attempts, ChangedRowsTable

#: Default trigger: run until caught up, then stop. A scheduled deployment passes
#: ``{"processingTime": "15 minutes"}`` instead.
CATCH_UP = {"availableNow": True}

#: What the stream of valid logins hands on.
VALID_LOGIN = T.StructType([
    *[T.StructField(c, T.StringType()) for c in ("identity_key", "source_id", *IDENTITY_TEXT)], T.StructField("is_dac", T.BooleanType()),
    T.StructField("event_timestamp", T.TimestampNTZType()), T.StructField("file_name", T.StringType()),
    T.StructField("file_offset", T.LongType()), T.StructField("event_data", T.StringType())])

STREAM_LEDGER_COLUMNS = [*LEDGER_COLUMNS, "file_name", "file_offset", "timestamp_utc", "reasons"]


def capture_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Capture exports under ``path`` as a stream with the fixed raw schema.

    ``path`` is a folder (new files are picked up as they land) or a single file.
    """
    reader = spark.readStream.schema(RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not path.endswith("/"):
        # Streaming sources need a folder as base path, so the file is matched by a
        # glob under its own folder.
        parent, name = os.path.split(path.rstrip("/"))
        reader = reader.option("basePath", parent)
        glob = f"{parent}/{name[:-1]}[{name[-1]}]"
        return reader.parquet(glob)
    return reader.parquet(path)


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, **kw) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP))
    for k, v in kw.items():
        writer = getattr(writer, k)(*v) if isinstance(v, tuple) else getattr(writer, k)(v)
    return writer.start()


def start_registry_stream(
    raw_stream: DataFrame,
    read_databases: Callable[[], DataFrame],
    read_rules: Callable[[], DataFrame | Iterable[Sequence[str]]],
    registry: ChangedRowsTable,
    rejects_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``registry`` current: one upsert per micro-batch; rejects written per batch.

    A micro-batch writes only the identities it changes; now and then they are merged.

    Catalog and rules are read anew for every micro-batch, so logins to a database that was
    added while the stream runs find its name.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        classified = rg.classify_logins(batch, read_databases(), program_rules_list(read_rules()))
        valid, rejects = split(classified, F.col("category") == F.lit("login"))
        Attempts(batch.sparkSession, rejects_path, "batch=").write(rejects.select(*REJECT_COLUMNS), batch_id)
        registry.compact(below=version)
        registry.write_changes(rg.changed_registry_rows(registry.read(below=version), rg.first_login_per_day(valid)), version)

    return raw_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(
        **(trigger or CATCH_UP)
    ).start()


def ledger_stream(raw_stream: DataFrame, databases: DataFrame) -> DataFrame:
    """Ledger rows and rejects of a failure stream, as one frame flagged by ``reasons``."""
    rows = fl.candidate_failures(raw_stream, databases)
    rows = fl.with_event_key(rows.withColumn("event_date", F.to_date("failed_at")))
    return rows.select(*STREAM_LEDGER_COLUMNS)


def start_ledger_stream(
    raw_stream: DataFrame, read_databases: Callable[[], DataFrame], path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append ledger rows and rejects, one committed output per micro-batch (see read_batches).

    The catalog is read anew for every micro-batch.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        Attempts(batch.sparkSession, path, "batch=").write(ledger_stream(batch, read_databases()), batch_id)

    return raw_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(
        **(trigger or CATCH_UP)
    ).start()


def start_valid_login_stream(
    raw_stream: DataFrame,
    read_databases: Callable[[], DataFrame],
    read_rules: Callable[[], DataFrame | Iterable[Sequence[str]]],
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the valid logins of each micro-batch to ``path``, for another stream to read.

    Catalog and rules are read anew for every micro-batch.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        valid = split(rg.classify_logins(batch, read_databases(), program_rules_list(read_rules())), F.col("category") == F.lit("login"))[0]
        valid.select(*VALID_LOGIN.fieldNames()).write.mode("append").parquet(path)

    return raw_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(
        **(trigger or CATCH_UP)
    ).start()


def valid_login_stream(spark: SparkSession, path: str) -> DataFrame:
    """Valid logins that another stream wrote to ``path``."""
    return spark.readStream.schema(VALID_LOGIN).parquet(path)


def first_login_per_day_stream(valid_stream: DataFrame, delay: str = "6 hours") -> DataFrame:
    """Each identity's first login per UTC day, emitted once the watermark closes the day."""
    rows = valid_stream.withColumn("_t", ntz_to_instant(F.col("event_timestamp")))
    keys = [F.col("source_id")] + [fold(F.col(c)).alias(c) for c in IDENTITY_TEXT] + [F.col("is_dac")]
    agg = rows.withWatermark("_t", delay).groupBy(F.window("_t", "1 day").alias("w"), *keys).agg(
        F.min("_t").alias("_first")
    )
    return agg.select(
        "source_id",
        *IDENTITY_TEXT,
        "is_dac",
        F.to_date(instant_to_ntz(F.col("w.start"))).alias("event_date"),
        instant_to_ntz(F.col("_first")).alias("first_login"),
    )


def failures_per_hour_stream(ledger_rows: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Failed logins per server and clock hour, emitted once the watermark closes the hour."""
    rows = ledger_rows.withColumn("_t", ntz_to_instant(F.col("failed_at")))
    agg = rows.withWatermark("_t", delay).groupBy("source_id", F.window("_t", "1 hour").alias("w")).agg(
        F.count("*").alias("n_failures")
    )
    return agg.select(
        "source_id",
        instant_to_ntz(F.col("w.start")).alias("window_start"),
        instant_to_ntz(F.col("w.end")).alias("window_end"),
        "n_failures",
    )


def new_identity_alerts(valid_stream: DataFrame) -> DataFrame:
    """Each identity once, in the micro-batch where it first appears, as its earliest login there.

    Ties are as for daily candidates. A hot identity's rows are read piece by piece, and only
    the earliest is kept.
    """
    order = ["event_timestamp", "file_name", "file_offset", "event_data"]

    def first_seen(key: tuple, logins: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            return
        earliest = None
        for piece in logins:
            earliest = pd.concat([earliest, piece]).sort_values(order, kind="stable").head(1)
        state.update((True,))
        yield earliest[VALID_LOGIN.fieldNames()]

    seen = valid_stream.groupBy("identity_key").applyInPandasWithState(first_seen, VALID_LOGIN, "seen boolean", "append", "NoTimeout")
    return seen.select("identity_key", "source_id", *IDENTITY_TEXT, "is_dac", F.col("event_timestamp").alias("first_seen"))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All that a stream emitted: the committed attempt of every batch."""
    paths = list(Attempts(spark, path, "batch=").committed().values())
    if not paths:
        return spark.createDataFrame([], "identity_key string")
    return spark.read.parquet(*paths)
