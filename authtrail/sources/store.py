"""Stores for the registry, the ledger, bookmarks and rejects.

Plain Parquet cannot be updated in place, and overwriting a table that is being read
fails. So mutable tables are *versioned snapshots*: version ``n`` lives in
``<path>/v=<n>_<attempt>`` and counts only once Spark's commit has written its
``_SUCCESS`` marker. Readers take the highest committed version (and of a version,
its latest committed attempt). A run that is retried writes a new attempt of the
same version number, reading a version below its own. Nothing is overwritten or
deleted. One writer per table is assumed.

The ledger grows by appends, each an attempt of its own number, partitioned by
``event_date``. All committed appends together are the ledger.

All stores live under the shared folder named by ``spark.checkpoint.dir``, which a
cluster points at storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def storage_root(spark: SparkSession) -> str:
    """Shared folder for job output: the session's checkpoint folder.

    When no checkpoint folder is configured and Spark runs in local mode, a fresh
    folder is created and set as the checkpoint folder. On a cluster the setting is
    required, because a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="authtrail-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job."""
    return f"{storage_root(spark)}/authtrail/{job}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


class Attempts:
    """Numbered outputs (table versions, stream batches) that are never overwritten.

    Output ``n`` is written to ``<path>/<prefix><n>_<attempt>``, a folder no earlier
    attempt used, and counts once Spark's commit has written its ``_SUCCESS`` marker.
    A retried or re-run output is a second attempt of the same number; readers take
    the most recently committed attempt of each number. Nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str, prefix: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.prefix = prefix

    def new_path(self, number: int) -> str:
        return f"{self.path}/{self.prefix}{number:08d}_{uuid.uuid4().hex[:12]}"

    def committed(self) -> dict[int, str]:
        """Number -> path of its most recently committed attempt (one folder listing)."""
        fs, jpath = _fs(self.spark, self.path)
        if not fs.exists(jpath):
            return {}
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        chosen: dict[int, tuple[int, str]] = {}
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith(self.prefix)):
                continue
            marker = hadoop_path(status.getPath(), "_SUCCESS")
            if not fs.exists(marker):
                continue
            number = int(name[len(self.prefix):].split("_", 1)[0])
            stamp = fs.getFileStatus(marker).getModificationTime()
            if number not in chosen or stamp >= chosen[number][0]:
                chosen[number] = (stamp, status.getPath().toString())
        return {n: p for n, (_, p) in chosen.items()}

    def write(self, df: DataFrame, number: int) -> str:
        path = self.new_path(number)
        df.write.mode("errorifexists").parquet(path)
        return path


class VersionedTable:
    """A table kept as numbered snapshot versions under one folder."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.attempts = Attempts(spark, self.path, "v=")

    def committed_versions(self) -> list[int]:
        """Versions whose write completed, in ascending order (a folder listing)."""
        return sorted(self.attempts.committed())

    def latest_version(self, below: int | None = None) -> int | None:
        versions = [v for v in self.committed_versions() if below is None or v < below]
        return versions[-1] if versions else None

    def read(self, version: int | None = None, below: int | None = None) -> DataFrame:
        """A committed version (the latest, or the latest below ``below``); empty if none."""
        committed = self.attempts.committed()
        if version is None:
            version = self.latest_version(below=below)
        if version is None or version not in committed:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(committed[version])

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as a new attempt of ``version`` and read it back."""
        path = self.attempts.write(df.select(*self.schema.fieldNames()), version)
        return self.spark.read.schema(self.schema).parquet(path)

    def next_version(self) -> int:
        latest = self.latest_version()
        return 1 if latest is None else latest + 1


class ChangedRowsTable(VersionedTable):
    """A versioned table of which most versions hold only the rows that changed.

    Rows with one ``key`` replace one another. A version is the latest full snapshot up to it
    with the changes since, merged on reading; ``compact`` turns them into a new snapshot, so
    readers never merge many. A version whose changes were written again counts once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str):
        super().__init__(spark, path, schema)
        self.key = key
        self.changes = Attempts(spark, f"{self.path}/changes", "v=")

    def committed_versions(self) -> list[int]:
        return sorted({*self.attempts.committed(), *self.changes.committed()})

    def _since_snapshot(self, version: int) -> tuple[int, dict[int, str]]:
        """The snapshot that ``version`` builds on (0 for none), and the changes since."""
        base = max((v for v in self.attempts.committed() if v <= version), default=0)
        return base, {v: p for v, p in self.changes.committed().items() if base < v <= version}

    def read(self, version: int | None = None, below: int | None = None) -> DataFrame:
        version = version or self.latest_version(below=below)
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        base, later = self._since_snapshot(version)
        rows = super().read(base) if base else self.spark.createDataFrame([], self.schema)
        if not later:
            return rows
        row = F.struct(*self.schema.fieldNames()).alias("row")
        changed = reduce(DataFrame.union, [self.spark.read.schema(self.schema).parquet(p).select(self.key, F.lit(v).alias("v"), row) for v, p in later.items()])
        newest = changed.groupBy(self.key).agg(F.max_by("row", "v").alias("row")).select("row.*")
        return rows.join(newest.select(self.key), self.key, "left_anti").select(*newest.columns).union(newest)

    def write_changes(self, rows: DataFrame, version: int) -> None:
        """Write only the new and changed rows of ``version``."""
        self.changes.write(rows.select(*self.schema.fieldNames()), version)

    def compact(self, below: int, after: int = 20) -> None:
        """Store the version before ``below`` as a snapshot if it merges ``after`` changes or more."""
        version = self.latest_version(below=below)
        if version is not None and len(self._since_snapshot(version)[1]) >= after:
            self.write(self.read(version), version)


class LedgerStore:
    """Failure ledger: numbered appends, each partitioned by ``event_date``.

    An append counts once its write has committed. One that stopped halfway is not seen, and
    a retry under the same number takes the place of an earlier attempt, so nothing is lost
    or doubled.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.schema = schema
        self.attempts = Attempts(spark, path.rstrip("/"), "append=")

    def read(self, below: int | None = None) -> DataFrame:
        """All committed appends, or those numbered below ``below``."""
        paths = [p for n, p in self.attempts.committed().items() if below is None or n < below]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.attempts.path).parquet(*paths).select(*self.schema.fieldNames())

    def append(self, rows: DataFrame, number: int | None = None) -> None:
        """Write one append; without a number it follows the last one.

        Spark's rebalancing collects a day's rows in few files and splits a large day.
        """
        if number is None:
            number = max(self.attempts.committed(), default=0) + 1
        (
            rows.select(*self.schema.fieldNames())
            .hint("rebalance", "event_date")
            .sortWithinPartitions("event_date", "login_name", "program_name")
            .write.mode("errorifexists")
            .partitionBy("event_date")
            .parquet(self.attempts.new_path(number))
        )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a complete table to a new path and return it read back (cutting the lineage)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
