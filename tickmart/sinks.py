"""Where the jobs store data: whole-table snapshots, the partitioned fact table, quarantine.

Parquet has no row-level update and overwriting a path that the same plan reads
destroys it, so a table rewritten per run (the dimension, staging) is written as
a new *version* folder and readers take the latest version that Spark's commit
marked complete (``_SUCCESS``). A failed write leaves the previous version in
force. The fact table is insert-only, partitioned by window date and registered
in the session catalog, so retention drops whole partitions as metadata. Where its
data lies and how far back it goes is recorded beside it, for every later session.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation
from pyspark.sql.types import LongType, StructField, StructType

from tickmart import schemas

VERSION_PREFIX = "v="
WINDOW = ["item_src_id", "ts"]
LABELLED_WINDOW = [*WINDOW, "source_system", "source_entity"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs(spark, path)
    fs.mkdirs(p)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


class SnapshotTable:
    """A table rewritten whole on every run, kept as numbered complete versions."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _folders(self) -> dict[int, str]:
        """Complete versions and their folder names."""
        found = {n: m for n in list_dirs(self.spark, self.root) if (m := re.fullmatch(r"v=(\d+)(-\w+)?", n))}
        return {int(m[1]): n for n, m in found.items() if exists(self.spark, f"{self.root}/{n}/_SUCCESS")}

    def versions(self) -> list[int]:
        return sorted(self._folders())

    def path(self, version: int) -> str:
        return f"{self.root}/{self._folders()[version]}"

    def latest_path(self) -> str | None:
        folders = self._folders()
        return f"{self.root}/{folders[max(folders)]}" if folders else None

    def latest_label(self) -> str | None:
        """The label that the latest version was written with."""
        name = (self.latest_path() or "").rsplit("/", 1)[-1]
        return name.partition("-")[2] or None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The latest version, or the one asked for; None where nothing is stored."""
        path = self.latest_path() if version is None else self.path(version)
        if path is None:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(path)

    def read_or(self, default: DataFrame) -> DataFrame:
        df = self.read()
        return default if df is None else df

    def write(self, df: DataFrame, label: str | None = None) -> str:
        """Write ``df`` as the next version; returns its folder.

        ``label`` (letters and digits) becomes part of the folder's name, so it takes
        effect with the version or not at all.
        """
        taken = [int(m[1]) for n in list_dirs(self.spark, self.root) if (m := re.match(r"v=(\d+)", n))]
        path = f"{self.root}/{VERSION_PREFIX}{max(taken, default=0) + 1:08d}" + (f"-{label}" if label else "")
        df.write.mode("errorifexists").parquet(path)
        return path

    def write_version(self, df: DataFrame, version: int) -> str:
        """Write ``df`` as version ``version`` unless that version is already complete.

        Streams key versions by micro-batch id, so a batch replayed after a
        failure finds its version and writes nothing twice.
        """
        path = f"{self.root}/{VERSION_PREFIX}{version:08d}"
        if exists(self.spark, f"{path}/_SUCCESS"):
            return path
        df.write.mode("overwrite").parquet(path)
        return path

    def reload_if_rows(self, df: DataFrame) -> int:
        """Replace the table with ``df`` only when it has rows; returns rows written."""
        if df.isEmpty():
            return 0
        obs = Observation("reload")
        self.write(df.observe(obs, F.count(F.lit(1)).alias("n")))
        return int(obs.get["n"])


class AppendTable:
    """An append-only table with idempotent per-batch writes (for streams).

    Each batch writes to its own ``batch_id=`` partition with dynamic partition
    overwrite, so a micro-batch replayed after a failure replaces its own output
    instead of doubling it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch_id_", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id_")
            .parquet(self.root)
        )
        make_dirs(self.spark, f"{self.root}-done/{batch_id}")

    def has_batch(self, batch_id: int) -> bool:
        """Whether batch ``batch_id`` was stored whole: its marker is written last."""
        return exists(self.spark, f"{self.root}-done/{batch_id}")

    def append_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Store batch ``batch_id`` once; False when it was stored before.

        What a failed attempt left is replaced. ``df`` may read earlier batches.
        """
        if self.has_batch(batch_id):
            return False
        self.write_batch(df, batch_id)
        return True

    def read(self, before_batch: int | None = None) -> DataFrame:
        """All rows, or only those written by batches before ``before_batch``."""
        full = StructType(self.schema.fields + [StructField("batch_id_", LongType())])
        if not exists(self.spark, self.root):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).parquet(self.root)
        if before_batch is not None:
            df = df.where(F.col("batch_id_") < before_batch)
        return df


class FactTable:
    """The insert-only price fact table, partitioned by window date.

    Its data folder is registered as an external table in the session catalog, so
    partitions are metadata. The layout table beside it records which folder holds the
    data and the first date kept; every session that opens the table follows it. One
    process writes at a time. Folders that compaction or retention leave behind are
    never read again; the storage's own life cycle removes them.
    """

    PARTITION = "ts_date"
    LAYOUT = schemas.columns("folder string, first_kept date")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.home = root.rstrip("/")
        self.layout = SnapshotTable(spark, f"{self.home}-layout", self.LAYOUT)
        known = self.layout.read()
        folder, self.first_kept = known.first() if known is not None else ("", None)
        self._open(folder)

    def _open(self, folder: str) -> None:
        self.folder, self.root = folder, self.home + folder
        self.name = "tickmart_facts_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        make_dirs(self.spark, self.root)
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.PRICE_FACTS.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}, {self.PARTITION} date) "
            f"USING parquet PARTITIONED BY ({self.PARTITION}) LOCATION '{self.root}'"
        )
        self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        self._drop_expired()

    def _record(self, folder: str) -> None:
        self.layout.write(self.spark.createDataFrame([(folder, self.first_kept)], self.LAYOUT))

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*schemas.FACT_COLUMNS)

    def read_dates(self, dates: list) -> DataFrame:
        """Stored facts of some window dates; other partitions are not read.

        The dates are literals, since dynamic pruning does not apply to an anti join.
        """
        return self.spark.table(self.name).where(F.col(self.PARTITION).isin(dates)).select(*schemas.FACT_COLUMNS)

    def max_id(self) -> int:
        """The largest fact id given out, from the record each load leaves."""
        if given := list_dirs(self.spark, f"{self.root}-ids"):
            return max(map(int, given))
        return max(self.read().agg(F.max("price_5m_id")).first()[0] or 0, 0)

    def give_out(self, last_id: int) -> None:
        """Record that ids up to ``last_id`` are taken, whether stored or not."""
        make_dirs(self.spark, f"{self.root}-ids/{last_id}")

    def _insert(self, facts: DataFrame) -> None:
        rows = facts.select(*schemas.FACT_COLUMNS).withColumn(self.PARTITION, F.to_date("ts"))
        if self.first_kept is not None:
            rows = rows.where(F.col(self.PARTITION) >= F.lit(self.first_kept))
        # few files per date; AQE splits a date that holds most of the rows
        rows.hint("rebalance", self.PARTITION).write.insertInto(self.name)

    def append_new(self, facts: DataFrame, grain: list[str] = LABELLED_WINDOW, compared: bool = False) -> DataFrame:
        """Append facts whose ``grain`` columns are not stored yet; returns those appended.

        A retried load adds nothing. Facts of dates that retention dropped stay out.
        With ``compared``, ``facts`` were missing when they were numbered, so only facts
        with their ids or later ones can be in their way.
        """
        before = self.max_id()
        least, largest, dates = facts.agg(F.min("price_5m_id"), F.max("price_5m_id"), F.collect_set(F.to_date("ts"))).first()
        if dates:
            stored = self.read_dates(dates)
            if compared:
                stored = stored.where(F.col("price_5m_id") >= least)
            unopposed = compared and (before < least or stored.isEmpty())
            fresh = facts if unopposed else facts.join(stored.select(*grain), grain, "left_anti")
            self.give_out(max(largest, before))  # a failed load may leave a gap, never a repeated id
            self._insert(fresh)
        return self.read_dates(dates).where(F.col("price_5m_id") > before)

    def partitions(self) -> list[str]:
        return [r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()]

    def _drop_expired(self) -> list[str]:
        old = [d for d in self.partitions() if self.first_kept is not None and d < self.first_kept.isoformat()]
        if old:
            specs = ", ".join(f"PARTITION ({self.PARTITION}='{d}')" for d in old)
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")
        return old

    def drop_dates_before(self, first_kept: dt.date) -> list[str]:
        """Drop every date partition before ``first_kept``, for this and all later sessions."""
        self.first_kept = max(first_kept, self.first_kept or first_kept)
        self._record(self.folder)
        return self._drop_expired()

    def _rewrite(self, rows: DataFrame, last_id: int) -> None:
        """Write ``rows`` into few files per date, sized by bytes, in a new folder.

        Readers stay on the old folder until the new one is complete and recorded.
        """
        folder = f"-compacted-{uuid.uuid4().hex[:8]}"
        rows.hint("rebalance", self.PARTITION).write.mode("errorifexists").partitionBy(self.PARTITION).parquet(self.home + folder)
        make_dirs(self.spark, f"{self.home}{folder}-ids/{last_id}")
        self._record(folder)
        self._open(folder)

    def replace(self, facts: DataFrame) -> None:
        """Store ``facts`` in place of all that is stored; ids given out stay taken."""
        self._rewrite(facts.withColumn(self.PARTITION, F.to_date("ts")), self.max_id())

    def compact(self) -> None:
        """Rewrite the many small files of single loads; no row changes."""
        self._rewrite(self.spark.table(self.name), self.max_id())

    def rewind(self, last_id: int) -> None:
        """Drop the facts after ``last_id``; the next ones are numbered from there. Copies the table once."""
        self._rewrite(self.spark.table(self.name).where(F.col("price_5m_id") <= last_id), last_id)

    def bootstrap(self, facts: DataFrame) -> None:
        """Load an existing fact history as it is (ids and labels kept)."""
        self._insert(facts)


def quarantine(spark: SparkSession, root: str, rejected: DataFrame) -> None:
    """Append refused payloads (with their reason), keyed so a rerun adds nothing."""
    path = root.rstrip("/")
    keys = ["batch_id", "loaded_at"]
    if exists(spark, path):
        seen = spark.read.parquet(path).select(*keys)
        rejected = rejected.join(seen, keys, "left_anti")
    rejected.write.mode("append").parquet(path)
