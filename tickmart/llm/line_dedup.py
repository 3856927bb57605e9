"""Line de-duplication against levelled, sorted runs of line hashes.

The index of lines already seen is a set of immutable runs: tables bucketed and
sorted by line hash, so joins and merges between them need no shuffle of the
index. A new batch of documents merge-anti-joins the runs, which removes the
lines whose fate they already settle, and adds the rest as a run of level 0.
When a level has ``FANOUT`` runs they are merged into one run of the next level,
so the number of runs grows with the logarithm of the corpus.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.text import BLANKS, KEY, ascii_lower, texts
from tickmart.session import new_work_dir

FANOUT = 3
HASH = ["h1", "h2"]


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Document key, position and 128-bit hash of every line of at least ``min_chars`` characters.

    A line is compared without the blanks around it and with A-Z lower-cased.
    """
    lines = texts(docs).select(*KEY, F.posexplode_outer(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.select(*KEY, "pos", F.btrim("line", F.lit(BLANKS)).alias("line"))
    lines = lines.where(F.length("line") >= min_chars).select(*KEY, "pos", ascii_lower(F.col("line")).alias("line"))
    return lines.select(*KEY, "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))


class LineIndex:
    """Runs of (line hash, documents that hold it, largest id among them) under ``root``.

    Batches must not share documents. A run is registered only after its files
    are complete, so a job that fails leaves the index as it was.
    """

    def __init__(self, spark: SparkSession, root: str, min_docs: int):
        self.spark, self.root, self.min_docs = spark, root, min_docs
        self.levels: list[list[str]] = []
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, run: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (
            run.repartition(self.buckets, *HASH).write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
            .option("path", f"{self.root}/level={level}/{name}").saveAsTable(name)
        )
        if len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)

    def _merged(self, runs: list[str]) -> DataFrame:
        rows = self.spark.table(runs[0])
        for r in runs[1:]:
            rows = rows.unionByName(self.spark.table(r))
        return rows.groupBy(*HASH).agg(F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``line_keys`` that no earlier batch held."""
        own = lines.groupBy(*HASH).agg(F.count_distinct("id_").alias("n_docs"), F.max("id_").alias("last_id"))
        for run in (r for level in self.levels for r in level):
            # common already, and kept in a later document than any of this batch
            settled = self.spark.table(run).where(F.col("n_docs") >= self.min_docs)
            settled = settled.select(*HASH, F.col("last_id").alias("settled_id"))
            own = own.join(
                settled.alias("s"),
                (own.h1 == F.col("s.h1")) & (own.h2 == F.col("s.h2")) & (own.last_id <= F.col("settled_id")),
                "left_anti",
            )
        self._write(own, 0)

    def common(self) -> DataFrame:
        """Hash and last document of each line that at least ``min_docs`` documents hold."""
        runs = [r for level in self.levels for r in level]
        return self._merged(runs).where(F.col("n_docs") >= self.min_docs).select(*HASH, "last_id")

    def close(self) -> None:
        """Forget the tables' names; the files stay under ``root``."""
        for run in (r for level in self.levels for r in level):
            self.spark.sql(f"DROP TABLE IF EXISTS {run}")


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """Each document without the lines that at least ``min_docs`` documents share.

    Such a line stays in the document with the largest id that holds it. Returns
    ``doc_id``, ``n_lines`` before dropping, ``n_dropped`` and the remaining
    ``text``, one row per row of ``docs``. A null or empty text is one empty line; a
    null id is a document of its own with the smallest id; rows that repeat an id
    count as one document.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "line-dedup")
    staged = line_keys(docs, min_chars).withColumn("batch", F.pmod(F.xxhash64("id_"), F.lit(batches)))
    staged.write.partitionBy("batch").parquet(f"{work}/lines")
    staged = spark.read.schema(staged.schema).parquet(f"{work}/lines")

    index = LineIndex(spark, f"{work}/runs", min_docs)
    for b in range(batches):
        index.add(staged.where(F.col("batch") == b))
    dropped = (
        staged.join(index.common(), HASH).where(F.col("id_") != F.col("last_id"))
        .groupBy(*KEY).agg(F.collect_set("pos").alias("dropped"))
    )
    lines = texts(docs).select("doc_id", *KEY, F.split("text", "\n").alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return lines.join(dropped, KEY, "left").select(
        "doc_id",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.array_join(
            F.when(F.col("dropped").isNull(), F.col("lines"))
            .otherwise(F.transform(kept, lambda i: F.col("lines")[i])), "\n",
        ).alias("text"),
    )


def line_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document of a corpus loses, and a digest of what is left."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
