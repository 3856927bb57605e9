"""Token counts from a digest cache: each distinct text is encoded once per tokenizer version.

The cache is a Parquet table of (content digest, tokenizer digest, count). A run
joins its documents' digests to it, encodes one copy of each text it misses, and
appends those counts, so the next run over the same or an overlapping corpus
encodes only what is new.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.pieces import encoder, tokenizer_digest
from tickmart.llm.text import texts
from tickmart.session import new_work_dir
from tickmart.sinks import exists

CACHE_SCHEMA = "content string, tokenizer string, n_tokens bigint"


class TokenCountCache:
    """The cache table at ``path``. Appends may repeat a key after a retry; reads take one row of each."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def counts(self, tokenizer: str) -> DataFrame:
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], "content string, n_tokens bigint")
        rows = self.spark.read.schema(CACHE_SCHEMA).parquet(self.path).where(F.col("tokenizer") == tokenizer)
        return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    def add_missing(self, contents: DataFrame, name: str) -> None:
        """Encode the texts of ``contents`` (content, text) that the cache lacks, each once."""
        digest = tokenizer_digest(name)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            enc = encoder(name)
            for b in batches:
                counts = [enc.count(t) for t in b["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([b["content"], pa.array(counts, pa.int64())], ["content", "n_tokens"])

        misses = contents.join(self.counts(digest), "content", "left_anti").dropDuplicates(["content"])
        counted = misses.mapInArrow(count, "content string, n_tokens bigint")
        counted.select("content", F.lit(digest).alias("tokenizer"), "n_tokens").write.mode("append").parquet(self.path)


def token_counts(docs: DataFrame, tokenizer: str, cache_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``.

    ``tokenizer`` is a tokenizer file. A null text is empty and has no tokens; ids may be
    null or repeat; other columns play no part.
    """
    rows = texts(docs).select("doc_id", F.sha2("text", 256).alias("content"), "text")
    cache = TokenCountCache(docs.sparkSession, cache_path)
    cache.add_missing(rows.select("content", "text"), tokenizer)
    sizes = rows.select("doc_id", "content", F.octet_length("text").cast("bigint").alias("n_bytes"))
    return sizes.join(cache.counts(tokenizer_digest(tokenizer)), "content").select("doc_id", "n_bytes", "n_tokens")


def token_count_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of each document of a corpus in bytes and tokens, and whether it exceeds 512 tokens."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    counts = token_counts(docs, "byte_bpe_50k.json", f"{new_work_dir(spark, 'token-counts')}/cache")
    return counts.select("*", (F.col("n_tokens") > 512).alias("over_limit"))
