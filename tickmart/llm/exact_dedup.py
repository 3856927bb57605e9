"""Exact de-duplication by content-defined chunk recipes.

A document is a list of chunks that end where its text says so (after a stop, in
a window of lengths), so equal passages give equal chunks wherever they stand.
Each distinct chunk is stored once under a 128-bit identifier; the store compares
the texts behind every identifier and takes new identifiers should two texts ever
share one. Documents are then equal exactly when their ordered identifier lists
are, and those short lists are all that moves when copies are looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.text import KEY, NO_ID, keep_one, texts
from tickmart.session import cut

BLANK_RUN = r"[ \t-\r]{2,}|[\t-\r]"
CHUNK = r"(?s).{400,4000}?[.!?,;|] |.{1,4000}"


def chunked(docs: DataFrame) -> DataFrame:
    """Per row: its key, the text with each run of white space as one space, and its chunks."""
    rows = texts(docs).withColumn("text", F.regexp_replace("text", BLANK_RUN, " "))
    return rows.withColumn("chunks", F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)))


def _identifier(chunk, seed: int):
    return F.struct(F.xxhash64(F.lit(seed), chunk).alias("a"), F.xxhash64(F.lit(seed + 1), chunk).alias("b"))


def chunk_store(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Every distinct chunk once: ``id``, ``chunk``, its number of uses, and ``verified``.

    ``verified`` is false where two different texts share the identifier.
    """
    chunks = chunked(docs).select(F.explode_outer("chunks").alias("chunk")).where("chunk IS NOT NULL")
    return (
        chunks.groupBy(_identifier(F.col("chunk"), seed).alias("id"))
        .agg(F.min("chunk").alias("chunk"), F.max("chunk").alias("last"), F.count(F.lit(1)).alias("uses"))
        .select("id", "chunk", "uses", (F.col("chunk") == F.col("last")).alias("verified"))
    )


def verified_seed(docs: DataFrame) -> int:
    """The first seed under which no two chunks of ``docs`` share an identifier."""
    seed = 0
    while not chunk_store(docs, seed).where(~F.col("verified")).isEmpty():
        seed += 2
    return seed


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the document that stays for its text.

    ``keep_id`` is the smallest id among equal texts. A null text is empty, a null
    id counts as the smallest, and rows that repeat id and text are kept or
    dropped together. Other columns of ``docs`` play no part.
    """
    seed = verified_seed(docs)
    recipes = cut(
        chunked(docs).select(
            "doc_id", *KEY,
            F.transform("chunks", lambda c: _identifier(c, seed)).alias("recipe"),
            F.sha2("text", 256).alias("text_sha256"),
        )
    )
    groups = recipes.groupBy(F.col("recipe").alias("same")).agg(
        F.min("id_").alias("first"), F.count(F.lit(1)).alias("group_size")
    )
    return recipes.join(groups, F.col("recipe") == F.col("same")).select(
        *KEY, "doc_id",
        F.nullif("first", F.lit(NO_ID)).alias("keep_id"),
        "group_size", (F.col("first") == F.col("id_")).alias("kept"), "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row, of those with the smallest id, for each text."""
    return keep_one(docs, exact_groups(docs).where("kept"), "text_sha256")


def exact_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents of a corpus are copies, and of which document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return exact_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
