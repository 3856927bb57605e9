"""Column expressions the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.session import cut

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = " \t\n\x0b\f\r"
NO_ID = -(2**63)


def ascii_lower(c: Column) -> Column:
    """``c`` with A-Z lower-cased and every other character as it is.

    ``lower`` would also change letters outside ASCII, so it is only used on
    strings that hold none, where it is much faster than ``translate``.
    """
    return F.when(F.length(c) == F.octet_length(c), F.lower(c)).otherwise(F.translate(c, UPPER, UPPER.lower()))


def texts(docs: DataFrame, *more: Column) -> DataFrame:
    """The id and text of every row, with the key ``(id_, text_key)`` that joins results back.

    A null text is empty and a null id counts as the smallest id. Rows that
    repeat both id and text share one key, so they get the same result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id_"),
        F.xxhash64(text).alias("text_key"),
        text.alias("text"),
        *more,
    )


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts of at most ``rows`` rows, so what a task makes of a part stays small."""
    for b in batches:
        for at in range(0, b.num_rows, rows):
            yield b.slice(at, rows)


KEY = ["id_", "text_key"]
MOST_BITS = 2**27


def sieve(keys: DataFrame) -> Column:
    """A condition on rows with a ``KEY``: true for all whose key is in ``keys``, and for few others.

    It is one bit for each hash of a key, so rows can be told apart where they are. Most
    texts that a join would drop then never move. It takes at most ``MOST_BITS`` bits.
    """
    bits = min(MOST_BITS, 2 ** max(15, (16 * keys.count()).bit_length()))
    at = F.pmod(F.xxhash64(*KEY), F.lit(bits))
    parts = keys.select((at + 1).alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")
    )
    found = np.zeros((bits // 2**15, 2**12), "u1")
    for part, some in parts.collect():
        found[part - 1] = np.frombuffer(some, "u1")
    found = found.ravel()

    def held(place: pd.Series) -> pd.Series:
        return pd.Series((found[place.to_numpy() >> 3] >> (place.to_numpy() & 7) & 1).astype(bool))

    return F.pandas_udf(held, "boolean")(at)


def keep_rows(docs: DataFrame, kept: DataFrame, once: bool = False) -> DataFrame:
    """The rows of ``docs`` whose key is in ``kept``, with all their columns as they were.

    With ``once``, one row of those that share a key. Whole rows move only if they may be
    dropped or, with ``once``, kept: those are the few.
    The row travels as one struct, so its column names cannot clash with the key's.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id_"),
        F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_key"),
    )
    kept = cut(kept.select(*KEY))
    if once:
        return rows.where(sieve(kept)).join(kept, KEY, "left_semi").dropDuplicates(KEY).select("row.*")
    doubtful = sieve(cut(rows.select(*KEY).join(kept, KEY, "left_anti")))
    found = rows.where(doubtful).join(kept, KEY, "left_semi")
    return rows.where(~doubtful).select("row.*").union(found.select("row.*"))


def keep_one(docs: DataFrame, found: DataFrame, *group: str | Column) -> DataFrame:
    """One row of ``docs`` for each ``group`` of the keys in ``found``: that with the smallest key.

    Only rows whose key may be repeated are moved to be told apart.
    """
    first = found.groupBy(*group).agg(F.min(F.struct(*KEY)).alias("first"), (F.count(F.lit(1)) > 1).alias("several"))
    first = cut(first.select("first.*", "several"))
    several = first.where("several")
    kept = keep_rows(docs, first.where("NOT several"))
    return kept if several.isEmpty() else kept.union(keep_rows(docs, several, once=True))
