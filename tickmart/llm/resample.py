"""Importance resampling: draw the documents that look most like a target text.

Runs of words are hashed into a fixed number of buckets. How much more often a bucket
occurs in the target than in the corpus is its gain, a document's weight is the sum
of the gains of its runs, and adding Gumbel noise to the weights turns "take the
highest" into a draw without replacement in proportion to importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.crc import crc32_slices
from tickmart.llm.text import NO_ID
from tickmart.operators.keys import assign_sequential_ids
from tickmart.session import cut

BUCKETS = 10_000
_SLICE = 8 << 20

# digits, letters and bytes of characters outside ASCII, with A-Z lower-cased; others become a space
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)], "u1")


def _document_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The first document, bytes and offsets of runs of documents of a few megabytes together."""
    texts = pa.array(texts.fill_null("").cast(pa.large_binary()))
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _SLICE, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_runs(data: np.ndarray, offsets: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each run length: the length, the document of every run of so many words, and the CRC-32 of the run.

    A run is its lower-cased words joined by one space.
    """
    folded = _FOLD[data]
    word = folded != 32
    keep = word.copy()
    keep[1:] |= word[:-1]  # one separator after each word
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = word[edges]  # words end where their document does
    ends[edges - 1] = word[edges - 1]
    start = np.flatnonzero(begins)
    of = np.searchsorted(offsets, start, "right") - 1
    place = np.cumsum(keep) - 1
    start, end = place[start], place[np.flatnonzero(ends)] + 1
    folded = folded[keep]
    for n in range(1, longest + 1):
        whole = of[n - 1 :] == of[: max(len(of) - n + 1, 0)]
        yield n, of[n - 1 :][whole], crc32_slices(folded, start[: len(whole)][whole], end[n - 1 :][whole])


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket; a null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, "i8")
        for b in batches:
            for _, data, offsets in _document_slices(b["text"]):
                for _, _, crc in word_runs(data, offsets, longest):
                    total += np.bincount(crc % buckets, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(buckets, "i8")
    for bucket, n in rows.collect():  # at most one row for each bucket
        total[bucket] = n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, each smoothed by one."""
    n = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + n) / ((corpus + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype("i8")


def weigh(docs: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words, features, weight = np.zeros((3, b.num_rows), "i8")
            for first, data, offsets in _document_slices(b["text"]):
                here = slice(first, first + len(offsets) - 1)
                for n, of, crc in word_runs(data, offsets, longest):
                    runs = np.bincount(of, minlength=len(offsets) - 1)
                    words[here] += runs if n == 1 else 0
                    features[here] += runs
                    weight[here] += np.bincount(of, gain[crc % len(gain)], len(offsets) - 1).astype("i8")
            yield pa.RecordBatch.from_arrays([b["doc_id"], *map(pa.array, (words, features, weight))], names)

    names = ["doc_id", "n_words", "n_features", "weight"]
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(add_up, ", ".join(f"{c} bigint" for c in names))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Every row of ``docs`` with its ``weight``, ``score`` and, if drawn, its ``rank``.

    ``percent`` of the documents with at least ``min_words`` words are drawn. Runs of 1 to
    ``longest`` words count. The noise depends on ``seed`` and ``doc_id`` only, so a
    draw can be repeated. A null text has no words. Ties go to the smaller id; a null
    id counts as the smallest. Rows that repeat an id are drawn each by itself.
    """
    docs, target = docs.select("doc_id", "text"), target.select("text")
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + F.lit(0.5)) / F.lit(4294967296.0)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = cut(weigh(docs, gain, longest).withColumn("score", F.col("weight") + noise))

    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    ordered = scored.where(enough).withColumns({"down": -F.col("score"), "id_": F.coalesce("doc_id", F.lit(NO_ID))})
    ranked = assign_sequential_ids(
        ordered, ["down", "id_", "weight", "n_features"], "rank", F.lit(0), F.shiftright("down", 10), [F.col("down")]
    )
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")).cast("bigint"))
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    rest = scored.where(~enough).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.select(*columns, "rank").unionByName(rest.select(*columns, "rank"))


def resample_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight, score and rank of each document of a corpus when a tenth is drawn towards the benchmark."""
    docs, target = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
