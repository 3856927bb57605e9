"""Packing documents into fixed-length training sequences by the sum-of-squares rule.

Each piece goes where the sum of squares of the numbers of open sequences per
remaining gap becomes smallest, which keeps gaps of every size in stock and leaves
almost none unfilled. Pieces are dealt into packing groups of a bounded size by a
hash, so groups are packed in parallel and a retried task packs its group the same way.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.pieces import MAX_CACHED, encoder
from tickmart.llm.text import few_rows, texts

SEQUENCE = 4096
END = np.array([1], "<u4").tobytes()
GROUP_DOCS = 5000


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; pieces are taken in the order given."""
    never = np.int64(-(1 << 40))
    arrive = np.ones(capacity + 1, np.int64)  # change of the sum when a sequence comes to have this gap
    arrive[0] = 0  # a full sequence is closed and counts no more
    leave = np.full(capacity + 1, never)  # the same when one loses it, negated; only where one is open
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, n = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        change = arrive[: capacity - size] - leave[size:capacity]
        gap = capacity
        if size < capacity and change[best := int(change.argmin())] <= arrive[capacity - size]:
            gap = best + size
            sequence[i] = open_[gap].pop()
            arrive[gap] -= 2
            leave[gap] = leave[gap] - 2 if open_[gap] else never
        else:
            sequence[i], n = n, n + 1
        offset[i], rest = capacity - gap, gap - size
        if rest:
            leave[rest] = leave[rest] + 2 if open_[rest] else 1
            open_[rest].append(int(sequence[i]))
            arrive[rest] += 2
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, cached: int) -> DataFrame:
    """The pieces of at most ``capacity`` tokens of every row, each document ended by token 1."""

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer, cached)
        for b in few_rows(batches):
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(b["text"].to_pylist()):
                ids = enc.encode(text) + END
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    row.append(i)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"].take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    rows = texts(docs)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text").mapInArrow(cut_up, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(
    docs: DataFrame, tokenizer: str = "word_bpe_49k.json", capacity: int = SEQUENCE, cached: int = MAX_CACHED
) -> DataFrame:
    """Place every document of ``docs`` in sequences of at most ``capacity`` tokens.

    Only a document longer than a sequence is cut. Returns one row per piece:
    ``doc_id``, ``piece``, ``start`` in its document, ``length``, ``ids_crc32``, and its place
    ``sequence_id`` and ``offset``. A null text is empty and holds its end token only; null or
    repeated ids are packed like any other. A worker remembers the tokens of up to ``cached``
    pieces of text: fewer take less memory and more time.
    """
    groups = docs.count() // GROUP_DOCS + 1
    pieces = token_pieces(docs, tokenizer, capacity, cached)
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        sequence, offset = pack(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=rows["group"] * (1 << 32) + sequence, offset=offset).drop(columns="group")

    kind = pieces.schema["doc_id"].dataType.simpleString()
    return pieces.groupBy("group").applyInPandas(
        place, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    )


def packing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document of a corpus lies in the training sequences."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
